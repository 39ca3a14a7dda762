import os
import random
import tempfile

import pyarrow.parquet as pq
from learnlytics.sources.tables import SCHEMAS
from learnlytics.streaming import event_alerts, log_ingest, online_users, quiz_refresh
from learnlytics.streaming.common import table_stream

DAY = 86400
T0 = 1717200000  # 2024-06-01 00:00:00 UTC
SUBMITTED = "\\mod_quiz\\event\\attempt_submitted"


def _row(i, t, course=2, user=10, component="mod_quiz", action="viewed", level=70, event=None, module=101):
    r = {f.name: None for f in SCHEMAS["logstore"].fields}
    r.update(id=i, eventname=event or f"\\{component}\\event\\course_module_{action}", component=component,
             action=action, target="course_module", crud="r", edulevel=2, contextid=1000 + module,
             contextlevel=level, contextinstanceid=module, userid=user, courseid=course, anonymous=False,
             timecreated=t)
    return tuple(r[f.name] for f in SCHEMAS["logstore"].fields)


def _land(spark, folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    table = spark.createDataFrame(rows, SCHEMAS["logstore"]).toArrow()
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _landing(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    return base, os.path.join(base, "landing")


def test_ingest_keeps_each_id_once_across_restart(spark):
    base, landing = _landing(spark)
    first = [_row(i, T0 + i) for i in range(1, 6)]
    _land(spark, landing, "p1", first + [first[2]])
    stored, ckpt = os.path.join(base, "log"), os.path.join(base, "ck")

    def src():
        return spark.readStream.schema(SCHEMAS["logstore"]).parquet(landing)

    log_ingest.stream_log_ingest(spark, src(), stored, ckpt)
    # second delivery: two copies of stored ids, a new row, and a row ten days late
    _land(spark, landing, "p2", [first[0], first[4], _row(6, T0 + 6), _row(7, T0 - 10 * DAY)])
    log_ingest.stream_log_ingest(spark, src(), stored, ckpt)
    log_ingest.stream_log_ingest(spark, src(), stored, ckpt)
    got = sorted(r.id for r in log_ingest.read_stored_log(spark, stored).collect())
    assert got == [1, 2, 3, 4, 5, 6, 7]


def test_live_log_filters_course_and_cursor(spark):
    base, landing = _landing(spark)
    _land(spark, landing, "p1", [_row(1, T0, course=2), _row(2, T0, course=3), _row(3, T0, course=2, user=999),
                                 _row(3, T0, course=2, user=999)])
    account = spark.createDataFrame([(10, " Ana ", "Lima")], "id long, firstname string, lastname string")
    stored, ckpt = os.path.join(base, "tail"), os.path.join(base, "ck")
    src = spark.readStream.schema(SCHEMAS["logstore"]).parquet(landing)
    log_ingest.stream_live_log(spark, src, account, stored, ckpt, course_id=2, cursor=0)
    rows = {r.id: r for r in log_ingest.live_log_result(spark, stored).collect()}
    assert sorted(rows) == [1, 3]
    assert rows[1].full_name == "Ana Lima" and rows[3].full_name is None
    assert {r.next_cursor for r in rows.values()} == {3}


def test_alerts_of_a_batch_are_worked_out_once(spark, monkeypatch):
    base, _ = _landing(spark)
    worked_out, plain = spark.sparkContext.accumulator(0), event_alerts.frequent_events

    def counted(*args):
        found = plain(*args)

        def count(batches):
            for batch in batches:
                worked_out.add(batch.num_rows)
                yield batch
        return found.mapInArrow(count, found.schema)

    monkeypatch.setattr(event_alerts, "frequent_events", counted)
    rules = spark.createDataFrame([(1, 7, SUBMITTED, None, 2, 600)], "rule_id long, userid long, eventname string, courseid long, frequency long, timewindow long")
    batch = spark.createDataFrame([_row(i, T0 + i, event=SUBMITTED) for i in range(4)], SCHEMAS["logstore"])
    event_alerts.alert_batch(spark, batch, 0, rules, base)
    assert event_alerts.read_alerts(spark, rules, base).count() == worked_out.value == 3


def test_online_users_matches_brute_force(spark):
    base, landing = _landing(spark)
    rows = [_row(1, T0 + 10, user=5), _row(2, T0 + 70, user=6), _row(3, T0 + 70, user=0), _row(4, T0 + 400, user=5)]
    _land(spark, landing, "p1", rows[:2])
    _land(spark, landing, "p2", rows[2:] + [rows[0]])
    pairs, ckpt = os.path.join(base, "pairs"), os.path.join(base, "ck")
    src = spark.readStream.schema(SCHEMAS["logstore"]).option("maxFilesPerTrigger", 1).parquet(landing)
    online_users.stream_online_users(spark, src, pairs, ckpt, minutes=5)
    got = {int(r.window_start.timestamp()): r.online_users for r in online_users.online_counts(spark, pairs).collect()}
    want = {}
    for r in rows:
        t, user = r[17], r[12]
        m = t // 60 * 60
        for s in range(m - 240, m + 1, 60):
            want.setdefault(s, set())
            if user != 0:
                want[s].add(user)
    assert got == {s: len(u) for s, u in want.items()}


def test_online_users_are_stored_by_minute_and_counted_in_windows_of_any_length(spark):
    base, landing = _landing(spark)
    unknown = [_row(5, T0 + 130, user=None), _row(6, None, user=7)]
    rows = [_row(1, T0 + 10, user=5), _row(2, T0 + 50, user=5), _row(3, T0 + 130, user=5), _row(4, T0 + 130, user=0)] + unknown
    _land(spark, landing, "p1", rows)
    _land(spark, landing, "p2", rows)
    stored = os.path.join(base, "minutes")
    src = spark.readStream.schema(SCHEMAS["logstore"]).option("maxFilesPerTrigger", 1).parquet(landing)
    online_users.stream_online_users(spark, src, stored, os.path.join(base, "ck"))
    found = spark.read.parquet(stored)
    assert found.filter("userid IS NOT NULL").count() == 3  # two minutes of user 5 and one of user 0, not one row for each window
    for minutes in (1, 3, 5):
        starts = {m - 60 * k for m in (T0, T0 + 120) for k in range(minutes)}
        got = {int(r.window_start.timestamp()): r.online_users for r in online_users.online_counts(spark, stored, minutes).collect()}
        assert got == dict.fromkeys(starts, 1)
        pairs = online_users.window_pairs(spark.createDataFrame(rows, SCHEMAS["logstore"]), minutes)
        assert pairs.count() == pairs.distinct().count() > 0


def _bursts_brute(subs, window=3600):
    out = []
    for quiz in sorted({q for q, _ in subs}):
        times = sorted(t for q, t in subs if q == quiz)
        i = 0
        while i < len(times):
            start = times[i]
            j = i
            while j < len(times) and times[j] <= start + window:
                j += 1
            out.append((quiz, start, start + window, j - i))
            i = j
    return sorted(out)


def test_quiz_bursts_match_sequential_rule_across_files(spark):
    base, landing = _landing(spark)
    times_a = [0, 100, 3600, 3601, 5000, 9000, 20000]
    times_b = [50, 7250, 7260]
    rows, n = [], 0
    for quiz, times in ((201, times_a), (202, times_b)):
        for t in times:
            n += 1
            rows.append(_row(n, T0 + t, event=SUBMITTED, module=quiz))
    rows.append(_row(99, T0 + 10, event="\\mod_quiz\\event\\course_module_viewed", module=201))
    _land(spark, landing, "p1", rows[:6])
    _land(spark, landing, "p2", rows[6:] + [rows[1]])  # includes a redelivered copy
    markers, out, ckpt = (os.path.join(base, n) for n in ("markers", "out", "ck"))
    quiz_refresh.stream_quiz_refresh(spark, landing, markers, out, ckpt, lateness="1 day")
    quiz_refresh.flush_open_bursts(spark, markers)
    quiz_refresh.stream_quiz_refresh(spark, landing, markers, out, ckpt, lateness="1 day")
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("quiz", "burst_start", "refresh_at",
                                                                   "submissions").collect())
    want = _bursts_brute([(q, T0 + t) for q, ts in ((201, times_a), (202, times_b)) for t in ts])
    assert got == want


def test_late_quiz_submissions_are_reported_and_repaired(spark):
    base, landing = _landing(spark)
    markers, out, ckpt = (os.path.join(base, n) for n in ("markers", "out", "ck"))
    first = [(1, 201, 10 * DAY), (2, 202, 10 * DAY), (3, 201, 3000)]
    late = [(4, 201, 100), (5, 201, 3800), (6, 202, 10 * DAY + 60)]
    for name, part in (("p1", first), ("p2", late)):
        _land(spark, landing, name, [_row(i, T0 + t, event=SUBMITTED, module=quiz) for i, quiz, t in part])
        quiz_refresh.stream_quiz_refresh(spark, landing, markers, out, ckpt)
    quiz_refresh.flush_open_bursts(spark, markers)
    quiz_refresh.stream_quiz_refresh(spark, landing, markers, out, ckpt)
    assert [(r.quiz, str(r.late_date)) for r in quiz_refresh.late_quizzes(spark, out).collect()] == [(201, "2024-06-01")]
    got = quiz_refresh.repaired_bursts(spark, spark.read.parquet(landing), out).collect()
    assert sorted(map(tuple, got)) == _bursts_brute([(quiz, T0 + t) for _, quiz, t in first + late])


def test_table_stream_reads_a_single_file(spark):
    base = tempfile.mkdtemp(prefix="stream-file-")
    path = os.path.join(base, "log.parquet")
    pq.write_table(spark.createDataFrame([_row(1, T0)], SCHEMAS["logstore"]).toArrow(), path)
    assert table_stream(spark, path).isStreaming


def test_alerts_equal_a_plain_count_whatever_the_order(spark):
    rng = random.Random(5)
    events = [_row(i, T0 + rng.randrange(0, 3 * DAY) // 40 * 40 % (2 * DAY), course=rng.choice((2, 2, 3)), event=rng.choice((SUBMITTED, "\\core\\event\\course_viewed"))) for i in range(600)]
    rules = [(1, 50, SUBMITTED, None, 4, 1000), (2, 51, SUBMITTED, 2, 3, 1000), (3, 52, SUBMITTED, 2, 3, 1000), (4, 52, "\\core\\event\\course_viewed", 3, 2, 700)]
    names = [f.name for f in SCHEMAS["logstore"].fields]
    log = [dict(zip(names, e)) for e in events]
    expected = set()
    for rule, user, name, course, frequency, window in rules:
        times = [(e["id"], e["timecreated"]) for e in log if e["eventname"] == name and course in (None, e["courseid"])]
        for i, t in times:
            n = sum(t - window < other <= t for _, other in times)
            if n >= frequency:
                expected.add((rule, i, user, t, n))
    table = spark.createDataFrame(rules, "rule_id long, userid long, eventname string, courseid long, frequency long, timewindow long")
    base, landing = _landing(spark)
    # Rows arrive in any order, in three deliveries that repeat some of them.
    for k, part in enumerate((events[::3], events[1::3] + events[:30], events[2::3] + events[5:9] * 2)):
        _land(spark, landing, f"p{k}", part)
        event_alerts.stream_event_alerts(spark, table_stream(spark, landing), table, base, os.path.join(base, "ck"))
    found = event_alerts.read_alerts(spark, table, base).collect()
    assert len(found) == len(expected) > 50 and set(map(tuple, found)) == expected
