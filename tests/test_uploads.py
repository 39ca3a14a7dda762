"""Uploaded course lists and exports of personal data on small made-up rows."""

import os
import tempfile

from learnlytics.operators.course_import import import_courses
from learnlytics.operators.user_export import PERSONAL, export_user_data, read_export
from learnlytics.sources.tables import SCHEMAS

LINES = [(1, 1, 1, "fullname,shortname,visible"), (2, 1, 2, '"Maths, ""new""", M1 ,0'), (3, 1, 3, "Later,M1,"), (4, 1, 4, "x,M1"), (5, 1, 5, "x, ,1"),
         (6, 1, 6, "x,m1,1"), (7, 1, 7, "x,TWICE,1"), (8, 1, 8, ""), (9, 2, 4, "New,N1,N-1"), (10, 2, 3, ",N1,N-0"), (11, 2, 1, "fullname,shortname,idnumber"),
         (12, 2, 9, ",M1,"), (13, 2, 10, '"unclosed,M1,1')]


def course_table(spark):
    rows = [(5, "M1", "Old", "A", True), (6, "TWICE", "T", "B", True), (7, "TWICE", "T", "C", False)]
    given = spark.createDataFrame(rows, "id long, shortname string, fullname string, idnumber string, visible boolean")
    return spark.createDataFrame(given.rdd.map(lambda r: tuple(r.asDict().get(c) for c in SCHEMAS["course"].names)), SCHEMAS["course"])


def test_every_line_has_an_outcome(spark):
    uploads, course = spark.createDataFrame(LINES, "id long, fileid long, lineno long, line string").repartition(3), course_table(spark)
    for create in (False, True):
        out = os.path.join(tempfile.mkdtemp(prefix="import-"), "out")
        found = {r.id: (r.status, r.reason, r.course_id) for r in import_courses(spark, uploads, course, out, create).collect()}
        errors = {4: "field_count", 5: "no_shortname", 7: "ambiguous_course", 8: "field_count", 13: "field_count"}
        want = {k: ("error", reason, None) for k, reason in errors.items()} | {k: ("updated", None, 5) for k in (2, 3, 12)}
        if create:
            want |= {6: ("created", None, None), 10: ("created", None, None), 9: ("updated", None, None)}
        else:
            want |= {k: ("error", "unknown_course", None) for k in (6, 9, 10)}
        assert found == want
        table = {r.id: (r.shortname, r.fullname, r.idnumber, r.visible) for r in spark.read.parquet(f"{out}/course").collect()}
        assert table.pop(5) == ("M1", "Later", "A", False) and table.pop(6) == ("TWICE", "T", "B", True) and table.pop(7) == ("TWICE", "T", "C", False)
        assert table == ({8: ("N1", "New", "N-1", True), 9: ("m1", "x", None, True)} if create else {})
        totals = spark.read.parquet(f"{out}/totals").first()
        assert tuple(totals) == ((11, 4, 2, 5) if create else (11, 3, 0, 8))
        assert {r.id: r.line for r in spark.read.parquet(f"{out}/rejected").collect()}[4] == "x,M1"


def test_export_holds_all_rows_of_those_who_asked(spark):
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name, _ in PERSONAL}

    def rows(name, *given):
        return spark.createDataFrame([tuple(g.get(c) for c in SCHEMAS[name].names) for g in given], SCHEMAS[name])

    tables["account"] = rows("account", {"id": 7, "firstname": "", "city": None, "description": 'é\n"x"'}, {"id": 8})
    event = {"id": 1, "userid": 7, "other": "N;"}
    tables["logstore"] = rows("logstore", event, event, {"id": 2, "userid": 8, "relateduserid": 7}, {"id": 3, "userid": None})
    tables["quiz_attempt"] = rows("quiz_attempt", {"id": 4, "userid": 7, "sumgrades": 0.1, "responses": [(1, 2, None, 1.0), None]}, {"id": 5, "userid": 7, "responses": []})
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    asked = spark.createDataFrame([(7,), (7,), (99,)], "id long")
    counts = sorted(map(tuple, export_user_data(spark, tables, asked, out).collect()))
    assert counts == [(7, "account", 1), (7, "logstore", 1), (7, "quiz_attempt", 2)]
    for name, wanted in (("account", 1), ("logstore", 1), ("quiz_attempt", 2)):
        back = read_export(spark, f"{out}/{name}", SCHEMAS[name]).select("row.*")
        owner = dict(PERSONAL)[name]
        assert back.count() == wanted and back.exceptAll(tables[name].filter(f"{owner} = 7").distinct()).isEmpty()
        assert all(f.endswith(".json.gz") for f in os.listdir(f"{out}/{name}") if f.startswith("part-"))
