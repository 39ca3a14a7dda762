"""Analysis ranges per course: single, equal or accumulative parts, and periodic ranges.

Each method returns ``(course_id, range_index, range_start, range_end, predict_at)`` in epoch
seconds. Ranges are generated per course with ``sequence`` and exploded, so their number is
bounded by the method's parameter, never by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import REPORT_AS_OF, SITE_COURSE_ID
from learnlytics.functions.columns import SECONDS_PER_DAY, utc_date
from learnlytics.sources.tables import Tables

RANGE_COLUMNS = ["course_id", "range_index", "range_start", "range_end", "predict_at"]
PARTS = {"quarters": 4, "deciles": 10, "quarters_accum": 4, "deciles_accum": 10}
# Period lengths in seconds; months step by calendar.
PERIOD_SECONDS = {"3 days": 3 * SECONDS_PER_DAY, "1 week": 7 * SECONDS_PER_DAY, "2 weeks": 14 * SECONDS_PER_DAY}


def analysable_courses(course: DataFrame) -> DataFrame:
    """Courses other than the front page with a start and an end after it."""
    return course.filter((F.col("id") != SITE_COURSE_ID) & (F.col("startdate") > 0) & (F.col("enddate") > F.col("startdate"))) \
        .select(F.col("id").alias("course_id"), "startdate", "enddate")


def split_ranges(course: DataFrame, method: str = "quarters_accum") -> DataFrame:
    c = analysable_courses(course)
    if method == "single":
        return c.select("course_id", F.lit(0).alias("range_index"), F.col("startdate").alias("range_start"),
                        F.col("enddate").alias("range_end"), F.lit(0).cast("long").alias("predict_at"))
    n = PARTS[method]
    d = (F.col("enddate") - F.col("startdate")).cast("double")
    r = c.select("course_id", "startdate", "enddate", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("range_index"))

    def cut(k):
        return F.col("startdate") + F.floor(d / n * k).cast("long")

    end = F.when(F.col("range_index") == n - 1, F.col("enddate")).otherwise(cut(F.col("range_index") + 1))
    start = F.col("startdate") if method.endswith("_accum") else cut(F.col("range_index"))
    return r.select("course_id", F.col("range_index").cast("int"), start.cast("long").alias("range_start"),
                    end.cast("long").alias("range_end"), end.cast("long").alias("predict_at"))


def split_after_start(course: DataFrame, method: str = "one_week") -> DataFrame:
    """One range from the course start, at whose end the prediction is made.

    ``one_week`` and ``one_month`` need no course end. A month later is the same day and time of day in UTC; days that the
    month lacks run on into the one after, so 31 January gives 2 March in a leap year. ``ten_percent`` is a tenth of the
    course's length in whole seconds.
    """
    start = F.col("startdate")
    if method == "ten_percent":
        c, end = analysable_courses(course), start + F.floor((F.col("enddate") - start) / 10).cast("long")
    else:
        c = course.filter((F.col("id") != SITE_COURSE_ID) & (start > 0)).select(F.col("id").alias("course_id"), "startdate")
        day = utc_date("startdate")
        next_month = F.add_months(F.trunc(day, "month"), 1)
        ends = {"one_week": start + 7 * SECONDS_PER_DAY,
                "one_month": (F.unix_date(next_month) + F.dayofmonth(day) - 1) * F.lit(SECONDS_PER_DAY).cast("long") + F.pmod(start, F.lit(SECONDS_PER_DAY))}
        if method not in ends:
            raise ValueError(f"unknown method {method!r}")
        end = ends[method]
    return c.select("course_id", F.lit(method).alias("method"), start.alias("range_start"), end.alias("range_end"), end.alias("predict_at"))


def ranges_after_start_job(spark: SparkSession, root: str) -> DataFrame:
    """The ranges of all three methods."""
    course = Tables(spark, root).course
    return (split_after_start(course, "one_week").union(split_after_start(course, "one_month"))
            .union(split_after_start(course, "ten_percent")))


def course_time_ranges_job(spark: SparkSession, root: str, method: str = "quarters_accum") -> DataFrame:
    return split_ranges(Tables(spark, root).course, method)


def _step(k, start, period: str):
    if period in PERIOD_SECONDS:
        return start + k * F.lit(PERIOD_SECONDS[period])
    months = {"1 month": 1}[period]
    day = F.date_from_unix_date(F.floor(start / SECONDS_PER_DAY).cast("int"))
    secs = F.pmod(start, F.lit(SECONDS_PER_DAY))
    return F.unix_date(F.add_months(day, k * months)).cast("long") * SECONDS_PER_DAY + secs


def periodic_ranges(course: DataFrame, kind: str = "past", period: str = "1 week", as_of: int = REPORT_AS_OF) -> DataFrame:
    """Trailing (``past``) or leading (``upcoming``) periodic ranges anchored at each course start."""
    c = course.filter((F.col("id") != SITE_COURSE_ID) & (F.col("startdate") > 0)).select(
        F.col("id").alias("course_id"), "startdate", "enddate")
    limit = F.least(F.lit(as_of), F.when(F.col("enddate") > 0, F.col("enddate")).otherwise(F.lit(as_of)))
    approx = PERIOD_SECONDS.get(period, 28 * SECONDS_PER_DAY)
    kmax = F.floor((limit - F.col("startdate")) / approx).cast("int") + 1
    c = c.withColumn("_lim", limit).filter(F.col("_lim") >= F.col("startdate"))
    steps = c.select("*", F.explode(F.sequence(F.lit(0), F.greatest(kmax, F.lit(0)))).alias("k"))
    steps = steps.withColumn("t", _step(F.col("k"), F.col("startdate"), period)).filter(F.col("t") <= F.col("_lim"))
    if kind == "past":
        prev = _step(F.col("k") - 1, F.col("startdate"), period)
        r = steps.withColumn("range_start", prev).withColumn("range_end", F.col("t")).filter(F.col("k") >= 1)
        last_k = r.groupBy("course_id").agg(F.max("k").alias("_last"))
        r = r.join(last_k, "course_id")
        shift = F.lit(as_of) - F.col("range_end")
        is_last = F.col("k") == F.col("_last")
        r = r.withColumn("range_start", F.when(is_last, F.col("range_start") + shift).otherwise(F.col("range_start"))) \
             .withColumn("range_end", F.when(is_last, F.lit(as_of)).otherwise(F.col("range_end")))
        r = r.withColumn("range_index", (F.col("k") - 1).cast("int")).withColumn("predict_at", F.col("range_end"))
    elif kind == "upcoming":
        r = steps.withColumn("range_start", F.col("t")).withColumn("range_end", _step(F.col("k") + 1, F.col("startdate"), period))
        r = r.withColumn("range_index", F.col("k").cast("int")).withColumn("predict_at", F.col("range_start"))
    else:
        raise ValueError(kind)
    return r.select("course_id", "range_index", F.col("range_start").cast("long"), F.col("range_end").cast("long"),
                    F.col("predict_at").cast("long"))


def periodic_time_ranges_job(spark: SparkSession, root: str, kind: str = "past", period: str = "1 week",
                             as_of: int = REPORT_AS_OF) -> DataFrame:
    return periodic_ranges(Tables(spark, root).course, kind, period, as_of)


def assign_to_ranges(events: DataFrame, ranges: DataFrame, time_col: str = "timecreated",
                     key: str = "course_id") -> DataFrame:
    """Events joined to every range of their entity with ``range_start < t <= range_end``."""
    r = ranges.select(key, "range_index", "range_start", "range_end")
    return events.join(r, key).filter((F.col(time_col) > F.col("range_start")) & (F.col(time_col) <= F.col("range_end")))


COURSE_TIME_RANGES_SQL = """
WITH c AS (SELECT id AS course_id, startdate, enddate, CAST(enddate - startdate AS DOUBLE) AS d FROM course
           WHERE id <> 1 AND startdate > 0 AND enddate > startdate),
r AS (SELECT course_id, startdate, enddate, d, unnest(range(0, 4)) AS i FROM c)
SELECT course_id, CAST(i AS INTEGER) AS range_index, startdate AS range_start,
  CASE WHEN i = 3 THEN enddate ELSE startdate + CAST(floor(d / 4 * (i + 1)) AS BIGINT) END AS range_end,
  CASE WHEN i = 3 THEN enddate ELSE startdate + CAST(floor(d / 4 * (i + 1)) AS BIGINT) END AS predict_at
FROM r
"""

PERIODIC_TIME_RANGES_SQL = f"""
WITH c AS (SELECT id AS course_id, startdate, least({REPORT_AS_OF}, CASE WHEN enddate > 0 THEN enddate ELSE {REPORT_AS_OF} END) AS lim
           FROM course WHERE id <> 1 AND startdate > 0),
s AS (SELECT course_id, startdate, k, startdate + k * 604800 AS t FROM c,
      LATERAL (SELECT unnest(range(0, CAST(greatest(floor((lim - startdate) / 604800) + 2, 0) AS BIGINT))) AS k)
      WHERE startdate + k * 604800 <= lim AND k >= 1),
l AS (SELECT course_id, max(k) AS last FROM s GROUP BY course_id)
SELECT s.course_id, CAST(k - 1 AS INTEGER) AS range_index,
  CASE WHEN k = last THEN {REPORT_AS_OF} - 604800 ELSE t - 604800 END AS range_start,
  CASE WHEN k = last THEN {REPORT_AS_OF} ELSE t END AS range_end,
  CASE WHEN k = last THEN {REPORT_AS_OF} ELSE t END AS predict_at
FROM s JOIN l USING (course_id)
"""

RANGES_AFTER_START_SQL = """
WITH c AS (SELECT id, startdate, enddate, make_timestamp(startdate * 1000000) AS t FROM course WHERE id <> 1 AND startdate > 0),
r AS (SELECT id, 'one_week' AS method, startdate, startdate + 604800 AS range_end FROM c
  UNION ALL SELECT id, 'one_month', startdate, CAST(epoch(date_trunc('month', t) + INTERVAL 1 MONTH) AS BIGINT)
    + CAST(epoch(t) - epoch(date_trunc('month', t)) AS BIGINT) FROM c
  UNION ALL SELECT id, 'ten_percent', startdate, startdate + (enddate - startdate) // 10 FROM c WHERE enddate > startdate)
SELECT id AS course_id, method, startdate AS range_start, range_end, range_end AS predict_at FROM r
"""
