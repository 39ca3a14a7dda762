"""Encodings applied to unseen rows, gaps filled within a row, and ranges after a course start."""

import datetime as dt

import pytest
from learnlytics.operators.timesplit import split_after_start


@pytest.mark.parametrize("start, month_later", [("2024-01-31T10:00:01", "2024-03-02T10:00:01"), ("2023-01-29T00:00:00", "2023-03-01T00:00:00"),
                                                ("2024-12-31T23:59:59", "2025-01-31T23:59:59"), ("2024-02-29T05:00:00", "2024-03-29T05:00:00")])
def test_ranges_after_the_start(spark, start, month_later):
    seconds = [int(dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc).timestamp()) for t in (start, month_later)]
    course = spark.createDataFrame([(5, seconds[0], 0), (6, seconds[0], seconds[0] + 109), (1, seconds[0], 0), (7, 0, 50)], "id long, startdate long, enddate long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        months = split_after_start(course, "one_month").collect()
        assert [(r.course_id, r.range_end, r.predict_at) for r in months] == [(5, seconds[1], seconds[1]), (6, seconds[1], seconds[1])]
        assert [r.range_end - seconds[0] for r in split_after_start(course, "one_week").collect()] == [604800] * 2
        assert [(r.course_id, r.range_end - seconds[0]) for r in split_after_start(course, "ten_percent").collect()] == [(6, 10)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
