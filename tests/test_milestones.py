import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.functions import milestones as M

CASES = [
    ("2024-01-01T10:00:00.123+0100", dt.datetime(2024, 1, 1, 10, 0, 0, 123000), None),
    ("2024-01-01T10:00:00.5", dt.datetime(2024, 1, 1, 10, 0, 0, 500000), None),
    ("2024-1-2T3:4:5.6+01:00", dt.datetime(2024, 1, 2, 3, 4, 5, 600000), None),
    ("2024-01-01T10:00:00.123-0500", dt.datetime(2024, 1, 1, 10, 0, 0, 123000), None),
    ("2024-01-01T10:00:00.123Z", dt.datetime(2024, 1, 1, 10, 0, 0, 123000), None),
    ("2024-01-01T10:00:00.123456+0000", dt.datetime(2024, 1, 1, 10, 0, 0, 123456), None),
    ("2024-01-01T10:00:00+0000", None, "bad_form"),
    ("2024-01-01", None, "bad_form"),
    ("2024-01-01T10:00:00.1234567+0000", None, "bad_form"),
    ("2024-02-30T10:00:00.000+0000", None, "invalid_date"),
    ("2024-01-01T25:00:00.000+0000", None, "invalid_date"),
    ("2024-01-01T10:00:60.000+0000", None, "invalid_date"),
    ("2024-01-01T10:00:00.000 +0000", None, "bad_form"),
    ("n/a", None, "bad_form"),
    ("TBD", None, "bad_form"),
    ("", None, "empty"),
    ("   ", None, "empty"),
    ("\u00a0\t\n", None, "empty"),
    ("2024-01-01T10:00:00.123\n", None, "bad_form"),
    (None, None, "null"),
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "America/Los_Angeles"])
def test_parse_and_reason(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(r,) for r, _, _ in CASES], "raw string")
        got = df.select("raw", M.parse_milestone(F.col("raw")).alias("ts"),
                        M.milestone_reason(F.col("raw")).alias("reason")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for (raw, want_ts, want_reason), row in zip(CASES, got):
        assert row.raw == raw
        assert row.ts == want_ts, raw
        assert row.reason == want_reason, raw


def test_whole_days_and_threshold(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 6)),
         (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 6, 0, 0, 0, 1000)),
         (dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 8, 1)),
         (dt.datetime(2024, 2, 1), dt.datetime(2024, 1, 1))],
        "s timestamp_ntz, e timestamp_ntz")
    d = M.elapsed(F.col("s"), F.col("e"))
    rows = df.select(M.whole_days(d).alias("days"), M.longer_than(d).alias("kept")).collect()
    assert [(r.days, r.kept) for r in rows] == [(5, False), (5, True), (6, True), (-31, False)]
