"""Scalar cleaning functions on small hand-made values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from stratum.functions import columns as C


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_try_integer(spark):
    assert one_column(spark, [" 7 ", "12.5", "1e3", "abc", None, "-12.5", "99999999999999999999"], C.try_integer) == [
        7, 13, 1000, None, None, -13, None,
    ]


def test_try_double_rejects_suffixes(spark):
    assert one_column(spark, ["1.5", " -2 ", "1.5d", "1f", "n/a", ".5"], C.try_double) == [1.5, -2.0, None, None, None, 0.5]


def test_iso_timestamp(spark):
    out = one_column(spark, ["2024-02-30 03:04:05", "2024-03-10 02:30:00", "2024-3-1 7:5:9", "bad", None], C.iso_timestamp)
    assert out == [None, dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 1, 7, 5, 9), None, None]


def test_dayfirst_timestamp_meridiem(spark):
    out = one_column(
        spark,
        ["02/01/2024, 03:04:05 p.m.", "02/01/2024, 12:04:05 a.m.", "02/01/2024, 12:00:00 p.m.", "31/02/2024, 01:00:00 a.m.",
         "02/01/2024, 13:00:00 p.m."],
        C.dayfirst_timestamp,
    )
    assert out == [dt.datetime(2024, 1, 2, 15, 4, 5), dt.datetime(2024, 1, 2, 0, 4, 5), dt.datetime(2024, 1, 2, 12, 0), None, None]


def test_flag_equals(spark):
    assert one_column(spark, ["1", "0", "-1", None, " 1.0 "], C.flag_equals) == [True, False, False, False, True]


def test_rescale(spark):
    assert one_column(spark, ["4072000000"], lambda c: C.rescale(c, 1e8)) == [40.72]


def test_duration_minutes(spark):
    assert one_column(spark, ["7200", "90", "7200000", "-1", "-60", None], C.duration_minutes) == [120, 2, 120000, 0, None, None]


def test_fill_rate(spark):
    df = spark.createDataFrame([(23, 80), (30, 20), (5, 0), (None, 20), (7, None)], "y long, l long")
    out = [r[0] for r in df.select(C.fill_rate(F.col("y"), F.col("l"))).collect()]
    assert out == [28.8, 150.0, None, None, None]


def test_calendar_fields(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 14, 10),)], "t timestamp_ntz")
    r = df.select(C.month_start(F.col("t")), C.week_start(F.col("t")), C.day_name(F.col("t"))).first()
    assert (r[0], r[1], r[2]) == (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8), "Sun")


def test_recency_segment(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 30, 31, 90, 91, 365, 366, None]], "d long")
    out = [r[0] for r in df.select(C.recency_segment(F.col("d"))).collect()]
    assert out == ["active", "active", "at_risk", "at_risk", "dormant", "dormant", "churned", "churned"]


def test_sorted_distinct_list(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (1, None), (2, None)], "k int, v string")
    out = dict(df.groupBy("k").agg(C.sorted_distinct_list("v")).collect())
    assert out == {1: "a, b", 2: ""}
