"""Lenient parsing, rating extraction, epoch conversion, time parts and keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from zoneflow.functions import (
    content_key, epoch_ms_to_timestamp, leading_token, lenient_bigint, lenient_date,
    lenient_float, time_parts,
)


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_lenient_float_shapes(spark):
    values = ["9.99", " 9.50 ", "10", "10.00", "9.9999999", "", None, "$9.50", "1,234.00",
              "null", "-3.5", "+2", "4.", ".5", "1e3"]
    got = _one_col(spark, values, lenient_float)
    f32 = lambda x: float(__import__("numpy").float32(x))
    assert got == [f32(9.99), 9.5, 10.0, 10.0, 10.0, None, None, None, None, None, -3.5, 2.0,
                   None, None, None]


def test_lenient_bigint_shapes(spark):
    values = ["15000", " 15001 ", "12,345", "n/a", "", None, "12.0", "-7",
              "99999999999999999999"]
    assert _one_col(spark, values, lenient_bigint) == [15000, 15001, None, None, None, None, None,
                                                       -7, None]


def test_lenient_date(spark):
    values = ["2023-10-01", "2023-02-30", "2023", "01/10/2023", None, " 2023-10-01"]
    assert _one_col(spark, values, lenient_date) == [dt.date(2023, 10, 1), None, None, None,
                                                     None, None]


def test_leading_token(spark):
    values = ["4.6 out of 5 stars", "4,5 out of 5 stars", "", " 4.6 out of 5", None,
              "No customer reviews", "4.6"]
    assert _one_col(spark, values, leading_token) == ["4.6", "4,5", "", "", None, "No", "4.6"]


def test_epoch_ms_truncates_toward_zero(spark):
    got = _one_col(spark, [1609459200999, -1500, 0, None], epoch_ms_to_timestamp, "bigint")
    assert got == [dt.datetime(2021, 1, 1, 0, 0, 0), dt.datetime(1969, 12, 31, 23, 59, 59),
                   dt.datetime(1970, 1, 1), None]


def test_epoch_ms_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = _one_col(spark, [1609459200999], epoch_ms_to_timestamp, "bigint")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2021, 1, 1)]


def test_time_parts_iso_week_and_weekday_quirk(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 13, 5),)], "t timestamp_ntz")
    row = df.select(*time_parts("t")).first()
    assert (row.hour, row.day, row.week, row.month, row.year, row.weekday) == (13, 1, 53, 1, 2021, 53)
    fixed = df.select(*time_parts("t", weekday_is_week=False)).first()
    assert fixed.weekday == 5  # a Friday, 0 being Sunday


def test_content_key_separates_null_and_empty(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(content_key("x", "y")).collect()]
    assert keys[0] == keys[3]
    assert len({keys[0], keys[1], keys[2]}) == 3
    assert all(k is not None for k in keys)


def test_lenient_float_keeps_every_row(spark):
    df = spark.createDataFrame([("x",), ("",), (None,)], "v string")
    assert df.select(lenient_float(F.col("v"))).count() == 3
