"""Column functions: safe casts, key text and printers."""

import datetime as dt
import hashlib
import math

from pyspark.sql import functions as F

from meteoframe.functions import (
    double_literal_text,
    plain_double_text,
    safe_double,
    safe_timestamp,
    safe_whole,
    surrogate_key,
    tenths_text,
    timestamp_millis_text,
)
from meteoframe.functions.text import python_float_text


def _one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_safe_double(spark):
    got = _one_col(spark, [" 1.5 ", "", "None", None, "nan", "NaN", "12,5", "-", "1e-5", "1d", "Infinity", "+3"], "s string", safe_double)
    assert got[0] == 1.5
    assert got[1:4] == [None, None, None]
    assert math.isnan(got[4]) and math.isnan(got[5])
    assert got[6:8] == [None, None]
    assert got[8] == 1e-5
    assert got[9:11] == [None, None]
    assert got[11] == 3.0


def test_safe_whole_rounds_half_away_from_zero(spark):
    got = _one_col(spark, ["65.0", "64.5", "-64.5", "None", "nan", " 7 ", "1e2"], "s string", safe_whole)
    assert got == [65, 65, -65, None, None, 7, 100]


def test_safe_timestamp(spark):
    got = _one_col(
        spark,
        ["2026-01-02T03:00", "2026-02-30T00:00", "2026-01-02T03:00:05", "2026", "None", "2026-01-02T24:00"],
        "s string",
        safe_timestamp,
    )
    assert got == [dt.datetime(2026, 1, 2, 3), None, dt.datetime(2026, 1, 2, 3, 0, 5), None, None, None]


def test_double_printers(spark):
    vals = [47.31, -0.5, 13.0, 1e-05, 12345678.0, 0.1 + 0.2, 2e-3]
    assert _one_col(spark, vals, "x double", plain_double_text) == [
        "47.31", "-0.5", "13", "0.00001", "12345678", "0.30000000000000004", "0.002",
    ]
    assert _one_col(spark, vals, "x double", double_literal_text) == [
        "47.31", "-0.5", "13.0", "0.00001", "12345678.0", "0.30000000000000004", "0.002",
    ]
    py = [1e-05, 1.5e16, 12.3, 0.0, -1.5, 1500.0, 0.0001]
    assert _one_col(spark, py, "x double", python_float_text) == [str(v) for v in py]


def test_tenths_text(spark):
    got = _one_col(spark, [-0.04, 2.0, 0.25, -2.25, float("nan"), None, 11.05], "x double", tenths_text)
    assert got == ["0.0", "2.0", "0.3", "-2.3", "NaN", None, "11.1"]


def test_timestamp_millis_text(spark):
    got = _one_col(
        spark,
        [dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 5, 6, 7, 123456), dt.datetime(2026, 1, 1, 0, 0, 0, 500000)],
        "t timestamp_ntz",
        timestamp_millis_text,
    )
    assert got == ["2026-01-01 00:00:00.000", "2026-01-01 05:06:07.123", "2026-01-01 00:00:00.500"]


def _md5(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def test_key_vectors(spark):
    df = spark.createDataFrame(
        [("Prague", 61, 50.08, 14.44, dt.datetime(2026, 1, 1)), ("Vellmora Quay", None, float("nan"), None, None)],
        "name string, code bigint, lat double, lon double, ts timestamp_ntz",
    )
    rows = df.select(
        surrogate_key(df, "name").alias("a"),
        surrogate_key(df, "code").alias("b"),
        surrogate_key(df, "name", "code").alias("c"),
        surrogate_key(df, "lat", "lon", "ts").alias("d"),
    ).collect()
    assert rows[0]["a"] == "a71105026dfe9155f7ac4d18e494a40b"
    assert rows[0]["b"] == "7f39f8317fbdb1988ef4c628eba02591"
    assert rows[0]["c"] == "f25d6df2fddbc1b5abf1b731504b6a11"
    assert rows[0]["d"] == "6c737089be9623ca403c79f113c4e88c"
    assert rows[1]["a"] == "f044a7af6da3ca16034af6160f8fc5aa"
    assert rows[1]["b"] == "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    null = "_dbt_utils_surrogate_key_null_"
    assert rows[1]["d"] == _md5(f"{null}-{null}-{null}")


def test_key_example_from_fact(spark):
    df = spark.createDataFrame([(47.31, 13.04, dt.datetime(2025, 1, 1))], "lat double, lon double, ts timestamp_ntz")
    assert df.select(surrogate_key(df, "lat", "lon", "ts")).first()[0] == "cec41ecb2bba372f9dd3c71082afbd18"


def test_key_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 29, 2, 0),)], "ts timestamp_ntz")
    keys = []
    for zone in ("UTC", "Europe/Prague"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        keys.append(df.select(surrogate_key(df, "ts")).first()[0])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert keys[0] == keys[1] == _md5("2026-03-29 02:00:00.000")


def test_ntz_literal_ignores_session_zone(spark):
    from meteoframe.functions.casts import ntz_literal

    value = dt.datetime(2025, 7, 1, 0, 30)
    seen = []
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        seen.append(spark.range(1).select(ntz_literal(value).alias("t")).first()["t"])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seen == [value] * 3
