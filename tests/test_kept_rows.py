"""Rows and values that are easily lost: NULL times, empty tables, extreme numbers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoframe.functions.exact import exact_avg, exact_sum
from meteoframe.plans.fact import keyed_readings, read_fact
from meteoframe.plans.incremental import update_fact_table
from meteoframe.plans.monitoring import region_zones
from meteoframe.sources import schemas

LOADED = dt.datetime(2025, 3, 1, 12)


def readings(spark, *rows):
    """Keyed readings from (place, hour) pairs; the other columns are made up."""
    raw = [(name, "1.0", "2.0", "UTC", hour, "5.0", "50", "0.0", "1", "3.0", "90", LOADED) for name, hour in rows]
    return keyed_readings(spark.createDataFrame(raw, schemas.RAW_WEATHER))


def stored(spark, path):
    return sorted((r.city_name, str(r.measured_at)) for r in read_fact(spark, path).collect())


def test_an_update_keeps_stored_rows_without_time(spark, scratch):
    path = f"{scratch}/fact"
    update_fact_table(spark, path, readings(spark, ("A", None), ("A", "2025-03-01T01:00")))
    admitted = update_fact_table(spark, path, readings(spark, ("B", None), ("B", "2025-03-01T02:00")), by=["city_name"])
    assert admitted == 2
    assert stored(spark, path) == [("A", "2025-03-01 01:00:00"), ("A", "None"), ("B", "2025-03-01 02:00:00"), ("B", "None")]


def test_an_empty_fact_takes_every_row(spark, scratch):
    path = f"{scratch}/fact"
    update_fact_table(spark, path, readings(spark, ("A", None)).limit(0))
    assert stored(spark, path) == []
    assert update_fact_table(spark, path, readings(spark, ("A", None), ("A", "2025-03-01T01:00"))) == 2


def test_a_place_with_only_unknown_times_has_no_mark(spark, scratch):
    path = f"{scratch}/fact"
    update_fact_table(spark, path, readings(spark, ("A", None)))
    assert update_fact_table(spark, path, readings(spark, ("A", None)), by=["city_name"]) == 1
    assert stored(spark, path) == [("A", "None")] * 2


def test_sums_hold_values_of_any_size(spark):
    row = spark.createDataFrame([(1e31,), (1.0,), (None,)], "x double").agg(exact_sum("x"), exact_avg("x")).first()
    assert tuple(row) == pytest.approx((1e31, 5e30))
    assert spark.createDataFrame([(1.12345678,)], "x double").agg(exact_avg("x")).first()[0] == 1.12345678


def test_zones_without_a_region_are_known(spark):
    names = {r.timezone for r in region_zones(spark).collect()}
    assert {"GMT", "CET", "UTC", "Europe/Berlin"} <= names
    zones = region_zones(spark).select(F.to_utc_timestamp(F.lit("2025-01-01"), F.col("timezone")).alias("t"))
    assert zones.where("t is null").count() == 0
