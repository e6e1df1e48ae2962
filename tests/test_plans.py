"""Physical-plan checks: work stays in the JVM and scans read only what the
query needs."""

import pytest

from meteoframe.plans import fact, marts, vault


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trends_without_python(spark, small_dir):
    plan = _plan(marts.trends(fact.fact_from_source(spark, small_dir)))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_statistics_scan_reads_needed_columns(spark, small_dir):
    df = marts.city_stats(spark, small_dir)
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema_part = plan.split("ReadSchema: ")[1].split("\n")[0]
    for needed in ("city_name", "temperature_2m", "wind_speed_10m", "precipitation"):
        assert needed in schema_part
    for unneeded in ("relative_humidity_2m", "wind_direction_10m", "weather_code", "timezone"):
        assert unneeded not in schema_part


def _stages(df) -> list[str]:
    """The plan's text cut at its shuffles, the last step first."""
    return _plan(df).split("Exchange hashpartitioning")


def test_readings_are_shuffled_once_for_the_trends_of_small_places(spark, small_dir):
    large = marts.trends(fact.fact_from_source(spark, small_dir), whole_rows=1 << 40)
    places = _plan(large).split("\n   +- ")[0].split("BroadcastExchange")[0]
    assert places.count("Exchange hashpartitioning(city_name") == 1 and places.count("Exchange") == 1


def test_trends_look_for_large_places_once(spark, small_dir):
    # One scan for the places windowed whole, two shared ones for the others.
    assert _plan(marts.trends(fact.fact_from_source(spark, small_dir))).count("FileScan") == 3


def test_latest_loads_are_shuffled_once_and_not_collected_before(spark, small_dir):
    stages = _stages(fact.dedup_latest_readings(spark, small_dir))
    assert len(stages) == 2 and "Aggregate" not in stages[1]


def test_measurement_states_are_not_collected_before_their_shuffle(spark, small_dir):
    stages = _stages(vault.measurement_states(fact.fact_from_source(spark, small_dir)))
    assert len(stages) == 2 and "Aggregate" not in stages[1]
