"""Tables that change step by step, and the jobs that keep them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from meteoframe.plans import incremental, jobs, staging, summary
from meteoframe.plans.fact import keyed_readings, read_fact
from meteoframe.sources import schemas, tables, versions

DAY = dt.date(2025, 3, 1)
COLUMNS = "id long, day date, value string, at timestamp_ntz"


def table(spark, *rows):
    return spark.createDataFrame([(i, DAY + dt.timedelta(day), value, dt.datetime(2025, 3, 1 + day, i % 24)) for i, day, value in rows], COLUMNS)


def held(spark, path, schema):
    return sorted((r.id, r.day.day, r.value) for r in versions.read(spark, path, schema).collect())


def raw(spark, *rows):
    """Raw readings of made-up places: name, local hour and load hour on 1 March, temperature."""
    out = [(name, "1.5", "2", "UTC", f"2025-03-01T{hour:02d}:00", temp, "50", "0.0", "1", "3.0", "90", dt.datetime(2025, 3, 1, *load)) for name, hour, load, temp in rows]
    return spark.createDataFrame(out, schemas.RAW_WEATHER)


def test_readers_see_complete_steps_only(spark, scratch):
    path, first = f"{scratch}/t", table(spark, (1, 0, "a"), (2, 1, "b"))
    assert held(spark, path, first.schema) == []
    assert versions.append(first, path, "at", "day", "one") == 2
    built = versions.versions(spark, path)[-1]
    # A run that ends before its list is complete leaves files only.
    versions.write_part(table(spark, (9, 0, "lost")), path, "at", "day")
    spark.range(1).write.parquet(f"{path}/versions/000000002/_temporary/0")
    assert held(spark, path, first.schema) == [(1, 1, "a"), (2, 2, "b")]
    assert versions.append(first, path, "at", "day", "one") == 0
    assert versions.merge(table(spark, (2, 1, "c"), (3, 1, "d")), path, ["id"], "at", "day") == 2
    assert held(spark, path, first.schema) == [(1, 1, "a"), (2, 2, "c"), (3, 2, "d")]
    assert versions.latest(versions.entries(spark, path)) == (3, dt.datetime(2025, 3, 2, 3))
    versions.restore(spark, path, built)
    assert held(spark, path, first.schema) == [(1, 1, "a"), (2, 2, "b")]
    assert versions.merge(first.limit(0), path, ["id"], "at", "day") == 0


def test_loads_that_come_late_in_an_applied_hour_count(spark, scratch):
    rows = [("A", 1, (0, 5), "1.0"), ("A", 2, (1, 5), "2.0"), ("B", 2, (1, 40), "3.0"), ("B", 2, (2, 5), "4.0"), ("B", 3, (2, 6), "5.0")]
    for n in range(1, len(rows) + 1):
        got = incremental.replay_hourly(spark, keyed_readings(raw(spark, *rows[:n])), f"{scratch}/steps")
    assert sorted(r.temperature_c for r in got.collect()) == [1.0, 2.0, 3.0, 5.0]


def test_only_changed_days_reach_the_model(spark, scratch):
    early = keyed_readings(raw(spark, ("A", 1, (2,), "1.0"), ("B", 1, (2,), "1.0"), ("C", 1, (2,), "None")))
    late = keyed_readings(raw(spark, ("B", 2, (3,), "3.0"), ("C", 2, (3,), "None"), ("D", 2, (3,), "4.0")))
    for rows, gained, said in ((early, early, "stored"), (early.union(late), late, "new"), (early.union(late), late.limit(0), "never")):
        summary.update_summaries(spark, f"{scratch}/s", rows, gained, lambda said=said: lambda prompt: said)
    got = {r.city_name: (r.avg_temp, r.ai_summary) for r in summary.read_summaries(spark, f"{scratch}/s").collect()}
    assert got == {"A": (1.0, "stored"), "B": (2.0, "new"), "C": (None, None), "D": (4.0, "new")}


def test_named_view_types_text_as_staging_does(spark, odd_dir):
    path = tables.table_path(spark, odd_dir, "raw_weather")
    view = spark.sql(staging.STAGED_VIEW.replace("RAW_PATH", path))
    expected = staging.stage_readings(tables.raw_weather(spark, odd_dir))
    assert view.dtypes == expected.dtypes
    assert_same_rows(spark_rows(view), spark_rows(expected), rel=0)


@pytest.mark.parametrize("name", ["raw_weather", "raw_weather.parquet"])
def test_tables_are_found_through_the_file_system(spark, scratch, name):
    raw(spark, ("A", 1, (2,), "1.0")).write.parquet(f"{scratch}/{name}")
    for root in (scratch, f"file://{scratch}", f"{scratch}/"):
        assert tables.raw_weather(spark, root).count() == 1
        assert tables.stream_table(spark, root, "raw_weather", schemas.RAW_WEATHER).isStreaming


def test_a_failed_update_is_caught_up(spark, scratch, monkeypatch):
    source, warehouse = f"{scratch}/source", f"{scratch}/warehouse"
    raw(spark, ("A", 1, (1,), "1.0")).write.parquet(f"{source}/raw_weather")
    spark.createDataFrame([(1, "A", "de", 1.5, 2.0, "UTC")], schemas.LOCATIONS).write.parquet(f"{source}/locations")
    spark.createDataFrame([(1, "clear", "clear")], schemas.WEATHER_CODES).write.parquet(f"{source}/weather_codes")

    def hour(number):
        def ingest():
            raw(spark, ("A", number, (number,), "99.0")).write.mode("append").parquet(f"{source}/raw_weather")
            return spark.createDataFrame([(1,)], "rows_appended long")

        return [tuple(r) for r in jobs.run_schedule(spark, source, warehouse, ingest).collect()]

    with monkeypatch.context() as broken:
        broken.setattr(jobs, "apply_new_loads", lambda *_: 1 / 0)
        assert hour(2) == [("ingest", 0, 1), ("seed", 0, 2), ("run", 1, None), ("test", None, None)]
    assert hour(3) == [("ingest", 0, 1), ("seed", 0, 2), ("run", 0, 3), ("test", 1, 1)]
    fact = read_fact(spark, f"{warehouse}/MARTS/mart_weather_current")
    assert sorted(r[0].hour for r in fact.select("measured_at").collect()) == [1, 2, 3]
    assert fact.where(F.col("temperature_c") > 60).count() == 2
