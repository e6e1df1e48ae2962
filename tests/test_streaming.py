"""Streaming jobs over several arriving files, with restarts."""

import datetime as dt

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from meteoframe.plans import fact, marts, quality, vault
from meteoframe.plans.incremental import BATCH, replay_admissions
from meteoframe.sources import schemas, tables
from meteoframe.sources.sinks import subfolders
from meteoframe.streaming import aggregates, feeds, hubs, trends
from meteoframe.streaming import fact as stream_fact


def _parts(spark, small_dir, n=4):
    raw = tables.raw_weather(spark, small_dir)
    cuts = raw.agg(F.percentile_approx("loaded_at", [i / n for i in range(1, n)])).first()[0]
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds, bounds[1:]):
        p = raw
        if lo is not None:
            p = p.where(F.col("loaded_at") >= lo)
        if hi is not None:
            p = p.where(F.col("loaded_at") < hi)
        parts.append(p)
    return raw, parts


def _arrive(part, root):
    part.coalesce(1).write.mode("append").parquet(f"{root}/raw_weather")


def _batch_view(spark, root):
    return tables.read_table(spark, f"{root}/raw_weather", schemas.RAW_WEATHER)


def test_running_statistics_equal_batch(spark, small_dir, scratch):
    _, parts = _parts(spark, small_dir)
    src, out = f"{scratch}/src", f"{scratch}/out"
    for p in parts[:2]:
        _arrive(p, src)
    runs = {
        "city": (aggregates.stream_city_stats, lambda raw: marts.city_statistics(fact.keyed_readings(raw))),
        "daily": (aggregates.stream_daily_stats, lambda raw: marts.daily_statistics(fact.keyed_readings(raw))),
    }
    for name, (job, _) in runs.items():
        job(spark, src, f"{out}/{name}", max_files_per_trigger=1)
    for p in parts[2:] + parts[:1]:  # the first part arrives twice
        _arrive(p, src)
    raw = _batch_view(spark, src)
    for name, (job, batch) in runs.items():
        got = job(spark, src, f"{out}/{name}", max_files_per_trigger=1)
        assert_same_rows(spark_rows(got), spark_rows(batch(raw)), rel=0)
    counts = aggregates.stream_quality_counts(spark, src, f"{out}/q")
    expected = quality.reading_failure_counts(fact.stage_readings(raw))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, expected.collect()))


def test_new_hub_cities_once(spark, small_dir, scratch):
    _, parts = _parts(spark, small_dir)
    src, out = f"{scratch}/src", f"{scratch}/out"
    _arrive(parts[0], src)
    hubs.stream_new_hub_cities(spark, src, out)
    for p in parts[1:] + parts[:1]:
        _arrive(p, src)
    got = hubs.stream_new_hub_cities(spark, src, out)
    expected = vault.city_hub(fact.stage_readings(_batch_view(spark, src))).select("hub_city_hk", "city_name", "latitude", "longitude")
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_raw_to_fact_replays_arrivals(spark, small_dir, scratch):
    _, parts = _parts(spark, small_dir)
    src, out = f"{scratch}/src", f"{scratch}/out"
    _arrive(parts[0], src)
    _arrive(parts[1], src)
    stream_fact.stream_raw_to_fact(spark, src, out, max_files_per_trigger=1)
    _arrive(parts[2], src)
    _arrive(parts[3], src)
    got = stream_fact.stream_raw_to_fact(spark, src, out, max_files_per_trigger=1)
    tagged = None
    for i, p in enumerate(parts):
        k = fact.keyed_readings(p).withColumn(BATCH, F.lit(i))
        tagged = k if tagged is None else tagged.unionByName(k)
    expected = replay_admissions(tagged).drop(BATCH)
    assert_same_rows(spark_rows(got), spark_rows(expected.select(*schemas.FACT_COLUMNS)))
    again = stream_fact.stream_raw_to_fact(spark, src, out, max_files_per_trigger=1)
    assert again.count() == got.count()


def test_raw_to_fact_single_batch_is_first_build(spark, small_dir, scratch):
    got = stream_fact.stream_raw_to_fact(spark, small_dir, f"{scratch}/out")
    assert_same_rows(spark_rows(got), spark_rows(fact.fact_from_source(spark, small_dir)))


def test_trends_follow_late_rows(spark, small_dir, scratch):
    _, parts = _parts(spark, small_dir)
    src, out = f"{scratch}/src", f"{scratch}/out"
    _arrive(parts[2], src)
    trends.stream_weather_trends(spark, src, out, buckets=4)
    for p in (parts[0], parts[3], parts[1]):
        _arrive(p, src)
    got = trends.stream_weather_trends(spark, src, out, buckets=4)
    expected = marts.trends(fact.keyed_readings(_batch_view(spark, src)))
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_drain_counts(spark, small_dir, scratch):
    raw = tables.raw_weather(spark, small_dir)
    src, sink, ck = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ck"
    _arrive(raw.limit(10), src)
    assert feeds.drain(spark, src, sink, ck) == 10
    assert feeds.drain(spark, src, sink, ck) == 0
    assert spark.read.parquet(sink).count() == 10
    _arrive(raw.limit(3), src)
    assert feeds.drain(spark, src, sink, ck) == 3
    assert spark.read.parquet(sink).count() == 13


def test_change_feed_after_restart(spark, small_dir, scratch):
    _, parts = _parts(spark, small_dir)
    src, out = f"{scratch}/src", f"{scratch}/out"
    _arrive(parts[0], src)
    first = feeds.raw_change_feed(spark, src, out).count()
    _arrive(parts[1], src)
    total = feeds.raw_change_feed(spark, src, out)
    assert first == parts[0].count()
    assert_same_rows(spark_rows(total), spark_rows(_batch_view(spark, src)))


def test_landed_rows_are_written_without_a_folder_for_each_micro_batch(spark, small_dir, scratch):
    # Such folders make every task sort all its rows before it writes.
    stream_fact.land_keyed(spark, small_dir, scratch)
    assert not [name for name in subfolders(spark, f"{scratch}/landed") if "=" in name]
    assert stream_fact.landed(spark, scratch).count() == tables.raw_weather(spark, small_dir).count()


def test_trends_land_without_a_folder_for_each_bucket(spark, small_dir, scratch):
    # Such folders make every task sort all its rows before it writes.
    trends.stream_weather_trends(spark, small_dir, scratch, buckets=4)
    assert not [name for name in subfolders(spark, f"{scratch}/keyed") if "=" in name]
    assert len([name for name in subfolders(spark, f"{scratch}/trends") if "=" in name]) == 4


def test_trends_of_new_rows_without_a_name_and_of_repeated_rows(spark, scratch):
    # Made-up readings of three places, one without a name.
    row = lambda name, hour, t: (name, "1.0", "2.0", "UTC", f"2025-01-01T{hour:02d}:00", t, "50", "0.0", "1", "3.0", "90", dt.datetime(2025, 1, 2))
    first = [row(name, hour, str(hour)) for name in (None, "Ash", "Elm") for hour in (3, 4, 5)]
    later = [row(None, 1, "9.5"), row(None, 1, "9.5"), row("Ash", 4, None)]
    src, out = f"{scratch}/src", f"{scratch}/out"
    for rows in (first, later, []):
        _arrive(spark.createDataFrame(rows, schemas.RAW_WEATHER), src)
        got = trends.stream_weather_trends(spark, src, out, buckets=4)
        assert_same_rows(spark_rows(got), spark_rows(marts.trends(fact.keyed_readings(_batch_view(spark, src)))))
    assert got.count() == 12


def test_a_task_has_trends_of_one_bucket(spark, small_dir):
    rolled = marts.trends(fact.fact_from_source(spark, small_dir), buckets=4)
    places = rolled.select(F.spark_partition_id().alias("task"), trends.bucket_of("city_name", 4).alias("bucket")).distinct()
    assert places.count() == places.select("task").distinct().count() == 4
