"""Trend measures kept current as raw rows stream in.

The stream lands keyed rows as they come.  A refresh then recomputes the trends
of only the place names that received rows since the last refresh (from their
whole history, so their windows are complete) and replaces those names' rows in
the trends table, which is partitioned by a hash bucket of the name.  Late rows
therefore update the later rows of their place.  A refresh stopped before it
records its progress is simply redone: rewriting a bucket is idempotent.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.plans.fact import keyed_readings
from meteoframe.operators.windows import null_safe_join
from meteoframe.plans.marts import TREND_COLUMNS, trends
from meteoframe.sources import schemas
from meteoframe.sources.sinks import append_table, exists, overwrite_partitions, workspace
from meteoframe.streaming.aggregates import BATCH_TIME
from meteoframe.streaming.feeds import raw_changes
from meteoframe.streaming.runner import run_available

BUCKET = "city_bucket"
DEFAULT_BUCKETS = 64


def bucket_of(name: str, buckets: int) -> Column:
    """Hash bucket of a place name (NULL names share one bucket).

    Spark deals out rows by the same hash, so a task of a multiple of ``buckets``
    tasks has rows of one bucket."""
    return F.pmod(F.hash(F.col(name)), F.lit(buckets))


def refresh_trends(
    spark: SparkSession, keyed_path: str, trends_path: str, progress_path: str, buckets: int
) -> int:
    """Recompute the trends of the place names with rows newer than the last
    refresh; returns the number of names recomputed.

    Only those names' windows are computed again.  Their bucket partitions of
    the trends table are rewritten with the new rows plus the stored rows of
    the other names in the same buckets.
    """
    keyed = spark.read.parquet(keyed_path)
    fresh = keyed
    if exists(spark, progress_path):
        # One scalar; as a literal the filter reaches the Parquet scan, so
        # files of earlier micro-batches are skipped by their statistics.
        last = spark.read.parquet(progress_path).agg(F.max(BATCH_TIME)).first()[0]
        if last is not None:
            fresh = keyed.where(F.col(BATCH_TIME) > F.lit(last))
    names = fresh.select("city_name").distinct()
    n = names.count()
    if n == 0:
        return 0
    newest = fresh.agg(F.max(BATCH_TIME).alias(BATCH_TIME))
    # Before the first refresh every name is new.
    rows = keyed if fresh is keyed else null_safe_join(keyed, names, ["city_name"], "left_semi")
    bucket = bucket_of("city_name", buckets).alias(BUCKET)
    rebuilt = trends(rows.select(*schemas.FACT_COLUMNS), buckets=buckets).select("*", bucket)
    if exists(spark, trends_path):
        # At most `buckets` rows: a broadcast that also prunes bucket partitions.
        touched_buckets = F.broadcast(names.select(bucket).distinct())
        stored = spark.read.parquet(trends_path).join(touched_buckets, BUCKET, "left_semi")
        kept = null_safe_join(stored, names, ["city_name"], "left_anti").select(*rebuilt.columns)
        rebuilt = rebuilt.unionByName(kept)
    overwrite_partitions(rebuilt, trends_path, [BUCKET])
    append_table(newest, progress_path)
    return n


def stream_weather_trends(
    spark: SparkSession,
    source_dir: str,
    output_dir: Optional[str] = None,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: Optional[int] = None,
) -> DataFrame:
    """Land new raw rows and refresh the trends of the places they touch."""
    out = output_dir or workspace(spark, "stream_weather_trends")
    stream = keyed_readings(raw_changes(spark, source_dir, max_files_per_trigger)).withColumn(BATCH_TIME, F.current_timestamp())
    # No folder per bucket: a partitioned write sorts each task's rows, and a task
    # that reads a large table gets more of them than fit in memory.
    run_available(stream, f"{out}/keyed", f"{out}/_checkpoint")
    refresh_trends(spark, f"{out}/keyed", f"{out}/trends", f"{out}/refreshed", buckets)
    return spark.read.parquet(f"{out}/trends").select(*TREND_COLUMNS)
