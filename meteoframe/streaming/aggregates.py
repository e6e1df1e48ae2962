"""Statistics kept current while raw rows stream in.

Each micro-batch is aggregated into partial aggregates (sums, counts, maxima,
minima) keyed by the micro-batch time.  A zero-delay watermark on that time
seals a batch's groups as soon as the next batch (or the closing no-data
batch) starts, so they are emitted once in append mode into a Parquet sink:
exactly-once through the checkpoint, no state kept beyond one batch, and no
group's rows gathered in one task.  Readers merge the partials, which gives
the batch statistics whatever the micro-batch boundaries.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.casts import local_date
from meteoframe.functions.exact import decimal_sum, finish_mean, finish_sum, nan_count, rest_sum, whole
from meteoframe.plans.quality import reading_checks
from meteoframe.plans.staging import stage_readings
from meteoframe.sources.sinks import workspace
from meteoframe.streaming.feeds import raw_changes
from meteoframe.streaming.runner import run_available

BATCH_TIME = "batch_time"


def partials_per_batch(stream: DataFrame, keys: list[Column], aggs: list[Column]) -> DataFrame:
    """Group each micro-batch by ``keys`` and emit the partial aggregates once
    the batch is sealed."""
    timed = stream.withColumn(BATCH_TIME, F.current_timestamp()).withWatermark(BATCH_TIME, "0 seconds")
    return timed.groupBy(F.col(BATCH_TIME), *keys).agg(*aggs)


# Partial aggregates of the city and daily statistics: exact decimal sums,
# counts and NaN counts, so merging partials in any grouping gives exactly the
# batch statistics.
def _stat_partials() -> list[Column]:
    out = []
    for short, column in (("t", "temperature_c"), ("w", "wind_speed_kmh"), ("p", "precipitation_mm")):
        out += [
            decimal_sum(column).alias(f"{short}_sum"),
            rest_sum(column).alias(f"{short}_rest"),
            F.count(column).alias(f"{short}_n"),
            nan_count(column).alias(f"{short}_nan"),
        ]
    out += [
        F.max("temperature_c").alias("t_max"),
        F.min("temperature_c").alias("t_min"),
        F.max("wind_speed_kmh").alias("w_max"),
    ]
    return out


def _sum(short: str) -> Column:
    return whole(F.sum(f"{short}_sum"), F.sum(f"{short}_rest"))


def _mean(short: str) -> Column:
    return finish_mean(_sum(short), F.sum(f"{short}_n"), F.sum(f"{short}_nan"))


def _total(short: str) -> Column:
    return finish_sum(_sum(short), F.sum(f"{short}_nan"))


def merge_city_stats(partials: DataFrame) -> DataFrame:
    return partials.groupBy("city_name").agg(
        _mean("t").alias("avg_temperature_c"),
        F.max("t_max").alias("max_temperature_c"),
        F.min("t_min").alias("min_temperature_c"),
        _mean("w").alias("avg_wind_speed_kmh"),
        F.max("w_max").alias("max_wind_speed_kmh"),
        _mean("p").alias("avg_precipitation_mm"),
        _total("p").alias("total_precipitation_mm"),
    )


def merge_daily_stats(partials: DataFrame) -> DataFrame:
    return partials.groupBy("city_name", "weather_date").agg(
        _mean("t").alias("avg_temp"),
        F.max("t_max").alias("max_temp"),
        F.min("t_min").alias("min_temp"),
        _total("p").alias("total_precip"),
        _mean("w").alias("avg_wind"),
    )


def merge_quality_counts(partials: DataFrame) -> DataFrame:
    checks = reading_checks()
    totals = partials.agg(*[F.coalesce(F.sum(f"c{i}"), F.lit(0)).alias(f"c{i}") for i in range(len(checks))])
    rows = F.array(
        *[
            F.struct(F.lit(check).alias("check"), F.lit(col).alias("column"), F.col(f"c{i}").cast("bigint").alias("failures"))
            for i, (check, col, _) in enumerate(checks)
        ]
    )
    return totals.select(F.inline(rows))


def _staged_stream(spark: SparkSession, root: str, max_files_per_trigger: Optional[int]) -> DataFrame:
    return stage_readings(raw_changes(spark, root, max_files_per_trigger))


def update_partials(
    spark: SparkSession,
    root: str,
    out: str,
    keys: list[Column],
    aggs: list[Column],
    max_files_per_trigger: Optional[int] = None,
) -> DataFrame:
    """Run the partial-aggregate stream over new raw files; return all partials."""
    stream = partials_per_batch(_staged_stream(spark, root, max_files_per_trigger), keys, aggs)
    run_available(stream, f"{out}/partials", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/partials")


def stream_city_stats(
    spark: SparkSession, source_dir: str, output_dir: Optional[str] = None, max_files_per_trigger: Optional[int] = None
) -> DataFrame:
    """Per-name statistics kept current from the raw stream."""
    out = output_dir or workspace(spark, "stream_city_stats")
    partials = update_partials(spark, source_dir, out, [F.col("city_name")], _stat_partials(), max_files_per_trigger)
    return merge_city_stats(partials)


def stream_daily_stats(
    spark: SparkSession, source_dir: str, output_dir: Optional[str] = None, max_files_per_trigger: Optional[int] = None
) -> DataFrame:
    """Per-name, per-day statistics kept current from the raw stream; late
    rows update the days they belong to."""
    out = output_dir or workspace(spark, "stream_daily_stats")
    keys = [F.col("city_name"), local_date("measured_at").alias("weather_date")]
    partials = update_partials(spark, source_dir, out, keys, _stat_partials(), max_files_per_trigger)
    return merge_daily_stats(partials)


def stream_quality_counts(
    spark: SparkSession, source_dir: str, output_dir: Optional[str] = None, max_files_per_trigger: Optional[int] = None
) -> DataFrame:
    """Failures of the seven reading checks counted from the raw stream."""
    out = output_dir or workspace(spark, "stream_quality_counts")
    aggs = [F.count_if(p).alias(f"c{i}") for i, (_, _, p) in enumerate(reading_checks())]
    partials = update_partials(spark, source_dir, out, [], aggs, max_files_per_trigger)
    return merge_quality_counts(partials)
