"""New place hub rows emitted once as raw rows stream in."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from meteoframe.functions.keys import surrogate_key
from meteoframe.plans.staging import stage_readings
from meteoframe.sources.sinks import workspace
from meteoframe.streaming.feeds import raw_changes
from meteoframe.streaming.runner import run_available

TRIPLE = ["city_name", "latitude", "longitude"]


def new_hub_cities(staged_stream: DataFrame) -> DataFrame:
    """Each (name, latitude, longitude) the first time it arrives; the
    de-duplication state holds one entry per distinct triple."""
    first = staged_stream.select(*TRIPLE).dropDuplicates(TRIPLE)
    return first.select(surrogate_key(first, "city_name").alias("hub_city_hk"), *TRIPLE)


def stream_new_hub_cities(
    spark: SparkSession, source_dir: str, output_dir: Optional[str] = None, max_files_per_trigger: Optional[int] = None
) -> DataFrame:
    """Append newly seen place triples with their hub key to a sink."""
    out = output_dir or workspace(spark, "stream_new_hub_cities")
    stream = new_hub_cities(stage_readings(raw_changes(spark, source_dir, max_files_per_trigger)))
    run_available(stream, f"{out}/hub_city_new", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/hub_city_new")
