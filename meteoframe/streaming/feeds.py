"""Insert-only change feed of the raw table and a drain into a sink."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from meteoframe.sources import schemas, tables
from meteoframe.sources.sinks import workspace
from meteoframe.streaming.runner import run_available


def raw_changes(spark: SparkSession, root: str, max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Streaming read of the raw table: every appended file delivered once."""
    return tables.stream_table(spark, root, "raw_weather", schemas.RAW_WEATHER, max_files_per_trigger)


def drain(spark: SparkSession, root: str, sink_path: str, checkpoint: str) -> int:
    """Move every raw row not yet drained into the sink and return how many
    moved.  With nothing new, no micro-batch runs and the sink is untouched."""
    return run_available(raw_changes(spark, root), sink_path, checkpoint)


def raw_change_feed(spark: SparkSession, source_dir: str, output_dir: Optional[str] = None) -> DataFrame:
    """The raw rows delivered by the change feed into a Parquet sink."""
    out = output_dir or workspace(spark, "raw_change_feed")
    drain(spark, source_dir, f"{out}/feed", f"{out}/_checkpoint")
    return spark.read.schema(schemas.RAW_WEATHER).parquet(f"{out}/feed")


def drain_new_rows(spark: SparkSession, source_dir: str, output_dir: Optional[str] = None) -> DataFrame:
    """Drain the raw change feed once and report the rows moved."""
    out = output_dir or workspace(spark, "drain_new_rows")
    n = drain(spark, source_dir, f"{out}/sink", f"{out}/_checkpoint")
    return spark.createDataFrame([(n,)], "n_rows bigint")
