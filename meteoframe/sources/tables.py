"""Readers for the landed tables, always with a declared schema.

A table is addressed by the folder that holds it and its name, on any file
system that Spark reads.  Accepted are a folder ``<root>/<name>/`` of Parquet
part files (what the writers in :mod:`meteoframe.sources.sinks` produce) and
``<root>/<name>.parquet``, a single file or a folder.  Streaming readers read a
single file from its folder with a file-name filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meteoframe.sources import schemas
from meteoframe.sources.sinks import exists, is_file


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: a folder, else ``name.parquet``."""
    path = f"{root.rstrip('/')}/{name}"
    return f"{path}.parquet" if not exists(spark, path) and exists(spark, f"{path}.parquet") else path


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Batch read of Parquet at ``path`` with ``schema`` (no inference)."""
    return spark.read.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of table ``name`` under ``root`` with ``schema``.

    Each new Parquet file is one arrival.
    """
    path = table_path(spark, root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        path, file_name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(path)


def raw_weather(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(spark, root, "raw_weather"), schemas.RAW_WEATHER)


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(spark, root, "responses"), schemas.RESPONSES)


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(spark, root, "locations"), schemas.LOCATIONS)


def weather_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(spark, root, "weather_codes"), schemas.WEATHER_CODES)


def code_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(spark, root, "code_snapshots"), schemas.CODE_SNAPSHOTS)


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a hand-kept reference list with ``schema``, stopping on bad rows.

    CSV seeds (with a header) are parsed in FAILFAST mode; Parquet seeds are
    read with the declared schema, which fails on a type mismatch.
    """
    if path.endswith(".csv"):
        return (
            spark.read.option("header", True)
            .option("mode", "FAILFAST")
            .schema(schema)
            .csv(path)
        )
    return read_table(spark, path, schema)
