"""Tables that change step by step, each step visible only once it is complete.

Every write puts its rows into a new folder, a part, with a subfolder for each
value of the partition column.  A version is a short list of the folders in
force, with their row counts and the latest time in them.  It is written last,
so a run that breaks off leaves files that no version names, and readers keep
the version before.  Adding rows writes one part and a new list; replacing dates
or undoing a change never touches old files.

One job at a time may change a table; any number may read it.
"""

from __future__ import annotations

import uuid
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoframe.operators.incremental import upsert
from meteoframe.sources.sinks import exists, subfolders

#: One row of a version: a folder, its rows and its latest time, or the name of a batch that was applied.
ENTRIES = "folder string, n_rows long, latest timestamp_ntz, batch string"


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions, oldest first."""
    folder = f"{path}/versions"
    return sorted(int(name) for name in subfolders(spark, folder) if exists(spark, f"{folder}/{name}/_SUCCESS"))


def entries(spark: SparkSession, path: str, version: Optional[int] = None) -> list[tuple]:
    """The entries of a version (of the newest without one); none for a table that was never written."""
    known = versions(spark, path)
    if not known:
        return []
    rows = spark.read.schema(ENTRIES).parquet(f"{path}/versions/{known[-1] if version is None else version:09d}")
    return [tuple(row) for row in rows.collect()]


def switch(spark: SparkSession, path: str, to: list[tuple]) -> int:
    """Put a new version with the entries ``to`` in force and return its number."""
    number = 1 + max(map(int, subfolders(spark, f"{path}/versions")), default=0)
    spark.createDataFrame(to, ENTRIES).coalesce(1).write.parquet(f"{path}/versions/{number:09d}")
    return number


def write_part(rows: DataFrame, path: str, time_col: str, partition_by: Optional[str] = None) -> list[tuple]:
    """Write ``rows`` into folders that no version names yet and return their entries."""
    part = f"part={uuid.uuid4().hex}"
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    writer.parquet(f"{path}/data/{part}")
    stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/data/{part}")
    folder = F.regexp_extract("_metadata.file_path", f"({part}.*)/[^/]+$", 1)
    found = stored.groupBy(folder.alias("folder")).agg(F.count(F.lit(1)), F.max(F.col(time_col).cast("timestamp_ntz"))).collect()
    return [(*row, None) for row in found]


def replace(rows: DataFrame, path: str, time_col: str, partition_by: Optional[str] = None) -> None:
    """Make ``rows`` the whole table; earlier versions stay."""
    switch(rows.sparkSession, path, write_part(rows, path, time_col, partition_by))


def append(rows: DataFrame, path: str, time_col: str, partition_by: Optional[str] = None, batch: Optional[str] = None) -> int:
    """Add ``rows`` to the table (made on the first call) and return how many there were.

    A ``batch`` that was applied before is not added again.  Without rows only a
    named batch, or the first call, makes a new version.
    """
    spark = rows.sparkSession
    before = entries(spark, path)
    if batch is not None and batch in applied(before):
        return 0
    added = write_part(rows, path, time_col, partition_by)
    if added or batch is not None or not before:
        switch(spark, path, before + added + ([] if batch is None else [(None, 0, None, batch)]))
    return sum(n for _, n, _, _ in added)


def merge(rows: DataFrame, path: str, key: list[str], time_col: str, partition_by: str) -> int:
    """Put ``rows`` in place of the stored rows with their keys and return how many there were.

    Only partitions that ``rows`` fall into are written anew; rows with equal
    keys must lie in one partition.  ``rows`` are computed once.
    """
    spark = rows.sparkSession
    before = entries(spark, path)
    added = write_part(rows, path, time_col, partition_by)
    if added:
        partition = lambda entry: (entry[0] or "").partition("/")[2]
        partitions = {partition(entry) for entry in added}
        touched = [entry for entry in before if entry[0] and partition(entry) in partitions]
        merged = upsert(read(spark, path, rows.schema, touched), read(spark, path, rows.schema, added), key)
        rest = [entry for entry in before if entry not in touched]
        switch(spark, path, rest + write_part(merged.hint("rebalance", partition_by), path, time_col, partition_by))
    return latest(added)[0]


def applied(own: list[tuple]) -> set[str]:
    """Names of the batches among the entries of a version."""
    return {batch for _, _, _, batch in own if batch is not None}


def restore(spark: SparkSession, path: str, version: int) -> int:
    """Put the entries of an earlier version back in force, as a new version."""
    return switch(spark, path, entries(spark, path, version))


def read(spark: SparkSession, path: str, schema: T.StructType, own: Optional[list[tuple]] = None) -> DataFrame:
    """The rows in the folders of ``own`` entries (of the newest version without them)."""
    folders = [f"{path}/data/{folder}" for folder, *_ in (entries(spark, path) if own is None else own) if folder]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders).select(*schema.names)


def latest(own: list[tuple]) -> tuple[int, Optional[object]]:
    """Row count and latest time of a version, from its entries alone."""
    return sum(n for _, n, _, _ in own), max((time for _, _, time, _ in own if time is not None), default=None)
