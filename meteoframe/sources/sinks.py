"""Writers: full rebuilds, appends, partition rewrites and views.

Parquet has no MERGE, so incremental jobs compute the new content of the
touched partitions and rewrite only those with dynamic partition overwrite.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def workspace(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job``.

    The folder lies under ``base`` when given, else under the shared folder the
    session names in ``spark.checkpoint.dir``.  Nothing is created here; the
    writers create what they write.
    """
    root = base or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "no output folder: pass one or set spark.checkpoint.dir to a shared folder"
        )
    return f"{root.rstrip('/')}/meteoframe/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Rebuild the table at ``path`` in full (created on the first run)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def layer_namespace(layer: str | None, default: str = "PUBLIC") -> str:
    """Namespace of a layer: the layer name upper-cased, or ``default``."""
    return layer.upper() if layer else default


def publish_table(df: DataFrame, warehouse: str, name: str, layer: str | None = None) -> str:
    """Rebuild table ``name`` in full under ``warehouse/<NAMESPACE>/`` and
    return its path."""
    path = f"{warehouse.rstrip('/')}/{layer_namespace(layer)}/{name}"
    write_table(df, path)
    return path


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to the table at ``path`` (created on the first run)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a temporary view, recomputed from its sources on every
    read, so later appends to the source show up."""
    df.createOrReplaceTempView(name)
    return df


def name_view(spark: SparkSession, layer: str, name: str, query: str) -> None:
    """Make ``layer.name`` a view of the SQL text ``query``, in place of one that exists.

    The catalog keeps the text, and each read runs it on the data as it then is."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {query}")


def name_table(df: DataFrame, layer: str, name: str, warehouse: str) -> None:
    """Write ``df`` into a new folder below ``warehouse`` and make it the table ``layer.name``.

    Files of a table that had the name before stay where they are."""
    df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    path = f"{warehouse.rstrip('/')}/{layer}/{name}/{uuid.uuid4().hex}"
    df.write.mode("overwrite").option("path", path).saveAsTable(f"{layer}.{name}")


def _file_system(spark: SparkSession, path: str):
    """Spark's own view of the file system that holds ``path``, and the path in it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path`` (any Hadoop file system)."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``; none if there is no such folder."""
    fs, hpath = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
