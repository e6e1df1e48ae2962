"""Tables that the corpus jobs read, and those they store between steps."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most rows that :func:`narrowed` broadcasts; each has the marks of 64 hash buckets.
MARK_ROWS = 1 << 20


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``source_dir``."""
    return spark.read.parquet(posixpath.join(source_dir, f"{name}.parquet"))


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a new folder below ``spark.checkpoint.dir``, which every executor reaches.

    A session on one machine may leave the setting out; it then gets a
    temporary folder.  Any other session must name a shared one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    return posixpath.join(root, f"{purpose}-{uuid.uuid4().hex}")


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the shared folder and read back.

    Later steps then depend on the files alone: a lost executor costs a read,
    not the work before it, and a step that is used twice runs once.
    """
    path = shared_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def narrowed(rows: DataFrame, keys: DataFrame, name: str, how: str = "left_semi", mark_rows: int = MARK_ROWS) -> DataFrame:
    """``rows`` whose ``name`` falls into a hash bucket that ``keys`` has, or (``left_anti``) into none.

    The first holds every row that ``keys`` matches and few others, the second
    only rows that it does not match.  An exact join then moves few rows with
    long texts.  What is broadcast has a fixed bound, however many keys there are.
    """
    taken = {column.lower() for column in rows.columns}
    part, marks = (next(free for i in count() if (free := f"{base}_{i}") not in taken) for base in ("part", "marks"))
    bucket = F.pmod(F.xxhash64(name), F.lit(64 * mark_rows))
    place, mark = F.shiftright(bucket, 6), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(`{name}`), 64) as int))")
    marked = keys.groupBy(place.alias(part)).agg(F.bit_or(mark).alias(marks))
    both = rows.withColumn(part, place).join(F.broadcast(marked), part, "left" if how == "left_anti" else "inner")
    found = F.coalesce(F.col(marks), F.lit(0)).bitwiseAND(mark) != 0
    return both.where(~found if how == "left_anti" else found).select(rows.columns)


def without(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` whose ``name`` is not in ``keys``; most of them stay where they are."""
    taken = {column.lower() for column in rows.columns}
    gone = next(free for i in count() if (free := f"gone_{i}") not in taken)
    # An anti-join would be moved before the narrowing, and then move all rows.
    found = keys.select(name).distinct().withColumn(gone, F.lit(True))
    rest = narrowed(rows, keys, name).join(found, name, "left").where(F.col(gone).isNull()).select(rows.columns)
    return narrowed(rows, keys, name, "left_anti").select(rows.columns).unionByName(rest)
