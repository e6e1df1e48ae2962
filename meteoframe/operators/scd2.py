"""Type-2 history of a keyed reference list.

Applying dated reads of a list one after another has a closed form, so the
whole history is computed in one pass instead of a loop of merges:

* a read listing a key twice, or a NULL key, is rejected whole;
* per key, over the accepted reads that list it in time order, a version
  starts at the first listing and wherever the checked values differ
  (NULL-safe) from the previous listing;
* a version ends (``valid_to``) where the key's next version starts; a key
  missing from a read keeps its open version.

The per-key window holds one row per accepted read listing that key, which is
bounded by the number of reads.  :func:`apply_read` is the single-step form
for adding one read to a stored history.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.functions.casts import ntz_literal
from meteoframe.functions.keys import surrogate_key

HISTORY_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


def rejected_reads(reads: DataFrame, key: str, read_col: str) -> DataFrame:
    """Reads that list a key twice or hold a NULL key, with the reason."""
    stats = reads.groupBy(read_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    )
    bad = (F.col("null_keys") > 0) | (F.col("rows") > F.col("keys"))
    return stats.where(bad).select(
        read_col,
        F.when(F.col("null_keys") > 0, F.lit("null key")).otherwise(F.lit("repeated key")).alias("reason"),
    )


def _changed(current: list[Column], previous: list[Column]) -> Column:
    same = reduce(lambda a, b: a & b, [c.eqNullSafe(p) for c, p in zip(current, previous)])
    return ~same


def history_from_reads(
    reads: DataFrame, key: str, check_cols: list[str], read_col: str
) -> DataFrame:
    """Full history after applying every accepted read in ``read_col`` order,
    starting from no history."""
    bad = rejected_reads(reads, key, read_col).select(read_col)
    accepted = reads.join(bad, read_col, "left_anti")
    w = Window.partitionBy(key).orderBy(read_col)
    flagged = accepted.withColumn(
        "_starts",
        F.lag(read_col).over(w).isNull()
        | _changed([F.col(c) for c in check_cols], [F.lag(c).over(w) for c in check_cols]),
    )
    versions = flagged.where("_starts").select(key, *check_cols, F.col(read_col).alias("valid_from"))
    wv = Window.partitionBy(key).orderBy("valid_from")
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(wv))
    return versions.select(
        key,
        *check_cols,
        surrogate_key(versions, key, "valid_from").alias("scd_id"),
        F.col("valid_from").alias("updated_at"),
        "valid_from",
        "valid_to",
    )


def apply_read(
    history: DataFrame | None,
    read: DataFrame,
    key: str,
    check_cols: list[str],
    as_of: dt.datetime,
) -> DataFrame:
    """History after applying one read at ``as_of``; a rejected read (repeated
    or NULL key) changes nothing.  ``history`` None means no history yet."""
    as_of_col = ntz_literal(as_of)
    stats = read.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(key).alias("_keys"),
        F.count_if(F.col(key).isNull()).alias("_nulls"),
    )
    ok = (F.col("_nulls") == 0) & (F.col("_rows") == F.col("_keys"))
    accepted = read.crossJoin(F.broadcast(stats)).where(ok).select(key, *check_cols)
    if history is None:
        opened = accepted.withColumn("valid_from", as_of_col)
        return opened.select(
            key, *check_cols,
            surrogate_key(opened, key, "valid_from").alias("scd_id"),
            as_of_col.alias("updated_at"), "valid_from",
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        )
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    src = accepted.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_s_{c}") for c in check_cols])
    j = open_.join(src, open_[key] == src["_k"], "full_outer")
    changed = _changed([F.col(c) for c in check_cols], [F.col(f"_s_{c}") for c in check_cols])
    in_open, in_src = F.col(key).isNotNull(), F.col("_k").isNotNull()
    kept = j.where(in_open & (~in_src | ~changed)).select(*history.columns)
    ended = j.where(in_open & in_src & changed).select(
        *[F.col(c) if c != "valid_to" else as_of_col.alias("valid_to") for c in history.columns]
    )
    new = j.where(in_src & (~in_open | changed)).select(
        F.col("_k").alias(key), *[F.col(f"_s_{c}").alias(c) for c in check_cols]
    ).withColumn("valid_from", as_of_col)
    new = new.select(
        key, *check_cols,
        surrogate_key(new, key, "valid_from").alias("scd_id"),
        as_of_col.alias("updated_at"), "valid_from",
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    return closed.unionByName(kept).unionByName(ended).unionByName(new)
