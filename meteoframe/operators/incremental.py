"""Incremental operators: high-water marks, admission, keyed merge, dedup.

All of them are plain joins and aggregates.  A mark is a one-row aggregate
that Spark joins back as a broadcast of one row (or, per key, a small table
with one row per key), so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.operators.windows import dealt_out, null_safe_join


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates (UNION ALL)."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def high_water_mark(df: DataFrame, time_col: str, out: str = "max_measured_at") -> DataFrame:
    """One row: the largest non-NULL ``time_col`` (NULL when none)."""
    return df.agg(F.max(time_col).alias(out))


def admit_newer(
    target: DataFrame,
    batch: DataFrame,
    time_col: str,
    by: list[str] | None = None,
    lookback: str | None = None,
) -> DataFrame:
    """Batch rows that pass the high-water rule against ``target``.

    Global rule (``by`` empty): if the target has no rows every batch row is
    admitted; if it has rows but no non-NULL time, non-NULL times are admitted;
    else rows strictly later than the mark (minus ``lookback``, an interval
    string such as '48 hours').  With ``lookback`` NULL times are never
    admitted.  With ``by``, the mark is per key and a key without a non-NULL
    time in the target admits all its rows.
    """
    if by:
        marks = target.groupBy(*by).agg(F.max(time_col).alias("_mark"))
        joined = null_safe_join(batch, marks, by, "left")
        t, mark = F.col(time_col), F.col("_mark")
        if lookback:
            mark = mark - F.expr(f"INTERVAL {lookback}")
        return joined.where(mark.isNull() | (t > mark)).drop("_mark")
    state = target.agg(F.max(time_col).alias("_mark"), F.count(F.lit(1)).alias("_target_rows"))
    joined = batch.crossJoin(F.broadcast(state))  # one-row side
    t, mark = F.col(time_col), F.col("_mark")
    if lookback:
        mark = mark - F.expr(f"INTERVAL {lookback}")
    keep = t.isNotNull() & (mark.isNull() | (t > mark))
    if not lookback:
        keep = (F.col("_target_rows") == 0) | keep
    return joined.where(keep).drop("_mark", "_target_rows")


def latest_per_key(df: DataFrame, key: list[str], version_col: str, n_rows: int = 0) -> DataFrame:
    """Rows with the greatest ``version_col`` of their key; identical kept rows
    collapse to one, differing kept rows all stay.

    Every row is shuffled once, to the task of its key, where older versions go
    before identical rows collapse; nothing gathers in memory before that.
    ``n_rows``, the most rows that ``df`` can have, lets large tables be dealt
    out to more tasks than the session's number of shuffle partitions.
    """
    latest = dealt_out(df, n_rows, *key).withColumn("_latest", F.max(version_col).over(Window.partitionBy(*key)))
    return latest.where(F.col(version_col) == F.col("_latest")).drop("_latest").distinct()


def upsert(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Keyed merge: target rows whose key is not in the batch, plus every batch
    row (batch duplicates kept).  Keys compare NULL-safe."""
    keys = batch.select(*[F.col(k).alias(f"_k_{k}") for k in key]).distinct()
    cond = None
    for k in key:
        term = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = term if cond is None else cond & term
    return target.join(keys, cond, "left_anti").unionByName(batch)
