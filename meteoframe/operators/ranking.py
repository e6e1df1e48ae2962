"""Dense ranks in which NULL counts as the highest value.

NULL ranks first when descending and last when ascending; NaN sorts above
every number and below NULL (Spark's NaN ordering).

A window without a partition would sort every row in one task.  Instead the
distinct values are cut into value-ordered pieces -- NULL and NaN each in a
piece of their own, numbers into ranges from approximate quantiles -- the
pieces' sizes give offsets through a small table, and values are numbered
inside their piece.  The dense rank of a value is its position among the
distinct values, joined back to every row holding it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECES = 256
QUANTILE_ACCURACY = 10_000


def rank_table(df: DataFrame, column: str, descending: bool, out: str, pieces: int = PIECES) -> DataFrame:
    """One row per distinct value of ``column`` (``_v``) with its dense rank."""
    v = F.col("_v")
    values = df.select(F.col(column).alias("_v")).distinct()
    finite = values.where(v.isNotNull() & ~F.isnan(v))
    cuts = finite.agg(
        F.coalesce(
            F.percentile_approx(v, [i / pieces for i in range(1, pieces)], QUANTILE_ACCURACY),
            F.array().cast("array<double>"),
        ).alias("_cuts")
    )
    # Ascending range of a number: how many cuts lie below it.
    rng = F.size(F.filter(F.col("_cuts"), lambda c: c < v))
    if descending:
        # NULL first, then NaN, then numbers from the largest.
        piece = F.when(v.isNull(), F.lit(0)).when(F.isnan(v), F.lit(1)).otherwise(2 + pieces - rng)
        order = v.desc_nulls_first()
    else:
        # Numbers from the smallest, then NaN, then NULL.
        piece = F.when(v.isNull(), F.lit(pieces + 2)).when(F.isnan(v), F.lit(pieces + 1)).otherwise(rng)
        order = v.asc_nulls_last()
    placed = values.crossJoin(F.broadcast(cuts)).select("_v", piece.alias("_piece"))
    sizes = placed.groupBy("_piece").agg(F.count(F.lit(1)).alias("_n"))
    # At most pieces + 2 rows: the running sum runs in one small task.
    before = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_piece").orderBy(order)
    return placed.join(F.broadcast(starts), "_piece").select(
        "_v", (F.col("_start") + F.row_number().over(within)).cast("bigint").alias(out)
    )


def _reusable(df: DataFrame) -> DataFrame:
    """The input is read once per rank and once more for the result; cut its
    lineage with a checkpoint when the session has a checkpoint folder."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def with_ranks(df: DataFrame, ranks: dict[str, tuple[str, bool]]) -> DataFrame:
    """Add ``name -> (column, descending)`` dense ranks, each numbered in
    parallel over pieces of its values (:func:`rank_table`)."""
    base = _reusable(df)
    out = base
    for name, (column, descending) in ranks.items():
        table = rank_table(base, column, descending, name).withColumnRenamed("_v", f"_v_{name}")
        out = out.join(table, out[column].eqNullSafe(table[f"_v_{name}"]), "left").drop(f"_v_{name}")
    return out
