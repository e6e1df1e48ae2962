"""Data-quality operators.  A check returns its offending rows and passes
when there are none; checks never remove rows from the checked relation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from meteoframe.functions.casts import ntz_literal


def null_rows(df: DataFrame, columns: list[str], label: str = "column") -> DataFrame:
    """One row per input row and per listed column that is NULL there, with
    ``label`` naming the column.  One pass: an array of the failing names is
    exploded, so a row missing two values appears twice."""
    failing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )
    return df.select(F.explode(failing).alias(label), *df.columns)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row, with their
    row count ``n``.  Partial aggregation keeps a hot value cheap."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def below(column: str, low: float) -> Column:
    """Strictly below ``low``; NULL and NaN pass (NaN sorts above numbers)."""
    return F.coalesce(F.col(column) < F.lit(low), F.lit(False))


def outside(column: str, low: float, high: float) -> Column:
    """Below ``low`` or above ``high``; NaN fails (it sorts above every
    number), NULL and the bounds themselves pass."""
    c = F.col(column)
    return F.coalesce((c < F.lit(low)) | (c > F.lit(high)), F.lit(False))


def freshness(
    df: DataFrame,
    column: str,
    as_of: dt.datetime,
    warn_after: dt.timedelta,
    error_after: dt.timedelta,
) -> DataFrame:
    """One row: newest ``column``, its age at ``as_of`` in seconds and a status
    ('error' when empty or older than ``error_after``, 'warn' when older than
    ``warn_after``, else 'pass').  Comparisons are strict."""
    newest = F.max(column).alias("max_loaded_at")
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), ntz_literal(as_of)) / 1e6
    return (
        df.agg(newest)
        .withColumn("age_seconds", age.cast("double"))
        .withColumn(
            "status",
            F.when(F.col("max_loaded_at").isNull(), "error")
            .when(F.col("age_seconds") > error_after.total_seconds(), "error")
            .when(F.col("age_seconds") > warn_after.total_seconds(), "warn")
            .otherwise("pass"),
        )
    )


def pass_or_fail(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))
