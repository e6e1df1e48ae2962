"""Data Vault shapes: hubs, links and satellites.

Each is a ``distinct`` over business keys (NULL counts as a value), hash keys
from :mod:`meteoframe.functions.keys` and the audit columns.  ``distinct`` runs
as a partial then final aggregate, so a hot business key is combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.casts import ntz_literal
from meteoframe.functions.keys import surrogate_key


def audit_columns(as_of: dt.datetime | Column, source: str) -> list[Column]:
    load_date = as_of if isinstance(as_of, Column) else ntz_literal(as_of)
    return [load_date.alias("load_date"), F.lit(source).alias("record_source")]


def hub(
    df: DataFrame,
    hash_on: list[str],
    columns: list[str],
    hk: str,
    as_of: dt.datetime | Column,
    source: str,
) -> DataFrame:
    """One row per distinct ``columns``; ``hk`` hashes ``hash_on``."""
    distinct = df.select(*columns).distinct()
    return distinct.select(
        surrogate_key(distinct, *hash_on).alias(hk), *columns, *audit_columns(as_of, source)
    )


def link(
    df: DataFrame,
    columns: list[str],
    hk: str,
    hub_keys: dict[str, list[str]],
    as_of: dt.datetime | Column,
    source: str,
) -> DataFrame:
    """One row per distinct ``columns``; the link key hashes all of them and
    each hub key is recomputed from its business keys (no lookup)."""
    distinct = df.select(*columns).distinct()
    return distinct.select(
        surrogate_key(distinct, *columns).alias(hk),
        *[surrogate_key(distinct, *cols).alias(name) for name, cols in hub_keys.items()],
        *columns,
        *audit_columns(as_of, source),
    )


def satellite(
    df: DataFrame,
    parent_hash_on: list[str],
    parent_hk: str,
    time_col: str,
    attributes: list[str],
    as_of: dt.datetime | Column,
    source: str,
) -> DataFrame:
    """One row per distinct (parent key, ``time_col``, hashdiff of
    ``attributes``).  Rows equal on all three but differing as NaN against NULL
    keep the NULL values (NULL sorts first in ``min``)."""
    keyed = df.select(
        surrogate_key(df, *parent_hash_on).alias(parent_hk),
        time_col,
        surrogate_key(df, *attributes).alias("hashdiff"),
        *attributes,
    )
    # min of a struct orders NULL first and NaN last, so NULL wins over NaN.
    grouped = keyed.groupBy(parent_hk, time_col, "hashdiff").agg(
        F.min(F.struct(*attributes)).alias("_a")
    )
    return grouped.select(
        parent_hk,
        time_col,
        "hashdiff",
        *[F.col(f"_a.{a}").alias(a) for a in attributes],
        *audit_columns(as_of, source),
    )
