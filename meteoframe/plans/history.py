"""History of the condition code list and its use on readings.

``snapshot_conditions`` applies every dated read of the list as a type-2
change; the closed form in :mod:`meteoframe.operators.scd2` computes all
versions in one pass.  Readings then pick the version in force at their load
time with an equi-join on the code plus a validity range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.casts import ntz_literal
from meteoframe.operators.scd2 import apply_read, history_from_reads, rejected_reads
from meteoframe.plans.fact import FACT_SQL, fact_from_source, key_sql
from meteoframe.sources import schemas, tables
from meteoframe.sources.sinks import workspace, write_table

KEY = "code"
CHECKED = ["description", "category"]
HISTORY_COLUMNS = ["code", "description", "category", "scd_id", "updated_at", "valid_from", "valid_to"]
FIRST_SNAPSHOT_AS_OF = dt.datetime(2025, 1, 1)
NEXT_SNAPSHOT_AS_OF = dt.datetime(2026, 1, 1)


def code_history(snapshots: DataFrame) -> DataFrame:
    """Type-2 versions after applying each distinct ``snapshot_at`` read."""
    return history_from_reads(snapshots, KEY, CHECKED, "snapshot_at").select(*HISTORY_COLUMNS)


def next_read(history: DataFrame, codes: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The history after reading ``codes`` at ``as_of``, and the read with its
    reason if it is rejected.  A read that repeats a code or lacks one is
    rejected, and so is one that is not later than every stored time."""
    when = ntz_literal(as_of)
    latest = history.agg(F.max(F.greatest("valid_from", "valid_to")).alias("_latest"))
    timely = codes.crossJoin(F.broadcast(latest)).where(F.col("_latest").isNull() | (F.col("_latest") < when))
    late = latest.where(F.col("_latest") >= when).select(when.alias("snapshot_at"), F.lit("not after the stored history").alias("reason"))
    rejected = rejected_reads(timely.withColumn("snapshot_at", when), KEY, "snapshot_at").unionByName(late)
    return apply_read(history, timely.select(KEY, *CHECKED), KEY, CHECKED, as_of).select(*HISTORY_COLUMNS), rejected


def conditions_in_force(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact row with the description and category of the version of its
    code valid at its ``loaded_at`` (NULL when none)."""
    versions = history.select(
        F.col("code").alias("_code"), "description", "category",
        F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
    )
    cond = (
        (F.col("weather_code") == F.col("_code"))
        & (F.col("_from") <= F.col("loaded_at"))
        & (F.col("_to").isNull() | (F.col("loaded_at") < F.col("_to")))
    )
    return fact.join(versions, cond, "left").select(
        "weather_id", "city_name", "measured_at", "loaded_at", "weather_code", "description", "category"
    )


def category_counts(fact: DataFrame, codes: DataFrame) -> DataFrame:
    """Readings per (name, category) from the current list; codes missing from
    the list (and NULL codes) count under a NULL category."""
    lookup = codes.select(F.col("code").alias("_code"), "category")
    joined = fact.join(lookup, F.col("weather_code") == F.col("_code"), "left")
    return joined.groupBy("city_name", "category").agg(F.count(F.lit(1)).cast("bigint").alias("readings"))


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables.


def snapshot_conditions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Code history from every dated read, written to a new location; rejected
    reads are written beside it with their reason."""
    out = output_dir or workspace(spark, "snapshot_conditions")
    snaps = tables.code_snapshots(spark, source_dir)
    write_table(rejected_reads(snaps, KEY, "snapshot_at"), f"{out}/rejected_reads")
    write_table(code_history(snaps), f"{out}/snapshot_weather_conditions")
    return spark.read.parquet(f"{out}/snapshot_weather_conditions")


def snapshot_conditions_once(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = FIRST_SNAPSHOT_AS_OF
) -> DataFrame:
    """History started from the current code list as one read at ``as_of``."""
    codes = tables.weather_codes(spark, source_dir)
    return apply_read(None, codes, KEY, CHECKED, as_of).select(*HISTORY_COLUMNS)


def snapshot_conditions_next_run(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = NEXT_SNAPSHOT_AS_OF, output_dir: str | None = None
) -> DataFrame:
    """The stored history of the dated reads, with the current code list added
    as a read at ``as_of``.  The new history gets a folder of its own, so a
    stopped run leaves the stored one as it was."""
    out = output_dir or workspace(spark, "snapshot_conditions")
    stored = snapshot_conditions(spark, source_dir, f"{out}/before")
    history, rejected = next_read(stored, tables.weather_codes(spark, source_dir), as_of)
    write_table(rejected, f"{out}/after/rejected_reads")
    write_table(history, f"{out}/after/snapshot_weather_conditions")
    return spark.read.parquet(f"{out}/after/snapshot_weather_conditions")


def conditions_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with the code description and category in force at load time."""
    history = code_history(tables.code_snapshots(spark, source_dir))
    return conditions_in_force(fact_from_source(spark, source_dir), history)


def condition_category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings per name and condition category of the current list."""
    codes = tables.load_seed(spark, tables.table_path(spark, source_dir, "weather_codes"), schemas.WEATHER_CODES)
    return category_counts(fact_from_source(spark, source_dir), codes)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).

_VALID_READS = """
(SELECT * FROM code_snapshots WHERE snapshot_at NOT IN (
   SELECT snapshot_at FROM code_snapshots GROUP BY snapshot_at
   HAVING count(*) > count(DISTINCT code) OR count(*) FILTER (WHERE code IS NULL) > 0))"""

SNAPSHOT_CONDITIONS_SQL = f"""
WITH r AS (
  SELECT *, lag(snapshot_at) OVER (PARTITION BY code ORDER BY snapshot_at) AS prev_at,
            lag(description) OVER (PARTITION BY code ORDER BY snapshot_at) AS prev_d,
            lag(category) OVER (PARTITION BY code ORDER BY snapshot_at) AS prev_c
  FROM {_VALID_READS} s),
v AS (
  SELECT code, description, category, snapshot_at AS valid_from FROM r
  WHERE prev_at IS NULL OR description IS DISTINCT FROM prev_d OR category IS DISTINCT FROM prev_c)
SELECT code, description, category,
  {key_sql(('code', 'whole'), ('valid_from', 'timestamp'))} AS scd_id,
  valid_from AS updated_at, valid_from,
  lead(valid_from) OVER (PARTITION BY code ORDER BY valid_from) AS valid_to
FROM v"""

SNAPSHOT_CONDITIONS_ONCE_SQL = f"""
SELECT code, description, category,
  {key_sql(('code', 'whole'), ("TIMESTAMP '2025-01-01 00:00:00'", 'timestamp'))} AS scd_id,
  TIMESTAMP '2025-01-01 00:00:00' AS updated_at, TIMESTAMP '2025-01-01 00:00:00' AS valid_from,
  CAST(NULL AS TIMESTAMP) AS valid_to
FROM weather_codes
WHERE (SELECT count(*) = count(DISTINCT code) AND count(*) FILTER (WHERE code IS NULL) = 0 FROM weather_codes)"""

_NEXT = "TIMESTAMP '2026-01-01 00:00:00'"

SNAPSHOT_CONDITIONS_NEXT_RUN_SQL = f"""
WITH h AS ({SNAPSHOT_CONDITIONS_SQL}),
ok AS (SELECT (SELECT count(*) = count(DISTINCT code) FROM weather_codes)
          AND coalesce((SELECT max(greatest(valid_from, coalesce(valid_to, valid_from))) FROM h) < {_NEXT}, TRUE) AS ok),
n AS (SELECT c.code, c.description, c.category FROM weather_codes c LEFT JOIN h ON h.code = c.code AND h.valid_to IS NULL
      WHERE (SELECT ok FROM ok) AND (h.code IS NULL OR c.description IS DISTINCT FROM h.description OR c.category IS DISTINCT FROM h.category))
SELECT code, description, category, scd_id, updated_at, valid_from,
  CASE WHEN valid_to IS NULL AND code IN (SELECT code FROM n) THEN {_NEXT} ELSE valid_to END AS valid_to FROM h
UNION ALL
SELECT code, description, category, {key_sql(('code', 'whole'), (_NEXT, 'timestamp'))}, {_NEXT}, {_NEXT}, NULL FROM n"""

CONDITIONS_AS_OF_SQL = f"""
SELECT f.weather_id, f.city_name, f.measured_at, f.loaded_at, f.weather_code, h.description, h.category
FROM ({FACT_SQL}) f LEFT JOIN ({SNAPSHOT_CONDITIONS_SQL}) h
  ON f.weather_code = h.code AND h.valid_from <= f.loaded_at AND (h.valid_to IS NULL OR f.loaded_at < h.valid_to)"""

CONDITION_CATEGORY_COUNTS_SQL = f"""
SELECT f.city_name, c.category, CAST(count(*) AS BIGINT) AS readings
FROM ({FACT_SQL}) f LEFT JOIN weather_codes c ON f.weather_code = c.code
GROUP BY f.city_name, c.category"""
