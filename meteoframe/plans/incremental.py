"""Incremental maintenance of the observation fact.

An incremental run admits batch rows under a high-water rule and appends
them.  The fact is partitioned by local measurement date and a key never
changes date, so a run rewrites only the dates that gain (or lose) rows.

Replaying many load batches in order has a closed form: the global mark in
force before batch k is the largest ``measured_at`` of all earlier batches
(a rejected row never exceeds the mark, so it cannot raise it).  The replay is
therefore one pass -- per-batch maxima, a running maximum over that small
table, a join back -- instead of a loop of merges.
"""

from __future__ import annotations

import uuid
from typing import Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions.casts import ntz_literal
from meteoframe.operators.incremental import admit_newer, latest_per_key, upsert
from meteoframe.plans.fact import FACT_SQL as _FACT_SQL
from meteoframe.plans.fact import PARTITION, by_date, fact_from_source, read_fact
from meteoframe.sources import schemas, versions
from meteoframe.sources.sinks import workspace, write_table

LOOKBACK = "48 hours"


def admitted(
    target: DataFrame,
    batch: DataFrame,
    by: Optional[list[str]] = None,
    lookback: Optional[str] = None,
) -> DataFrame:
    """Batch rows admitted by the high-water rule (see ``admit_newer``)."""
    return admit_newer(target, batch, "measured_at", by=by, lookback=lookback)


def apply_append(target: DataFrame, batch: DataFrame, by: Optional[list[str]] = None) -> DataFrame:
    """The fact after appending the admitted rows (global or per-key mark)."""
    return target.unionByName(admitted(target, batch, by=by))


def apply_lookback(target: DataFrame, batch: DataFrame, lookback: str = LOOKBACK) -> DataFrame:
    """Re-admit rows up to ``lookback`` before the global mark, keep the latest
    load of each key among them, and replace the target rows of those keys."""
    kept = latest_per_key(admitted(target, batch, lookback=lookback), ["weather_id"], "loaded_at", batch.count())
    return upsert(target, kept, ["weather_id"])


def update_fact_table(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    by: Optional[list[str]] = None,
    lookback: Optional[str] = None,
    name: Optional[str] = None,
) -> int:
    """Apply ``batch`` to the fact stored at ``path`` (made when missing) and
    return the number of admitted rows.

    Readers see the update once it is complete; one that broke off is simply run
    again.  The global mark comes from the fact's list of folders, so a plain
    update reads no stored row.  With ``lookback`` only the dates that gain or
    lose rows are written anew.  A batch with a ``name`` is applied once, however
    often it is handed over; others must not be applied twice without
    ``lookback``."""
    before = versions.entries(spark, path)
    n_rows, mark = versions.latest(before)
    if not (by or lookback):
        if n_rows:
            later = F.col("measured_at").isNotNull()
            batch = batch.where(later if mark is None else later & (F.col("measured_at") > ntz_literal(mark)))
        return versions.append(by_date(batch), path, "measured_at", PARTITION, name)
    new = admitted(read_fact(spark, path), batch, by=by, lookback=lookback)
    if not lookback:
        return versions.append(by_date(new), path, "measured_at", PARTITION, name)
    kept = latest_per_key(new, ["weather_id"], "loaded_at", batch.count())
    return versions.merge(by_date(kept), path, ["weather_id"], "measured_at", PARTITION)


# --------------------------------------------------------------------------
# Replay of hourly load batches.

BATCH = "load_batch"


def hourly_batches(keyed: DataFrame) -> DataFrame:
    """Tag rows with their load batch: ``loaded_at`` truncated to the hour, in any session time zone."""
    at = F.col("loaded_at")
    return keyed.withColumn(BATCH, F.make_timestamp_ntz(F.year(at), F.month(at), F.day(at), F.hour(at), F.lit(0), F.lit(0)))


def batch_summary(batched: DataFrame) -> DataFrame:
    """Per batch its latest hour, its row count and its latest load."""
    return batched.groupBy(BATCH).agg(
        F.max("measured_at").alias("latest_hour"), F.count(F.lit(1)).alias("n_rows"), F.max("loaded_at").alias("latest_load")
    )


def replay_admissions(keyed: DataFrame, summary: Optional[DataFrame] = None) -> DataFrame:
    """Rows admitted when the batches in column ``load_batch`` (hourly load
    batches when the column is absent) are applied in order, each under the
    global high-water rule.

    ``summary`` has the :func:`batch_summary` of these and of all earlier
    batches; a batch may be summarized in several rows.
    """
    batched = keyed if BATCH in keyed.columns else hourly_batches(keyed)
    per_batch = (summary or batch_summary(batched)).groupBy(BATCH).agg(
        F.max("latest_hour").alias("_latest"), F.sum("n_rows").alias("_n")
    )
    w = Window.orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        BATCH, F.max("_latest").over(w).alias("_mark"), F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")
    )
    # One row per batch: adaptive execution broadcasts it once its real size
    # is known, without computing the marks twice.
    joined = batched.join(marks, BATCH)
    t, m = F.col("measured_at"), F.col("_mark")
    keep = (F.col("_before") == 0) | (t.isNotNull() & (m.isNull() | (t > m)))
    return joined.where(keep).drop("_mark", "_before")


def replay_hourly(spark: SparkSession, keyed: DataFrame, output_dir: str) -> DataFrame:
    """Apply every load not yet applied to the fact at ``output_dir/fact``, hour
    by hour, and return the whole fact.

    Each run keeps a journal of its load hours under ``output_dir/journal``.  It
    counts once the fact has the run's rows, so a run that broke off is repeated
    in full.  Loads that came later in an hour already applied are admitted
    under the mark of that hour, as if they had been there at once.
    """
    fact_path, journal = f"{output_dir}/fact", f"{output_dir}/journal"
    batched = hourly_batches(keyed)
    schema = batch_summary(batched).schema
    runs = sorted(versions.applied(versions.entries(spark, fact_path)))
    if runs:
        done = spark.read.schema(schema).parquet(*[f"{journal}/{run}" for run in runs])
        last = done.agg(F.max("latest_load")).first()[0]
        batched = batched.where(F.col("loaded_at") > ntz_literal(last))
    run = uuid.uuid4().hex
    write_table(batch_summary(batched), f"{journal}/{run}")
    if not spark.read.schema(schema).parquet(f"{journal}/{run}").isEmpty():
        summary = spark.read.schema(schema).parquet(*[f"{journal}/{name}" for name in (*runs, run)])
        admitted_rows = replay_admissions(batched, summary).select(*schemas.FACT_COLUMNS)
        versions.append(by_date(admitted_rows), fact_path, "measured_at", PARTITION, run)
    return read_fact(spark, fact_path)


def lost_hours(keyed: DataFrame, fact: DataFrame) -> DataFrame:
    """Per name: distinct (name, place-hour) pairs in the staged rows, in the
    fact, and the difference."""
    pairs = keyed.where(F.col("measured_at").isNotNull()).select("city_name", "weather_id").distinct()
    in_fact = fact.where(F.col("measured_at").isNotNull()).select("city_name", "weather_id").distinct()
    raw_hours = pairs.groupBy("city_name").agg(F.count(F.lit(1)).alias("raw_hours"))
    fact_hours = in_fact.groupBy("city_name").agg(F.count(F.lit(1)).alias("fact_hours"))
    out = raw_hours.join(fact_hours, "city_name", "left")
    return out.select(
        "city_name",
        F.col("raw_hours").cast("bigint"),
        F.coalesce("fact_hours", F.lit(0)).cast("bigint").alias("fact_hours"),
        (F.col("raw_hours") - F.coalesce("fact_hours", F.lit(0))).cast("bigint").alias("lost_hours"),
    )


def missing_hours(keyed: DataFrame, fact: DataFrame) -> DataFrame:
    """Latest load of every (name, place-hour) that ``keyed`` has and ``fact`` lacks."""
    stored = fact.select(F.col("city_name").alias("_name"), F.col("weather_id").alias("_id")).distinct()
    same = F.col("city_name").eqNullSafe(F.col("_name")) & (F.col("weather_id") == F.col("_id"))
    missing = keyed.where(F.col("measured_at").isNotNull()).join(stored, same, "left_anti")
    return latest_per_key(missing, ["city_name", "weather_id"], "loaded_at", keyed.count())


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables.


def replay_hourly_runs(spark: SparkSession, source_dir: str, output_dir: Optional[str] = None) -> DataFrame:
    """The fact as the hourly schedule would have built it from the raw table."""
    out = output_dir or workspace(spark, "replay_hourly_runs")
    return replay_hourly(spark, fact_from_source(spark, source_dir), out)


def backfill_fact(spark: SparkSession, source_dir: str, output_dir: Optional[str] = None) -> DataFrame:
    """The replayed fact plus every place-hour that its high-water rule kept out.

    Stored rows stay, and a second repair finds nothing to add."""
    out = output_dir or workspace(spark, "backfill_fact")
    keyed = fact_from_source(spark, source_dir)
    fact = replay_hourly(spark, keyed, out)
    versions.append(by_date(missing_hours(keyed, fact)), f"{out}/fact", "measured_at", PARTITION)
    return read_fact(spark, f"{out}/fact")


def high_water_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place-hours per name that the hourly global high-water rule never
    admits into the fact."""
    keyed = fact_from_source(spark, source_dir)
    return lost_hours(keyed, replay_admissions(keyed))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).


REPLAY_ADMISSIONS_SQL = f"""
WITH f AS (SELECT *, date_trunc('hour', loaded_at) AS b FROM ({_FACT_SQL}) x),
pb AS (SELECT b, max(measured_at) AS bm, count(*) AS n FROM f GROUP BY b),
m AS (SELECT b,
        max(bm) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark,
        coalesce(sum(n) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM pb)
SELECT f.* EXCLUDE (b) FROM f JOIN m USING (b)
WHERE m.before = 0 OR (f.measured_at IS NOT NULL AND (m.mark IS NULL OR f.measured_at > m.mark))"""

REPLAY_HOURLY_RUNS_SQL = REPLAY_ADMISSIONS_SQL

BACKFILL_FACT_SQL = f"""
WITH r AS ({REPLAY_ADMISSIONS_SQL}),
m AS (SELECT *, max(loaded_at) OVER (PARTITION BY city_name, weather_id) AS latest FROM ({_FACT_SQL}) f
      WHERE measured_at IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM r WHERE r.weather_id = f.weather_id AND r.city_name IS NOT DISTINCT FROM f.city_name))
SELECT * FROM r UNION ALL SELECT DISTINCT * EXCLUDE (latest) FROM m WHERE loaded_at = latest"""

HIGH_WATER_LOSSES_SQL = f"""
WITH r AS (SELECT city_name, count(*) AS raw_hours FROM (SELECT DISTINCT city_name, weather_id
           FROM ({_FACT_SQL}) x WHERE measured_at IS NOT NULL) GROUP BY city_name),
f AS (SELECT city_name, count(*) AS fact_hours FROM (SELECT DISTINCT city_name, weather_id
           FROM ({REPLAY_ADMISSIONS_SQL}) y WHERE measured_at IS NOT NULL) GROUP BY city_name)
SELECT r.city_name, CAST(raw_hours AS BIGINT) AS raw_hours,
       CAST(coalesce(fact_hours, 0) AS BIGINT) AS fact_hours,
       CAST(raw_hours - coalesce(fact_hours, 0) AS BIGINT) AS lost_hours
FROM r LEFT JOIN f USING (city_name)"""
