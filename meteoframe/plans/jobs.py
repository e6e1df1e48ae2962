"""Whole runs: the hourly landing-and-fact job and the transform refresh."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Optional

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.casts import ntz_literal
from meteoframe.plans import marts, quality, staging, vault
from meteoframe.plans.fact import keyed_readings, read_fact, with_observation_id
from meteoframe.plans.ingest import land
from meteoframe.plans.incremental import update_fact_table
from meteoframe.plans.summary import summarize_days
from meteoframe.sources import schemas, tables, versions
from meteoframe.sources.sinks import layer_namespace, name_table, name_view, publish_table, publish_view, workspace


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` computed once and kept on the executors' disks inside the block.

    It is dropped even if the block fails: a later run in the session would
    otherwise read the old rows."""
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()


def hourly_job(
    spark: SparkSession,
    replies: DataFrame,
    raw_path: str,
    fact_path: str,
    failures_path: str,
    run_time: dt.datetime,
) -> DataFrame:
    """Land ``replies`` into the raw table at ``raw_path`` (``loaded_at =
    run_time``), then apply the landed rows to the fact at ``fact_path``
    under the global high-water rule.  The fact update is skipped when
    nothing landed.  One row: rows_appended, requests_failed, rows_admitted,
    fact_rows."""
    landed = land(spark, replies, raw_path, failures_path, run_time).first()
    admitted = 0
    if landed["rows_appended"] > 0:
        raw = tables.read_table(spark, raw_path, schemas.RAW_WEATHER)
        batch = keyed_readings(raw.where(F.col("loaded_at") == ntz_literal(run_time)))
        admitted = update_fact_table(spark, fact_path, batch)
    fact_rows = read_fact(spark, fact_path).count()
    return spark.createDataFrame(
        [(landed["rows_appended"], landed["requests_failed"], admitted, fact_rows)],
        "rows_appended bigint, requests_failed bigint, rows_admitted bigint, fact_rows bigint",
    )


def refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse: str,
    backend_factory=None,
    as_of: Optional[dt.datetime] = None,
) -> DataFrame:
    """The transform run: load both seeds, publish staged readings and places,
    build or update the fact, rebuild the marts and the vault, then write the
    quality report.  Tables go to ``warehouse/<LAYER>/<name>`` (SEEDS, MARTS,
    VAULT, QUALITY); staged relations are views.  Check failures are reported, never raised, and remove no
    rows.  Returns (relation, n_rows) for every relation written.

    The fact is written once and the marts read it back, so the key hashing runs
    once per refresh.  The vault is built from one pass over the staged readings.
    """
    counts: list[tuple[str, int]] = []

    def save(df: DataFrame, name: str, layer: str) -> None:
        written = Observation()
        publish_table(df.observe(written, F.count(F.lit(1)).alias("n_rows")), warehouse, name, layer)
        counts.append((name, written.get["n_rows"]))

    places = staging.stage_places(
        tables.load_seed(spark, tables.table_path(spark, source_dir, "locations"), schemas.LOCATIONS)
    )
    publish_view(places, "stg_cities")
    counts.append(("stg_cities", places.count()))
    save(
        tables.load_seed(spark, tables.table_path(spark, source_dir, "weather_codes"), schemas.WEATHER_CODES),
        "weather_codes",
        "seeds",
    )
    raw = tables.raw_weather(spark, source_dir)
    staged = publish_view(staging.stage_readings(raw), "stg_weather")
    with stored(vault.observed(staged)) as seen:
        counts.append(("stg_weather", seen.agg(F.coalesce(F.sum("n_readings"), F.lit(0))).first()[0]))

        fact_path = f"{warehouse}/{layer_namespace('marts')}/mart_weather_current"
        new_rows = keyed_readings(raw)
        update_fact_table(spark, fact_path, new_rows)
        fact = read_fact(spark, fact_path)
        counts.append(("mart_weather_current", versions.latest(versions.entries(spark, fact_path))[0]))

        save(marts.trends(fact), "mart_weather_trends", "marts")
        save(marts.rank_cities(marts.city_statistics(fact)), "mart_city_rankings", "marts")
        save(summarize_days(fact, backend_factory), "mart_weather_summary", "marts")

        save(vault.city_hub(seen, as_of), "hub_city", "vault")
        save(vault.condition_hub(seen, as_of), "hub_weather_condition", "vault")
        save(vault.city_condition_link(seen, as_of), "link_city_condition", "vault")
    save(quality.report(staged, places), "quality_report", "quality")
    return spark.createDataFrame(counts, "relation string, n_rows bigint")


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    output_dir: Optional[str] = None,
    backend_factory=None,
    as_of: Optional[dt.datetime] = None,
) -> DataFrame:
    """First transform run into a fresh warehouse folder.  Without a text
    model summaries stay NULL."""
    return refresh(spark, source_dir, output_dir or workspace(spark, "warehouse"), backend_factory, as_of)


#: Relations that :func:`publish` names, by layer.
PUBLISHED = {
    "STAGING": ("stg_weather", "stg_cities"),
    "MARTS": ("mart_weather_current", "mart_weather_trends", "mart_city_rankings", "mart_weather_summary"),
    "VAULT": ("hub_city", "hub_weather_condition", "link_city_condition"),
}


def publish(
    spark: SparkSession,
    raw_path: str,
    locations_path: str,
    warehouse: str,
    backend_factory=None,
    as_of: Optional[dt.datetime] = None,
) -> None:
    """Publish the warehouse in the session's catalog, so that users read every
    relation by name.

    Staged relations become views over the landed tables and show later appends.
    Marts and vault relations become tables with files below ``warehouse`` and
    stay as they are until they are published again.  Names that exist are
    replaced."""
    name_view(spark, "STAGING", "stg_weather", staging.STAGED_VIEW.replace("RAW_PATH", raw_path))
    name_view(spark, "STAGING", "stg_cities", staging.PLACES_VIEW.replace("LOCATIONS_PATH", locations_path))
    name_table(with_observation_id(spark.table("STAGING.stg_weather")), "MARTS", "mart_weather_current", warehouse)
    fact = spark.table("MARTS.mart_weather_current")
    staged = fact.select(*schemas.STAGED_COLUMNS)
    for layer, name, rows in (
        ("MARTS", "mart_weather_trends", marts.trends(fact)),
        ("MARTS", "mart_city_rankings", marts.rank_cities(marts.city_statistics(fact))),
        ("MARTS", "mart_weather_summary", summarize_days(fact, backend_factory)),
        ("VAULT", "hub_city", vault.city_hub(staged, as_of)),
        ("VAULT", "hub_weather_condition", vault.condition_hub(staged, as_of)),
        ("VAULT", "link_city_condition", vault.city_condition_link(staged, as_of)),
    ):
        name_table(rows, layer, name, warehouse)


def apply_new_loads(spark: SparkSession, raw_path: str, fact_path: str) -> None:
    """Apply every load of the raw table that came after those in the fact, oldest first.

    A load that an earlier run landed but could not apply is thus caught up.  The
    raw table is read once, however many loads are new."""
    raw = tables.read_table(spark, raw_path, schemas.RAW_WEATHER)
    done = versions.applied(versions.entries(spark, fact_path))
    last = dt.datetime.fromisoformat(max(done)) if done else read_fact(spark, fact_path).agg(F.max("loaded_at")).first()[0]
    new = raw if last is None else raw.where(F.col("loaded_at") > ntz_literal(last))
    with stored(new):
        for load in sorted(row[0] for row in new.select("loaded_at").distinct().collect()):
            batch = keyed_readings(new.where(F.col("loaded_at") == ntz_literal(load)))
            update_fact_table(spark, fact_path, batch, name=load.isoformat(timespec="microseconds"))


def run_schedule(spark: SparkSession, source_dir: str, warehouse: str, ingest: Callable[[], DataFrame], backend_factory=None) -> DataFrame:
    """One run of the hourly schedule: ``ingest``, ``seed``, ``run`` and ``test``.

    ``source_dir`` holds the landed tables, ``warehouse`` the stored fact and all
    tables made from it, and ``ingest`` lands new readings in the raw table and
    reports ``rows_appended``.  Tasks hand over through the stored tables alone.
    One row per task: ``exit_status`` is 0, or 1 if it failed or, for ``test``,
    if a data check found rows; after a failed task the later ones do not run and
    have no status.  What a failed run left undone, the next one does."""
    raw_path, fact_path = tables.table_path(spark, source_dir, "raw_weather"), f"{warehouse}/MARTS/mart_weather_current"
    places = lambda: staging.stage_places(tables.read_table(spark, f"{warehouse}/SEEDS/locations", schemas.LOCATIONS))
    staged = lambda: staging.stage_readings(tables.read_table(spark, raw_path, schemas.RAW_WEATHER))

    def seed() -> tuple[int, int]:
        n_rows = 0
        for name, schema in (("locations", schemas.LOCATIONS), ("weather_codes", schemas.WEATHER_CODES)):
            path = publish_table(tables.load_seed(spark, tables.table_path(spark, source_dir, name), schema), warehouse, name, "seeds")
            n_rows += spark.read.schema(schema).parquet(path).count()
        return 0, n_rows

    def run() -> tuple[int, int]:
        apply_new_loads(spark, raw_path, fact_path)
        fact = read_fact(spark, fact_path)
        publish_table(marts.trends(fact), warehouse, "mart_weather_trends", "marts")
        publish_table(marts.rank_cities(marts.city_statistics(fact)), warehouse, "mart_city_rankings", "marts")
        publish_table(summarize_days(fact, backend_factory), warehouse, "mart_weather_summary", "marts")
        with stored(vault.observed(staged())) as seen:
            publish_table(vault.city_hub(seen), warehouse, "hub_city", "vault")
            publish_table(vault.condition_hub(seen), warehouse, "hub_weather_condition", "vault")
            publish_table(vault.city_condition_link(seen), warehouse, "link_city_condition", "vault")
        return 0, versions.latest(versions.entries(spark, fact_path))[0]

    def test() -> tuple[int, int]:
        path = publish_table(quality.report(staged(), places()), warehouse, "quality_report", "quality")
        failed = spark.read.parquet(path).where("failures > 0").count()
        return int(failed > 0), failed

    outcomes = []
    for name, task in (("ingest", lambda: (0, ingest().first()["rows_appended"])), ("seed", seed), ("run", run), ("test", test)):
        if outcomes and outcomes[-1][1] != 0:
            outcomes.append((name, None, None))
            continue
        try:
            outcomes.append((name, *task()))
        except Exception:
            logging.getLogger(__name__).exception("task %s failed", name)
            outcomes.append((name, 1, None))
    return spark.createDataFrame(outcomes, "task string, exit_status int, n_rows bigint")
