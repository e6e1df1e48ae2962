"""Data Vault tables built from staged readings.

Hubs and the link are rebuilt in full from the readings; the place hub is
keyed on the name only, so a name seen with two coordinate pairs yields two
rows sharing one key.  ``load_date`` is ``as_of`` when given, else the newest
``loaded_at`` of the readings (so a rebuild over the same data is identical).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.casts import ntz_literal
from meteoframe.functions.keys import NULL_PLACEHOLDER, surrogate_key
from meteoframe.operators.quality import pass_or_fail
from meteoframe.operators.vault import hub, link, satellite
from meteoframe.plans.fact import key_sql
from meteoframe.plans.staging import STAGED_READINGS_SQL, stage_readings
from meteoframe.sources import schemas, tables
from meteoframe.sources.sinks import append_table, exists, workspace, write_table

SOURCE = schemas.RECORD_SOURCE
MEASURES = [
    "temperature_c",
    "relative_humidity_pct",
    "precipitation_mm",
    "weather_code",
    "wind_speed_kmh",
    "wind_direction_deg",
]

STATE_KEY = ["hub_city_hk", "measured_at", "hashdiff"]


def _load_date(as_of: dt.datetime | None) -> Column:
    return ntz_literal(as_of)


def _stamp(df: DataFrame, staged: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Without ``as_of``, set ``load_date`` to the newest load time of the
    readings (a one-row aggregate broadcast to the rows)."""
    if as_of is not None:
        return df
    newest = staged.agg(F.max("loaded_at").alias("load_date"))
    return df.drop("load_date").crossJoin(F.broadcast(newest)).select(*df.columns)


def observed(staged: DataFrame) -> DataFrame:
    """What the hubs and the link need of the readings: one row per distinct
    (name, latitude, longitude, code), its newest load and its readings.

    They are the same whether built from the readings or from these few rows."""
    return staged.groupBy("city_name", "latitude", "longitude", "weather_code").agg(
        F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n_readings")
    )


def city_hub(staged: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per distinct (name, latitude, longitude), keyed on the name."""
    out = hub(staged, ["city_name"], ["city_name", "latitude", "longitude"], "hub_city_hk", _load_date(as_of), SOURCE)
    return _stamp(out, staged, as_of)


def condition_hub(staged: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per distinct observed code, NULL included."""
    out = hub(staged, ["weather_code"], ["weather_code"], "hub_condition_hk", _load_date(as_of), SOURCE)
    return _stamp(out, staged, as_of)


def city_condition_link(staged: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per distinct (name, code) with the link and both hub keys."""
    out = link(
        staged,
        ["city_name", "weather_code"],
        "link_city_condition_hk",
        {"hub_city_hk": ["city_name"], "hub_condition_hk": ["weather_code"]},
        _load_date(as_of),
        SOURCE,
    ).select(
        "link_city_condition_hk", "hub_city_hk", "hub_condition_hk", "city_name", "weather_code",
        "load_date", "record_source",
    )
    return _stamp(out, staged, as_of)


def measurement_satellite(staged: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per distinct (place hub key, hour, hashdiff of the measures)."""
    sat = satellite(staged, ["city_name"], "hub_city_hk", "measured_at", MEASURES, _load_date(as_of), SOURCE)
    return _stamp(sat, staged, as_of)


def measurement_states(staged: DataFrame) -> DataFrame:
    """Satellite rows whose ``load_date`` is the first load that brought the
    state; NaN becomes NULL, which the hashdiff does not tell apart."""
    number = lambda name: F.when(~F.isnan(name), F.col(name)) if staged.schema[name].dataType.typeName() == "double" else F.col(name)
    # Readings go to the task of their place-hour first: hashed there, they travel without the two keys.
    place = F.coalesce("city_name", F.lit(NULL_PLACEHOLDER)).alias("city_name")
    readings = staged.select(place, "measured_at", *MEASURES, "loaded_at").repartition("city_name", "measured_at")
    keyed = readings.withColumn("hashdiff", surrogate_key(readings, *MEASURES)).withColumns({name: number(name) for name in MEASURES})
    states = keyed.groupBy("city_name", "measured_at", "hashdiff").agg(
        *[F.min(name).alias(name) for name in MEASURES], F.min("loaded_at").alias("load_date")
    )
    return states.select(
        surrogate_key(states, "city_name").alias("hub_city_hk"), "measured_at", "hashdiff", *MEASURES, "load_date",
        F.lit(SOURCE).alias("record_source"),
    )


def insert_states(spark: SparkSession, path: str, staged: DataFrame) -> DataFrame:
    """Append the states of ``staged`` that the satellite at ``path`` lacks and
    return it whole.  Stored rows are never changed, so loads come in order."""
    new = measurement_states(staged)
    if exists(spark, path):
        stored = spark.read.schema(new.schema).parquet(path).select(*[F.col(name).alias(f"_{name}") for name in STATE_KEY])
        same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in STATE_KEY]
        append_table(new.join(stored, same, "left_anti"), path)
    else:
        write_table(new, path)
    return spark.read.schema(new.schema).parquet(path)


def first_seen_city_hub(staged: DataFrame) -> DataFrame:
    """Insert-only place hub: ``load_date`` is the first load of the triple."""
    first = staged.groupBy("city_name", "latitude", "longitude").agg(F.min("loaded_at").alias("load_date"))
    return first.select(
        surrogate_key(first, "city_name").alias("hub_city_hk"),
        "city_name", "latitude", "longitude", "load_date", F.lit(SOURCE).alias("record_source"),
    )


def integrity(hub_city: DataFrame, hub_cond: DataFrame, link_df: DataFrame) -> DataFrame:
    """Link rows whose hub keys are missing from the hubs (anti-joins)."""
    city_keys = hub_city.select("hub_city_hk").distinct()
    cond_keys = hub_cond.select("hub_condition_hk").distinct()
    miss_city = link_df.join(city_keys, "hub_city_hk", "left_anti").agg(F.count(F.lit(1)).alias("failures"))
    miss_cond = link_df.join(cond_keys, "hub_condition_hk", "left_anti").agg(F.count(F.lit(1)).alias("failures"))
    rows = miss_city.select(F.lit("link_city_in_hub").alias("check"), "failures").unionByName(
        miss_cond.select(F.lit("link_condition_in_hub").alias("check"), "failures")
    )
    return rows.select("check", F.col("failures").cast("bigint"), pass_or_fail(F.col("failures")).alias("status"))


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables.


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_readings(tables.raw_weather(spark, source_dir))


def _written(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    path = f"{output_dir or workspace(spark, name)}/{name}"
    write_table(df, path)
    return spark.read.parquet(path)


def hub_city(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None, output_dir: str | None = None) -> DataFrame:
    """Place hub, written in full."""
    return _written(spark, city_hub(_staged(spark, source_dir), as_of), "hub_city", output_dir)


def hub_condition(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None, output_dir: str | None = None) -> DataFrame:
    """Condition hub of observed codes (NULL included), written in full."""
    return _written(spark, condition_hub(_staged(spark, source_dir), as_of), "hub_weather_condition", output_dir)


def link_city_condition(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None, output_dir: str | None = None) -> DataFrame:
    """Place-condition link, written in full."""
    return _written(spark, city_condition_link(_staged(spark, source_dir), as_of), "link_city_condition", output_dir)


def sat_measurements(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Measurement satellite: one row per distinct state of a place-hour."""
    return measurement_satellite(_staged(spark, source_dir), as_of)


def sat_measurements_history(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Insert-only satellite: every state of a place-hour since its first load."""
    out = output_dir or workspace(spark, "sat_measurements_history")
    return insert_states(spark, f"{out}/sat_measurements", _staged(spark, source_dir))


def hub_city_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place hub recording when each name and coordinate pair first loaded."""
    return first_seen_city_hub(_staged(spark, source_dir))


def vault_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every link row must resolve to both hubs."""
    staged = _staged(spark, source_dir)
    return integrity(city_hub(staged), condition_hub(staged), city_condition_link(staged))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).

_STAGED = f"({STAGED_READINGS_SQL}) s"
_AS_OF = "(SELECT max(loaded_at) FROM raw_weather)"
_CITY_KEY = key_sql(("city_name", "text"))
_CODE_KEY = key_sql(("weather_code", "whole"))

HUB_CITY_SQL = f"""
SELECT {_CITY_KEY} AS hub_city_hk, city_name, latitude, longitude,
       {_AS_OF} AS load_date, '{SOURCE}' AS record_source
FROM (SELECT DISTINCT city_name, latitude, longitude FROM {_STAGED}) d"""

HUB_CONDITION_SQL = f"""
SELECT {_CODE_KEY} AS hub_condition_hk, weather_code, {_AS_OF} AS load_date, '{SOURCE}' AS record_source
FROM (SELECT DISTINCT weather_code FROM {_STAGED}) d"""

LINK_CITY_CONDITION_SQL = f"""
SELECT {key_sql(('city_name', 'text'), ('weather_code', 'whole'))} AS link_city_condition_hk,
       {_CITY_KEY} AS hub_city_hk, {_CODE_KEY} AS hub_condition_hk, city_name, weather_code,
       {_AS_OF} AS load_date, '{SOURCE}' AS record_source
FROM (SELECT DISTINCT city_name, weather_code FROM {_STAGED}) d"""

HUB_CITY_FIRST_SEEN_SQL = f"""
SELECT {_CITY_KEY} AS hub_city_hk, city_name, latitude, longitude, min(loaded_at) AS load_date,
       '{SOURCE}' AS record_source
FROM {_STAGED} GROUP BY city_name, latitude, longitude"""

_HASHDIFF = key_sql(*[(m, "double" if m in ("temperature_c", "precipitation_mm", "wind_speed_kmh") else "whole") for m in MEASURES])

SAT_MEASUREMENTS_SQL = f"""
SELECT hub_city_hk, measured_at, hashdiff,
       {', '.join(f'CASE WHEN count({m}) < count(*) THEN NULL ELSE max({m}) END AS {m}' for m in MEASURES)},
       {_AS_OF} AS load_date, '{SOURCE}' AS record_source
FROM (SELECT {_CITY_KEY} AS hub_city_hk, measured_at, {_HASHDIFF} AS hashdiff, * FROM {_STAGED}) k
GROUP BY hub_city_hk, measured_at, hashdiff"""

_DOUBLES = ("temperature_c", "precipitation_mm", "wind_speed_kmh")

SAT_MEASUREMENTS_HISTORY_SQL = f"""
SELECT hub_city_hk, measured_at, hashdiff,
       {', '.join(f'max(CASE WHEN NOT isnan({m}) THEN {m} END) AS {m}' if m in _DOUBLES else f'max({m}) AS {m}' for m in MEASURES)},
       min(loaded_at) AS load_date, '{SOURCE}' AS record_source
FROM (SELECT {_CITY_KEY} AS hub_city_hk, {_HASHDIFF} AS hashdiff, * FROM {_STAGED}) k
GROUP BY hub_city_hk, measured_at, hashdiff"""

VAULT_INTEGRITY_SQL = f"""
SELECT 'link_city_in_hub' AS "check", CAST(count(*) AS BIGINT) AS failures,
       CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ({LINK_CITY_CONDITION_SQL}) l WHERE hub_city_hk NOT IN (SELECT hub_city_hk FROM ({HUB_CITY_SQL}))
UNION ALL
SELECT 'link_condition_in_hub', CAST(count(*) AS BIGINT), CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END
FROM ({LINK_CITY_CONDITION_SQL}) l WHERE hub_condition_hk NOT IN (SELECT hub_condition_hk FROM ({HUB_CONDITION_SQL}))"""
