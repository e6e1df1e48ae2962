"""The keyed observation fact and its latest-load view.

The fact keeps every staged reading (all loads of an hour) with
``weather_id``, a hash of latitude, longitude and ``measured_at``.  On disk it
is partitioned by the local measurement date so incremental runs rewrite only
the dates they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.casts import local_date
from meteoframe.functions.keys import NULL_PLACEHOLDER, surrogate_key
from meteoframe.operators.incremental import high_water_mark, latest_per_key
from meteoframe.plans.staging import STAGED_READINGS_SQL, stage_readings
from meteoframe.sources import schemas, tables, versions
from meteoframe.sources.sinks import workspace

PARTITION = "measured_date"


def with_observation_id(staged: DataFrame) -> DataFrame:
    """Prepend ``weather_id`` = key(latitude, longitude, measured_at); the
    place name is not part of the key."""
    return staged.select(
        surrogate_key(staged, "latitude", "longitude", "measured_at").alias("weather_id"),
        *schemas.STAGED_COLUMNS,
    )


def keyed_readings(raw: DataFrame) -> DataFrame:
    """Raw text rows -> staged -> keyed fact rows (a projection, no shuffle)."""
    return with_observation_id(stage_readings(raw))


def fact_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows computed from the raw table under ``source_dir``."""
    return keyed_readings(tables.raw_weather(spark, source_dir))


def latest_loads(fact: DataFrame) -> DataFrame:
    """Latest load of each place-hour: rows with non-NULL ``measured_at`` and
    the greatest ``loaded_at`` of their ``weather_id``; identical rows once."""
    return latest_per_key(fact.where(F.col("measured_at").isNotNull()), ["weather_id"], "loaded_at", fact.count())


def by_date(fact: DataFrame) -> DataFrame:
    """Fact rows with their date partition, rebalanced on the date before a
    write: adaptive execution splits a large date over several tasks and
    merges small ones, so each file holds one date at a reasonable size."""
    return fact.withColumn(PARTITION, local_date("measured_at")).hint("rebalance", PARTITION)


def write_fact(fact: DataFrame, path: str) -> None:
    """Write the fact in full, partitioned by local measurement date."""
    versions.replace(by_date(fact), path, "measured_at", PARTITION)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact written by :func:`write_fact` (partition column dropped)."""
    return read_by_date(spark, path).select(*schemas.FACT_COLUMNS)


def read_by_date(spark: SparkSession, path: str, entries: list[tuple] | None = None) -> DataFrame:
    """The stored fact, or the folders of ``entries`` only, with its date partition."""
    empty = keyed_readings(spark.createDataFrame([], schemas.RAW_WEATHER))
    return versions.read(spark, path, empty.withColumn(PARTITION, local_date("measured_at")).schema, entries)


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables.


def build_observation_fact(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """First build: every staged reading keyed and written in full."""
    path = f"{output_dir or workspace(spark, 'observation_fact')}/mart_weather_current"
    write_fact(fact_from_source(spark, source_dir), path)
    return read_fact(spark, path)


def dedup_latest_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest load of every place-hour, without repeated reloads."""
    return latest_loads(fact_from_source(spark, source_dir))


def fact_high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global latest ``measured_at`` of the fact."""
    return high_water_mark(fact_from_source(spark, source_dir), "measured_at")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).



def _key_text_sql(c: str, kind: str) -> str:
    if kind == "double":
        text = f"CASE WHEN NOT isnan({c}) THEN regexp_replace(CAST({c} AS VARCHAR), '\\.0$', '') END"
    elif kind == "timestamp":
        text = f"strftime({c}, '%Y-%m-%d %H:%M:%S.%g')"
    else:
        text = f"CAST({c} AS VARCHAR)"
    return f"coalesce({text}, '{NULL_PLACEHOLDER}')"


def key_sql(*parts: tuple[str, str]) -> str:
    """DuckDB text of the hash key over (column, kind) parts."""
    return "md5(concat_ws('-', " + ", ".join(_key_text_sql(c, k) for c, k in parts) + "))"


FACT_SQL = f"""
SELECT {key_sql(('latitude', 'double'), ('longitude', 'double'), ('measured_at', 'timestamp'))} AS weather_id, s.*
FROM ({STAGED_READINGS_SQL}) s
"""

BUILD_OBSERVATION_FACT_SQL = FACT_SQL

LATEST_LOADS_SQL = f"""
SELECT DISTINCT * EXCLUDE (_latest) FROM (
  SELECT *, max(loaded_at) OVER (PARTITION BY weather_id) AS _latest
  FROM ({FACT_SQL}) f WHERE measured_at IS NOT NULL
) WHERE loaded_at = _latest
"""

DEDUP_LATEST_READINGS_SQL = LATEST_LOADS_SQL

HIGH_WATER_MARK_SQL = f"SELECT max(measured_at) AS max_measured_at FROM ({FACT_SQL}) f"
