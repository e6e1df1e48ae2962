"""Data-quality checks on staged readings and places, and the report.

The report folds the seven reading checks into a single aggregate over one
scan (``count_if`` per check) instead of one query per check, then unpivots
them into rows; the place checks aggregate the (small) place list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.operators.quality import below, freshness, null_rows, outside, pass_or_fail, repeated_values
from meteoframe.plans.staging import STAGED_READINGS_SQL, stage_places, stage_readings
from meteoframe.sources import tables

REQUIRED_READING_COLUMNS = ["city_name", "measured_at", "weather_code", "temperature_c"]
REQUIRED_PLACE_COLUMNS = ["city_id", "city_name"]
UNIQUE_PLACE_COLUMNS = ["city_id", "city_name"]

TEMPERATURE_LOW, TEMPERATURE_HIGH = -90.0, 60.0



def reading_checks() -> list[tuple[str, str, Column]]:
    """(check, column, failing-row predicate) for the seven reading checks."""
    return [
        *[("not_null", c, F.col(c).isNull()) for c in REQUIRED_READING_COLUMNS],
        ("temperature_range", "temperature_c", outside("temperature_c", TEMPERATURE_LOW, TEMPERATURE_HIGH)),
        ("precipitation_non_negative", "precipitation_mm", below("precipitation_mm", 0.0)),
        ("wind_speed_non_negative", "wind_speed_kmh", below("wind_speed_kmh", 0.0)),
    ]

WARN_AFTER = dt.timedelta(hours=2)
ERROR_AFTER = dt.timedelta(hours=24)


def reading_failure_counts(staged: DataFrame) -> DataFrame:
    """(check, column, failures) for the seven reading checks, one scan."""
    checks = reading_checks()
    wide = staged.agg(*[F.count_if(p).alias(f"c{i}") for i, (_, _, p) in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(F.lit(check).alias("check"), F.lit(col).alias("column"), F.col(f"c{i}").cast("bigint").alias("failures"))
            for i, (check, col, _) in enumerate(checks)
        ]
    )
    return wide.select(F.inline(rows))


def place_failure_counts(places: DataFrame) -> DataFrame:
    """(check, column, failures) for the four place checks; 'unique' counts
    repeated values, not rows."""
    not_null = places.agg(
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"nn_{c}") for c in REQUIRED_PLACE_COLUMNS]
    )
    rows = not_null.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit("not_null").alias("check"), F.lit(c).alias("column"), F.col(f"nn_{c}").alias("failures"))
                    for c in REQUIRED_PLACE_COLUMNS
                ]
            )
        )
    )
    for c in UNIQUE_PLACE_COLUMNS:
        repeated = repeated_values(places, c).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
        rows = rows.unionByName(repeated.select(F.lit("unique").alias("check"), F.lit(c).alias("column"), "failures"))
    return rows


def report(staged: DataFrame, places: DataFrame) -> DataFrame:
    """Eleven rows (check, relation, column, failures, status)."""
    readings = reading_failure_counts(staged).withColumn("relation", F.lit("stg_weather"))
    place = place_failure_counts(places).withColumn("relation", F.lit("stg_cities"))
    both = readings.unionByName(place)
    return both.select("check", "relation", "column", "failures", pass_or_fail(F.col("failures")).alias("status"))


def totals(checks: DataFrame) -> DataFrame:
    """One row over a report: checks run, checks that failed, their failures,
    and the exit status that tells a scheduler about them."""
    counts = checks.agg(
        F.count(F.lit(1)).cast("bigint").alias("checks"),
        F.count_if(F.col("status") == "fail").cast("bigint").alias("failed_checks"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )
    return counts.withColumn("exit_status", (F.col("failed_checks") > 0).cast("int"))


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables.


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_readings(tables.raw_weather(spark, source_dir))


def _places(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_places(tables.locations(spark, source_dir))


def check_not_null_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged readings missing a required value, once per missing column."""
    return null_rows(_staged(spark, source_dir), REQUIRED_READING_COLUMNS)


def check_not_null_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places without an id or a name, once per missing column."""
    return null_rows(_places(spark, source_dir), REQUIRED_PLACE_COLUMNS)


def check_unique_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place ids and names occurring in more than one row."""
    places = _places(spark, source_dir)
    out = None
    for c in UNIQUE_PLACE_COLUMNS:
        rep = repeated_values(places, c).select(
            F.lit(c).alias("column"), F.col(c).cast("string").alias("value"), F.col("n").cast("bigint")
        )
        out = rep if out is None else out.unionByName(rep)
    return out


def check_temperature_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings below -90 or above 60 degrees (NaN fails)."""
    return _staged(spark, source_dir).where(outside("temperature_c", TEMPERATURE_LOW, TEMPERATURE_HIGH))


def check_precipitation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings with negative precipitation."""
    return _staged(spark, source_dir).where(below("precipitation_mm", 0.0))


def check_wind_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings with negative wind speed."""
    return _staged(spark, source_dir).where(below("wind_speed_kmh", 0.0))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All eleven checks with their failure counts."""
    return report(_staged(spark, source_dir), _places(spark, source_dir))


def source_freshness(
    spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Freshness of the raw table from its newest ``loaded_at``.  ``as_of``
    defaults to the current UTC time."""
    now = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return freshness(tables.raw_weather(spark, source_dir), "loaded_at", now, WARN_AFTER, ERROR_AFTER)


def run_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """All checks as one command: how many ran and failed, and its exit status."""
    return totals(quality_report(spark, source_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).

_STAGED = f"({STAGED_READINGS_SQL}) s"
_PLACES = "(SELECT id AS city_id, name AS city_name, country AS country_code, latitude, longitude, timezone FROM locations) p"

CHECK_NOT_NULL_READINGS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", * FROM {_STAGED} WHERE {c} IS NULL" for c in REQUIRED_READING_COLUMNS
)
CHECK_NOT_NULL_LOCATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", * FROM {_PLACES} WHERE {c} IS NULL" for c in REQUIRED_PLACE_COLUMNS
)
CHECK_UNIQUE_LOCATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n "
    f"FROM {_PLACES} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for c in UNIQUE_PLACE_COLUMNS
)
CHECK_TEMPERATURE_RANGE_SQL = f"SELECT * FROM {_STAGED} WHERE temperature_c < -90 OR temperature_c > 60"
CHECK_PRECIPITATION_SQL = f"SELECT * FROM {_STAGED} WHERE precipitation_mm < 0"
CHECK_WIND_SPEED_SQL = f"SELECT * FROM {_STAGED} WHERE wind_speed_kmh < 0"

_READING_COUNTS = " UNION ALL ".join(
    [
        f"SELECT 'not_null' AS \"check\", 'stg_weather' AS relation, '{c}' AS \"column\", "
        f"(SELECT count(*) FROM {_STAGED} WHERE {c} IS NULL) AS failures"
        for c in REQUIRED_READING_COLUMNS
    ]
    + [
        f"SELECT 'temperature_range', 'stg_weather', 'temperature_c', (SELECT count(*) FROM ({CHECK_TEMPERATURE_RANGE_SQL}))",
        f"SELECT 'precipitation_non_negative', 'stg_weather', 'precipitation_mm', (SELECT count(*) FROM ({CHECK_PRECIPITATION_SQL}))",
        f"SELECT 'wind_speed_non_negative', 'stg_weather', 'wind_speed_kmh', (SELECT count(*) FROM ({CHECK_WIND_SPEED_SQL}))",
    ]
    + [
        f"SELECT 'not_null', 'stg_cities', '{c}', (SELECT count(*) FROM {_PLACES} WHERE {c} IS NULL)"
        for c in REQUIRED_PLACE_COLUMNS
    ]
    + [
        f"SELECT 'unique', 'stg_cities', '{c}', (SELECT count(*) FROM (SELECT {c} FROM {_PLACES} "
        f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"
        for c in UNIQUE_PLACE_COLUMNS
    ]
)
QUALITY_REPORT_SQL = f"""
SELECT "check", relation, "column", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ({_READING_COUNTS}) r"""

RUN_CHECKS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS checks, CAST(count(*) FILTER (WHERE status = 'fail') AS BIGINT) AS failed_checks,
       CAST(sum(failures) AS BIGINT) AS failures, CAST(bool_or(status = 'fail') AS INTEGER) AS exit_status
FROM ({QUALITY_REPORT_SQL}) q"""
