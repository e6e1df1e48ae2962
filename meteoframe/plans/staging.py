"""Staging: typed readings and places from the landed text.

Staging is a pure projection -- no row is dropped, duplicates stay -- so it
runs inside the scan's whole-stage-codegen span and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.casts import NUMBER_PATTERN, TIMESTAMP_PATTERN, safe_double, safe_timestamp, safe_whole
from meteoframe.sources import schemas, tables
from meteoframe.sources.sinks import publish_view, workspace, write_table

# Staged column -> (raw column, cast) for the nine typed columns.
TYPED_COLUMNS = {
    "latitude": ("latitude", safe_double),
    "longitude": ("longitude", safe_double),
    "measured_at": ("timestamp", safe_timestamp),
    "temperature_c": ("temperature_2m", safe_double),
    "relative_humidity_pct": ("relative_humidity_2m", safe_whole),
    "precipitation_mm": ("precipitation", safe_double),
    "weather_code": ("weather_code", safe_whole),
    "wind_speed_kmh": ("wind_speed_10m", safe_double),
    "wind_direction_deg": ("wind_direction_10m", safe_whole),
}


def stage_readings(raw: DataFrame) -> DataFrame:
    """One typed row per raw row; unparseable values become NULL."""
    cols = []
    for name in schemas.STAGED_COLUMNS:
        if name in TYPED_COLUMNS:
            source, cast = TYPED_COLUMNS[name]
            cols.append(cast(source).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def stage_places(locations: DataFrame) -> DataFrame:
    """Configured places renamed to the staged place columns, values as given."""
    return locations.select(
        F.col("id").alias("city_id"),
        F.col("name").alias("city_name"),
        F.col("country").alias("country_code"),
        "latitude",
        "longitude",
        "timezone",
    )


def cast_profile(raw: DataFrame) -> DataFrame:
    """Per typed column: raw NULLs, the text 'None', other unparseable text and
    NaN results.  One pass over the raw table, then an unpivot of 9 rows."""
    aggs = []
    for staged, (source, cast) in TYPED_COLUMNS.items():
        value = cast(source)
        raw_col = F.col(source)
        aggs += [
            F.count_if(raw_col.isNull()).alias(f"{staged}__raw_null"),
            F.count_if(raw_col == "None").alias(f"{staged}__none_text"),
            F.count_if(raw_col.isNotNull() & (raw_col != "None") & value.isNull()).alias(
                f"{staged}__unparsed"
            ),
            F.count_if(F.isnan(value) if staged != "measured_at" else F.lit(False)).alias(
                f"{staged}__nan_values"
            ),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(staged).alias("column"),
                *[
                    F.col(f"{staged}__{m}").cast("bigint").alias(m)
                    for m in ("raw_null", "none_text", "unparsed", "nan_values")
                ],
            )
            for staged in TYPED_COLUMNS
        ]
    )
    return wide.select(F.inline(rows))


# --------------------------------------------------------------------------
# --------------------------------------------------------------------------
# Named views.  A catalog keeps a view as SQL text, so the casts are stated in
# SQL as well; RAW_PATH stands for the raw table's folder.

_NUMBER = f"trim(RAW) RLIKE r'{NUMBER_PATTERN}'"
_VIEW_CASTS = {
    safe_double: f"CASE WHEN {_NUMBER} THEN try_cast(trim(RAW) AS DOUBLE) WHEN lower(trim(RAW)) = 'nan' THEN double('NaN') END",
    safe_whole: f"CASE WHEN {_NUMBER} THEN try_cast(try_cast(trim(RAW) AS DECIMAL(38,0)) AS BIGINT) END",
    safe_timestamp: f"CASE WHEN RAW RLIKE r'{TIMESTAMP_PATTERN}' THEN try_cast(RAW AS TIMESTAMP_NTZ) END",
}


def _view_column(name: str) -> str:
    source, cast = TYPED_COLUMNS.get(name, (name, None))
    return f"{_VIEW_CASTS[cast].replace('RAW', f'`{source}`')} AS {name}" if cast else name


STAGED_VIEW = f"SELECT {', '.join(map(_view_column, schemas.STAGED_COLUMNS))} FROM parquet.`RAW_PATH`"
PLACES_VIEW = (
    "SELECT id AS city_id, name AS city_name, country AS country_code, latitude, longitude, timezone "
    "FROM parquet.`LOCATIONS_PATH`"
)


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables.


def stage_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged readings, published as the view ``stg_weather``.

    The view is defined over the raw table's path, so rows appended to the raw
    table later appear on the next read.
    """
    staged = stage_readings(tables.raw_weather(spark, source_dir))
    return publish_view(staged, "stg_weather")


def load_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Configured places read with a declared schema (failing on bad rows),
    staged and published as the view ``stg_cities``."""
    seed = tables.load_seed(
        spark, tables.table_path(spark, source_dir, "locations"), schemas.LOCATIONS
    )
    return publish_view(stage_places(seed), "stg_cities")


def load_condition_codes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The condition code list, read with a declared schema and written in full
    as the reference table ``weather_codes``."""
    seed = tables.load_seed(
        spark, tables.table_path(spark, source_dir, "weather_codes"), schemas.WEATHER_CODES
    )
    path = f"{output_dir or workspace(spark, 'weather_codes')}/weather_codes"
    write_table(seed, path)
    return tables.read_table(spark, path, schemas.WEATHER_CODES)


def raw_cast_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many raw values each staging cast found missing or unreadable."""
    return cast_profile(tables.raw_weather(spark, source_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the staged readings, used by the tests as an
# independent statement of the staging rules.

_NUMBER_SQL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _double_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '{_NUMBER_SQL}') THEN CAST(trim({c}) AS DOUBLE) "
        f"WHEN lower(trim({c})) = 'nan' THEN CAST('NaN' AS DOUBLE) END"
    )


def _whole_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '{_NUMBER_SQL}') "
        f"THEN TRY_CAST(round(TRY_CAST(trim({c}) AS DOUBLE)) AS BIGINT) END"
    )


def _time_sql(c: str) -> str:
    t = f"replace({c}, 'T', ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}(:\\d{{2}})?') "
        f"THEN TRY_CAST({t} AS TIMESTAMP) END"
    )


STAGED_READINGS_SQL = f"""
SELECT city_name,
       {_double_sql('latitude')} AS latitude,
       {_double_sql('longitude')} AS longitude,
       timezone,
       {_time_sql('"timestamp"')} AS measured_at,
       {_double_sql('temperature_2m')} AS temperature_c,
       {_whole_sql('relative_humidity_2m')} AS relative_humidity_pct,
       {_double_sql('precipitation')} AS precipitation_mm,
       {_whole_sql('weather_code')} AS weather_code,
       {_double_sql('wind_speed_10m')} AS wind_speed_kmh,
       {_whole_sql('wind_direction_10m')} AS wind_direction_deg,
       loaded_at
FROM raw_weather
"""

STAGE_OBSERVATIONS_SQL = STAGED_READINGS_SQL
