"""Declared schemas of every input table and of the staged relations.

Inputs are always read with these schemas: nothing is inferred, so a file with
other column types fails fast instead of silently changing the results.
"""

from pyspark.sql import types as T

RAW_WEATHER = T.StructType(
    [
        T.StructField("city_name", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("temperature_2m", T.StringType()),
        T.StructField("relative_humidity_2m", T.StringType()),
        T.StructField("precipitation", T.StringType()),
        T.StructField("weather_code", T.StringType()),
        T.StructField("wind_speed_10m", T.StringType()),
        T.StructField("wind_direction_10m", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

LOCATIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
    ]
)

WEATHER_CODES = T.StructType(
    [
        T.StructField("code", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

CODE_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_at", T.TimestampNTZType()),
        T.StructField("code", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

# The seven parallel arrays of a reply's ``hourly`` object, in landing order.
HOURLY_ARRAYS = [
    "time",
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "weather_code",
    "wind_speed_10m",
    "wind_direction_10m",
]

# The six variables requested from the weather service, in request order.
HOURLY_VARIABLES = [
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "weather_code",
    "wind_speed_10m",
    "wind_direction_10m",
]

STAGED_COLUMNS = [
    "city_name",
    "latitude",
    "longitude",
    "timezone",
    "measured_at",
    "temperature_c",
    "relative_humidity_pct",
    "precipitation_mm",
    "weather_code",
    "wind_speed_kmh",
    "wind_direction_deg",
    "loaded_at",
]

FACT_COLUMNS = ["weather_id"] + STAGED_COLUMNS

RAW_TEXT_COLUMNS = [f.name for f in RAW_WEATHER.fields if f.name != "loaded_at"]

RECORD_SOURCE = "OPEN-METEO"
