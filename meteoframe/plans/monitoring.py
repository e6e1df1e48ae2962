"""Monitoring of the landed readings: reloads, lateness, gaps and cheap
volume estimates.  All are grouped aggregations (partial aggregation first);
none needs a place's history in one task except where noted.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.plans.fact import FACT_SQL, LATEST_LOADS_SQL, fact_from_source, latest_loads
from meteoframe.plans.staging import STAGED_READINGS_SQL, stage_readings
from meteoframe.sources import tables

# Relative standard deviation for HyperLogLog++ distinct counts; 5 standard
# deviations stay inside a 5% error bound.
APPROX_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.05, 0.50, 0.95]


def region_zones(spark: SparkSession) -> DataFrame:
    """IANA zone names known to the Python tz database (a fixed list of a few
    hundred names), as a one-column table.  Entries that name no zone, and the
    one alias that the JVM does not know, are left out."""
    names = sorted(zoneinfo.available_timezones() - {"Factory", "localtime", "posixrules", "ROC"})
    return spark.createDataFrame([(z,) for z in names], "timezone string")


def reload_profile(fact: DataFrame) -> DataFrame:
    """Per (weather_id, city_name): loads, distinct temperatures, first and
    last loaded temperature and the spread."""
    t = F.col("temperature_c")
    first = F.min(F.struct(F.col("loaded_at"), t.isNull(), t)).alias("_first")
    last = F.max(F.struct(F.col("loaded_at"), t.isNotNull(), t)).alias("_last")
    g = fact.where(F.col("measured_at").isNotNull()).groupBy("weather_id", "city_name").agg(
        F.min("measured_at").alias("measured_at"),
        F.count(F.lit(1)).alias("loads"),
        F.count_distinct(t).alias("distinct_temperatures"),
        first,
        last,
        (F.max(t) - F.min(t)).alias("temperature_spread_c"),
    )
    return g.select(
        "weather_id", "city_name", "measured_at",
        F.col("loads").cast("bigint"), F.col("distinct_temperatures").cast("bigint"),
        F.col("_first.temperature_c").alias("first_temperature_c"),
        F.col("_last.temperature_c").alias("last_temperature_c"),
        "temperature_spread_c",
    )


def lateness(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Per place name: readings, readings loaded over 24 hours after their
    UTC instant, and the largest lateness in hours."""
    valid = staged.where(F.col("measured_at").isNotNull()).join(F.broadcast(zones), "timezone", "left_semi")
    instant = F.convert_timezone(F.col("timezone"), F.lit("UTC"), F.col("measured_at"))
    hours = F.timestamp_diff("MICROSECOND", instant, F.col("loaded_at")) / 3.6e9
    return valid.withColumn("_late", hours).groupBy("city_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.count_if(F.col("_late") > 24).cast("bigint").alias("late_readings"),
        F.max("_late").cast("double").alias("max_lateness_hours"),
    )


def gaps(staged: DataFrame) -> DataFrame:
    """Per (name, latitude, longitude): first and last hour, distinct hours
    present and hourly slots in between without a reading.

    Repeated loads collapse first (one row per place-hour), so the window
    over a place holds its distinct hours only.
    """
    keys = ["city_name", "latitude", "longitude"]
    hours = staged.where(F.col("measured_at").isNotNull()).select(*keys, "measured_at").distinct()
    w = Window.partitionBy(*keys)
    first = F.min("measured_at").over(w)
    on_grid = F.timestamp_diff("SECOND", first, F.col("measured_at")) % 3600 == 0
    marked = hours.select(*keys, "measured_at", first.alias("_first"), on_grid.alias("_on_grid"))
    g = marked.groupBy(*keys).agg(
        F.min("measured_at").alias("first_hour"),
        F.max("measured_at").alias("last_hour"),
        F.count(F.lit(1)).alias("hours_present"),
        F.count_if("_on_grid").alias("_covered"),
    )
    slots = F.timestamp_diff("HOUR", F.col("first_hour"), F.col("last_hour")) + 1
    return g.select(
        *keys, "first_hour", "last_hour", F.col("hours_present").cast("bigint"),
        (slots - F.col("_covered")).cast("bigint").alias("hours_missing"),
    )


def approx_hours(staged: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct non-NULL hours per name (HyperLogLog++ sketch)."""
    return staged.groupBy("city_name").agg(
        F.approx_count_distinct("measured_at", rsd).cast("bigint").alias("approx_hours")
    )


def approx_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th temperature percentiles per name over
    non-NULL, non-NaN values (Greenwald-Khanna summaries merged per name)."""
    t = F.col("temperature_c")
    q = fact.where(t.isNotNull() & ~F.isnan(t)).groupBy("city_name").agg(
        F.percentile_approx(t, QUANTILES, accuracy).alias("_q")
    )
    return q.select("city_name", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p05", "p50", "p95"])])


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables.


def forecast_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each place-hour was reloaded and how its temperature moved."""
    return reload_profile(fact_from_source(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings loaded more than a day after their hour, per name."""
    staged = stage_readings(tables.raw_weather(spark, source_dir))
    return lateness(staged, region_zones(spark))


def coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last hour and missing hours per place."""
    return gaps(stage_readings(tables.raw_weather(spark, source_dir)))


def approx_city_hour_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cheap distinct-hour counts per name for volume monitoring."""
    return approx_hours(stage_readings(tables.raw_weather(spark, source_dir)))


def approx_temperature_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate temperature percentiles per name."""
    return approx_quantiles(fact_from_source(spark, source_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).

FORECAST_REVISIONS_SQL = f"""
SELECT weather_id, city_name, min(measured_at) AS measured_at,
  CAST(count(*) AS BIGINT) AS loads,
  CAST(count(DISTINCT temperature_c) AS BIGINT) AS distinct_temperatures,
  arg_min({{'t': temperature_c}}, (loaded_at, temperature_c IS NULL, temperature_c)).t AS first_temperature_c,
  arg_max({{'t': temperature_c}}, (loaded_at, temperature_c IS NOT NULL, temperature_c)).t AS last_temperature_c,
  max(temperature_c) - min(temperature_c) AS temperature_spread_c
FROM ({FACT_SQL}) f WHERE measured_at IS NOT NULL
GROUP BY weather_id, city_name"""

COVERAGE_GAPS_SQL = f"""
WITH h AS (SELECT DISTINCT city_name, latitude, longitude, measured_at
           FROM ({STAGED_READINGS_SQL}) s WHERE measured_at IS NOT NULL),
g AS (SELECT city_name, latitude, longitude, min(measured_at) AS first_hour,
             max(measured_at) AS last_hour, count(*) AS hours_present
      FROM h GROUP BY ALL)
SELECT g.city_name, g.latitude, g.longitude, first_hour, last_hour,
  CAST(hours_present AS BIGINT) AS hours_present,
  CAST(date_diff('hour', first_hour, last_hour) + 1
       - (SELECT count(*) FROM h WHERE h.city_name IS NOT DISTINCT FROM g.city_name
            AND h.latitude IS NOT DISTINCT FROM g.latitude AND h.longitude IS NOT DISTINCT FROM g.longitude
            AND date_diff('second', first_hour, h.measured_at) % 3600 = 0) AS BIGINT) AS hours_missing
FROM g"""


# --------------------------------------------------------------------------
# Landing and coverage monitoring.

HOURS_PER_DAY = 24


def batch_profile(staged: DataFrame) -> DataFrame:
    """One row per load batch (``loaded_at``): rows, place names, place-hours
    (distinct place and parsed time, NULL coordinates counting as values),
    the measurement time span, rows whose time did not parse, and repeated
    rows (rows minus distinct rows), to spot cut-short, doubled or late loads.

    Identical rows are first collapsed with their multiplicity, so a large
    batch is reduced by partial aggregation before the per-batch grouping.
    """
    counted = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.groupBy("loaded_at").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count_distinct("city_name").cast("bigint").alias("places"),
        F.count_distinct(
            F.when(F.col("measured_at").isNotNull(), F.struct("city_name", "latitude", "longitude", "measured_at"))
        ).cast("bigint").alias("place_hours"),
        F.min("measured_at").alias("first_measured_at"),
        F.max("measured_at").alias("last_measured_at"),
        F.sum(F.when(F.col("measured_at").isNull(), F.col("_copies")).otherwise(0)).cast("bigint").alias("unparsed_times"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def completeness(latest: DataFrame) -> DataFrame:
    """Per place (name, latitude, longitude) and local day of the latest
    loads: distinct wall-clock hours present, their share of 24, and hours
    whose latest temperature is missing (NULL or NaN)."""
    hours = latest.groupBy("city_name", "latitude", "longitude", "measured_at").agg(
        F.max(F.col("temperature_c").isNull() | F.isnan("temperature_c")).alias("_missing")
    )
    g = hours.groupBy("city_name", "latitude", "longitude", F.to_date("measured_at").alias("weather_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("hours_present"),
        F.count_if("_missing").cast("bigint").alias("hours_without_temperature"),
    )
    return g.withColumn("share_present", F.col("hours_present") / F.lit(float(HOURS_PER_DAY)))


def load_batch_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every load batch of the raw table."""
    return batch_profile(stage_readings(tables.raw_weather(spark, source_dir)))


def daily_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours present per place and local day over the latest loads."""
    return completeness(latest_loads(fact_from_source(spark, source_dir)))


LOAD_BATCH_PROFILE_SQL = f"""
SELECT loaded_at, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT city_name) AS BIGINT) AS places,
  CAST(count(DISTINCT (city_name, latitude, longitude, measured_at)) FILTER (WHERE measured_at IS NOT NULL) AS BIGINT) AS place_hours,
  min(measured_at) AS first_measured_at, max(measured_at) AS last_measured_at,
  CAST(count(*) FILTER (WHERE measured_at IS NULL) AS BIGINT) AS unparsed_times,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({STAGED_READINGS_SQL}) d WHERE d.loaded_at IS NOT DISTINCT FROM s.loaded_at)) AS BIGINT) AS repeated_rows
FROM ({STAGED_READINGS_SQL}) s GROUP BY loaded_at"""

DAILY_COMPLETENESS_SQL = f"""
SELECT city_name, latitude, longitude, CAST(measured_at AS DATE) AS weather_date,
  CAST(count(*) AS BIGINT) AS hours_present,
  CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS hours_without_temperature,
  count(*) / 24.0 AS share_present
FROM (SELECT city_name, latitude, longitude, measured_at,
        bool_or(temperature_c IS NULL OR isnan(temperature_c)) AS missing
      FROM ({LATEST_LOADS_SQL}) l GROUP BY ALL) h
GROUP BY city_name, latitude, longitude, CAST(measured_at AS DATE)"""


# --------------------------------------------------------------------------
# Forecast skill.


def skill(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Per place name and whole days of lead time: how far forecasts (rows
    loaded before their hour began, in UTC) were from the final value of the
    same place-hour (its latest load since the hour began; among ties the
    largest value).  Hours without such a load have no final value yet.

    Columns: forecasts, mean absolute error, mean error (bias) and the
    largest absolute error, over forecasts and finals that are both numbers.
    """
    t = F.col("temperature_c")
    valid = fact.where(F.col("measured_at").isNotNull()).join(F.broadcast(zones), "timezone", "left_semi")
    instant = F.convert_timezone(F.col("timezone"), F.lit("UTC"), F.col("measured_at"))
    finals = valid.where(F.col("loaded_at") >= instant).groupBy("weather_id").agg(
        F.max(F.struct(F.col("loaded_at"), t.isNotNull(), t)).alias("_final")
    ).select("weather_id", F.col("_final.temperature_c").alias("_final_t"))
    lead = F.timestamp_diff("MICROSECOND", F.col("loaded_at"), instant) / 3.6e9
    forecasts = valid.withColumn("_lead", lead).where(F.col("_lead") > 0)
    paired = forecasts.join(finals, "weather_id").where(
        t.isNotNull() & ~F.isnan(t) & F.col("_final_t").isNotNull() & ~F.isnan("_final_t")
    )
    err = t - F.col("_final_t")
    return paired.groupBy("city_name", F.floor(F.col("_lead") / 24).cast("bigint").alias("lead_days")).agg(
        F.count(F.lit(1)).cast("bigint").alias("forecasts"),
        F.avg(F.abs(err)).alias("mean_abs_error_c"),
        F.avg(err).alias("bias_c"),
        F.max(F.abs(err)).alias("max_abs_error_c"),
    )


def forecast_skill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast error against the final loaded value, by place and lead days."""
    return skill(fact_from_source(spark, source_dir), region_zones(spark))
