"""Marts over the observation fact: statistics, rankings, daily summaries
and rolling trends.

Aggregates are grouped aggregations (partial aggregation map-side, so a place
with a large share of the rows costs one partial row per task).  Trends use
the block windows of :mod:`meteoframe.operators.windows` so no place's history
has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions.casts import local_date
from meteoframe.functions.exact import as_decimal, beyond_decimal, decimal_sum, exact_avg, exact_sum, finish_mean, nan_count, rest_sum, whole
from meteoframe.operators.ranking import with_ranks
from meteoframe.operators.windows import Rolling, dealt_out, null_safe_join, positions, rolling_rows, rolling_time
from meteoframe.plans.fact import FACT_SQL, LATEST_LOADS_SQL, fact_from_source, latest_loads
from meteoframe.sources.sinks import workspace, write_table

CITY_STAT_COLUMNS = [
    "avg_temperature_c",
    "max_temperature_c",
    "min_temperature_c",
    "avg_wind_speed_kmh",
    "max_wind_speed_kmh",
    "avg_precipitation_mm",
    "total_precipitation_mm",
]

# Rank name -> (statistic, descending).
RANKS = {
    "rank_warmest": ("avg_temperature_c", True),
    "rank_coldest": ("avg_temperature_c", False),
    "rank_windiest": ("avg_wind_speed_kmh", True),
    "rank_wettest": ("total_precipitation_mm", True),
}

DAILY_COLUMNS = ["avg_temp", "max_temp", "min_temp", "total_precip", "avg_wind"]


def city_statistics(fact: DataFrame) -> DataFrame:
    """Seven statistics per place name over all rows given.  Means and totals
    are exact (order-independent), so equal statistics rank as ties."""
    return fact.groupBy("city_name").agg(
        exact_avg("temperature_c").alias("avg_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.min("temperature_c").alias("min_temperature_c"),
        exact_avg("wind_speed_kmh").alias("avg_wind_speed_kmh"),
        F.max("wind_speed_kmh").alias("max_wind_speed_kmh"),
        exact_avg("precipitation_mm").alias("avg_precipitation_mm"),
        exact_sum("precipitation_mm").alias("total_precipitation_mm"),
    )


def rank_cities(stats: DataFrame) -> DataFrame:
    """Four dense ranks over the per-name statistics."""
    return with_ranks(stats, RANKS)


def daily_statistics(fact: DataFrame) -> DataFrame:
    """Five statistics per place name and local date of ``measured_at``
    (exact means and totals)."""
    return fact.groupBy("city_name", local_date("measured_at").alias("weather_date")).agg(
        exact_avg("temperature_c").alias("avg_temp"),
        F.max("temperature_c").alias("max_temp"),
        F.min("temperature_c").alias("min_temp"),
        exact_sum("precipitation_mm").alias("total_precip"),
        exact_avg("wind_speed_kmh").alias("avg_wind"),
    )


TREND_COLUMNS = [
    "weather_id",
    "city_name",
    "measured_at",
    "temperature_c",
    "temperature_previous_hour_c",
    "temperature_change_c",
    "temperature_24h_avg_c",
    "temperature_overall_avg_c",
    "precipitation_mm",
    "precipitation_24h_sum_mm",
    "wind_speed_kmh",
    "wind_speed_24h_max_kmh",
    "relative_humidity_pct",
    "temperature_7d_avg_c",
]

# Sort order inside a place name: time (NULL last), load time, then the other
# columns, so only identical rows stay tied.
_TIE_BREAK = [
    "weather_id",
    "latitude",
    "longitude",
    "timezone",
    "temperature_c",
    "relative_humidity_pct",
    "precipitation_mm",
    "weather_code",
    "wind_speed_kmh",
    "wind_direction_deg",
]


def trend_order():
    return [
        F.col("measured_at").asc_nulls_last(),
        F.col("loaded_at").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in _TIE_BREAK],
    ]


TREND_MEASURES = [
    Rolling("temperature_previous_hour_c", "lag", "temperature_c", 1),
    Rolling("temperature_24h_avg_c", "avg", "temperature_c", 23),
    Rolling("precipitation_24h_sum_mm", "sum", "precipitation_mm", 23),
    Rolling("wind_speed_24h_max_kmh", "max", "wind_speed_kmh", 23),
    Rolling("temperature_7d_avg_c", "avg", "temperature_c", 167),
]

#: Most rows of a place name whose history is windowed in one piece.
WHOLE_ROWS = 1 << 18


def trends(fact: DataFrame, whole_rows: int = WHOLE_ROWS, buckets: int = 0) -> DataFrame:
    """Per-row trend measures per place name over row-count frames.

    Names with up to ``whole_rows`` rows are windowed whole, so their rows are
    shuffled once.  The others, at most one for every ``whole_rows`` rows of the
    fact, are cut into blocks.  ``buckets`` is the number of folders, by hash of
    the name, that the result is written into (see :func:`dealt_out`).
    """
    sizes = fact.groupBy("city_name").agg(F.count(F.lit(1)).alias("_n_rows"))
    # The few names of large places are listed once, for both sides of the cut.
    cut_names = F.collect_list(F.when(F.col("_n_rows") > whole_rows, F.struct("city_name", "_n_rows")))
    n_rows, names = sizes.agg(F.coalesce(F.sum("_n_rows"), F.lit(0)), cut_names).first()
    n_large = sum(size for _, size in names)
    large = F.broadcast(fact.sparkSession.createDataFrame([(name,) for name, _ in names], "city_name string"))
    small = null_safe_join(fact, large, ["city_name"], "left_anti")
    rolled = [
        _rolled_whole(dealt_out(small, n_rows - n_large, "city_name", buckets=buckets)),
        _rolled_in_blocks(null_safe_join(fact, large, ["city_name"], "left_semi"), n_large),
    ]
    change = (F.col("temperature_c") - F.col("temperature_previous_hour_c")).alias("temperature_change_c")
    small, cut = [rows.select("*", change).select(*TREND_COLUMNS) for rows in rolled]
    return small.unionByName(cut)


def _rolled_whole(fact: DataFrame) -> DataFrame:
    """Trend measures with the whole history of a place name in one task."""
    ordered, every = Window.partitionBy("city_name").orderBy(*trend_order()), Window.partitionBy("city_name")
    t = F.col("temperature_c")
    rolled = fact.select("*", *[m.over(ordered).alias(m.name) for m in TREND_MEASURES])
    total = whole(decimal_sum(t).over(every), rest_sum(t).over(every))
    mean = finish_mean(total, F.count(t).over(every), nan_count(t).over(every))
    return rolled.withColumn("temperature_overall_avg_c", mean)


def _rolled_in_blocks(fact: DataFrame, n_rows: int) -> DataFrame:
    """Trend measures of ``n_rows`` rows with no place name's history in one task.

    Rows are positioned per name (identical rows collapsed, pieces of one
    place-hour) and windowed in blocks with a halo of 167 rows.  The name's overall mean comes from the
    small per-piece table built for the numbering, so the fact is not scanned
    again for it.
    """
    t = F.col("temperature_c")
    positioned = positions(
        fact,
        ["city_name"],
        "measured_at",
        trend_order(),
        piece_aggs=(
            F.sum(as_decimal(t) * F.col("_copies").cast("decimal(11,0)")).alias("_t_sum"),
            F.sum(beyond_decimal(t) * F.col("_copies")).alias("_t_rest"),
            F.sum(F.when(t.isNotNull(), F.col("_copies"))).alias("_t_n"),
            F.sum(F.when(F.isnan(t), F.col("_copies"))).alias("_t_nan"),
        ),
        group_values={
            "temperature_overall_avg_c": lambda w: finish_mean(
                whole(F.sum("_t_sum").over(w), F.sum("_t_rest").over(w)), F.sum("_t_n").over(w), F.coalesce(F.sum("_t_nan").over(w), F.lit(0))
            )
        },
    )
    return rolling_rows(positioned, ["city_name"], TREND_MEASURES, n_rows=n_rows)


TIME_TREND_COLUMNS = [
    "weather_id",
    "city_name",
    "measured_at",
    "temperature_c",
    "readings_24h",
    "temperature_24h_avg_c",
    "precipitation_24h_sum_mm",
    "wind_speed_24h_max_kmh",
    "temperature_7d_avg_c",
]

HOUR = 3600


def trends_by_time(latest: DataFrame) -> DataFrame:
    """Rolling measures over wall-clock frames (t - 24 h, t] and (t - 168 h, t]
    per place name; gaps shorten frames."""
    rolled = rolling_time(
        latest,
        ["city_name"],
        "measured_at",
        [
            Rolling("readings_24h", "count", "measured_at", 24 * HOUR),
            Rolling("temperature_24h_avg_c", "avg", "temperature_c", 24 * HOUR),
            Rolling("precipitation_24h_sum_mm", "sum", "precipitation_mm", 24 * HOUR),
            Rolling("wind_speed_24h_max_kmh", "max", "wind_speed_kmh", 24 * HOUR),
            Rolling("temperature_7d_avg_c", "avg", "temperature_c", 168 * HOUR),
        ],
    )
    return rolled.select(*TIME_TREND_COLUMNS).withColumn("readings_24h", F.col("readings_24h").cast("bigint"))


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables.


def city_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-name statistics over all loads."""
    return city_statistics(fact_from_source(spark, source_dir))


def city_rankings(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-name statistics and ranks, written in full as ``mart_city_rankings``."""
    path = f"{output_dir or workspace(spark, 'city_rankings')}/mart_city_rankings"
    write_table(rank_cities(city_statistics(fact_from_source(spark, source_dir))), path)
    return spark.read.parquet(path)


def city_rankings_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rankings over only the latest load of each place-hour."""
    return rank_cities(city_statistics(latest_loads(fact_from_source(spark, source_dir))))


def warmest_cities_top(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Names whose warmth rank is at most ``k`` (ties kept)."""
    ranked = rank_cities(city_statistics(fact_from_source(spark, source_dir)))
    return ranked.where(F.col("rank_warmest") <= k).select("city_name", "avg_temperature_c", "rank_warmest")


def daily_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-name, per-local-day statistics over all loads."""
    return daily_statistics(fact_from_source(spark, source_dir))


def daily_stats_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-name, per-local-day statistics over latest loads only."""
    return daily_statistics(latest_loads(fact_from_source(spark, source_dir)))


def weather_trends(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Trend measures on every fact row, written in full as ``mart_weather_trends``."""
    path = f"{output_dir or workspace(spark, 'weather_trends')}/mart_weather_trends"
    write_table(trends(fact_from_source(spark, source_dir)), path)
    return spark.read.parquet(path)


def weather_trends_by_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wall-clock rolling measures over the latest loads."""
    return trends_by_time(latest_loads(fact_from_source(spark, source_dir)))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).

_FACT = f"({FACT_SQL}) f"
_LATEST = f"({LATEST_LOADS_SQL}) f"


def _exact_sql(fn: str, c: str) -> str:
    total = f"sum(CASE WHEN NOT isnan({c}) THEN CAST({c} AS DECIMAL(38,8)) END)"
    value = f"CAST({total} AS DOUBLE)" if fn == "sum" else f"CAST({total} AS DOUBLE) / count({c})"
    return f"CASE WHEN count(*) FILTER (WHERE isnan({c})) > 0 THEN CAST('NaN' AS DOUBLE) ELSE {value} END"


def _city_stats_sql(src: str) -> str:
    return f"""
SELECT city_name,
       {_exact_sql('avg', 'temperature_c')} AS avg_temperature_c,
       max(temperature_c) AS max_temperature_c,
       min(temperature_c) AS min_temperature_c,
       {_exact_sql('avg', 'wind_speed_kmh')} AS avg_wind_speed_kmh,
       max(wind_speed_kmh) AS max_wind_speed_kmh,
       {_exact_sql('avg', 'precipitation_mm')} AS avg_precipitation_mm,
       {_exact_sql('sum', 'precipitation_mm')} AS total_precipitation_mm
FROM {src} GROUP BY city_name"""


def _rankings_sql(src: str) -> str:
    return f"""
SELECT *,
  CAST(dense_rank() OVER (ORDER BY avg_temperature_c DESC NULLS FIRST) AS BIGINT) AS rank_warmest,
  CAST(dense_rank() OVER (ORDER BY avg_temperature_c ASC NULLS LAST) AS BIGINT) AS rank_coldest,
  CAST(dense_rank() OVER (ORDER BY avg_wind_speed_kmh DESC NULLS FIRST) AS BIGINT) AS rank_windiest,
  CAST(dense_rank() OVER (ORDER BY total_precipitation_mm DESC NULLS FIRST) AS BIGINT) AS rank_wettest
FROM ({_city_stats_sql(src)}) s"""


def _daily_sql(src: str) -> str:
    return f"""
SELECT city_name, CAST(measured_at AS DATE) AS weather_date,
       {_exact_sql('avg', 'temperature_c')} AS avg_temp, max(temperature_c) AS max_temp,
       min(temperature_c) AS min_temp, {_exact_sql('sum', 'precipitation_mm')} AS total_precip,
       {_exact_sql('avg', 'wind_speed_kmh')} AS avg_wind
FROM {src} GROUP BY city_name, CAST(measured_at AS DATE)"""


CITY_STATS_SQL = _city_stats_sql(_FACT)
CITY_RANKINGS_SQL = _rankings_sql(_FACT)
CITY_RANKINGS_LATEST_SQL = _rankings_sql(_LATEST)
WARMEST_CITIES_TOP_SQL = f"""
SELECT city_name, avg_temperature_c, rank_warmest FROM ({CITY_RANKINGS_SQL}) r WHERE rank_warmest <= 5"""
DAILY_STATS_SQL = _daily_sql(_FACT)
DAILY_STATS_LATEST_SQL = _daily_sql(_LATEST)

_TREND_ORDER = (
    "measured_at ASC NULLS LAST, loaded_at ASC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in _TIE_BREAK)
)

WEATHER_TRENDS_SQL = f"""
WITH w AS (
  SELECT *,
    lag(temperature_c) OVER o AS temperature_previous_hour_c,
    avg(temperature_c) OVER (o ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS temperature_24h_avg_c,
    avg(temperature_c) OVER (PARTITION BY city_name) AS temperature_overall_avg_c,
    sum(precipitation_mm) OVER (o ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS precipitation_24h_sum_mm,
    max(wind_speed_kmh) OVER (o ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS wind_speed_24h_max_kmh,
    avg(temperature_c) OVER (o ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS temperature_7d_avg_c
  FROM {_FACT}
  WINDOW o AS (PARTITION BY city_name ORDER BY {_TREND_ORDER})
)
SELECT weather_id, city_name, measured_at, temperature_c, temperature_previous_hour_c,
       temperature_c - temperature_previous_hour_c AS temperature_change_c,
       temperature_24h_avg_c, temperature_overall_avg_c, precipitation_mm,
       precipitation_24h_sum_mm, wind_speed_kmh, wind_speed_24h_max_kmh,
       relative_humidity_pct, temperature_7d_avg_c
FROM w"""

WEATHER_TRENDS_BY_TIME_SQL = f"""
SELECT weather_id, city_name, measured_at, temperature_c,
  CAST(count(*) OVER (o RANGE BETWEEN INTERVAL '86399 seconds' PRECEDING AND CURRENT ROW) AS BIGINT) AS readings_24h,
  avg(temperature_c) OVER (o RANGE BETWEEN INTERVAL '86399 seconds' PRECEDING AND CURRENT ROW) AS temperature_24h_avg_c,
  sum(precipitation_mm) OVER (o RANGE BETWEEN INTERVAL '86399 seconds' PRECEDING AND CURRENT ROW) AS precipitation_24h_sum_mm,
  max(wind_speed_kmh) OVER (o RANGE BETWEEN INTERVAL '86399 seconds' PRECEDING AND CURRENT ROW) AS wind_speed_24h_max_kmh,
  avg(temperature_c) OVER (o RANGE BETWEEN INTERVAL '604799 seconds' PRECEDING AND CURRENT ROW) AS temperature_7d_avg_c
FROM {_LATEST}
WINDOW o AS (PARTITION BY city_name ORDER BY measured_at)"""
