"""Daily summaries: prompt text from daily statistics and batch text
generation with a model supplied by the caller.

Generation runs in an iterator pandas UDF: one backend is built per task (a
model is loaded once, not per row) and prompts arrive in Arrow batches.  A
NULL prompt gives a NULL reply without a call.  The UDF is marked
nondeterministic, and callers should write its output before using it twice
so a retried task or a second action does not generate again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Optional

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoframe.functions.casts import local_date
from meteoframe.functions.exact import LARGEST_DECIMAL
from meteoframe.functions.text import tenths_text
from meteoframe.operators.windows import null_safe_join
from meteoframe.session import ship_by_value
from meteoframe.sources import versions
from meteoframe.plans.fact import FACT_SQL, fact_from_source
from meteoframe.plans.marts import DAILY_COLUMNS

# A backend maps one prompt to one reply; a factory builds a backend on an
# executor (for example by loading a model).
Backend = Callable[[str], str]
BackendFactory = Callable[[], Backend]

PROMPT_PREFIX = "Summarize this weather in one sentence: "


SUMMARIES = (
    "city_name string, weather_date date, avg_temp double, max_temp double, min_temp double, "
    "total_precip double, avg_wind double, ai_summary string"
)

# Prompt statistic -> (aggregate, source column).
_PROMPT_PARTS = [
    ("AvgTemp", "avg", "temperature_c", "C"),
    ("MaxTemp", "max", "temperature_c", "C"),
    ("MinTemp", "min", "temperature_c", "C"),
    ("Precipitation", "sum", "precipitation_mm", "mm"),
    ("AvgWind", "avg", "wind_speed_kmh", "kmh"),
]


def _exact(fn: str, column: str) -> list[Column]:
    """Aggregates for one prompt number: means and totals are summed as
    decimals (exact and independent of row order, so a value on a rounding
    tie always rounds the same way), values from 1e18 on as doubles beside
    them; NaN is tracked apart."""
    x = F.col(column)
    name = f"_{fn}_{column}"
    if fn in ("max", "min"):
        return [getattr(F, fn)(x).alias(name)]
    return [
        F.sum(F.when(F.abs(x) < LARGEST_DECIMAL, x.cast("decimal(28,10)"))).alias(f"{name}_sum"),
        F.sum(F.when(~F.isnan(x) & (F.abs(x) >= LARGEST_DECIMAL), x)).alias(f"{name}_rest"),
        F.count(x).alias(f"{name}_n"),
        F.count_if(F.isnan(x)).alias(f"{name}_nan"),
    ]


def prompt_aggregates() -> list[Column]:
    """Aggregates a grouped place-day needs for :func:`prompt_from_aggregates`."""
    return [a for _, fn, col, _ in _PROMPT_PARTS for a in _exact(fn, col)]


def _number_text(fn: str, column: str) -> Column:
    name = f"_{fn}_{column}"
    if fn in ("max", "min"):
        return tenths_text(name)
    total, n, nan = F.col(f"{name}_sum"), F.col(f"{name}_n"), F.col(f"{name}_nan")
    value = total if fn == "sum" else total / n
    # NULL unless some values were too large for the decimals.
    large = F.coalesce(total.cast("double"), F.lit(0.0)) + F.col(f"{name}_rest")
    large = large if fn == "sum" else F.try_divide(large, n)
    text = F.when(large.isNotNull(), tenths_text(large)).otherwise(value.try_cast("decimal(38,1)").cast("string"))
    return F.when(nan > 0, F.lit("NaN")).when(n > 0, text)


def prompt_from_aggregates() -> Column:
    """The request text for one place-day; NULL if any part is NULL."""
    parts = [F.lit(PROMPT_PREFIX + "City="), F.col("city_name"), F.lit(", Date="), F.col("weather_date").cast("string")]
    for label, fn, column, unit in _PROMPT_PARTS:
        parts += [F.lit(f", {label}="), _number_text(fn, column), F.lit(unit)]
    return F.concat(*parts)


def daily_with_prompts(fact: DataFrame) -> DataFrame:
    """Daily statistics plus ``prompt`` in one grouped aggregation."""
    g = fact.groupBy("city_name", local_date("measured_at").alias("weather_date")).agg(
        F.avg("temperature_c").alias("avg_temp"),
        F.max("temperature_c").alias("max_temp"),
        F.min("temperature_c").alias("min_temp"),
        F.sum("precipitation_mm").alias("total_precip"),
        F.avg("wind_speed_kmh").alias("avg_wind"),
        *prompt_aggregates(),
    )
    return g.select("city_name", "weather_date", *DAILY_COLUMNS, prompt_from_aggregates().alias("prompt"))


def complete(df: DataFrame, prompt_col: str, backend_factory: BackendFactory, out_col: str = "reply") -> DataFrame:
    """Add ``out_col``: the backend's reply to each prompt (NULL prompts give
    NULL without a call)."""

    @F.pandas_udf("string")
    def generate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        backend = backend_factory()
        for prompts in batches:
            yield prompts.map(lambda p: None if p is None else backend(p))

    ship_by_value(backend_factory)
    return df.withColumn(out_col, generate.asNondeterministic()(F.col(prompt_col)))


def summarize_days(fact: DataFrame, backend_factory: Optional[BackendFactory]) -> DataFrame:
    """Daily statistics with ``ai_summary`` from the backend (NULL without one)."""
    prompted = daily_with_prompts(fact)
    if backend_factory is None:
        out = prompted.withColumn("ai_summary", F.lit(None).cast("string"))
    else:
        out = complete(prompted, "prompt", backend_factory, "ai_summary")
    return out.select("city_name", "weather_date", *DAILY_COLUMNS, "ai_summary")


SUMMARY_KEY = ["city_name", "weather_date"]


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily summaries."""
    return versions.read(spark, path, T.StructType.fromDDL(SUMMARIES))


def update_summaries(spark: SparkSession, path: str, fact: DataFrame, gained: DataFrame, backend_factory: Optional[BackendFactory]) -> int:
    """Bring the summaries stored at ``path`` (made when missing) up to date and
    return how many place-days were summarized.

    ``gained`` are the rows that came into ``fact`` since the last update.  Only
    their place-days are computed again and sent to the model, each once; the
    replies are stored before anything else reads them.  All other rows stay.
    """
    days = gained.select("city_name", local_date("measured_at").alias("weather_date")).distinct()
    changed = null_safe_join(fact.withColumn("weather_date", local_date("measured_at")), days, SUMMARY_KEY, "left_semi")
    return versions.merge(summarize_days(changed, backend_factory), path, SUMMARY_KEY, "weather_date", "weather_date")


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables.


def daily_summary_prompts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prompt for every place-day of the daily statistics."""
    return daily_with_prompts(fact_from_source(spark, source_dir)).select("city_name", "weather_date", "prompt")


def daily_summary(
    spark: SparkSession, source_dir: str, backend_factory: BackendFactory
) -> DataFrame:
    """Daily statistics with a generated one-sentence summary."""
    return summarize_days(fact_from_source(spark, source_dir), backend_factory)


def complete_prompts(
    spark: SparkSession, source_dir: str, backend_factory: BackendFactory
) -> DataFrame:
    """Replies of the backend to every daily prompt (NULL prompts skipped)."""
    return complete(daily_summary_prompts(spark, source_dir), "prompt", backend_factory, "reply")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _tenths_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN 'NaN' ELSE CAST(CAST(round({c}, 1) AS DECIMAL(38,1)) AS VARCHAR) END"


def _exact_sql(fn: str, c: str) -> str:
    # Exact tenths with 128-bit integers: S = sum * 1e10, D = n * 1e10 (or 1e10
    # for a total); round(10 * S / D) half away from zero, printed as 'i.d'.
    s_int = f"CAST(sum(CASE WHEN NOT isnan({c}) THEN CAST({c} AS DECIMAL(38,10)) END) * 10000000000 AS HUGEINT)"
    d_int = "CAST(10000000000 AS HUGEINT)" if fn == "sum" else f"(CAST(count({c}) AS HUGEINT) * 10000000000)"
    q = f"(sign({s_int}) * ((abs({s_int}) * 20 + {d_int}) // (2 * {d_int})))"
    text = f"(CASE WHEN {q} < 0 THEN '-' ELSE '' END || CAST(abs({q}) // 10 AS VARCHAR) || '.' || CAST(abs({q}) % 10 AS VARCHAR))"
    return (
        f"CASE WHEN count(*) FILTER (WHERE isnan({c})) > 0 THEN 'NaN' "
        f"WHEN count({c}) > 0 THEN {text} END"
    )


DAILY_SUMMARY_PROMPTS_SQL = f"""
SELECT city_name, weather_date,
  '{PROMPT_PREFIX}City=' || city_name || ', Date=' || strftime(weather_date, '%Y-%m-%d')
  || ', AvgTemp=' || avg_temp || 'C, MaxTemp=' || {_tenths_sql('max_temp')}
  || 'C, MinTemp=' || {_tenths_sql('min_temp')} || 'C, Precipitation=' || total_precip
  || 'mm, AvgWind=' || avg_wind || 'kmh' AS prompt
FROM (SELECT city_name, CAST(measured_at AS DATE) AS weather_date,
        {_exact_sql('avg', 'temperature_c')} AS avg_temp, max(temperature_c) AS max_temp,
        min(temperature_c) AS min_temp, {_exact_sql('sum', 'precipitation_mm')} AS total_precip,
        {_exact_sql('avg', 'wind_speed_kmh')} AS avg_wind
      FROM ({FACT_SQL}) f GROUP BY city_name, CAST(measured_at AS DATE)) d"""
