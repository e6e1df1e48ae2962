"""Jobs without reference SQL, checked against their laws or plain Python."""

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from meteoframe.plans import history, jobs, staging, summary, vault
from meteoframe.plans.staging import TYPED_COLUMNS, stage_readings
from meteoframe.plans.fact import fact_from_source, read_fact, write_fact
from meteoframe.sources import schemas, tables, versions

ARRAYS = schemas.HOURLY_ARRAYS


def test_cast_profile_law(spark, odd_dir):
    prof = {r["column"]: r for r in staging.raw_cast_profile(spark, odd_dir).collect()}
    assert list(prof) == list(TYPED_COLUMNS)
    staged = stage_readings(tables.raw_weather(spark, odd_dir))
    nulls = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in TYPED_COLUMNS]).first()
    for c, r in prof.items():
        assert r["raw_null"] + r["none_text"] + r["unparsed"] == nulls[c]


def _python_flatten(replies: pd.DataFrame):
    rows, fails = [], {}
    for r in replies.itertuples():
        if pd.isna(r.status) or r.status != 200:
            fails[r.request_id] = "http"
            continue
        try:
            doc = json.loads(r.body) if r.body is not None else None
            if doc is None:
                raise ValueError("no body")
        except ValueError:
            fails[r.request_id] = "parse"
            continue
        h = doc.get("hourly") if isinstance(doc, dict) else None
        if not isinstance(h, dict) or any(not isinstance(h.get(a), list) for a in ARRAYS):
            fails[r.request_id] = "shape"
            continue
        for i, vals in enumerate(zip(*[h[a] for a in ARRAYS])):
            rows.append((r.request_id, i, r.city_name, str(r.latitude), str(r.longitude), r.timezone, vals[0], *[str(v) for v in vals[1:]]))
    return rows, fails


def test_rejected_reads_are_reported(spark, small_dir, scratch):
    hist = history.snapshot_conditions(spark, small_dir, scratch)
    rejected = spark.read.parquet(f"{scratch}/rejected_reads").collect()
    snaps = tables.code_snapshots(spark, small_dir)
    bad = snaps.groupBy("snapshot_at").agg(F.count("*").alias("n"), F.count_distinct("code").alias("d")).where("n > d").count()
    assert len(rejected) == bad
    open_versions = hist.where(F.col("valid_to").isNull()).groupBy("code").count().where("count > 1").count()
    assert open_versions == 0


def test_null_prompt_skips_backend(spark):
    def factory():
        def reply(prompt):
            # A made-up model for the test: it only echoes the city.
            if prompt is None:
                raise AssertionError("called with NULL")
            return prompt.split("City=")[1].split(",")[0]

        return reply

    df = spark.createDataFrame([("a", "…City=Ash, Date=…"), ("b", None)], "k string, prompt string")
    out = {r["k"]: r["reply"] for r in summary.complete(df, "prompt", factory).collect()}
    assert out == {"a": "Ash", "b": None}


def test_prompt_null_when_a_part_is_null(spark):
    fact = spark.createDataFrame(
        [("P", dt.datetime(2025, 1, 1, h), 1.0, None, 2.0) for h in range(3)],
        "city_name string, measured_at timestamp_ntz, temperature_c double, precipitation_mm double, wind_speed_kmh double",
    )
    row = summary.daily_with_prompts(fact).first()
    assert row["total_precip"] is None and row["prompt"] is None


def test_refresh_counts(spark, small_dir, scratch):
    report = {r["relation"]: r["n_rows"] for r in jobs.refresh(spark, small_dir, scratch).collect()}
    raw_rows = tables.raw_weather(spark, small_dir).count()
    assert report["stg_weather"] == report["mart_weather_current"] == report["mart_weather_trends"] == raw_rows
    assert report["quality_report"] == 11
    assert report["stg_cities"] == tables.locations(spark, small_dir).count()
    assert set(report) == {
        "stg_cities", "weather_codes", "stg_weather", "mart_weather_current", "mart_weather_trends",
        "mart_city_rankings", "mart_weather_summary", "hub_city", "hub_weather_condition",
        "link_city_condition", "quality_report",
    }


def test_prompt_counts_values_of_any_size(spark):
    # Made-up readings.
    schema = "city_name string, measured_at timestamp_ntz, temperature_c double, precipitation_mm double, wind_speed_kmh double"
    when = dt.datetime(2025, 1, 1)
    fact = spark.createDataFrame([("Ash", when, 1.0, 1e30, 3e40), ("Ash", when, 2.0, 1e30, 1.0), ("Elm", when, 1.0, 0.25, 3.0)], schema)
    prompts = {r["city_name"]: r["prompt"] for r in summary.daily_with_prompts(fact).collect()}
    number = lambda label: float(prompts["Ash"].split(f"{label}=")[1].split("mm")[0].split("kmh")[0])
    assert (number("Precipitation"), number("AvgWind")) == (2e30, 1.5e40)
    assert prompts["Elm"].endswith("AvgTemp=1.0C, MaxTemp=1.0C, MinTemp=1.0C, Precipitation=0.3mm, AvgWind=3.0kmh")


VAULT = (vault.city_hub, vault.condition_hub, vault.city_condition_link)


def test_refresh_reads_the_readings_once_for_the_vault(spark, small_dir, scratch, monkeypatch):
    plans = []

    def noted(build):
        def wrapper(staged, as_of=None):
            out = build(staged, as_of)
            plans.append(out._jdf.queryExecution().executedPlan().toString())
            return out

        return wrapper

    for build in VAULT:
        monkeypatch.setattr(vault, build.__name__, noted(build))
    jobs.refresh(spark, small_dir, scratch)
    assert len(plans) == 3 and all("InMemoryTableScan" in plan for plan in plans)


def test_vault_from_observed_rows_equals_vault_from_readings(spark):
    # Made-up readings with repeated rows, no name, no code, NaN and both zeros.
    at = dt.datetime(2025, 1, 1)
    rows = [
        ("Ash", "0.0", "1.0", "3", at), ("Ash", "-0.0", "1.0", "3", at + dt.timedelta(hours=1)), ("Ash", "nan", "1.0", None, at),
        (None, None, None, "3", at), (None, None, None, "3", at), ("Elm", "2.0", "1.0", "x", None),
    ]
    raw = spark.createDataFrame(
        [(name, lat, long, "UTC", "2025-01-01T00:00", "1.5", "50", "0.0", code, "3.0", "90", when) for name, lat, long, code, when in rows],
        schemas.RAW_WEATHER,
    )
    for readings in (raw, raw.where("loaded_at IS NULL"), raw.limit(0)):
        staged = stage_readings(readings)
        for build in VAULT:
            assert_same_rows(spark_rows(build(vault.observed(staged))), spark_rows(build(staged)))


def test_refresh_of_empty_tables_and_a_second_refresh(spark, small_dir, scratch):
    for name, schema in (("raw_weather", schemas.RAW_WEATHER), ("locations", schemas.LOCATIONS), ("weather_codes", schemas.WEATHER_CODES)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/empty/{name}")
    report = {r["relation"]: r["n_rows"] for r in jobs.refresh(spark, f"{scratch}/empty", f"{scratch}/w").collect()}
    assert report.pop("quality_report") == 11 and set(report.values()) == {0}
    first, second = [jobs.refresh(spark, small_dir, f"{scratch}/w").collect() for _ in range(2)]
    assert first == second


def test_stored_rows_are_dropped_after_a_failure(spark, small_dir, scratch, monkeypatch):
    # Rows kept from a failed run would hide what other sessions add to the tables.
    monkeypatch.setattr(jobs, "update_fact_table", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.refresh(spark, small_dir, scratch)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_new_loads_are_read_once(spark, small_dir, scratch, monkeypatch):
    raw = tables.raw_weather(spark, small_dir)
    *_, last, before, newest = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    fact_path, plans, update = f"{scratch}/fact", [], jobs.update_fact_table
    write_fact(fact_from_source(spark, small_dir).where(F.col("loaded_at") <= F.lit(last).cast("timestamp_ntz")), fact_path)
    known = read_fact(spark, fact_path).count()

    def noted(session, path, batch, **options):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        return update(session, path, batch, **options)

    monkeypatch.setattr(jobs, "update_fact_table", noted)
    for _ in range(2):
        jobs.apply_new_loads(spark, tables.table_path(spark, small_dir, "raw_weather"), fact_path)
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)
    assert versions.applied(versions.entries(spark, fact_path)) == {t.isoformat(timespec="microseconds") for t in (before, newest)}
    assert read_fact(spark, fact_path).count() >= known
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
