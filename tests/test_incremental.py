"""Incremental fact runs: replay, resume, lookback and late arrivals."""

import datetime as dt
import zoneinfo

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from meteoframe.plans import incremental, monitoring
from meteoframe.plans.fact import fact_from_source, read_fact, write_fact
from meteoframe.plans.staging import stage_readings
from meteoframe.sources import tables


def test_replay_resumes_without_repeats(spark, small_dir, scratch):
    keyed = fact_from_source(spark, small_dir)
    full = incremental.replay_hourly(spark, keyed, f"{scratch}/full")
    middle = keyed.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    incremental.replay_hourly(spark, keyed.where(F.col("loaded_at") < middle), f"{scratch}/parts")
    resumed = incremental.replay_hourly(spark, keyed, f"{scratch}/parts")
    again = incremental.replay_hourly(spark, keyed, f"{scratch}/parts")
    assert_same_rows(spark_rows(resumed), spark_rows(full))
    assert again.count() == full.count()


def test_replay_never_admits_at_or_below_mark(spark, small_dir):
    keyed = fact_from_source(spark, small_dir)
    admitted = incremental.replay_admissions(keyed)
    per_batch = keyed.groupBy(F.date_trunc("hour", "loaded_at").alias("b")).agg(F.max("measured_at").alias("m"))
    rows = admitted.withColumn("b", F.date_trunc("hour", "loaded_at")).join(per_batch.withColumnRenamed("b", "pb"), F.col("pb") < F.col("b"))
    bad = rows.groupBy("weather_id", "loaded_at", "measured_at", "b").agg(F.max("m").alias("mark")).where(F.col("measured_at") <= F.col("mark"))
    assert bad.count() == 0


def test_update_fact_table_lookback_is_idempotent(spark, small_dir, scratch):
    keyed = fact_from_source(spark, small_dir)
    cut = keyed.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    path = f"{scratch}/fact"
    write_fact(keyed.where(F.col("loaded_at") < cut), path)
    batch = keyed.where(F.col("loaded_at") >= cut)
    incremental.update_fact_table(spark, path, batch, lookback="48 hours")
    once = spark_rows(read_fact(spark, path))
    incremental.update_fact_table(spark, path, batch, lookback="48 hours")
    assert_same_rows(spark_rows(read_fact(spark, path)), once)


def test_update_fact_table_leaves_fact_when_nothing_admitted(spark, small_dir, scratch):
    keyed = fact_from_source(spark, small_dir)
    path = f"{scratch}/fact"
    write_fact(keyed, path)
    before = spark_rows(read_fact(spark, path))
    old = keyed.where(F.col("measured_at") < F.lit("2025-01-02").cast("timestamp_ntz"))
    assert incremental.update_fact_table(spark, path, old) == 0
    assert_same_rows(spark_rows(read_fact(spark, path)), before)


def _instant(local, zone):
    z = zoneinfo.ZoneInfo(zone)
    return local.replace(tzinfo=z, fold=0).astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_late_arrivals_against_python(spark, small_dir):
    staged = stage_readings(tables.raw_weather(spark, small_dir)).where(F.col("measured_at").isNotNull())
    expected = {}
    for r in staged.select("city_name", "timezone", "measured_at", "loaded_at").collect():
        try:
            zoneinfo.ZoneInfo(r["timezone"])
        except Exception:
            continue
        hours = (r["loaded_at"] - _instant(r["measured_at"], r["timezone"])).total_seconds() / 3600
        n, late, worst = expected.get(r["city_name"], (0, 0, None))
        expected[r["city_name"]] = (n + 1, late + (hours > 24), hours if worst is None else max(worst, hours))
    got = {r["city_name"]: (r["readings"], r["late_readings"], r["max_lateness_hours"]) for r in monitoring.late_arrivals(spark, small_dir).collect()}
    assert got.keys() == expected.keys()
    for k, (n, late, worst) in expected.items():
        assert got[k][:2] == (n, late) and abs(got[k][2] - worst) < 1e-9


def test_approximate_counts_within_bounds(spark, small_dir):
    staged = stage_readings(tables.raw_weather(spark, small_dir))
    exact = {r[0]: r[1] for r in staged.groupBy("city_name").agg(F.count_distinct("measured_at")).collect()}
    approx = {r[0]: r[1] for r in monitoring.approx_city_hour_counts(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approximate_quantiles_rank_error(spark, small_dir):
    fact = fact_from_source(spark, small_dir)
    values = {}
    for r in fact.select("city_name", "temperature_c").collect():
        t = r["temperature_c"]
        if t is not None and t == t:
            values.setdefault(r["city_name"], []).append(t)
    got = {r["city_name"]: r for r in monitoring.approx_temperature_quantiles(spark, small_dir).collect()}
    assert got.keys() == values.keys()
    for city, vs in values.items():
        n = len(vs)
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            v = got[city][col]
            assert v in vs
            assert sum(x < v for x in vs) < (q + 0.01) * n + 1
            assert sum(x <= v for x in vs) >= (q - 0.01) * n


def test_forecast_skill_against_python(spark, small_dir):
    fact_rows = fact_from_source(spark, small_dir).where(F.col("measured_at").isNotNull()).collect()
    finals = {}
    for r in fact_rows:
        t = r["temperature_c"]
        if _instant(r["measured_at"], r["timezone"]) > r["loaded_at"]:
            continue
        key = (r["loaded_at"], t is not None, t if t is not None else float("-inf"))
        if r["weather_id"] not in finals or key > finals[r["weather_id"]][0]:
            finals[r["weather_id"]] = (key, t)
    groups = {}
    for r in fact_rows:
        try:
            zoneinfo.ZoneInfo(r["timezone"])
        except Exception:
            continue
        lead = (_instant(r["measured_at"], r["timezone"]) - r["loaded_at"]).total_seconds() / 3600
        t, final = r["temperature_c"], finals.get(r["weather_id"], (None, None))[1]
        if lead <= 0 or t is None or final is None or t != t or final != final:
            continue
        groups.setdefault((r["city_name"], int(lead // 24)), []).append(t - final)
    got = {(r["city_name"], r["lead_days"]): r for r in monitoring.forecast_skill(spark, small_dir).collect()}
    assert got.keys() == groups.keys()
    for k, errs in groups.items():
        r = got[k]
        assert r["forecasts"] == len(errs)
        assert abs(r["mean_abs_error_c"] - sum(abs(e) for e in errs) / len(errs)) < 1e-9
        assert abs(r["bias_c"] - sum(errs) / len(errs)) < 1e-9
        assert abs(r["max_abs_error_c"] - max(abs(e) for e in errs)) < 1e-9
