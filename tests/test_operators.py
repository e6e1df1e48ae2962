"""Edge cases of the generic operators, with hand-built rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from meteoframe.operators import windows
from meteoframe.operators.incremental import admit_newer, latest_per_key, upsert
from meteoframe.operators.quality import below, freshness, null_rows, outside, repeated_values
from meteoframe.operators.ranking import with_ranks
from meteoframe.operators.scd2 import apply_read, history_from_reads
from meteoframe.operators.windows import Rolling, positions, rolling_rows, rolling_time
from meteoframe.plans.fact import keyed_readings
from meteoframe.plans.marts import trends
from meteoframe.sources import schemas

T0 = dt.datetime(2025, 1, 1)


def _hours(n):
    return [T0 + dt.timedelta(hours=i) for i in range(n)]


def _roll(spark, values, block_rows=8192, times=None, chunk_rows=1024):
    times = times or _hours(len(values))
    df = spark.createDataFrame([("c", t, v) for t, v in zip(times, values)], "g string, t timestamp_ntz, v double")
    positioned = positions(df, ["g"], "t", [F.col("t").asc_nulls_last(), F.col("v").asc_nulls_last()])
    out = rolling_rows(
        positioned,
        ["g"],
        [
            Rolling("prev", "lag", "v", 1),
            Rolling("avg24", "avg", "v", 23),
            Rolling("sum24", "sum", "v", 23),
            Rolling("max24", "max", "v", 23),
            Rolling("avg168", "avg", "v", 167),
        ],
        block_rows=block_rows,
        chunk_rows=chunk_rows,
    )
    return [r.asDict() for r in out.orderBy("_pos").collect()]


def test_rolling_rows_example(spark):
    rows = _roll(spark, [10.0, 12.0, None, 20.0])
    assert [r["prev"] for r in rows] == [None, 10.0, 12.0, None]
    assert [r["avg24"] for r in rows] == [10.0, 11.0, 11.0, 14.0]


def test_rolling_rows_long_frames(spark):
    values = [float(i) for i in range(1, 171)]
    for block, chunk in ((8192, 1024), (336, 8), (340, 16), (400, 1)):
        last = _roll(spark, values, block_rows=block, chunk_rows=chunk)[-1]
        assert last["avg24"] == 158.5 and last["sum24"] == 3804 and last["max24"] == 170
        assert last["avg168"] == 86.5


def test_rolling_rows_blocks_match_single_window(spark):
    values = [float((i * 37) % 101) for i in range(1000)]
    small = _roll(spark, values, block_rows=336)
    big = _roll(spark, values, block_rows=1 << 20)
    assert small == big


def test_rolling_rows_many_copies(spark):
    # One hour loaded many times with identical rows, plus ordinary hours.
    times = [T0] * 3000 + _hours(40)
    values = [5.0] * 3000 + [float(i) for i in range(40)]
    chunked = _roll(spark, values, block_rows=512, times=times, chunk_rows=64)
    plain = _roll(spark, values, block_rows=1 << 20, times=times)
    assert len(chunked) == len(plain) == 3040
    key = lambda r: (r["_pos"],)
    strip = lambda rows: [{k: v for k, v in r.items()} for r in sorted(rows, key=key)]
    assert strip(chunked) == strip(plain)


def test_rolling_time_gaps_shorten_frames(spark):
    times = [T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=30), T0 + dt.timedelta(hours=31)]
    df = spark.createDataFrame([("c", t, float(i)) for i, t in enumerate(times)], "g string, t timestamp_ntz, v double")
    out = rolling_time(df, ["g"], "t", [Rolling("n", "count", "t", 24 * 3600), Rolling("a", "avg", "v", 24 * 3600)], block_seconds=48 * 3600)
    rows = sorted((r["t"], r["n"], r["a"]) for r in out.collect())
    assert [(n, a) for _, n, a in rows] == [(1, 0.0), (2, 0.5), (1, 2.0), (2, 2.5)]


def test_ranks_null_highest(spark):
    df = spark.createDataFrame([("a", 20.0), ("b", 20.0), ("c", 10.0), ("d", None)], "n string, m double")
    ranked = with_ranks(df, {"w": ("m", True), "k": ("m", False)})
    out = {r["n"]: (r["w"], r["k"]) for r in ranked.collect()}
    assert out == {"a": (2, 2), "b": (2, 2), "c": (3, 1), "d": (1, 3)}


def test_ranks_match_a_sorted_list(spark):
    rows = [(f"n{i}", float((i * 7919) % 997) if i % 13 else None) for i in range(3000)]
    rows += [("nan1", float("nan")), ("nan2", float("nan"))]
    df = spark.createDataFrame(rows, "n string, m double")
    ranks = {"w": ("m", True), "k": ("m", False)}
    found = {r["n"]: (r["w"], r["k"]) for r in with_ranks(df, ranks).collect()}
    order = lambda m: (2, 0.0) if m is None else (1, 0.0) if m != m else (0, m)
    place = {value: i for i, value in enumerate(sorted({order(m) for _, m in rows}), 1)}
    assert found == {n: (len(place) + 1 - place[order(m)], place[order(m)]) for n, m in rows}


def test_upsert_example(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")
    assert sorted(upsert(target, batch, ["k"]).collect()) == [("a", 1), ("b", 3), ("c", 4)]
    twice = upsert(upsert(target, batch, ["k"]), batch, ["k"])
    assert sorted(twice.collect()) == [("a", 1), ("b", 3), ("c", 4)]


def test_admit_global_and_per_key(spark):
    ts = lambda h: T0 + dt.timedelta(hours=h)
    target = spark.createDataFrame([("A", ts(23)), ("B", ts(5))], "city string, t timestamp_ntz")
    batch = spark.createDataFrame([("B", ts(6)), ("A", ts(24)), ("C", None), ("B", None)], "city string, t timestamp_ntz")
    glob = sorted(r["city"] for r in admit_newer(target, batch, "t").collect())
    assert glob == ["A"]
    per = sorted((r["city"], r["t"]) for r in admit_newer(target, batch, "t", by=["city"]).collect())
    assert per == [("A", ts(24)), ("B", ts(6)), ("C", None)]


def test_admit_edges(spark):
    ts = lambda h: T0 + dt.timedelta(hours=h)
    batch = spark.createDataFrame([(ts(9),), (ts(10),), (ts(11),), (None,)], "t timestamp_ntz")
    target = spark.createDataFrame([(ts(10),)], "t timestamp_ntz")
    assert [r["t"] for r in admit_newer(target, batch, "t").collect()] == [ts(11)]
    empty = spark.createDataFrame([], "t timestamp_ntz")
    assert admit_newer(empty, batch, "t").count() == 4
    only_null = spark.createDataFrame([(None,)], "t timestamp_ntz")
    assert admit_newer(only_null, batch, "t").count() == 3
    looked = sorted(r["t"] for r in admit_newer(target, batch, "t", lookback="1 hours").collect())
    assert looked == [ts(10), ts(11)]


def test_latest_per_key(spark):
    df = spark.createDataFrame(
        [("k", 1, "x"), ("k", 2, "y"), ("k", 2, "y"), ("k", 2, "z"), ("j", 1, "w")], "k string, v int, s string"
    )
    assert sorted(latest_per_key(df, ["k"], "v").collect()) == [("j", 1, "w"), ("k", 2, "y"), ("k", 2, "z")]


def test_scd2_two_reads(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    reads = spark.createDataFrame(
        [(t1, 1, "x"), (t1, 2, "y"), (t1, 3, None), (t1, 4, "z"), (t2, 1, "x"), (t2, 2, "w"), (t2, 3, "v"), (t2, 5, "u")],
        "at timestamp_ntz, code bigint, d string",
    )
    hist = history_from_reads(reads, "code", ["d"], "at").collect()
    assert len(hist) == 7
    by = {}
    for r in hist:
        by.setdefault(r["code"], []).append((r["valid_from"], r["valid_to"], r["d"]))
    assert sorted(by[2]) == [(t1, t2, "y"), (t2, None, "w")]
    assert sorted(by[3]) == [(t1, t2, None), (t2, None, "v")]
    assert by[1] == [(t1, None, "x")] and by[4] == [(t1, None, "z")] and by[5] == [(t2, None, "u")]
    # The single-step form gives the same history.
    first = reads.where(F.col("at") == t1).drop("at")
    second = reads.where(F.col("at") == t2).drop("at")
    step = apply_read(apply_read(None, first, "code", ["d"], t1), second, "code", ["d"], t2)
    assert sorted(map(tuple, step.collect()), key=str) == sorted(map(tuple, hist), key=str)


def test_scd2_rejects_repeated_key(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    reads = spark.createDataFrame(
        [(t1, 1, "x"), (t2, 1, "y"), (t2, 1, "z"), (t2, None, "n")], "at timestamp_ntz, code bigint, d string"
    )
    hist = history_from_reads(reads, "code", ["d"], "at").collect()
    assert [(r["code"], r["d"], r["valid_to"]) for r in hist] == [(1, "x", None)]
    again = apply_read(apply_read(None, reads.where(F.col("at") == t1).drop("at"), "code", ["d"], t1), reads.where(F.col("at") == t2).drop("at"), "code", ["d"], t2)
    assert [(r["code"], r["d"]) for r in again.collect()] == [(1, "x")]


def test_quality_checks(spark):
    df = spark.createDataFrame([(-90.1,), (-90.0,), (60.0,), (60.1,), (None,), (float("nan"),)], "t double")
    bad = [r["t"] for r in df.where(outside("t", -90, 60)).collect()]
    assert bad[:2] == [-90.1, 60.1] and math.isnan(bad[2]) and len(bad) == 3
    p = spark.createDataFrame([(-0.1,), (0.0,), (None,), (float("nan"),)], "p double")
    assert [r["p"] for r in p.where(below("p", 0.0)).collect()] == [-0.1]
    u = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "v int")
    assert [tuple(r) for r in repeated_values(u, "v").collect()] == [(1, 2)]
    n = spark.createDataFrame([(None, None), ("a", None), ("b", 1)], "a string, b int")
    assert sorted(r["column"] for r in null_rows(n, ["a", "b"]).collect()) == ["a", "b", "b"]


def test_freshness_thresholds(spark):
    as_of = dt.datetime(2026, 1, 1, 12)
    cases = [(dt.timedelta(hours=2), "pass"), (dt.timedelta(hours=2, seconds=1), "warn"),
             (dt.timedelta(hours=24), "warn"), (dt.timedelta(hours=24, seconds=1), "error")]
    for age, status in cases:
        df = spark.createDataFrame([(as_of - age,)], "loaded_at timestamp_ntz")
        r = freshness(df, "loaded_at", as_of, dt.timedelta(hours=2), dt.timedelta(hours=24)).first()
        assert r["status"] == status and r["age_seconds"] == age.total_seconds()
    empty = spark.createDataFrame([], "loaded_at timestamp_ntz")
    r = freshness(empty, "loaded_at", as_of, dt.timedelta(hours=2), dt.timedelta(hours=24)).first()
    assert r["status"] == "error" and r["max_loaded_at"] is None and r["age_seconds"] is None


def test_snapshot_once_replay_and_rejection(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    codes = spark.createDataFrame([(0, "clear", "clear"), (61, "rain", "rain"), (45, None, "fog")], "code bigint, d string, c string")
    first = apply_read(None, codes, "code", ["d", "c"], t1)
    again = apply_read(first, codes, "code", ["d", "c"], t2)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)
    assert {r["valid_to"] for r in first.collect()} == {None}
    repeated = codes.unionByName(spark.createDataFrame([(61, "rain", "storm")], codes.schema))
    assert apply_read(None, repeated, "code", ["d", "c"], t1).count() == 0


def test_trends_of_places_windowed_whole_and_in_blocks_are_equal(spark):
    # Made-up readings: 400 hours of two places, with gaps, repeated loads, NULL and NaN.
    rows = [
        ("B" if i % 3 else None, "47.1", "8.5", "UTC", (T0 + dt.timedelta(hours=i // 2)).strftime("%Y-%m-%dT%H:%M"),
         "nan" if i == 300 else None if i % 17 == 0 else str(i % 29 / 10), "60", str(i % 7 / 10), "3", str(i % 11), "90", T0)
        for i in range(800)
    ]
    readings = keyed_readings(spark.createDataFrame(rows + rows[:50], schemas.RAW_WEATHER))
    whole, cut = [trends(readings, whole_rows=n) for n in (1 << 20, 0)]
    assert_same_rows(spark_rows(whole), spark_rows(cut))
    assert whole.count() == 850


def test_large_tables_are_dealt_out_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(windows, "TASK_ROWS", 100)
    rows = spark.range(4000).selectExpr("id % 2000 AS k", "id AS version")
    latest = latest_per_key(rows, ["k"], "version", rows.count())
    assert sorted(row.version for row in latest.collect()) == list(range(2000, 4000))
    assert latest.select(F.spark_partition_id()).distinct().count() == 40


def test_places_of_large_tables_are_dealt_out_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(windows, "TASK_ROWS", 50)
    rows = [
        (f"place {n % 50}", "1.0", "2.0", "UTC", f"2025-01-01T{n // 50:02d}:00", "1.5", "50", "0.0", "1", "3.0", "90", T0) for n in range(1000)
    ]
    rolled = trends(keyed_readings(spark.createDataFrame(rows, schemas.RAW_WEATHER)))
    assert rolled.count() == 1000
    assert rolled.select(F.spark_partition_id()).distinct().count() > 8


def test_blocks_of_large_places_are_dealt_out_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(windows, "TASK_ROWS", 400)
    # Made-up readings of one place: the copies of a row are few bytes until they are expanded.
    rows = spark.range(20).selectExpr("'a' AS g", "id AS t", "double(id) AS x", "1000L AS _copies", "id * 1000 + 1 AS _first")
    measures = [Rolling("before", "lag", "x", 1)]
    few, many = [rolling_rows(rows, ["g"], measures, block_rows=1024, n_rows=n) for n in (0, 20000)]
    assert_same_rows(spark_rows(few), spark_rows(many))
    tasks = [rolled.select(F.spark_partition_id()).distinct().count() for rolled in (few, many)]
    assert tasks[1] > 8 >= tasks[0]
