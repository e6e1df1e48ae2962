"""Jobs that add to what an earlier run stored."""

import datetime as dt

from pyspark.sql import functions as F

from meteoframe.plans import history, vault
from meteoframe.plans.staging import stage_readings
from meteoframe.sources import tables


def test_satellite_by_loads_equals_satellite_at_once(spark, small_dir, scratch):
    staged = stage_readings(tables.raw_weather(spark, small_dir))
    cut = F.lit("2025-07-01 00:30:00").cast("timestamp_ntz")
    vault.insert_states(spark, f"{scratch}/steps", staged.where(F.col("loaded_at") < cut))
    vault.insert_states(spark, f"{scratch}/steps", staged.where(F.col("loaded_at") >= cut))
    steps = vault.insert_states(spark, f"{scratch}/steps", staged)
    whole = vault.insert_states(spark, f"{scratch}/whole", staged)
    assert steps.count() == whole.count()
    assert steps.exceptAll(whole).isEmpty()


def test_next_read_closes_changed_versions_once(spark):
    columns = "code long, description string, category string"
    read = lambda *rows: spark.createDataFrame(list(rows), columns)
    first, second, third = (dt.datetime(2025, month, 1) for month in (1, 2, 3))
    stored = history.apply_read(None, read((1, "a", "x"), (2, "b", "x")), "code", ["description", "category"], first)
    stored = stored.select(*history.HISTORY_COLUMNS)
    changed = read((1, "a", "x"), (2, "c", "x"), (3, None, "y"))
    now, rejected = history.next_read(stored, changed, second)
    expected = [(1, first, None), (2, first, second), (2, second, None), (3, second, None)]
    key = lambda version: version[:2]
    assert sorted(((r["code"], r["valid_from"], r["valid_to"]) for r in now.collect()), key=key) == expected
    assert rejected.isEmpty()
    for codes, when, reason in (
        (changed, third, None),
        (changed, second, "not after the stored history"),
        (read((1, "z", "x"), (1, "z", "x")), third, "repeated key"),
        (read((None, "z", "x")), third, "null key"),
    ):
        after, rejected = history.next_read(now, codes, when)
        assert after.exceptAll(now).isEmpty() and now.exceptAll(after).isEmpty()
        assert [r["reason"] for r in rejected.collect()] == ([reason] if reason else [])
