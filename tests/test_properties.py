"""Property checks of the text printers and the first-seen hub."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteoframe.functions.text import plain_double_text, python_float_text
from meteoframe.plans import vault
from meteoframe.plans.staging import stage_readings
from meteoframe.sources import tables


def _plain(x: float) -> str:
    text = format(Decimal(repr(x)), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


finite = st.floats(allow_nan=False, allow_infinity=False).filter(lambda x: x == 0 or 1e-20 <= abs(x) < 1e18)


@settings(max_examples=1, deadline=None)
@given(st.lists(finite, min_size=200, max_size=200))
def test_printers_match_python(spark, values):
    values = values + [0.1 + 0.2, 47.31, -0.5, 13.0, 1e-05, 1.5e16, 123456789.125, 2e-20]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(plain_double_text(F.col("x")).alias("p"), python_float_text(F.col("x")).alias("q")).collect()
    for v, r in zip(values, got):
        expected = "0" if v == 0 else _plain(v)
        if v == 0 and str(v).startswith("-"):
            expected = "-0"
        assert r["p"] == expected, v
        assert r["q"] == str(v), v


def test_first_seen_hub_grows_monotonically(spark, small_dir):
    staged = stage_readings(tables.raw_weather(spark, small_dir))
    middle = staged.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    early = {(r[1], r[2], r[3]): r for r in vault.first_seen_city_hub(staged.where(F.col("loaded_at") < middle)).collect()}
    full = {(r[1], r[2], r[3]): r for r in vault.first_seen_city_hub(staged).collect()}
    assert set(early) <= set(full)
    for k, r in early.items():
        assert full[k]["hub_city_hk"] == r["hub_city_hk"]
        assert full[k]["load_date"] <= r["load_date"]
    assert all(isinstance(r["load_date"], dt.datetime) for r in full.values())
