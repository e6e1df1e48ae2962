"""Request planning, fetch retries and reply flattening."""

import datetime as dt
import json
import os

import pytest

from meteoframe.functions.casts import safe_timestamp
from meteoframe.sources import schemas

ARRAYS = schemas.HOURLY_ARRAYS


class Scripted:
    """Made-up transport for tests: plays back a fixed list of outcomes."""

    def __init__(self, outcomes):
        self.outcomes = list(outcomes)
        self.calls = 0

    def __call__(self, url, params, timeout):
        self.calls += 1
        out = self.outcomes.pop(0)
        if isinstance(out, Exception):
            raise out
        return out


def _no_wait(seconds):
    return None


def _replies(spark, bodies, status=200):
    rows = [
        (i, f"City {i}", 47.31, -0.5, "Europe/Vienna", "2026-01-01", "2026-01-01", dt.datetime(2026, 1, 1), status, 1, None, b)
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, schemas.RESPONSES)


def test_time_cast_reads_the_text_as_it_is(spark):
    texts = ["2026-01-01T10:00", "2026-01-01 10:00:30", "2026-01-01TT10:00", "2026-01-01", "2026-02-30T10:00"]
    cast = spark.createDataFrame([(t,) for t in texts], "t string").select(safe_timestamp("t").alias("at"))
    assert [r["at"] for r in cast.collect()] == [dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 1, 10, 0, 30), None, None, None]
    assert "translate" not in cast._jdf.queryExecution().optimizedPlan().toString()


def _body(**arrays):
    # Made-up reply for the test; only its shape matters.
    hourly = {a: arrays.get(a, [1.5, None, 3]) for a in ARRAYS if a not in arrays.get("_drop", [])}
    hourly["time"] = arrays.get("time", ["2026-01-01T00:00", "2026-01-01T01:00", "2026-01-01T02:00"])
    return json.dumps({"latitude": 47.3, "hourly": hourly})
