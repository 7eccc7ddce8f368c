"""As-of joins against a scan of the whole history per event."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from emporium.operators.asof import last_before

START = dt.datetime(2023, 1, 1)


def at(hours):
    return None if hours is None else START + dt.timedelta(hours=hours)


@pytest.fixture(scope="module")
def tables():
    """One key holds half of all rows; times tie, lie exactly at the limit, or are missing."""
    rng = random.Random(12)
    keys = ["hot"] * 10 + list("abcdefgh") + [None]
    history = [(i, rng.choice(keys), at(rng.choice([None] + list(range(400)) * 3)), rng.choice("xyz"))
               for i in range(3000)]
    history += [(9000, "edge", at(0), "x"), (9001, "edge", at(0), "y"), (9000, "edge", at(0), "x")]
    events = [(i, rng.choice(keys), at(rng.randint(0, 500))) for i in range(800)]
    events += [(900, "edge", at(24)), (901, "edge", at(24) + dt.timedelta(microseconds=1)), (902, "edge", at(0)),
               (903, "edge", at(0) - dt.timedelta(seconds=1)), (904, "edge", None), (900, "edge", at(24))]
    return events, history


def test_last_before_equals_a_full_scan(spark, tables):
    events, history = tables
    got = last_before(
        spark.createDataFrame(events, "id long, who string, bought timestamp_ntz"),
        spark.createDataFrame(history, "visit long, who string, seen timestamp_ntz, channel string"),
        "who", "bought", "seen", "visit", 24 * 3600)
    expected = []
    for event, who, bought in events:
        fits = [(seen, visit, channel) for visit, key, seen, channel in history
                if None not in (who, bought, seen) and key == who
                and dt.timedelta(0) <= bought - seen <= dt.timedelta(hours=24)]
        expected.append((event, who, bought, max(fits)[1:] if fits else None))
    rows = [(r["id"], r["who"], r["bought"], r["last"] and (r["last"]["visit"], r["last"]["channel"]))
            for r in got.collect()]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)


def test_a_key_with_many_rows_is_split_over_time(spark):
    """The merge is partitioned by key and span of time, so no task holds a whole key."""
    events = spark.createDataFrame([(1, "k", START)], "id long, who string, bought timestamp_ntz")
    plan = last_before(events, events.withColumnRenamed("bought", "seen"), "who", "bought", "seen",
                       "id", 3600)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_key" in plan and "_span" in plan.split("hashpartitioning(_key")[1][:40]
