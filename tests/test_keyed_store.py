"""Tables stored in buckets of their key: equal to plain keyed inserts, without moving stored rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emporium.operators.keyed import NullKeyError
from emporium.plans import loads
from emporium.sources import specs
from emporium.sources.extracts import read_extract
from emporium.sources.files import Files
from emporium.sources.keyed_store import KeyedStore

DAY = dt.datetime(2023, 1, 1)


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def order(order_id, status, pos):
    return (order_id, "c", status, DAY, None, None, None, DAY, pos)


def batch_of(spark, *orders):
    return spark.createDataFrame([order(*o) for o in orders], f"{specs.ORDERS.ddl}, _pos int")


def statuses(store):
    return sorted((r["order_id"], r["order_status"]) for r in store.read().collect())


@pytest.mark.parametrize("spec", [specs.ORDER_ITEMS, specs.ORDERS, specs.ORDER_REVIEWS], ids=lambda s: s.name)
def test_inserts_store_what_plain_keyed_inserts_store(spark, data_root, tmp_path, spec):
    store, plain = KeyedStore(spark, str(tmp_path), spec, buckets=5), loads.new_warehouse(spark)
    for sample in ("sf0.001", "odd", "odd"):
        batch = read_extract(spark, str(data_root / sample), spec)
        store.insert_or_ignore(batch)
        plain.insert_or_ignore(spec, batch)
        assert rows(store.read()) == rows(plain.read(spec.name))


def test_an_insert_leaves_stored_rows_in_their_buckets(spark, data_root, tmp_path):
    store = KeyedStore(spark, str(tmp_path), specs.ORDER_ITEMS, buckets=5)
    batch = read_extract(spark, str(data_root / "sf0.001"), specs.ORDER_ITEMS)
    store.insert_or_ignore(batch)
    plan = store.new_rows(batch)._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "Bucketed: true" in line)
    above, depth = [], plan[scan].index("- ")
    for line in reversed(plan[:scan]):      # from the scan up to the join, parent by parent
        if "- " in line and line.index("- ") < depth:
            above.append(line)
            depth = line.index("- ")
        if "Join" in line:
            break
    assert "Join" in above[-1] and not any("Exchange" in line for line in above)


def test_stored_and_first_rows_win_and_a_tag_counts_once(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), specs.ORDERS, buckets=3)
    assert statuses(store) == []
    store.insert_or_ignore(batch_of(spark, ("a", "late", 2), ("a", "early", 1)), tag="one")
    store.insert_or_ignore(batch_of(spark, ("b", "new", 1)), tag="one")
    store.insert_or_ignore(batch_of(spark, ("a", "again", 1), ("b", "new", 2)), tag="two")
    assert statuses(store) == [("a", "early"), ("b", "new")]


def test_a_stopped_insert_is_never_read(spark, tmp_path, monkeypatch):
    store = KeyedStore(spark, str(tmp_path), specs.ORDERS, buckets=3)
    with monkeypatch.context() as patch:
        patch.setattr(Files, "mark", lambda self, path: None)       # rows written, insert not completed
        store.insert_or_ignore(batch_of(spark, ("a", "cut off", 1)), tag="one")
    assert statuses(store) == []
    store.insert_or_ignore(batch_of(spark, ("a", "whole", 1)), tag="one")
    assert statuses(store) == [("a", "whole")]


def test_a_later_session_finds_the_table(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), specs.ORDERS, buckets=3)
    store.insert_or_ignore(batch_of(spark, ("a", "stored", 1)))
    spark.sql(f"DROP TABLE {store._table}")     # the session forgets it, the files stay
    later = KeyedStore(spark, str(tmp_path), specs.ORDERS, buckets=99)
    assert later.buckets == 3 and statuses(later) == [("a", "stored")]


def test_a_null_primary_key_fails_before_anything_is_written(spark, data_root, tmp_path):
    spec = next(s for s in specs.ALL_SPECS if s.is_primary)
    store = KeyedStore(spark, str(tmp_path), spec, buckets=3)
    batch = read_extract(spark, str(data_root / "sf0.001"), spec).withColumn(
        spec.key[0], F.lit(None).cast(spec.schema[spec.key[0]].dataType))
    with pytest.raises(NullKeyError):
        store.insert_or_ignore(batch)
    assert store.read().count() == 0
