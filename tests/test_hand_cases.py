"""Hand-written cases for the ranking, rolling report, keyed loads and facts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.operators.keyed import NullKeyError
from emporium.plans.customer_value import most_valuable_customers, score, value_totals
from emporium.plans.facts import delivered_items, order_item_facts
from emporium.plans.loads import new_warehouse
from emporium.plans.spend import rolling_quarters
from emporium.sources.specs import FACT_DDL, TableSpec

D = dt.date


def facts_of(spark, rows):
    # (customer_id, order_id, price, status, delivery date) in fact shape
    full = [(o, 1, "p", "s", c, None if p is None else Decimal(p), st, d)
            for c, o, p, st, d in rows]
    return spark.createDataFrame(full, FACT_DDL)


RANKING_ROWS = [
    ("a", "o1", "4.00", "delivered", D(2020, 6, 1)),
    ("a", "o1", "6.00", "delivered", D(2020, 6, 1)),
    ("a", "o2", "99.00", "canceled", D(2020, 6, 20)),
    ("b", "o3", "10.00", "delivered", D(2020, 5, 31)),
    ("c", "o4", "10.00", "delivered", D(2020, 4, 2)),
    ("d", "o5", "10.00", "delivered", D(2020, 4, 1)),
    ("e", "o6", "10.00", "delivered", D(2020, 1, 3)),
    ("f", "o7", "11.00", "delivered", D(2020, 1, 2)),
    ("g", "o8", "5.00", "delivered", None),
    ("g", "o9", "5.00", "delivered", None),
    ("h", "o10", None, "delivered", D(2020, 8, 1)),
    ("i", "o11", "50.00", "processing", None),
]


def test_ranking_bonus_ties_and_nulls(spark):
    facts = facts_of(spark, RANKING_ROWS)
    got = {r["customer_id"]: r for r in most_valuable_customers(facts, "2020-07-01").collect()}
    expected_rating = {"a": 1, "b": 2, "c": 2, "d": 4, "e": 4, "f": 6, "g": 6, "h": 8}
    assert {k: v["customer_rating"] for k, v in got.items()} == expected_rating
    assert got["g"]["total_orders"] == 2 and got["g"]["last_order_date"] is None
    assert got["h"]["total_spent"] is None
    scored = {r["customer_id"]: (r["bonus"], r["score"]) for r in
              score(value_totals(delivered_items(facts)), "2020-07-01").collect()}
    assert scored["a"] == (20, Decimal("24.400"))
    assert scored["f"] == (0, Decimal("4.800")) and scored["g"] == (0, Decimal("4.800"))
    assert scored["e"][0] == 5 and scored["d"][0] == 5 and scored["c"][0] == 10
    assert scored["h"] == (20, None)


def test_ranking_output_order_and_types(spark):
    ranked = most_valuable_customers(facts_of(spark, RANKING_ROWS), "2020-07-01")
    assert [f.simpleString() for f in ranked.schema.fields] == [
        "customer_id:string", "total_spent:decimal(20,2)", "total_orders:bigint",
        "last_order_date:date", "customer_rating:bigint"]
    ratings = [r["customer_rating"] for r in ranked.collect()]
    assert ratings == sorted(ratings)


def test_rolling_nulls_gaps_and_order(spark):
    rows = [("a", "o1", "4.00", "delivered", D(2020, 1, 5)),
            ("a", "o2", "6.00", "delivered", D(2020, 1, 31)),
            ("a", "o3", "20.00", "canceled", D(2020, 2, 1)),
            ("a", "o4", "40.00", "delivered", D(2020, 6, 15)),
            ("a", "o5", None, "delivered", D(2020, 7, 1)),
            ("a", "o6", "100.00", "processing", None),
            (None, "o7", "7.00", None, None)]
    got = [tuple(r) for r in rolling_quarters(facts_of(spark, rows)).collect()]
    assert got == [
        ("a", D(2020, 1, 1), Decimal("10.00"), 10.0),
        ("a", D(2020, 2, 1), Decimal("20.00"), 15.0),
        ("a", D(2020, 6, 1), Decimal("40.00"), 23.333333333333332),
        ("a", D(2020, 7, 1), None, 30.0),
        ("a", None, Decimal("100.00"), 70.0),
        (None, None, Decimal("7.00"), 7.0)]


KV = TableSpec(name="kv", extract="kv", ddl="k string, v string", key=("k",))
KV_PRIMARY = TableSpec(name="kvp", extract="kvp", ddl="k string, v string", key=("k",),
                       key_kind="primary")


def batch_of(spark, rows):
    data = [(k, v, i) for i, (k, v) in enumerate(rows)]
    return (spark.createDataFrame(data, "k string, v string, i long")
            .withColumn("_pos", F.struct(F.lit("f").alias("file"), F.lit(0).cast("long")
                                         .alias("block"), F.col("i").alias("row")))
            .drop("i"))


BATCH = [("k1", "new"), ("k2", "a"), ("k2", "b"), (None, "c"), (None, "d")]


def test_insert_or_ignore_unique_key(spark):
    wh = new_warehouse(spark, "kv")
    wh.insert_or_ignore(KV, batch_of(spark, [("k1", "old")]))
    wh.insert_or_ignore(KV, batch_of(spark, BATCH))
    assert sorted(map(tuple, wh.read("kv").collect()), key=str) == sorted(
        [("k1", "old"), ("k2", "a"), (None, "c"), (None, "d")], key=str)
    wh.insert_or_ignore(KV, batch_of(spark, BATCH))
    assert wh.read("kv").count() == 6


def test_primary_key_with_null_fails_and_leaves_table(spark):
    wh = new_warehouse(spark, "kvp")
    wh.insert_or_ignore(KV_PRIMARY, batch_of(spark, [("k1", "old")]))
    with pytest.raises(NullKeyError):
        wh.insert_or_ignore(KV_PRIMARY, batch_of(spark, BATCH))
    assert [tuple(r) for r in wh.read("kvp").collect()] == [("k1", "old")]


def test_composite_key_with_null_part_keeps_both(spark):
    spec = TableSpec(name="ck", extract="ck", ddl="a string, b string, v string", key=("a", "b"))
    data = [("o1", None, "x", 0), ("o1", None, "y", 1)]
    batch = (spark.createDataFrame(data, "a string, b string, v string, i long")
             .withColumn("_pos", F.struct(F.lit("f").alias("file"),
                                          F.lit(0).cast("long").alias("block"),
                                          F.col("i").alias("row"))).drop("i"))
    wh = new_warehouse(spark, "ck")
    wh.insert_or_ignore(spec, batch)
    assert wh.read("ck").count() == 2


def test_float_keys_collapse(spark):
    from emporium.sources.extracts import conform
    from emporium.sources.specs import GEOLOCATION
    raw = spark.createDataFrame(
        [("01037", -23.54562128, -46.6, "sp", "SP", 0), ("01037", -23.54562129, -46.6, "sp", "SP", 1)],
        "z string, lat double, lng double, c string, s string, i long")
    batch = conform(raw.withColumn("_pos", F.struct(F.lit("f").alias("file"),
                                                    F.lit(0).cast("long").alias("block"),
                                                    F.col("i").alias("row"))).drop("i"),
                    GEOLOCATION.schema, keep=("_pos",))
    wh = new_warehouse(spark, "geo")
    wh.insert_or_ignore(GEOLOCATION, batch)
    rows = wh.read("geolocation").collect()
    assert len(rows) == 1 and rows[0]["geolocation_zip_code_prefix"] == "01037"


def test_fact_price_cents_and_dates(spark):
    items = spark.createDataFrame(
        [("o1", 1, "p", "s", 58.9), ("o1", 2, "p", "s", 131072.01), ("o9", 1, "p", "s", 1.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, price float")
    orders_df = spark.createDataFrame(
        [("o1", "c1", "delivered", dt.datetime(2020, 1, 31, 23, 59, 59)),
         ("o2", "c2", "delivered", None)],
        "order_id string, customer_id string, order_status string, "
        "order_delivered_customer_date timestamp_ntz")
    got = {(r["order_id"], r["order_item_id"]): r
           for r in order_item_facts(items, orders_df).collect()}
    assert got[("o1", 1)]["price"] == Decimal("58.90")
    assert got[("o1", 2)]["price"] == Decimal("131072.02")
    assert got[("o1", 1)]["order_delivered_customer_date"] == D(2020, 1, 31)
    assert got[("o9", 1)]["customer_id"] is None and len(got) == 3


def test_fact_price_overflow_fails(spark):
    items = spark.createDataFrame([("o1", 1, "p", "s", 1e8)],
                                  "order_id string, order_item_id int, product_id string, "
                                  "seller_id string, price float")
    orders_df = spark.createDataFrame([], "order_id string, customer_id string, "
                                          "order_status string, "
                                          "order_delivered_customer_date timestamp_ntz")
    with pytest.raises(Exception):
        order_item_facts(items, orders_df).collect()
