"""Distributed operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.operators.graph import co_buyer_rank, connected_components
from emporium.operators.keyed import keep_first, keep_last, new_rows
from emporium.operators.ranking import global_rank
from emporium.plans.customer_value import value_ranking
from emporium.sources.specs import FACT_DDL


def test_global_rank_equals_window_rank(spark):
    rng = random.Random(3)
    rows = [(i, None if rng.random() < 0.05 else rng.choice([1, 2, 2, 3, 5, 8, 8, 8, 13]) * 1.5
             + rng.randint(0, 3)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, score double")
    expected = {r["id"]: r["r"] for r in df.select(
        "id", F.rank().over(Window.orderBy(F.desc_nulls_last("score"))).alias("r")).collect()}
    for buckets in (1, 4, 16):
        got = {r["id"]: r["rank"] for r in
               global_rank(df, "score", "rank", buckets=buckets).collect()}
        assert got == expected


def test_global_rank_ascending_with_one_dominant_value(spark):
    rows = [(i, 7 if i % 3 else i) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, v long")
    expected = {r["id"]: r["r"] for r in df.select(
        "id", F.rank().over(Window.orderBy(F.asc_nulls_last("v"))).alias("r")).collect()}
    got = {r["id"]: r["rank"] for r in global_rank(df, "v", "rank", descending=False).collect()}
    assert got == expected


def test_global_rank_over_many_ranges(spark):
    rows = [(i, None if i % 50 == 0 else float(i * 7919 % 5500)) for i in range(8000)]
    df = spark.createDataFrame(rows, "id long, score double")
    expected = {r["id"]: r["r"] for r in df.select(
        "id", F.rank().over(Window.orderBy(F.desc_nulls_last("score"))).alias("r")).collect()}
    got = {r["id"]: r["rank"] for r in global_rank(df, "score", "rank", buckets=300).collect()}
    assert got == expected


def test_value_ranking_goes_over_the_facts_once(spark):
    day, cents = date(2024, 6, 1), Decimal("10.00")
    sales = [("o1", "a", "delivered"), ("o2", "a", "delivered"), ("o3", None, "delivered"), ("o4", "b", "shipped"),
             ("o5", "c", "delivered")]
    facts = spark.createDataFrame([(o, 1, "p", "s", c, cents, status, day) for o, c, status in sales], FACT_DDL)
    ranked = value_ranking(facts, "customer_id", "rating")
    assert {(r["customer_id"], r["total_orders"], r["rating"]) for r in ranked.collect()} == {
        ("a", 2, 1), (None, 1, 2), ("c", 1, 2)}
    assert "order_status" not in ranked._jdf.queryExecution().sparkPlan().toString()


def test_new_rows_reads_its_batch_once(spark, tmp_path):
    rows = [("a", 1, "second", 2), ("a", 1, "first", 1), ("b", 1, "stored before", 3), (None, 1, "x", 4),
            (None, 1, "x", 4), ("c", None, "no place", None), (None, None, None, None), ("d", 1, "no place", None)]
    spark.createDataFrame(rows, "k string, n int, v string, p int").write.parquet(f"{tmp_path}/batch")
    batch = spark.read.parquet(f"{tmp_path}/batch")
    stored = spark.createDataFrame([("b", 1), (None, 1), ("c", None)], "k string, n int")
    for known, expected in ((None, [rows[1], rows[2], *rows[3:7], ("d", 1, None, None)]),
                            (stored, [rows[1], *rows[3:7], ("d", 1, None, None)])):
        found = new_rows(batch, known, ("k", "n"), "p")
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
        assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def test_keep_first_and_last_follow_position(spark):
    rows = [("k", "a", 3), ("k", "b", 1), ("k", "c", 2), (None, "n1", 0), (None, "n2", 4)]
    df = spark.createDataFrame(rows, "k string, v string, p long")
    first = sorted(map(tuple, keep_first(df, ["k"], "p").collect()), key=str)
    last = sorted(map(tuple, keep_last(df, ["k"], "p").collect()), key=str)
    assert ("k", "b", 1) in first and len(first) == 3
    assert ("k", "a", 3) in last and len(last) == 3


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    # a long chain, a star around one hub and random pairs
    edges = [(f"p:{i:03d}", f"s:{i:03d}") for i in range(40)]
    edges += [(f"p:{i + 1:03d}", f"s:{i:03d}") for i in range(39)]
    edges += [(f"p:{i:03d}", "s:hub") for i in range(100, 160)]
    edges += [(f"p:{rng.randint(200, 260):03d}", f"s:{rng.randint(200, 230):03d}")
              for _ in range(50)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_co_buyer_rank_matches_dense_power_iteration(spark):
    rng = random.Random(9)
    pairs = sorted({(f"u{rng.randint(0, 30)}", f"s{rng.randint(0, 9)}") for _ in range(80)})
    pairs.append(("solo", "s_alone"))
    sellers = sorted({s for _, s in pairs})
    idx = {s: i for i, s in enumerate(sellers)}
    persons = defaultdict(set)
    for p, s in pairs:
        persons[p].add(s)
    n = len(sellers)
    w = np.zeros((n, n))
    for items in persons.values():
        for a in items:
            for b in items:
                if a != b:
                    w[idx[a], idx[b]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        out = w.sum(axis=1)
        flow = np.zeros(n)
        for a in range(n):
            if out[a] > 0:
                flow += r[a] * w[a] / out[a]
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    df = spark.createDataFrame(pairs, "person string, seller string")
    got = {row["seller"]: row["score"] for row in co_buyer_rank(df).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for s, i in idx.items():
        assert abs(got[s] - r[i]) < 1e-8


def test_components_of_a_long_path(spark):
    """Ids rise from both ends, so labels have to travel the whole way."""
    order = [*range(0, 240, 2), *range(239, 0, -2)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    got = connected_components(edges).collect()
    assert len(got) == 240 and {r["component"] for r in got} == {0}


def test_rounds_do_not_swell_the_estimated_size(spark):
    pairs = spark.createDataFrame([("p", "s1"), ("p", "s2"), ("p", "s3")], "person string, seller string")
    plan = co_buyer_rank(pairs)._jdf.queryExecution().optimizedPlan()
    assert int(plan.stats().sizeInBytes()) < 1_000_000


def test_kept_rows_carry_each_value_once(spark):
    """Keys and positions are long; they must not be shuffled a second time inside the kept row."""
    rows = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", 4, "w")], "k string, at int, v string")
    kept = keep_first(rows, ("k",), "at").drop("at")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "min_by(struct(v," in plan and "min(at" not in plan
    assert sorted(map(tuple, kept.collect())) == [("a", "y"), ("b", "w")]


def test_components_work_out_their_edges_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    edges = spark.createDataFrame([("a", "b"), ("c", "b"), ("d", "d"), (None, "e")], "src string, dst string")
    found = connected_components(edges.mapInArrow(counted, edges.schema)).collect()
    assert {tuple(r) for r in found} == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")}
    assert seen.value == 4
