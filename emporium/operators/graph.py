"""Iterative graph algorithms over edge DataFrames.

Both algorithms keep one small row per node as their state and move it along
the edges with joins and grouped aggregates. Every round writes the state and
reads it back, so that lineage stays short and a lost executor costs one round.
A checkpoint would not do: it inherits the size that Spark estimates for its
joins, a number whose length doubles each round until the driver is full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import written


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` where component is the smallest node in binary order.

    Two steps alternate until the edges no longer change. The first links the larger neighbours
    of every node to the smallest node around it, the second does so for the smaller neighbours.
    Long paths shrink by a constant factor each time, so the number of rounds grows with the
    logarithm of the longest path, and the end state is a star around each smallest node.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    # written with the edges from a node to itself, so that ``edges`` is worked out only once
    given = written(pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    nodes = given.select(F.col("high").alias("node")).union(given.select("low")).distinct()
    links = given.where(F.col("high") != F.col("low"))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")),
                          F.bit_xor(F.xxhash64("low", "high"))).first()
        if state == before:
            break
        before = state
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).union(
            links.select("low", "high"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(lowest, "u").select(
            F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("m"))
        links = written(large.join(smallest, "high").where(F.col("low") != F.col("m")).select(
            F.col("low").alias("high"), F.col("m").alias("low")).union(
            smallest.select("high", "m")).distinct(), "links")
    return nodes.join(links.withColumnRenamed("high", "node"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component"))


def co_buyer_rank(edges: DataFrame, person: str = "person", item: str = "seller",
                  damping: float = 0.85, tol: float = 1e-10,
                  max_rounds: int = 500) -> DataFrame:
    """Stationary random-walk score of items linked through shared persons.

    Item ``a`` links to item ``b != a`` with weight ``w(a, b)``, the number of
    persons with edges to both. The walk follows a link with probability
    ``damping`` in proportion to ``w`` and otherwise (or from an item with no
    links) jumps to a uniformly chosen item. Scores sum to 1.

    The weighted item-item graph is never built: with ``x(a) = r(a) / W(a)``
    and ``S(p)`` the sum of ``x`` over a person's items, the flow into ``b`` is
    the sum of ``S(p) - x(b)`` over its persons. Each round therefore costs two
    joins with the person-item edges, and persons with a single item (who
    create no links) are dropped up front.
    """
    pairs = written(edges.select(F.col(person).alias("p"), F.col(item).alias("i")).distinct(), "edges")
    items = written(pairs.select("i").distinct(), "items")
    n = items.count()
    degree = pairs.groupBy("p").agg(F.count(F.lit(1)).alias("deg"))
    linked = written(pairs.join(degree.where(F.col("deg") >= 2), "p"), "linked")
    out_weight = (linked.groupBy("i")
                  .agg(F.sum(F.col("deg") - 1).alias("w"), F.count(F.lit(1)).alias("k")))
    state = written(items.join(out_weight, "i", "left")
                    .select("i", F.coalesce("w", F.lit(0)).cast("double").alias("w"),
                            F.coalesce("k", F.lit(0)).cast("double").alias("k"),
                            F.lit(1.0 / n).alias("r")), "scores")
    for _ in range(max_rounds):
        x = state.select("i", F.when(F.col("w") > 0, F.col("r") / F.col("w"))
                         .otherwise(0.0).alias("x"))
        dangling = state.where(F.col("w") == 0).agg(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0]
        per_person = linked.join(x, "i").groupBy("p").agg(F.sum("x").alias("s"))
        inflow = (linked.select("p", "i").join(per_person, "p")
                  .groupBy("i").agg(F.sum("s").alias("t")))
        new_state = (state.join(inflow, "i", "left").join(x, "i")
                     .select("i", "w", "k", "r",
                             (F.lit((1 - damping) / n)
                              + F.lit(damping) * (F.coalesce("t", F.lit(0.0))
                                                  - F.col("k") * F.col("x")
                                                  + F.lit(dangling / n))).alias("r_new")))
        new_state = written(new_state, "scores")
        delta = new_state.agg(F.sum(F.abs(F.col("r_new") - F.col("r")))).first()[0]
        state = new_state.select("i", "w", "k", F.col("r_new").alias("r"))
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"scores still move by {delta} after {max_rounds} rounds")
    return state.select(F.col("i").alias(item), F.col("r").alias("score"))
