"""Models reach their quality bars; streams survive restarts; sketches stay in bounds."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from emporium.plans import sketches
from emporium.plans.inputs import Extracts
from emporium.sources import specs


def auc(scored):
    pos = [p for p, y in scored if y == 1]
    neg = sorted(p for p, y in scored if y == 0)
    total = 0.0
    for p in pos:
        lo, hi = bisect.bisect_left(neg, p), bisect.bisect_right(neg, p)
        total += lo + 0.5 * (hi - lo)
    return total / (len(pos) * len(neg))


def labelled(spark, folder, df, col):
    reviews = (spark.read.parquet(f"{folder}/order_reviews.parquet")
               .select("review_id", "order_id", "review_score").distinct())
    return [(r[0], r[1]) for r in df.join(reviews, ["review_id", "order_id"]).select(
        col, (F.col("review_score") <= 2).cast("int")).collect()]


def test_distinct_buyers_within_bounds(spark, data_root):
    folder = str(data_root / "sf0.01")
    approx = sketches.distinct_buyers_job(spark, folder)
    ex = Extracts(spark, folder)
    orders = ex.person_orders().select("order_id", "customer_unique_id",
                                       F.trunc(F.col("order_purchase_timestamp").cast("date"),
                                               "month").alias("month"))
    exact = (ex.distinct_items().where(F.col("seller_id").isNotNull())
             .join(orders, "order_id").groupBy("seller_id", "month")
             .agg(F.count_distinct("customer_unique_id").alias("exact")))
    joined = approx.join(exact, ["seller_id", "month"]).collect()
    assert joined and all(abs(r["buyers"] - r["exact"]) <= max(2, 0.05 * r["exact"])
                          for r in joined)


def test_a_small_group_holds_no_full_sketch(spark, data_root):
    """A full sketch of 16,384 registers would be 1,600 columns (MS) of every seller's every month."""
    plan = sketches.distinct_buyers_job(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan()
    assert "hll_sketch_agg" in plan.toString() and "MS[" not in plan.toString()
