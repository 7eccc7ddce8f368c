"""Approximate reports for dashboards: distinct buyers and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.core import month_start
from emporium.plans.inputs import Extracts


def distinct_buyers_job(spark: SparkSession, extracts_dir: str,
                        rsd: float = 0.01) -> DataFrame:
    """Per seller and purchase month: exact item rows, estimated distinct buyers.

    HyperLogLog sketches (relative standard deviation ``rsd``) are merged
    map-side, so a hot seller costs one sketch per map task. A sketch holds
    the few buyers of a small group themselves and grows only with them, so
    memory does not depend on the number of sellers times a full sketch.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    ex = Extracts(spark, extracts_dir)
    orders = ex.person_orders(["order_purchase_timestamp"]).select(
        "order_id", "customer_unique_id", month_start("order_purchase_timestamp").alias("month"))
    rows = (ex.distinct_items().where(F.col("seller_id").isNotNull())
            .select("order_id", "seller_id").join(orders, "order_id"))
    return (rows.groupBy("seller_id", "month")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", registers)).alias("buyers")))


def heavy_hitters_job(spark: SparkSession, extracts_dir: str,
                      share: float = 0.001) -> DataFrame:
    """Products holding at least ``share`` of all item rows, with their counts.

    Counts come from a map-side combined aggregate, so they are exact; only
    products at or above the threshold are returned.
    """
    items = Extracts(spark, extracts_dir).raw("order_items").where(
        F.col("product_id").isNotNull())
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("count")).checkpoint(
        eager=True)
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= F.lit(share * total))
