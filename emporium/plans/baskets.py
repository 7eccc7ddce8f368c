"""Products bought together: frequent product pairs within orders.

Pairs are mined with Spark's distributed FP-growth, which grows conditional
pattern trees per item partition instead of listing every pair of lines in
every order. Only pairs present in at least ``min_orders`` orders are kept.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.inputs import Extracts


def product_pairs(baskets: DataFrame, min_orders: int = 3) -> DataFrame:
    """``baskets``: one row per order with ``items`` (distinct product ids)."""
    n_orders = baskets.count()
    if n_orders == 0:
        schema = "product_a string, product_b string, orders bigint, support_a bigint, support_b bigint"
        return baskets.sparkSession.createDataFrame([], schema)
    model = FPGrowth(itemsCol="items", minSupport=(min_orders - 0.5) / n_orders,
                     minConfidence=1.0).fit(baskets)
    frequent = model.freqItemsets.checkpoint(eager=True)
    singles = (frequent.where(F.size("items") == 1)
               .select(F.col("items")[0].alias("product"), F.col("freq").alias("support")))
    pairs = (frequent.where(F.size("items") == 2)
             .select(F.array_min("items").alias("product_a"),
                     F.array_max("items").alias("product_b"),
                     F.col("freq").alias("orders")))
    return (pairs.where(F.col("orders") >= min_orders)
            .join(singles.withColumnRenamed("product", "product_a")
                  .withColumnRenamed("support", "support_a"), "product_a")
            .join(singles.withColumnRenamed("product", "product_b")
                  .withColumnRenamed("support", "support_b"), "product_b")
            .select("product_a", "product_b", F.col("orders").cast("long"),
                    F.col("support_a").cast("long"), F.col("support_b").cast("long")))


def basket_pairs_job(spark: SparkSession, extracts_dir: str, min_orders: int = 3) -> DataFrame:
    items = (Extracts(spark, extracts_dir).raw("order_items")
             .where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()))
    baskets = items.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    return product_pairs(baskets, min_orders)
