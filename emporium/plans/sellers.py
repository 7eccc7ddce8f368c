"""Seller reports: lateness, review scores, state flows and activity.

One seller holds a large share of all item rows, so every seller-level
result is reached through grouped aggregates (combined map-side) and joins
whose other side is one row per key; adaptive execution splits a skewed join
partition when the hot seller meets a larger table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.core import exact_sum, month_start, safe_ratio
from emporium.plans.inputs import Extracts

DELIVERED = "delivered"


def _order_sellers(items: DataFrame) -> DataFrame:
    """Distinct (order_id, seller_id) pairs with a non-null seller."""
    return items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()


def late_sellers_job(spark: SparkSession, extracts_dir: str, min_orders: int = 20) -> DataFrame:
    """Per seller with enough delivered orders: late orders, share and mean delay."""
    ex = Extracts(spark, extracts_dir)
    delivered = F.col("order_delivered_customer_date").cast("date")
    estimated = F.col("order_estimated_delivery_date").cast("date")
    orders = (ex.latest_orders()
              .where((F.col("order_status") == DELIVERED)
                     & F.col("order_delivered_customer_date").isNotNull())
              .select("order_id", (delivered > estimated).alias("late"),
                      F.datediff(delivered, estimated).alias("delay")))
    rows = _order_sellers(ex.distinct_items()).join(orders, "order_id")
    return (rows.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("late"), 1)).alias("late_orders"),
                 F.avg(F.when(F.col("late"), F.col("delay").cast("double")))
                 .alias("avg_delay_days"))
            .where(F.col("orders") >= min_orders)
            .withColumn("late_share", safe_ratio("late_orders", "orders"))
            .select("seller_id", "orders", "late_orders", "late_share", "avg_delay_days"))


def seller_review_scores_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Average review score and poor-review share per seller of the reviewed order."""
    ex = Extracts(spark, extracts_dir)
    sellers = _order_sellers(ex.raw("order_items"))
    reviews = ex.distinct_reviews().select("order_id", "review_score")
    return (reviews.join(sellers, "order_id")
            .groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg(F.col("review_score").cast("double")).alias("avg_score"),
                 F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0))
                 .alias("low_share")))


def state_flows_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Delivered revenue from each seller state to each customer state."""
    ex = Extracts(spark, extracts_dir)
    orders = (ex.latest_orders().where(F.col("order_status") == DELIVERED)
              .select("order_id", "customer_id")
              .join(ex.customer_rows().select("customer_id", "customer_state"),
                    "customer_id", "left"))
    seller_states = ex.raw("sellers").select("seller_id", "seller_state")
    rows = (ex.distinct_items().join(orders, "order_id")
            .join(seller_states, "seller_id", "left"))
    return (rows.groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("items"),
                 exact_sum("price").alias("revenue"),
                 exact_sum("freight_value").alias("freight"),
                 F.count_distinct("order_id").alias("orders"))
            .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("decimal(20,2)"))))


def active_sellers_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Active and first-time sellers per purchase month (cancelled orders aside)."""
    ex = Extracts(spark, extracts_dir)
    orders = (ex.latest_orders()
              .where(~F.col("order_status").isin("canceled", "unavailable"))
              .select("order_id", month_start("order_purchase_timestamp").alias("month")))
    rows = (ex.distinct_items().where(F.col("seller_id").isNotNull())
            .select("order_id", "seller_id").join(orders, "order_id"))
    first = rows.groupBy("seller_id").agg(F.min("month").alias("first_month"))
    monthly = (rows.groupBy("month", "seller_id").agg(F.count(F.lit(1)).alias("n"))
               .join(first, "seller_id"))
    return (monthly.groupBy("month")
            .agg(F.count(F.lit(1)).alias("active_sellers"),
                 F.count(F.when(F.col("month") == F.col("first_month"), 1)).alias("new_sellers"),
                 F.sum("n").cast("long").alias("items")))
