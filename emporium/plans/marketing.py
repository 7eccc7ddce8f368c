"""What marketing channels bring: delivered revenue credited to the visit before each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.core import exact_sum, month_start, zero_money
from emporium.operators.asof import last_before
from emporium.plans.inputs import Extracts

VISIT_HOURS = 168   # an order is credited to a visit at most this long before it


def credited_orders(orders: DataFrame, customers: DataFrame, visits: DataFrame,
                    hours: int = VISIT_HOURS) -> DataFrame:
    """``orders`` with ``channel``: that of the buyer's last visit in the ``hours`` before.

    Channels are trimmed and in lower case; ``unknown`` where the visit names none, ``none`` where
    there is no such visit or no buyer.
    """
    buyers = customers.select("customer_id", "customer_unique_id").distinct()
    known = orders.join(buyers, "customer_id", "left")
    credited = last_before(known, visits.select("visit_id", "customer_unique_id", "visit_started_at", "channel"),
                           "customer_unique_id", "order_purchase_timestamp", "visit_started_at",
                           "visit_id", hours * 3600, "visit")
    channel = F.coalesce(F.lower(F.trim("visit.channel")), F.lit("unknown"))
    return credited.withColumn("channel", F.when(F.col("visit").isNull(), "none").otherwise(channel)).drop(
        "visit", "customer_unique_id")


def channel_revenue_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Delivered orders and their revenue per purchase month and marketing channel."""
    ex = Extracts(spark, extracts_dir)
    orders = ex.latest_orders().where(F.col("order_status") == "delivered").select(
        "order_id", "customer_id", "order_purchase_timestamp")
    revenue = ex.distinct_items().groupBy("order_id").agg(exact_sum("price").alias("revenue"))
    credited = credited_orders(orders, ex.raw("customers"), ex.raw("site_visits"))
    return credited.join(revenue, "order_id", "left").groupBy(
        month_start("order_purchase_timestamp").alias("month"), "channel").agg(
        F.count("*").alias("orders"),
        F.coalesce(exact_sum("revenue"), zero_money()).alias("revenue"))
