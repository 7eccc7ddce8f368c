"""Buyer-seller network reports: connected groups and seller importance.

The network links a person ('p:' + customer_unique_id) to a seller
('s:' + seller_id) when the person bought from the seller in a delivered
order (latest order state, customer row present).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.graph import co_buyer_rank, connected_components
from emporium.plans.inputs import Extracts


def buyer_seller_edges(ex: Extracts) -> DataFrame:
    """Distinct (person, seller) pairs of delivered purchases."""
    persons = ex.raw("customers").select("customer_id", "customer_unique_id").distinct()
    orders = (ex.latest_orders(["customer_id", "order_status"])
              .where(F.col("order_status") == "delivered").join(persons, "customer_id")
              .select("order_id", "customer_unique_id"))
    items = ex.raw("order_items").where(F.col("seller_id").isNotNull()).select(
        "order_id", "seller_id").distinct()
    return items.join(orders, "order_id").select("customer_unique_id", "seller_id").distinct()


def components_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Each node's component (smallest node text) and component size."""
    edges = buyer_seller_edges(Extracts(spark, extracts_dir)).select(
        F.concat(F.lit("p:"), "customer_unique_id").alias("src"),
        F.concat(F.lit("s:"), "seller_id").alias("dst"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")


def seller_rank_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Importance of sellers whose buyers also buy from other important sellers."""
    edges = buyer_seller_edges(Extracts(spark, extracts_dir))
    return co_buyer_rank(edges, person="customer_unique_id", item="seller_id")
