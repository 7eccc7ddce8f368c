"""The order-item fact table.

One row per stored order line, with its order's customer, status and
delivery date. Items whose order is missing keep null order columns; orders
without items give no row. Price goes from the stored 32-bit float to exact
cents (``decimal(10,2)``, half up), and the delivery timestamp becomes its
calendar date without any time zone shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.core import cents

FACT_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "customer_id",
                "price", "order_status", "order_delivered_customer_date"]


def order_item_facts(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Left-join stored items to stored orders (one row per ``order_id``).

    No broadcast hint: orders grow with items, so the join strategy is left
    to adaptive execution, which broadcasts only when the measured size of
    the order side is below the configured threshold.
    """
    lines = items.select("order_id", "order_item_id", "product_id", "seller_id", "price")
    heads = orders.select("order_id", "customer_id", "order_status",
                          "order_delivered_customer_date")
    return (lines.join(heads, on="order_id", how="left")
            .select("order_id", "order_item_id", "product_id", "seller_id", "customer_id",
                    cents("price").alias("price"), "order_status",
                    F.col("order_delivered_customer_date").cast("date")
                    .alias("order_delivered_customer_date")))


def delivered_items(facts: DataFrame, status: str = "delivered") -> DataFrame:
    """Fact rows whose status equals ``status`` exactly (case and blanks count)."""
    return facts.where(F.col("order_status") == F.lit(status))
