"""Typed access to one extracts folder, as the reports consume it.

Reports read the extracts through a few shared shapes:

* *stored* rows: what a keyed load stores into an empty table (the first row
  per key in file order; null-key rows kept under a unique key);
* *latest* orders: one row per order, the last in file order (the order's
  current snapshot);
* *distinct* rows: exact repeats removed, with the original two-decimal
  amounts kept as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.core import money
from emporium.operators.keyed import check_primary_key, keep_first, keep_last
from emporium.plans.facts import order_item_facts
from emporium.sources import specs
from emporium.sources.extracts import POS, read_extract, read_raw
from emporium.sources.specs import TableSpec


class Extracts:
    """One folder of marketplace extracts, ``<table>.parquet`` each."""

    def __init__(self, spark: SparkSession, extracts_dir: str):
        self.spark = spark
        self.dir = extracts_dir

    # -- raw and typed ----------------------------------------------------
    def raw(self, extract: str) -> DataFrame:
        return read_raw(self.spark, self.dir, extract)

    def typed(self, spec: TableSpec) -> DataFrame:
        """The extract bound to ``spec`` by position, with file position ``_pos``."""
        return read_extract(self.spark, self.dir, spec)

    def stored(self, spec: TableSpec, columns: list[str] | None = None) -> DataFrame:
        """Rows a keyed load of this extract stores into an empty table.

        ``columns`` limits the result to the columns a report needs. The
        surviving row of each key depends only on its file position, so the
        projection is applied before the shuffle and unread columns are
        neither scanned nor moved.
        """
        typed = self.typed(spec)
        if spec.is_primary:
            check_primary_key(typed, spec.key, spec.name)
        if columns is not None:
            keep = list(spec.key) + [c for c in columns if c not in spec.key]
            typed = typed.select(*keep, POS)
        return keep_first(typed, spec.key, POS).drop(POS)

    # -- shared report inputs ---------------------------------------------
    def stored_items(self) -> DataFrame:
        return self.stored(specs.ORDER_ITEMS)

    def stored_orders(self) -> DataFrame:
        return self.stored(specs.ORDERS)

    def facts(self) -> DataFrame:
        """The order-item fact over the stored items and orders."""
        items = self.stored(specs.ORDER_ITEMS, ["product_id", "seller_id", "price"])
        orders = self.stored(specs.ORDERS, ["customer_id", "order_status",
                                            "order_delivered_customer_date"])
        return order_item_facts(items, orders)

    def latest_orders(self, columns: list[str] | None = None) -> DataFrame:
        """One row per order_id: its last row in file order, with ``columns`` only if given."""
        typed = self.typed(specs.ORDERS)
        if columns is not None:
            typed = typed.select("order_id", *columns, POS)
        return keep_last(typed, specs.ORDERS.key, POS).drop(POS)

    def distinct_items(self) -> DataFrame:
        """Distinct order-item rows; price and freight as exact decimals."""
        return (self.raw("order_items").distinct()
                .withColumn("price", money("price"))
                .withColumn("freight_value", money("freight_value")))

    def distinct_payments(self) -> DataFrame:
        """Distinct payment rows; payment_value as an exact decimal."""
        return (self.raw("order_payments").distinct()
                .withColumn("payment_value", money("payment_value")))

    def distinct_reviews(self) -> DataFrame:
        return self.raw("order_reviews").distinct()

    def customer_rows(self) -> DataFrame:
        """One row per customer_id (its rows repeat only as exact copies)."""
        return self.raw("customers").distinct()

    def stored_reviews(self) -> DataFrame:
        return self.stored(specs.ORDER_REVIEWS)

    def stored_products(self) -> DataFrame:
        return self.stored(specs.PRODUCTS)

    def stored_geolocation(self) -> DataFrame:
        return self.stored(specs.GEOLOCATION)

    def person_orders(self, columns: list[str] | None = None) -> DataFrame:
        """Latest orders that have a customer row, with the customer's columns.

        ``columns`` limits those of the order; its order_id and customer_id always stay.
        """
        customers = self.customer_rows()
        wanted = None if columns is None else ["customer_id", *columns]
        return self.latest_orders(wanted).join(customers, on="customer_id", how="inner")

    def category_lookup(self) -> DataFrame:
        """Category name to English, first row per name in file order."""
        return self.stored(specs.CATEGORY_TRANSLATION)

    def item_categories(self, items: DataFrame) -> DataFrame:
        """Add ``category``: English name, else the original name, else 'unknown'."""
        products = self.raw("products").select("product_id", "product_category_name")
        lookup = self.category_lookup()
        return (items.join(products, on="product_id", how="left")
                .join(lookup, on="product_category_name", how="left")
                .withColumn("category",
                            F.coalesce("product_category_name_english",
                                       "product_category_name", F.lit("unknown"))))
