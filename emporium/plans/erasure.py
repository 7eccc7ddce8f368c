"""Erasing persons from every table that holds their data.

An erasure starts from persons and follows the keys: to their customer rows, to the orders of these,
and to everything that hangs on the orders. The tables without the erased rows replace the old ones
all at once, so no reader meets an order whose buyer is gone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.core import date_lit
from emporium.plans.loads import new_warehouse
from emporium.session import scratch_root
from emporium.sources.extracts import read_raw
from emporium.sources.warehouse import Warehouse

INACTIVE_SINCE = "2022-07-01"
PERSONAL_TABLES = ("customers", "shop_orders", "order_items", "order_payments", "order_reviews",
                   "site_visits")


def inactive_buyers(customers: DataFrame, orders: DataFrame, since: str | dt.date) -> DataFrame:
    """``customer_unique_id`` of persons who ordered, but never on or after ``since``."""
    before = F.coalesce(F.col("order_purchase_timestamp") < date_lit(since), F.lit(False))
    old = orders.groupBy("customer_id").agg(F.bool_and(before).alias("old"))
    return customers.where("customer_unique_id is not null").select(
        "customer_id", "customer_unique_id").distinct().join(old, "customer_id").groupBy(
        "customer_unique_id").agg(F.bool_and("old").alias("old")).where("old").drop("old")


def without_persons(tables: dict[str, DataFrame], persons: DataFrame) -> dict[str, DataFrame]:
    """The tables without the rows of ``persons`` (``customer_unique_id``) and of their orders.

    Keys match as exact text; rows with a null key belong to nobody and stay.
    """
    scratch_root(persons.sparkSession)     # checkpoints need their folder set
    persons = persons.checkpoint()
    customer_ids = tables["customers"].join(persons, "customer_unique_id", "left_semi").select(
        "customer_id").distinct()
    orders = tables["shop_orders"].join(customer_ids, "customer_id", "left_semi").select(
        "order_id").distinct().checkpoint()
    erased = {"customers": persons, "site_visits": persons, "shop_orders": customer_ids,
              "order_items": orders, "order_payments": orders, "order_reviews": orders}
    return {name: table.join(erased[name], erased[name].columns, "left_anti").select(*table.columns)
            for name, table in tables.items()}


def erase_inactive_buyers(store: Warehouse, extracts_dir: str,
                          since: str | dt.date = INACTIVE_SINCE) -> DataFrame:
    """Erase buyers without an order since ``since``; rows removed and left per table.

    Tables that ``store`` holds are cleaned there; before the first erasure they are read from the
    extracts. A run that stops part way leaves the old tables in place. Files that held the erased
    rows stay on disk until they are deleted: see ``Warehouse.superseded``, and the extracts.
    """
    tables = {name: store.read(name) if store.exists(name) else read_raw(store.spark, extracts_dir, name)
              for name in PERSONAL_TABLES}
    before = {name: table.count() for name, table in tables.items()}
    persons = inactive_buyers(tables["customers"], tables["shop_orders"], since)
    store.replace_together(without_persons(tables, persons))
    left = {name: store.read(name).count() for name in tables}
    return store.spark.createDataFrame([(name, before[name] - left[name], left[name]) for name in tables],
                                       "table_name string, rows_removed bigint, rows_left bigint")


def inactive_buyer_erasure_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Write the personal tables of ``extracts_dir`` without its inactive buyers."""
    return erase_inactive_buyers(new_warehouse(spark, "erasure"), extracts_dir)
