"""Customer and monthly totals kept up to date from new rows alone.

Totals are stored as parts: amounts, counts and latest dates that add up. An update forms the parts
of the facts that new items and orders bring, and appends them; reading merges the parts. Which
stored rows have been counted is recorded in the same step, so an update that stops half way has
counted nothing, and a repeated one finds nothing new.

An order may arrive after its items. These then leave the totals without customer and month, as
a part with negative counts, and enter those of the order's customer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.core import MONEY, exact_sum, month_start
from emporium.plans.facts import delivered_items, order_item_facts
from emporium.sources import specs
from emporium.sources.warehouse import Warehouse

CUSTOMER_PARTS, MONTH_PARTS, COUNTED = "customer_total_parts", "monthly_total_parts", "totals_counted"
_ITEMS, _ORDERS = specs.ORDER_ITEMS.name, specs.ORDERS.name


def _merged_customers(parts: DataFrame) -> DataFrame:
    return parts.groupBy("customer_id").agg(
        exact_sum("spent").alias("spent"), F.sum("orders").alias("orders"), F.max("last_date").alias("last_date"))


def _merged_months(parts: DataFrame) -> DataFrame:
    return parts.groupBy("customer_id", "month").agg(
        exact_sum("amount").alias("amount"), F.sum("n_facts").alias("n_facts"), F.sum("n_priced").alias("n_priced"))


def _of_orders(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """``rows`` of the given orders; a short list of orders is sent to the rows, not the rows to it."""
    return rows.join(orders.select("order_id").distinct(), "order_id", "left_semi")


def _changes(items: tuple[DataFrame, DataFrame], orders: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Facts that enter (``sign`` 1) or leave (-1), from (counted, new) items and orders.

    ``known`` tells whether the order had counted facts of its own before.
    """
    (old_items, new_items), (old_orders, new_orders) = items, orders
    heads = _of_orders(old_orders.unionByName(new_orders), new_items)
    waiting = _of_orders(old_items, new_orders)
    changes = [(order_item_facts(new_items, heads), 1), (order_item_facts(waiting, new_orders), 1),
               (order_item_facts(waiting, new_orders.limit(0)), -1)]
    known = _of_orders(_of_orders(old_items, new_items), _of_orders(old_orders, new_items)).select(
        "order_id", F.lit(True).alias("known")).distinct()
    return reduce(DataFrame.unionByName, [facts.withColumn("sign", F.lit(sign)) for facts, sign in changes]).join(
        known, "order_id", "left")


def _parts(changes: DataFrame) -> dict[str, DataFrame]:
    order = F.when(F.col("known").isNull(), F.col("order_id"))
    priced = F.when(F.col("price").isNotNull(), F.col("sign"))
    return {
        CUSTOMER_PARTS: delivered_items(changes).groupBy("customer_id").agg(
            exact_sum("price").alias("spent"), F.count_distinct(order).alias("orders"),
            F.max("order_delivered_customer_date").alias("last_date")),
        MONTH_PARTS: changes.groupBy("customer_id", month_start("order_delivered_customer_date").alias("month")).agg(
            exact_sum(F.col("price") * F.col("sign")).alias("amount"), F.sum("sign").alias("n_facts"),
            F.coalesce(F.sum(priced), F.lit(0)).alias("n_priced"))}


def update_totals(warehouse: Warehouse, merge_after: int = 20) -> bool:
    """Count the items and orders stored since the last update; returns whether there were any.

    After ``merge_after`` updates the parts are merged into one. If counted rows have been replaced
    or erased meanwhile, all totals are formed anew.
    """
    live = {name: warehouse.segments(name) for name in (_ITEMS, _ORDERS)}
    counted = {name: [] for name in live}
    if warehouse.exists(COUNTED):
        for row in warehouse.read(COUNTED).collect():       # one short row per insert
            counted[row["table_name"]].append(row["segment"])
    anew = any(set(counted[name]) - set(live[name]) for name in live)
    if anew:
        counted = {name: [] for name in live}
    new = {name: [s for s in live[name] if s not in counted[name]] for name in live}
    if not any(new.values()):
        return False

    items, orders = ((warehouse.read_segments(name, counted[name]), warehouse.read_segments(name, new[name]))
                     for name in (_ITEMS, _ORDERS))
    tables = _parts(_changes(items, orders))
    merge = not anew and len(warehouse.segments(MONTH_PARTS)) >= merge_after
    if merge:
        tables = {CUSTOMER_PARTS: _merged_customers(warehouse.read(CUSTOMER_PARTS).unionByName(tables[CUSTOMER_PARTS])),
                  MONTH_PARTS: _merged_months(warehouse.read(MONTH_PARTS).unionByName(tables[MONTH_PARTS]))}
    record = live if anew or merge else new
    tables[COUNTED] = warehouse.spark.createDataFrame(
        [(name, segment) for name, segments in record.items() for segment in segments],
        "table_name string, segment string").coalesce(1)
    (warehouse.replace_together if anew or merge else warehouse.append_together)(tables)
    return True


def stored_customer_totals(warehouse: Warehouse) -> DataFrame:
    """Per customer with delivered items: exact spend, distinct orders and latest delivery date."""
    return _merged_customers(warehouse.read(CUSTOMER_PARTS)).select(
        "customer_id", F.col("spent").alias("total_spent"), F.col("orders").alias("total_orders"),
        F.col("last_date").alias("last_order_date"))


def stored_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Per customer and delivery month: the exact sum of prices over all statuses."""
    total = F.when(F.col("n_priced") > 0, F.col("amount")).cast(MONEY)
    return _merged_months(warehouse.read(MONTH_PARTS)).where("n_facts > 0").select(
        "customer_id", "month", total.alias("monthly_total"))
