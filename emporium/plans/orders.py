"""Order-level reports: latest snapshots, totals, lifecycle times and volumes.

Orders are taken in their latest state: the last row per ``order_id`` in
file order. Item and payment amounts are aggregated per order *before* they
meet the orders, so every join sees one row per order and a hot key is
combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.core import (MONEY, date_lit, exact_sum, month_start, safe_ratio,
                                     seconds_between, whole_days, zero_money)
from emporium.operators.keyed import keep_last
from emporium.plans.inputs import Extracts
from emporium.plans.loads import new_warehouse
from emporium.sources import specs
from emporium.sources.extracts import POS



def upsert_latest(stored: DataFrame | None, batch: DataFrame, key, order: str = POS) -> DataFrame:
    """Apply ``batch`` rows in ``order`` as upserts: the newest row per key wins.

    Stored rows count as older than every batch row.
    """
    if stored is not None:
        oldest = F.struct(F.lit("").alias("file"), F.lit(-1).cast("long").alias("block"),
                          F.lit(-1).cast("long").alias("row"))
        batch = stored.withColumn(order, oldest).unionByName(batch)
    return keep_last(batch, key, order).drop(order)


def order_snapshot_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Merge the order extract into a stored orders table, newest row winning."""
    wh = new_warehouse(spark, "order-snapshots")
    spec = specs.ORDERS
    wh.create_if_absent(spec.name, spec.schema)
    merged = upsert_latest(wh.read(spec.name), Extracts(spark, extracts_dir).typed(spec),
                           spec.key)
    wh.overwrite(spec.name, merged)
    return wh.read(spec.name)


def item_totals_per_order(items: DataFrame) -> DataFrame:
    return (items.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("items"),
                 exact_sum("price").alias("item_value"),
                 exact_sum("freight_value").alias("freight")))


def payment_totals_per_order(payments: DataFrame) -> DataFrame:
    return (payments.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 exact_sum("payment_value").alias("paid")))


def order_totals(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: item rows, item value, freight, amount paid and payment rows."""
    return (orders.select("order_id", "order_status")
            .join(item_totals_per_order(items), "order_id", "left")
            .join(payment_totals_per_order(payments), "order_id", "left")
            .select("order_id", "order_status",
                    F.coalesce("items", F.lit(0)).cast("long").alias("items"),
                    F.coalesce("item_value", zero_money()).alias("item_value"),
                    F.coalesce("freight", zero_money()).alias("freight"),
                    F.coalesce("paid", zero_money()).alias("paid"),
                    F.coalesce("payments", F.lit(0)).cast("long").alias("payments")))


def order_totals_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    ex = Extracts(spark, extracts_dir)
    return order_totals(ex.latest_orders(), ex.distinct_items(), ex.distinct_payments())


def delivery_times(orders: DataFrame) -> DataFrame:
    """Per order: stage durations, whole days to delivery and the late flag."""
    delivered = F.col("order_delivered_customer_date")
    return orders.select(
        "order_id", "order_status",
        (seconds_between("order_purchase_timestamp", "order_approved_at") / 3600.0)
        .alias("approve_hours"),
        (seconds_between("order_approved_at", "order_delivered_carrier_date") / 86400.0)
        .alias("carrier_days"),
        (seconds_between("order_delivered_carrier_date", "order_delivered_customer_date")
         / 86400.0).alias("transit_days"),
        whole_days("order_purchase_timestamp", delivered).alias("total_days"),
        F.when(delivered.isNull(), F.lit(None).cast("boolean"))
        .otherwise(delivered.cast("date") > F.col("order_estimated_delivery_date").cast("date"))
        .alias("late"))


def delivery_times_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return delivery_times(Extracts(spark, extracts_dir).latest_orders())


def delivery_performance_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Per customer state and estimated-delivery month: delivered, late share, days."""
    ex = Extracts(spark, extracts_dir)
    orders = ex.latest_orders()
    times = delivery_times(orders).where(F.col("total_days").isNotNull())
    states = ex.customer_rows().select("customer_id", "customer_state")
    rows = (times.join(orders.select("order_id", "customer_id",
                                     "order_estimated_delivery_date"), "order_id")
            .join(states, "customer_id", "left"))
    return (rows.groupBy("customer_state",
                         month_start("order_estimated_delivery_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("delivered"),
                 F.count(F.when(F.col("late"), 1)).alias("late_orders"),
                 F.avg(F.col("total_days").cast("double")).alias("avg_total_days"),
                 F.max("total_days").alias("max_total_days"))
            .withColumn("late_share", safe_ratio("late_orders", "delivered"))
            .select("customer_state", "month", "delivered", "late_orders", "late_share",
                    "avg_total_days", "max_total_days"))


def status_funnel_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Per purchase month and normalised status: orders reaching each stage."""
    orders = Extracts(spark, extracts_dir).latest_orders()
    return (orders.groupBy(month_start("order_purchase_timestamp").alias("month"),
                           F.lower(F.trim("order_status")).alias("status"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("order_approved_at").alias("approved"),
                 F.count("order_delivered_carrier_date").alias("shipped"),
                 F.count("order_delivered_customer_date").alias("delivered")))


def daily_moving_average_job(spark: SparkSession, extracts_dir: str,
                             days: int = 7) -> DataFrame:
    """Daily orders and revenue with trailing ``days``-day averages, gaps as zeros.

    The trailing sums are formed without a global window: each day's totals
    are sent to itself and the next ``days - 1`` days, then summed per day.
    """
    ex = Extracts(spark, extracts_dir)
    orders = ex.latest_orders().select(
        "order_id", F.col("order_purchase_timestamp").cast("date").alias("day"))
    revenue = (ex.distinct_items().groupBy("order_id")
               .agg(exact_sum("price").alias("revenue")))
    daily = (orders.join(revenue, "order_id", "left")
             .groupBy("day")
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.coalesce(exact_sum("revenue"), zero_money()).alias("revenue")))
    calendar = (daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
                .select(F.explode(F.sequence("lo", "hi")).alias("day")))
    filled = (calendar.join(daily, "day", "left")
              .select("day", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                      F.coalesce("revenue", zero_money()).alias("revenue")))
    shifted = (filled.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"),
                             "day", "orders", "revenue")
               .select(F.date_add("day", F.col("k")).alias("day"), "orders", "revenue")
               .groupBy("day")
               .agg(F.sum("orders").alias("orders_sum"),
                    F.sum("revenue").alias("revenue_sum")))
    return (filled.join(shifted, "day", "left")
            .select("day", "orders", "revenue",
                    (F.col("orders_sum").cast("double") / days).alias("orders_7d_avg"),
                    (F.col("revenue_sum").cast("double") / days).alias("revenue_7d_avg")))


def open_orders(orders: DataFrame, values: DataFrame, last_day: str | dt.date) -> DataFrame:
    """Orders open at the end of each day up to ``last_day``, by stage, and their item value.

    An order is open from its purchase until the day before its delivery. It is ``placed``, then
    ``approved``, then ``shipped`` from the dates of these steps on; a step may be missing or come
    early. Left out are canceled and unavailable orders, and delivered ones without a delivery date.
    ``values`` holds ``order_id`` and ``value``.

    Each order adds two rows per stage, one where it enters and one where it leaves, and running
    sums over the days turn them into counts, so the work does not grow with the days an order waits.
    """
    status = F.lower(F.trim("order_status"))
    end = date_lit(last_day)
    never = F.date_add(end, 1)
    placed, approved, shipped = [F.col(c).cast("date") for c in (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date")]
    closed = F.coalesce(F.col("order_delivered_customer_date").cast("date"), never)
    stages = [("placed", placed, F.least(closed, approved, shipped)),
              ("approved", F.greatest(placed, F.coalesce(approved, never)), F.least(closed, shipped)),
              ("shipped", F.greatest(placed, F.coalesce(shipped, never)), closed)]
    kept = orders.where(~status.isin("canceled", "unavailable") & ~(
        (status == "delivered") & F.col("order_delivered_customer_date").isNull()))
    value = F.coalesce("value", zero_money())
    steps = kept.join(values, "order_id", "left").select(value.alias("value"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), first.alias("first"), F.least(until, never).alias("until"))
        for name, first, until in stages])).alias("at")).where("at.first < at.until")
    moves = steps.select("at.stage", F.col("at.first").alias("day"), F.lit(1).alias("n"), "value").unionByName(
        steps.select("at.stage", F.col("at.until").alias("day"), F.lit(-1).alias("n"),
                     (-F.col("value")).cast(MONEY).alias("value")))
    days = moves.groupBy("stage", "day").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    by_day = Window.partitionBy("stage").orderBy("day")
    return days.select(
        "stage", F.sum("n").over(by_day).alias("orders"), F.sum("value").over(by_day).cast(MONEY).alias("value"),
        "day", F.lead("day").over(by_day).alias("next")).where("orders > 0").select(
        F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "stage", "orders", "value")


def open_orders_job(spark: SparkSession, extracts_dir: str, last_day: str | dt.date = "2024-06-30") -> DataFrame:
    ex = Extracts(spark, extracts_dir)
    values = ex.distinct_items().groupBy("order_id").agg(exact_sum("price").alias("value"))
    return open_orders(ex.latest_orders(), values, last_day)


def stale_orders_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Values of stored orders that their latest extract row no longer has, as text.

    A keyed load stores an order's first row and never updates it. One row per order and column that
    differs, with the stored and the latest value; two nulls are equal.
    """
    columns = [c for c in specs.ORDERS.columns if c not in specs.ORDERS.key]
    row = F.struct(*[F.col(c).cast("string").alias(c) for c in columns])
    both = Extracts(spark, extracts_dir).typed(specs.ORDERS).where("order_id is not null").groupBy(
        "order_id").agg(F.min_by(row, POS).alias("stored"), F.max_by(row, POS).alias("latest"))
    values = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"stored.{c}").alias("stored_value"),
        F.col(f"latest.{c}").alias("latest_value")) for c in columns]))
    return both.where(~F.col("stored").eqNullSafe(F.col("latest"))).select("order_id", values.alias("value")).select(
        "order_id", "value.*").where(~F.col("stored_value").eqNullSafe(F.col("latest_value")))
