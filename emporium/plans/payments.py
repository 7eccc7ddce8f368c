"""Payment reports: reconciliation against items, monthly mix, instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.core import exact_sum, month_start, safe_ratio
from emporium.plans.inputs import Extracts
from emporium.plans.loads import new_warehouse
from emporium.plans.orders import order_totals

# Payment value bands: label and inclusive lower bound, in ascending order.
VALUE_BANDS = (("<50", 0), ("50-100", 50), ("100-200", 100), ("200-500", 200),
               ("500-1000", 500), ("1000+", 1000))

RECONCILIATION_TABLE = "payment_reconciliation"


def reconcile(totals: DataFrame) -> DataFrame:
    """Orders whose payments differ from item value plus freight."""
    diff = (F.col("paid") - (F.col("item_value") + F.col("freight"))).cast("decimal(21,2)")
    kind = (F.when(F.col("payments") == 0, "unpaid")
            .when(F.col("items") == 0, "no_items")
            .when(F.col("diff") > 0, "overpaid")
            .when(F.col("diff") < 0, "underpaid"))
    mismatched = ((F.col("diff") != 0)
                  | ((F.col("payments") == 0) & (F.col("items") > 0))
                  | ((F.col("payments") > 0) & (F.col("items") == 0)))
    return (totals.withColumn("diff", diff).where(mismatched)
            .select("order_id", "item_value", "freight", "paid", "diff",
                    kind.alias("kind")))


def reconciliation_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Write mismatched orders to the reconciliation table and return it."""
    ex = Extracts(spark, extracts_dir)
    totals = order_totals(ex.latest_orders(), ex.distinct_items(), ex.distinct_payments())
    wh = new_warehouse(spark, "reconciliation")
    wh.overwrite(RECONCILIATION_TABLE, reconcile(totals))
    return wh.read(RECONCILIATION_TABLE)


def payment_mix_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Per purchase month and payment type: payments, orders, amount and share."""
    ex = Extracts(spark, extracts_dir)
    months = ex.latest_orders().select(
        "order_id", month_start("order_purchase_timestamp").alias("month"))
    mix = (ex.distinct_payments().join(months, "order_id")
           .groupBy("month", "payment_type")
           .agg(F.count(F.lit(1)).alias("payments"),
                F.count_distinct("order_id").alias("orders"),
                exact_sum("payment_value").alias("amount")))
    month_total = F.sum("amount").over(Window.partitionBy("month"))
    return mix.withColumn("share", safe_ratio("amount", month_total))


def value_band(c) -> F.Column:
    expr = None
    for label, low in reversed(VALUE_BANDS):
        cond = c >= F.lit(low)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def installment_profile_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Instalment counts by payment type and payment value band."""
    payments = Extracts(spark, extracts_dir).distinct_payments()
    return (payments.groupBy("payment_type",
                             value_band(F.col("payment_value")).alias("value_band"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.avg(F.col("payment_installments").cast("double")).alias("avg_installments"),
                 F.max("payment_installments").alias("max_installments"),
                 F.count(F.when(F.col("payment_installments") == 0, 1))
                 .alias("zero_installments"),
                 F.avg(F.when(F.col("payment_installments") > 6, 1.0).otherwise(0.0))
                 .alias("share_over_6")))
