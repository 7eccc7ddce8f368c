"""Monthly spend per customer and its three-row moving average.

Months are delivery months (first day of the month of the delivery date).
Every order status counts. The moving average covers a month's row and up to
two preceding monthly rows of the same customer, whatever the calendar gap,
with the null month (items never delivered) ordered last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.plans.inputs import Extracts
from emporium.functions.core import exact_sum, month_start


def monthly_totals(facts: DataFrame, group_col: str = "customer_id") -> DataFrame:
    """Exact sum of price per group and delivery month, nulls as own groups."""
    return (facts.groupBy(F.col(group_col),
                          month_start("order_delivered_customer_date").alias("month"))
            .agg(exact_sum("price").alias("monthly_total")))


def rolling_row_average(df: DataFrame, group_col: str, value_col: str, out_col: str,
                        rows: int = 3) -> DataFrame:
    """Mean of the non-null ``value_col`` over this row and ``rows - 1`` before it.

    Rows are ordered by ``month`` ascending with the null month last. The
    windowed sum stays exact and is divided once, as double, by the count.
    """
    w = (Window.partitionBy(group_col).orderBy(F.asc_nulls_last("month"))
         .rowsBetween(-(rows - 1), 0))
    return df.withColumn(
        out_col,
        F.try_divide(F.sum(value_col).over(w).cast("double"),
                     F.count(value_col).over(w).cast("double")))


def rolling_quarters(facts: DataFrame, group_col: str = "customer_id",
                     out_col: str = "rolling_quartal_avg") -> DataFrame:
    """Monthly totals with the three-row moving average, ordered by group, month."""
    totals = monthly_totals(facts, group_col)
    return (rolling_row_average(totals, group_col, "monthly_total", out_col)
            .orderBy(F.asc_nulls_last(group_col), F.asc_nulls_last("month")))


# -- jobs over an extracts folder --------------------------------------------

def monthly_totals_job(spark, extracts_dir: str) -> DataFrame:
    """Per customer and delivery month, total price over all statuses."""
    return monthly_totals(Extracts(spark, extracts_dir).facts())


def seller_rolling_revenue_job(spark, extracts_dir: str) -> DataFrame:
    """Per seller and delivery month, revenue and its three-row moving average."""
    return rolling_quarters(Extracts(spark, extracts_dir).facts(), "seller_id", "rolling_avg")
