"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"

# Recency bonus of the customer score: points for a latest delivery at most
# this many days before the as-of date, checked in this order.
RECENCY_TIERS = ((30, 20), (90, 10), (180, 5))
# Weights of total spend and distinct orders in the customer score.
SPEND_WEIGHT = Decimal("0.4")
ORDERS_WEIGHT = Decimal("0.4")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(col_of(c).cast("date"), "month")


def cents(c: str | Column) -> Column:
    """A 32-bit float price as exact cents, rounded half up; overflow fails."""
    return col_of(c).cast("float").cast("decimal(10,2)")


def money(c: str | Column) -> Column:
    """A double amount with at most two decimals as an exact decimal."""
    return col_of(c).cast(MONEY)


def exact_sum(c: str | Column) -> Column:
    """Sum of two-decimal amounts as ``decimal(20,2)``."""
    return F.sum(col_of(c).cast("decimal(18,2)")).cast(MONEY)


def date_lit(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def recency_bonus(last_date: str | Column, as_of: str | dt.date | None = None,
                  tiers=RECENCY_TIERS) -> Column:
    """Points for how recent ``last_date`` is; null dates earn 0.

    Bounds are inclusive and dates after ``as_of`` earn the top tier. Without
    ``as_of`` the current date is used.
    """
    ref = F.current_date() if as_of is None else date_lit(as_of)
    last = col_of(last_date)
    expr = None
    for days, points in tiers:
        cond = last >= F.date_sub(ref, days)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(0)).cast("int")


def composite_score(total_spent: str | Column, total_orders: str | Column,
                    bonus: str | Column) -> Column:
    """``0.4 * spend + 0.4 * orders + bonus`` exactly in decimal (three places)."""
    return (F.lit(SPEND_WEIGHT) * col_of(total_spent)
            + F.lit(ORDERS_WEIGHT) * col_of(total_orders)
            + col_of(bonus)).cast("decimal(26,3)")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, null when the denominator is 0 or null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(col_of(end).cast("date"), col_of(start).cast("date")).cast("int")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` (timestamps without time zone), as double."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)).cast("double") / 1e6


def zero_money() -> Column:
    """The amount 0 as ``decimal(20,2)``."""
    return F.lit(0).cast(MONEY)
