"""Totals kept from new rows alone equal those of all facts, however the rows arrive."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from emporium.plans import loads
from emporium.plans.customer_value import customer_totals
from emporium.plans.running_totals import (MONTH_PARTS, stored_customer_totals, stored_monthly_totals,
                                           update_totals)
from emporium.plans.spend import monthly_totals
from emporium.sources import specs
from emporium.sources.files import Files

DAY = dt.datetime(2023, 1, 1)
ITEMS = specs.ORDER_ITEMS.name


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def assert_totals_are_whole(warehouse):
    facts = loads.build_facts(warehouse)
    assert rows(stored_customer_totals(warehouse)) == rows(customer_totals(facts))
    assert rows(stored_monthly_totals(warehouse)) == rows(monthly_totals(facts))


def insert(spark, warehouse, items=(), orders=()):
    """Insert made-up items (order, line, price) and orders (order, customer, status, delivery day)."""
    lines = [(o, n, "p", "s", DAY, price, 0.0, n) for o, n, price in items]
    heads = [(o, c, status, DAY, None, None, day, DAY, 1) for o, c, status, day in orders]
    warehouse.insert_or_ignore(specs.ORDER_ITEMS, spark.createDataFrame(lines, f"{specs.ORDER_ITEMS.ddl}, _pos int"))
    warehouse.insert_or_ignore(specs.ORDERS, spark.createDataFrame(heads, f"{specs.ORDERS.ddl}, _pos int"))


@pytest.fixture
def warehouse(spark):
    return loads.new_warehouse(spark, "totals")


@pytest.mark.parametrize("merge_after", [1, 20])
def test_totals_follow_each_extract(warehouse, data_root, merge_after):
    for sample in ("sf0.001", "odd", "sf0.01"):
        for spec in (specs.ORDER_ITEMS, specs.ORDERS):      # items wait for their orders in between
            if warehouse.exists(specs.ORDERS.name) or spec is specs.ORDERS:
                loads.load_extract(warehouse, str(data_root / sample), spec)
                assert update_totals(warehouse, merge_after)
            else:
                loads.load_extract(warehouse, str(data_root / sample), spec)
        assert_totals_are_whole(warehouse)
    assert len(warehouse.segments(MONTH_PARTS)) == (1 if merge_after == 1 else 5)


def test_late_lines_and_late_orders(spark, warehouse):
    march = dt.datetime(2023, 3, 9)
    insert(spark, warehouse, [("1", 1, 5.0), ("2", 1, 7.0), (None, 1, 2.0)], [("1", "ann", "delivered", march)])
    update_totals(warehouse)
    # A second line of a counted order, the order of a waiting line, and an order without a price.
    insert(spark, warehouse, [("1", 2, 0.5), ("3", 1, None)],
           [("2", "ann", "delivered", DAY), ("3", "bob", "delivered", None)])
    update_totals(warehouse)
    assert rows(stored_customer_totals(warehouse)) == Counter({
        ("ann", Decimal("12.50"), 2, march.date()): 1, ("bob", None, 1, None): 1})
    assert rows(stored_monthly_totals(warehouse)) == Counter({
        ("ann", march.date().replace(day=1), Decimal("5.50")): 1, ("ann", DAY.date(), Decimal("7.00")): 1,
        ("bob", None, None): 1, (None, None, Decimal("2.00")): 1})
    assert not update_totals(warehouse)
    assert_totals_are_whole(warehouse)


def test_a_stopped_update_counts_nothing(spark, warehouse, monkeypatch):
    insert(spark, warehouse, [("1", 1, 5.0)], [("1", "ann", "delivered", DAY)])
    update_totals(warehouse)
    before = rows(stored_customer_totals(warehouse))
    insert(spark, warehouse, [("1", 2, 1.0)], [("2", "bob", "shipped", None)])
    with monkeypatch.context() as patch:
        patch.setattr(Files, "mark", lambda self, path: None)
        update_totals(warehouse)
    assert rows(stored_customer_totals(warehouse)) == before
    assert update_totals(warehouse)
    assert_totals_are_whole(warehouse)


def test_erased_rows_leave_the_totals(spark, warehouse):
    insert(spark, warehouse, [("1", 1, 5.0), ("2", 1, 6.0)],
           [("1", "ann", "delivered", DAY), ("2", "bob", "delivered", DAY)])
    update_totals(warehouse)
    warehouse.replace_together({ITEMS: warehouse.read(ITEMS).where("order_id = '2'")})
    assert update_totals(warehouse)
    assert [r["customer_id"] for r in stored_customer_totals(warehouse).collect()] == ["bob"]
    assert_totals_are_whole(warehouse)
