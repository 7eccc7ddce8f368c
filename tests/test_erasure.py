"""Erasure of persons: nothing left behind, nothing half done."""

from __future__ import annotations

import pytest

from emporium.plans import erasure
from emporium.plans.loads import new_warehouse


def counts(frame):
    return {r["table_name"]: (r["rows_removed"], r["rows_left"]) for r in frame.collect()}


def test_a_second_erasure_removes_nothing(spark, data_root):
    store, folder = new_warehouse(spark, "erase-twice"), str(data_root / "odd")
    first = counts(erasure.erase_inactive_buyers(store, folder))
    assert all(removed > 0 for removed, _ in first.values())
    assert counts(erasure.erase_inactive_buyers(store, folder)) == {
        name: (0, left) for name, (_, left) in first.items()}
    assert all(store.superseded(name) for name in first)


def test_a_stop_part_way_leaves_the_old_tables(spark, data_root, monkeypatch):
    store, folder = new_warehouse(spark, "erase-stopped"), str(data_root / "sf0.001")
    first = counts(erasure.erase_inactive_buyers(store, folder, since="2022-03-01"))

    def stop(path):
        raise KeyboardInterrupt
    monkeypatch.setattr(store._files, "mark", stop)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_inactive_buyers(store, folder, since="2023-06-01")
    assert {name: store.read(name).count() for name in first} == {n: left for n, (_, left) in first.items()}
    monkeypatch.undo()
    again = counts(erasure.erase_inactive_buyers(store, folder, since="2023-06-01"))
    assert all(removed + left == first[name][1] and removed for name, (removed, left) in again.items())


def test_keys_are_followed_to_every_table(spark):
    """Made-up rows: p1 only ordered long ago, p2 also later, p3 never."""
    def table(columns, *rows):
        return spark.createDataFrame(rows, columns)
    tables = {
        "customers": table("customer_id string, customer_unique_id string",
                           ("c1", "p1"), ("c1", "p1"), ("c2", "p2"), ("c3", "p2"), ("c4", "p3"), ("c5", None)),
        "shop_orders": table("order_id string, customer_id string, order_purchase_timestamp timestamp_ntz",
                             *[(o, c, None) for o, c in (("o1", "c1"), ("o2", "c2"), ("o3", "c3"), ("o4", "c9"))]),
        "order_items": table("order_id string, n int", ("o1", 1), ("o1", 1), ("o3", 2), ("x", 3), (None, 4)),
        "order_payments": table("order_id string, n int", ("o2", 1)),
        "order_reviews": table("order_id string, review_id string", ("o1", "r"), ("o2", "r"), ("O1", "q")),
        "site_visits": table("visit_id int, customer_unique_id string", (1, "p1"), (2, None), (3, "p3"))}
    dated = tables["shop_orders"].selectExpr("order_id", "customer_id", "case order_id when 'o3' then "
                                             "timestamp_ntz'2022-07-01' else timestamp_ntz'2022-06-30 23:59:59' "
                                             "end order_purchase_timestamp")
    persons = erasure.inactive_buyers(tables["customers"], dated, "2022-07-01")
    assert [r[0] for r in persons.collect()] == ["p1"]
    kept = erasure.without_persons(tables, persons)
    assert {name: kept[name].count() for name in kept} == {
        "customers": 4, "shop_orders": 3, "order_items": 3, "order_payments": 1, "order_reviews": 2, "site_visits": 2}
    assert {r["order_id"] for r in kept["order_reviews"].collect()} == {"o2", "O1"}
