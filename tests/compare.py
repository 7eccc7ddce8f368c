"""Comparing a Spark result with a DuckDB statement over the same extracts."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

EXTRACTS = ("customers", "shop_orders", "order_items", "order_payments", "order_reviews",
            "products", "sellers", "geolocation", "category_translation", "site_visits")


def duck_rows(folder: Path | str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in EXTRACTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalised(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(spark_df, folder, sql: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(folder, sql)
    got = spark_df.collect()
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got_n = normalised(got)
    exp_n = normalised(expected)
    if ordered:
        assert got_n == exp_n
    else:
        missing = Counter(exp_n) - Counter(got_n)
        extra = Counter(got_n) - Counter(exp_n)
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
