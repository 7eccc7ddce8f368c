"""Warehouse runs over newer extracts, repeated runs and CSV extracts."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from emporium.plans import loads
from emporium.sources import specs


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_newer_extracts_add_their_keys_and_refresh_the_fact(spark, data_root):
    wh = loads.new_warehouse(spark, "two-extracts")
    tables = (specs.ORDER_ITEMS, specs.ORDERS)
    for folder in ("sf0.001", "sf0.01", "sf0.01"):
        for spec in tables:
            loads.load_extract(wh, str(data_root / folder), spec)
        facts = loads.build_facts(wh)
    older, newer = ({r[0] for r in spark.read.parquet(str(data_root / f / "shop_orders.parquet"))
                     .select("order_id").collect()} for f in ("sf0.001", "sf0.01"))
    assert {r[0] for r in wh.read(specs.ORDERS.name).select("order_id").collect()} == older | newer
    assert facts.count() == wh.read(specs.ORDER_ITEMS.name).count()
    assert len(wh._committed(loads.FACT_TABLE)) == 2      # the third pass had nothing to do


def test_reports_are_not_computed_when_present(spark):
    wh = loads.new_warehouse(spark, "present")
    assert wh.create_as_if_absent("numbers", lambda: spark.range(3))

    def fail():
        raise AssertionError("computed again")
    assert not wh.create_as_if_absent("numbers", fail)


def test_csv_extracts_give_the_same_tables(spark, data_root):
    folder = str(data_root / "sf0.001")
    csv = loads.new_warehouse(spark, "csv-extracts").root
    form = "yyyy-MM-dd HH:mm:ss"
    for spec in specs.ALL_SPECS:
        (spark.read.parquet(f"{folder}/{spec.extract}.parquet").coalesce(1).write
         .option("header", "true").option("quoteAll", "true").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("timestampNTZFormat", form).option("timestampFormat", form)
         .csv(f"{csv}/{spec.extract}.csv"))
    a = loads.build_warehouse(loads.new_warehouse(spark, "from-csv"), csv, "csv")
    b = loads.build_warehouse(loads.new_warehouse(spark, "from-parquet"), folder)
    for name in loads.BUILD_TABLES:
        assert rows_of(a.read(name)) == rows_of(b.read(name)), name


def test_reports_follow_the_facts(spark, data_root):
    wh = loads.new_warehouse(spark, "refreshed")
    reports = (loads.RANKING_TABLE, loads.ROLLING_TABLE)
    loads.run_warehouse(wh, str(data_root / "sf0.001"))
    loads.run_warehouse(wh, str(data_root / "odd"))
    facts = wh.read(loads.FACT_TABLE)
    assert facts.count() == wh.read(specs.ORDER_ITEMS.name).count()
    expected = (loads.most_valuable_customers(facts, loads.DEFAULT_AS_OF), loads.rolling_quarters(facts))
    for name, report in zip(reports, expected):
        assert rows_of(wh.read(name)) == rows_of(report), name
    versions = [wh.version(name) for name in reports]
    loads.run_warehouse(wh, str(data_root / "odd"))
    assert [wh.version(name) for name in reports] == versions       # nothing changed, nothing written
    loads.run_warehouse(wh, str(data_root / "odd"), as_of="2023-01-01")
    assert wh.version(reports[0]) != versions[0] and wh.version(reports[1]) == versions[1]


def test_random_ids_take_less_space_than_their_text(spark):
    wh = loads.new_warehouse(spark, "ids")
    wh.overwrite("ids", spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("id")))
    files = Path(wh.root.removeprefix("file:")).rglob("*.parquet")
    assert sum(f.stat().st_size for f in files if f.is_file()) < 0.7 * 32 * 20_000
