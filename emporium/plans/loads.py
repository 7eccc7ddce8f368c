"""Keyed loads of the nine extracts and the warehouse build.

Each load reads one extract in file order, binds it by position to the
table's declared schema, creates the table if absent and inserts only keys
not already stored (stored rows win; the first incoming row per key wins;
null-key rows always enter under a unique key and fail the load under a
primary key). The build runs the nine loads and then writes the fact table;
the full run adds the customer ranking and the rolling spend report.

Every step writes under a tag made of its name and its input files, so a run
that stopped part way can be started again: completed steps are skipped and an
unfinished write is invisible (see ``emporium.sources.warehouse``). Newer
extracts have other tags: their new keys are added, and the fact and both
reports are rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.customer_value import DEFAULT_AS_OF, most_valuable_customers
from emporium.plans.facts import order_item_facts
from emporium.plans.spend import rolling_quarters
from emporium.session import fresh_location
from emporium.sources import specs
from emporium.sources.extracts import extract_path, read_csv, read_extract
from emporium.sources.files import Files
from emporium.sources.specs import TableSpec
from emporium.sources.warehouse import Warehouse

FACT_TABLE = "facts_order_items"
RANKING_TABLE = "most_valuable_customers"
ROLLING_TABLE = "rolling_quarters"
BUILD_TABLES = [s.name for s in specs.ALL_SPECS] + [FACT_TABLE]
RUN_TABLES = BUILD_TABLES + [RANKING_TABLE, ROLLING_TABLE]


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    """An empty warehouse in a fresh folder under the shared scratch root."""
    return Warehouse(spark, fresh_location(spark, label))


def load_extract(warehouse: Warehouse, extracts_dir: str, spec: TableSpec,
                 file_format: str = "parquet") -> DataFrame:
    """Load one extract into its keyed table and return the stored table.

    ``file_format`` is ``parquet`` or ``csv``. The same files are loaded only once.
    """
    spark, path = warehouse.spark, extract_path(extracts_dir, spec.extract, file_format)
    batch = (read_csv(spark, path, spec) if file_format == "csv"
             else read_extract(spark, extracts_dir, spec))
    warehouse.insert_or_ignore(spec, batch, tag=f"load_{Files(spark).stamp(path)}")
    return warehouse.read(spec.name)


def added_rows(warehouse: Warehouse, extracts_dir: str, spec: TableSpec) -> DataFrame:
    """The rows that loading this very extract has added to its table."""
    path = extract_path(extracts_dir, spec.extract)
    return warehouse.read_tagged(spec.name, f"load_{Files(warehouse.spark).stamp(path)}")


def build_facts(warehouse: Warehouse) -> DataFrame:
    """Write the fact table from the stored items and orders, unless it is up to date."""
    tag = f"facts_{warehouse.version(specs.ORDER_ITEMS.name, specs.ORDERS.name)}"
    facts = order_item_facts(warehouse.read(specs.ORDER_ITEMS.name),
                             warehouse.read(specs.ORDERS.name))
    warehouse.overwrite(FACT_TABLE, facts, tag=tag)
    return warehouse.read(FACT_TABLE)


def build_warehouse(warehouse: Warehouse, extracts_dir: str,
                    file_format: str = "parquet") -> Warehouse:
    """Load all nine extracts (orders included), then write the fact table."""
    for spec in specs.ALL_SPECS:
        load_extract(warehouse, extracts_dir, spec, file_format)
    build_facts(warehouse)
    return warehouse


def run_warehouse(warehouse: Warehouse, extracts_dir: str,
                  as_of: str | dt.date | None = DEFAULT_AS_OF,
                  file_format: str = "parquet") -> Warehouse:
    """Build the warehouse, then materialise the ranking and the rolling report.

    Each report records the fact it was made from (the ranking its date too)
    and is replaced when that has changed. Steps run in order: loads, fact,
    ranking, rolling report.
    """
    build_warehouse(warehouse, extracts_dir, file_format)
    facts = warehouse.read(FACT_TABLE)
    version = f"of_{warehouse.version(FACT_TABLE)}"
    day = str(as_of or warehouse.spark.range(1).select(F.current_date()).first()[0]).replace("-", "")
    warehouse.refresh(RANKING_TABLE, f"{version}_{day}", lambda: most_valuable_customers(facts, as_of))
    warehouse.refresh(ROLLING_TABLE, version, lambda: rolling_quarters(facts))
    return warehouse


# -- jobs over an extracts folder --------------------------------------------

def _load_job(spec: TableSpec):
    def job(spark: SparkSession, extracts_dir: str) -> DataFrame:
        return load_extract(new_warehouse(spark, f"load-{spec.name}"), extracts_dir, spec)
    job.__name__ = f"load_{spec.name}_table"
    job.__doc__ = f"Load the {spec.extract} extract into an empty {spec.name} table."
    return job


load_customers_table = _load_job(specs.CUSTOMERS)
load_order_items_table = _load_job(specs.ORDER_ITEMS)
load_orders_table = _load_job(specs.ORDERS)
load_geolocation_table = _load_job(specs.GEOLOCATION)
load_order_payments_table = _load_job(specs.ORDER_PAYMENTS)
load_order_reviews_table = _load_job(specs.ORDER_REVIEWS)
load_products_table = _load_job(specs.PRODUCTS)
load_sellers_table = _load_job(specs.SELLERS)
load_category_translation_table = _load_job(specs.CATEGORY_TRANSLATION)


def fact_table_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Load items and orders, then write and return the fact table."""
    wh = new_warehouse(spark, "facts")
    load_extract(wh, extracts_dir, specs.ORDER_ITEMS)
    load_extract(wh, extracts_dir, specs.ORDERS)
    return build_facts(wh)


def warehouse_build_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Build a fresh warehouse; one row per written table with its row count."""
    wh = build_warehouse(new_warehouse(spark), extracts_dir)
    return wh.row_counts(BUILD_TABLES)


def warehouse_run_job(spark: SparkSession, extracts_dir: str,
                      as_of: str | dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Run the whole pipeline into a fresh warehouse; rows stored per table."""
    wh = run_warehouse(new_warehouse(spark), extracts_dir, as_of)
    return wh.row_counts(RUN_TABLES)


def ranking_report_job(spark: SparkSession, extracts_dir: str,
                       as_of: str | dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Write the customer ranking (unless present) and return it, best first."""
    wh = new_warehouse(spark, "ranking")
    load_extract(wh, extracts_dir, specs.ORDER_ITEMS)
    load_extract(wh, extracts_dir, specs.ORDERS)
    facts = build_facts(wh)
    wh.create_as_if_absent(RANKING_TABLE, lambda: most_valuable_customers(facts, as_of))
    return wh.read(RANKING_TABLE).orderBy("customer_rating", "customer_id")


def rolling_report_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Write the rolling monthly spend report (unless present) and return it."""
    wh = new_warehouse(spark, "rolling")
    load_extract(wh, extracts_dir, specs.ORDER_ITEMS)
    load_extract(wh, extracts_dir, specs.ORDERS)
    facts = build_facts(wh)
    wh.create_as_if_absent(ROLLING_TABLE, lambda: rolling_quarters(facts))
    return wh.read(ROLLING_TABLE).orderBy(F.asc_nulls_last("customer_id"),
                                          F.asc_nulls_last("month"))


def table_preview_job(spark: SparkSession, extracts_dir: str, n: int = 20) -> DataFrame:
    """Load the orders extract and return its first ``n`` rows by order_id."""
    wh = new_warehouse(spark, "preview")
    load_extract(wh, extracts_dir, specs.ORDERS)
    return wh.preview(specs.ORDERS.name, specs.ORDERS.key, n)
