"""Data-quality jobs: key checks, quarantine, referential integrity, profiles.

Every check is an aggregate over the extract; the per-table figures are
stacked into long rows and pivoted back, so no report needs a join between
single-row results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from emporium.operators.keyed import any_null, no_null
from emporium.plans.inputs import Extracts
from emporium.plans.loads import new_warehouse
from emporium.sources import specs
from emporium.sources.extracts import POS

QUARANTINE_TABLE = "order_items_quarantine"


def pick(metric: str) -> F.Column:
    """The value of one metric from stacked (table_name, metric, value) rows."""
    return F.max(F.when(F.col("metric") == metric, F.col("value"))).alias(metric)


def _metric(df: DataFrame, table: str, name: str, value: F.Column) -> DataFrame:
    return df.agg(value.cast("long").alias("value")).select(
        F.lit(table).alias("table_name"), F.lit(name).alias("metric"), "value")


def key_violations(ex: Extracts, spec: specs.TableSpec) -> DataFrame:
    """Rows, null-key rows, repeated-key rows and exact repeats of one extract."""
    df = ex.typed(spec).drop(POS)
    raw = ex.raw(spec.extract)
    key = list(spec.key)
    keyed = df.where(no_null(key))
    parts = [
        _metric(df, spec.extract, "rows", F.count(F.lit(1))),
        _metric(df, spec.extract, "null_key_rows", F.count(F.when(any_null(key), 1))),
        _metric(keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("n")), spec.extract,
                "repeated_key_rows", F.coalesce(F.sum(F.col("n") - 1), F.lit(0))),
        _metric(raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n")), spec.extract,
                "repeated_rows", F.coalesce(F.sum(F.col("n") - 1), F.lit(0))),
    ]
    return reduce(DataFrame.unionByName, parts)


def key_violation_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Per extract: null keys, repeated keys, exact repeats, primary key failure."""
    ex = Extracts(spark, extracts_dir)
    long = reduce(DataFrame.unionByName, [key_violations(ex, s) for s in specs.ALL_SPECS])
    primary = F.col("table_name").isin(*[s.extract for s in specs.ALL_SPECS if s.is_primary])
    return (long.groupBy("table_name")
            .agg(pick("rows"), pick("null_key_rows"), pick("repeated_key_rows"),
                 pick("repeated_rows"))
            .withColumn("primary_key_fails", primary & (F.col("null_key_rows") > 0)))


# Quarantine rules for order lines, checked in this order.
ITEM_RULES = ("null_line", "null_product", "null_seller", "null_price", "negative_price",
              "orphan", "repeat")


def classify_items(items: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Each item row with ``reason``: the first rule it breaks, null when clean.

    ``items`` carries its file position ``_pos``. A repeat is an exact copy
    of an earlier row; the first position of each distinct row comes from a
    grouped minimum, joined back with null-safe equality on every column.
    """
    cols = [c for c in items.columns if c != POS]
    left = items.alias("row")
    first = items.groupBy(*cols).agg(F.min(POS).alias("_first")).alias("grp")
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"row.{c}").eqNullSafe(F.col(f"grp.{c}")) for c in cols])
    with_first = left.join(first, cond, "inner").select(
        *[F.col(f"row.{c}") for c in cols], F.col(f"row.{POS}"), F.col("grp._first"))
    known = order_ids.select(F.col("order_id").alias("_known")).distinct()
    rows = with_first.join(known, F.col("order_id") == F.col("_known"), "left")
    reason = (F.when(F.col("order_item_id").isNull(), "null_line")
              .when(F.col("product_id").isNull(), "null_product")
              .when(F.col("seller_id").isNull(), "null_seller")
              .when(F.col("price").isNull(), "null_price")
              .when(F.col("price") < 0, "negative_price")
              .when(F.col("_known").isNull(), "orphan")
              .when(F.col(POS) != F.col("_first"), "repeat"))
    return rows.withColumn("reason", reason).drop("_known", "_first")


def quarantine_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Write clean order lines to the items table and the rest to quarantine."""
    ex = Extracts(spark, extracts_dir)
    items = ex.raw("order_items")
    items = items.select("*", F.struct(F.col("_metadata.file_path").alias("file"),
                                       F.lit(0).cast("long").alias("block"),
                                       F.col("_metadata.row_index").alias("row")).alias(POS))
    classified = classify_items(items, ex.raw("shop_orders")).drop(POS).checkpoint(eager=True)
    wh = new_warehouse(spark, "quarantine")
    wh.overwrite(specs.ORDER_ITEMS.name, classified.where(F.col("reason").isNull()).drop("reason"))
    wh.overwrite(QUARANTINE_TABLE, classified.where(F.col("reason").isNotNull()))
    clean = wh.read(specs.ORDER_ITEMS.name).select(
        "order_id", "order_item_id", F.lit("clean").alias("status"),
        F.lit(None).cast("string").alias("reason"))
    held = wh.read(QUARANTINE_TABLE).select(
        "order_id", "order_item_id", F.lit("quarantined").alias("status"), "reason")
    return clean.unionByName(held)


# Referential relations: child table and column, parent table and column.
RELATIONS = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("shop_orders", "order_id", "order_items", "order_id"),
)


def orphan_rows_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Per relation: child rows, rows whose key has no parent, distinct such keys.

    Child keys are counted per key before meeting the parent keys, so a hot
    key reaches the anti-join as a single row.
    """
    ex = Extracts(spark, extracts_dir)
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        per_key = (ex.raw(child).where(F.col(ccol).isNotNull())
                   .groupBy(F.col(ccol).alias("k")).agg(F.count(F.lit(1)).alias("n")))
        parents = ex.raw(parent).select(F.col(pcol).alias("k")).distinct()
        orphans = per_key.join(parents, "k", "left_anti")
        name = f"{child}.{ccol}->{parent}.{pcol}"
        parts.append(_metric(per_key, name, "child_rows", F.coalesce(F.sum("n"), F.lit(0))))
        parts.append(_metric(orphans, name, "orphan_rows", F.coalesce(F.sum("n"), F.lit(0))))
        parts.append(_metric(orphans, name, "orphan_keys", F.count(F.lit(1))))
    long = reduce(DataFrame.unionByName, parts)
    return (long.groupBy(F.col("table_name").alias("relation"))
            .agg(pick("child_rows"), pick("orphan_rows"), pick("orphan_keys")))


PROFILED = ("customers", "shop_orders", "order_items", "order_payments", "order_reviews",
            "products", "sellers", "geolocation", "category_translation")


def _as_text(c: F.Column, dtype) -> F.Column:
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """One row per column: rows, nulls, distinct values, min, max, max length."""
    aggs, structs = [F.count(F.lit(1)).alias("_rows")], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs += [F.count(c).alias(f"_nn{i}"), F.count_distinct(c).alias(f"_d{i}"),
                 F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}")]
        is_text = isinstance(field.dataType, StringType)
        aggs.append((F.max(F.length(c)) if is_text else F.lit(None).cast("int")).alias(f"_len{i}"))
        structs.append(F.struct(
            F.lit(field.name).alias("column_name"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
            F.col(f"_d{i}").cast("long").alias("distinct_values"),
            _as_text(F.col(f"_min{i}"), field.dataType).alias("min_value"),
            _as_text(F.col(f"_max{i}"), field.dataType).alias("max_value"),
            F.col(f"_len{i}").cast("int").alias("max_length")))
    wide = df.agg(*aggs)
    return (wide.select(F.col("_rows").alias("rows"), F.inline(F.array(*structs)))
            .select(F.lit(table).alias("table_name"), "column_name", "rows", "nulls",
                    "distinct_values", "min_value", "max_value", "max_length"))


def column_profile_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    ex = Extracts(spark, extracts_dir)
    return reduce(DataFrame.unionByName, [profile_table(ex.raw(t), t) for t in PROFILED])
