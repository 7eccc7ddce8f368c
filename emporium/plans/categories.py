"""Category and product reports over delivered items.

An item's category is its product's category name translated to English
(first translation row per name), else the original name, else 'unknown'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.core import zero_money, MONEY, exact_sum, month_start, safe_ratio
from emporium.operators.quantiles import exact_quantiles
from emporium.plans.inputs import Extracts

QUARTILES = (0.25, 0.5, 0.75)


def delivered_category_items(ex: Extracts) -> DataFrame:
    """Distinct items of delivered latest orders, with purchase month and category."""
    orders = (ex.latest_orders().where(F.col("order_status") == "delivered")
              .select("order_id", month_start("order_purchase_timestamp").alias("month")))
    return ex.item_categories(ex.distinct_items().join(orders, "order_id"))


def category_monthly_revenue_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    items = delivered_category_items(Extracts(spark, extracts_dir))
    return (items.groupBy("category", "month")
            .agg(F.count(F.lit(1)).alias("units"),
                 F.coalesce(exact_sum("price"), zero_money()).alias("revenue"),
                 F.count_distinct("order_id").alias("orders")))


def top_products_job(spark: SparkSession, extracts_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by delivered revenue within each category.

    Ties at the boundary are all kept. The rank filter lets Spark limit each
    category to its leading rows within every map task before the shuffle.
    """
    items = delivered_category_items(Extracts(spark, extracts_dir))
    per_product = (items.where(F.col("product_id").isNotNull())
                   .groupBy("category", "product_id")
                   .agg(F.coalesce(exact_sum("price"), zero_money()).alias("revenue"),
                        F.count(F.lit(1)).alias("units")))
    w = Window.partitionBy("category").orderBy(F.desc("revenue"))
    return (per_product.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= k)
            .select("category", "product_id", "revenue", "units", "rank"))


def freight_ratio_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Freight relative to price and to weight per category, delivered items."""
    ex = Extracts(spark, extracts_dir)
    weights = ex.raw("products").select("product_id", "product_weight_g")
    items = delivered_category_items(ex).join(weights, "product_id", "left")
    has_weight = F.col("product_weight_g").isNotNull()
    return (items.groupBy("category")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.coalesce(exact_sum("price"), zero_money()).alias("price_total"),
                 F.coalesce(exact_sum("freight_value"), zero_money()).alias("freight_total"),
                 F.sum(F.when(has_weight, F.col("freight_value"))).alias("_wf"),
                 F.sum(F.when(has_weight, F.col("product_weight_g"))).alias("_w"))
            .select("category", "items", "price_total", "freight_total",
                    safe_ratio("freight_total", "price_total").alias("freight_ratio"),
                    safe_ratio("_wf", F.col("_w") / 1000.0).alias("freight_per_kg")))


def price_quartiles_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Exact price quartiles per category (linear interpolation between ranks)."""
    items = (delivered_category_items(Extracts(spark, extracts_dir))
             .where(F.col("price").isNotNull())
             .withColumn("price", F.col("price").cast("double")))
    quartiles = exact_quantiles(items, ["category"], "price", list(QUARTILES),
                                ["p25", "p50", "p75"])
    ranges = items.groupBy("category").agg(F.min("price").alias("min_price"),
                                           F.max("price").alias("max_price"))
    return (quartiles.join(ranges, "category")
            .select("category", F.col("n").alias("items"), "p25", "p50", "p75",
                    "min_price", "max_price"))


def approx_price_quartiles_job(spark: SparkSession, extracts_dir: str,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per category; rank error at most 1/accuracy."""
    items = (delivered_category_items(Extracts(spark, extracts_dir))
             .where(F.col("price").isNotNull())
             .withColumn("price", F.col("price").cast("double")))
    q = F.percentile_approx("price", list(QUARTILES), accuracy)
    return (items.groupBy("category")
            .agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
            .select("category", "items", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


# Shipping size bands by volume in litres: label and lower bound, ascending.
SIZE_BANDS = (("small", 0.0), ("medium", 5.0), ("large", 30.0), ("bulky", 100.0))
# Weight bands by grams: label and lower bound, ascending.
WEIGHT_BANDS = (("<500g", 0.0), ("500g-2kg", 500.0), ("2-10kg", 2000.0), ("10kg+", 10000.0))


def _band(value: F.Column, bands) -> F.Column:
    expr = F.when(value.isNull(), "unknown")
    for label, low in reversed(bands[1:]):
        expr = expr.when(value >= F.lit(low), label)
    return expr.otherwise(bands[0][0])


def size_bands_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Products, items and mean freight per shipping size and weight band."""
    ex = Extracts(spark, extracts_dir)
    dims = [F.col(c).cast("double") for c in
            ("product_length_cm", "product_height_cm", "product_width_cm")]
    products = ex.stored_products().select(
        "product_id",
        _band(dims[0] * dims[1] * dims[2] / 1000.0, SIZE_BANDS).alias("size_band"),
        _band(F.col("product_weight_g").cast("double"), WEIGHT_BANDS).alias("weight_band"))
    item_stats = (ex.distinct_items().where(F.col("product_id").isNotNull())
                  .groupBy("product_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.sum(F.col("freight_value").cast("double")).alias("f")))
    return (products.join(item_stats, "product_id", "left")
            .groupBy("size_band", "weight_band")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("items"),
                 safe_ratio(F.sum("f"), F.sum("n")).alias("avg_freight")))
