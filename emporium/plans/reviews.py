"""Review reports: response times, delay effect, keywords, duplicates, twins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.core import month_start, seconds_between
from emporium.functions.text import LETTER_RUN, canonical_text, fold_accents
from emporium.operators.quantiles import exact_quantiles
from emporium.plans.inputs import Extracts
from emporium.plans.orders import delivery_times

# Delay buckets in days (delivery date minus estimated date): label and
# inclusive lower bound, ascending; the first bucket has no lower bound.
DELAY_BUCKETS = (("early", None), ("on_time", -7), ("late_1_7", 1), ("late_8_30", 8),
                 ("late_31_plus", 31))


def response_times_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Per creation month and score: count, mean and exact median answer hours."""
    reviews = (Extracts(spark, extracts_dir).stored_reviews()
               .withColumn("month", month_start("review_creation_date"))
               .withColumn("answer_hours",
                           seconds_between("review_creation_date", "review_answer_timestamp")
                           / 3600.0))
    keys = ["month", "review_score"]
    summary = (reviews.groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("reviews"),
                    F.avg("answer_hours").alias("avg_answer_hours"),
                    F.count(F.when(F.col("answer_hours") > 168, 1)).alias("over_7_days")))
    medians = exact_quantiles(reviews, keys, "answer_hours", [0.5], ["median_answer_hours"])
    return (summary.join(medians.drop("n"), keys, "left")
            .select(*keys, "reviews", "avg_answer_hours", "median_answer_hours", "over_7_days"))


def _delay_bucket(delay: F.Column) -> F.Column:
    expr = None
    for label, low in reversed(DELAY_BUCKETS[1:]):
        cond = delay >= F.lit(low)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(DELAY_BUCKETS[0][0])


def score_by_delay_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Review score distribution per bucket of days late or early."""
    ex = Extracts(spark, extracts_dir)
    orders = ex.latest_orders()
    delays = (delivery_times(orders).where(F.col("total_days").isNotNull())
              .join(orders, "order_id")
              .select("order_id",
                      F.datediff(F.col("order_delivered_customer_date").cast("date"),
                                 F.col("order_estimated_delivery_date").cast("date"))
                      .alias("delay_days")))
    rows = ex.distinct_reviews().join(delays, "order_id")
    shares = [F.avg(F.when(F.col("review_score") == s, 1.0).otherwise(0.0)).alias(f"share_{s}")
              for s in range(1, 6)]
    return (rows.groupBy(_delay_bucket(F.col("delay_days")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg(F.col("review_score").cast("double")).alias("avg_score"), *shares))


def _score_group(score: F.Column) -> F.Column:
    return F.when(score <= 2, "poor").when(score >= 4, "good")


def keywords_job(spark: SparkSession, extracts_dir: str, min_reviews: int = 5) -> DataFrame:
    """Word frequencies in comments by poor and good scores, case and accents ignored.

    Words are found by a JVM regular expression and lower-cased there; only
    the distinct words go through the accent-folding UDF.
    """
    reviews = (Extracts(spark, extracts_dir).stored_reviews()
               .where(F.col("review_comment_message").isNotNull())
               .withColumn("group", _score_group(F.col("review_score")))
               .where(F.col("group").isNotNull()))
    words = reviews.select(
        "group", "review_id",
        F.explode(F.regexp_extract_all("review_comment_message", F.lit(LETTER_RUN), 0))
        .alias("raw"))
    counted = (words.select("group", "review_id", F.lower("raw").alias("lowered"))
               .groupBy("group", "review_id", "lowered").agg(F.count(F.lit(1)).alias("n")))
    vocabulary = (counted.select("lowered").distinct()
                  .withColumn("word", fold_accents(F.col("lowered"))))
    per_review = (counted.join(vocabulary, "lowered")
                  .groupBy("group", "word", "review_id").agg(F.sum("n").alias("n")))
    return (per_review.groupBy("group", "word")
            .agg(F.count(F.lit(1)).alias("reviews"), F.sum("n").cast("long").alias("occurrences"))
            .where(F.col("reviews") >= min_reviews))


def duplicate_texts_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Messages shared by several reviews after folding case and white space."""
    reviews = (Extracts(spark, extracts_dir).stored_reviews()
               .where(F.col("review_comment_message").isNotNull())
               .withColumn("text", canonical_text(F.col("review_comment_message"))))
    return (reviews.groupBy("text")
            .agg(F.count_distinct("review_id").alias("reviews"),
                 F.count_distinct("order_id").alias("orders"),
                 F.min("review_score").alias("min_score"),
                 F.max("review_score").alias("max_score"))
            .where(F.col("reviews") >= 2))


def review_twins_job(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Review ids given for several orders, and whether one person is behind them."""
    ex = Extracts(spark, extracts_dir)
    pairs = ex.distinct_reviews().select("review_id", "order_id").distinct()
    twins = (pairs.groupBy("review_id").agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= 2))
    owners = ex.person_orders().select("order_id", "customer_unique_id")
    persons = (pairs.join(twins.select("review_id"), "review_id")
               .join(owners, "order_id", "left")
               .groupBy("review_id")
               .agg(F.count_distinct("customer_unique_id").alias("persons")))
    return (twins.join(persons, "review_id")
            .withColumn("same_person",
                        F.when(F.col("persons") == 1, True)
                        .when(F.col("persons") > 1, False)))
