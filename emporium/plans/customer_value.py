"""Customer value: totals, recency score and the ranking.

The ranking scores every customer with delivered items by
``0.4 * total_spent + 0.4 * total_orders + recency bonus`` in exact decimal
arithmetic, so equal scores tie exactly, and ranks by descending score with
gaps after ties. The same rules rank persons and sellers by choosing another
grouping column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.plans.inputs import Extracts
from emporium.functions.core import composite_score, exact_sum, recency_bonus
from emporium.operators.ranking import global_rank
from emporium.plans.facts import delivered_items
from emporium.session import written

DEFAULT_AS_OF = "2024-07-01"


def value_totals(facts: DataFrame, group_col: str = "customer_id") -> DataFrame:
    """Per group: exact spend, distinct orders and latest delivery date."""
    return (facts.groupBy(group_col)
            .agg(exact_sum("price").alias("total_spent"),
                 F.count_distinct("order_id").alias("total_orders"),
                 F.max("order_delivered_customer_date").alias("last_order_date")))


def customer_totals(facts: DataFrame, status: str = "delivered") -> DataFrame:
    """Totals per customer over the fact rows with the given status."""
    return value_totals(delivered_items(facts, status), "customer_id")


def score(totals: DataFrame, as_of: str | dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Add the recency ``bonus`` and the exact composite ``score``."""
    bonus = recency_bonus("last_order_date", as_of)
    return (totals.withColumn("bonus", bonus)
            .withColumn("score", composite_score("total_spent", "total_orders", "bonus")))


def rank_by_score(scored: DataFrame, rating_col: str) -> DataFrame:
    """Rank rows by descending score; ties share a rank, nulls come last."""
    return global_rank(scored, "score", rating_col, descending=True)


def value_ranking(facts: DataFrame, group_col: str, rating_col: str,
                  as_of: str | dt.date | None = DEFAULT_AS_OF,
                  status: str = "delivered") -> DataFrame:
    """Ranking of ``group_col`` values by the score of their delivered sales."""
    totals = value_totals(delivered_items(facts, status), group_col)
    # the ranking goes over the scores twice, and working them out shuffles the facts
    scored = written(score(totals, as_of).drop("bonus"), "scores")
    ranked = rank_by_score(scored, rating_col)
    return ranked.select(group_col, "total_spent", "total_orders", "last_order_date",
                         rating_col)


def most_valuable_customers(facts: DataFrame,
                            as_of: str | dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Customers with delivered items ranked by score, best first."""
    return (value_ranking(facts, "customer_id", "customer_rating", as_of)
            .orderBy("customer_rating", F.asc_nulls_last("customer_id")))


# -- jobs over an extracts folder --------------------------------------------

def delivered_items_job(spark, extracts_dir: str) -> DataFrame:
    """Fact rows of delivered orders (status exactly 'delivered')."""
    return delivered_items(Extracts(spark, extracts_dir).facts())


def customer_totals_job(spark, extracts_dir: str) -> DataFrame:
    """Per customer with delivered items: spend, distinct orders, last delivery."""
    return customer_totals(Extracts(spark, extracts_dir).facts())


def customer_score_job(spark, extracts_dir: str,
                       as_of: str | dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Customer totals with the recency bonus and the exact composite score."""
    return score(customer_totals(Extracts(spark, extracts_dir).facts()), as_of)


def seller_ranking_job(spark, extracts_dir: str,
                       as_of: str | dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Sellers ranked by the customer scoring rule over their delivered sales."""
    facts = Extracts(spark, extracts_dir).facts()
    return (value_ranking(facts, "seller_id", "seller_rating", as_of)
            .orderBy("seller_rating", F.asc_nulls_last("seller_id")))
