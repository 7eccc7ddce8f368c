"""From raw documents to packed training windows: the stages, in order.

Each stage is a function of (spark, documents, input folder). ``run`` applies them to the
documents of a folder, writing every result to the shared scratch folder before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.llm import packing, pseudonyms, quality, repeats, shingle_join
from emporium.session import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.good_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return shingle_join.distinct_documents(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return repeats.without_repeats(docs)


def hide_persons(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses."""
    return pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into training windows."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("repeated passages", cut_repeats),
    ("personal data", hide_persons),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
