"""Global competition rank ("1 plus the number of strictly better rows").

``RANK() OVER (ORDER BY score DESC)`` with no partition runs in one task over
every row. ``global_rank`` computes the same numbers without that bottleneck:

1. Count rows per distinct score (a map-side combined aggregate, so a score
   shared by a third of all rows is one partial row per map task).
2. Range-partition the distinct scores, best range first, and number the
   ranges. Each distinct score is one row, so equal scores share a range.
3. Within each range, a windowed running sum over the distinct scores gives
   the rows strictly better inside it; the rows in better ranges come from a
   table of one row per range.
4. Join the rank of each distinct score back to the rows.

Null scores rank after all others, tied with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order_col: str, rank_col: str, descending: bool = True,
                buckets: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows strictly before this row's value.

    With ``descending`` the largest value ranks first. Nulls come last.
    """
    spark = df.sparkSession
    n_buckets = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    key = "_rank_key"
    value = F.col(order_col)
    # Map to an ascending key: a smaller key is a better row.
    keyed = df.withColumn(key, -value if descending else value)

    counts = (keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
              .repartitionByRange(n_buckets, F.asc_nulls_last(key))
              .withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True))
    offsets, before = [], 0
    for bucket, rows in sorted(counts.groupBy("_bucket").agg(F.sum("_n")).collect()):
        offsets.append((bucket, before))
        before += rows

    w = (Window.partitionBy("_bucket").orderBy(F.asc_nulls_last(key))
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.join(spark.createDataFrame(offsets, "_bucket int, _before long"), "_bucket").select(
        key, (1 + F.col("_before") + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("long").alias(rank_col))

    joined = keyed.join(ranks, keyed[key].eqNullSafe(ranks[key]), "left")
    return joined.drop(ranks[key]).drop(key)
