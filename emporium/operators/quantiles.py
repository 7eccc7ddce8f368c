"""Exact group quantiles without gathering a group into one task.

The q-quantile of ``n`` sorted values is the value at 1-based position
``1 + (n - 1) q``, interpolated linearly between its two neighbours.

1. A quantile sketch per group (``percentile_approx``, merged map-side)
   brackets every target position between two values ``lo`` and ``hi``.
2. One counting pass checks each bracket: the rows below ``lo`` must come
   before the target positions and the rows up to ``hi`` must reach them.
   A bracket that fails the check (possible only for small groups) widens to
   the whole group.
3. Only rows inside a bracket are ranked, in a window per (group, quantile);
   their positions are the count below ``lo`` plus their rank.

Passes over the data are aggregates or filters; the only sorted partitions
are the bands between ``lo`` and ``hi``, about ``6 n / accuracy`` rows wide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    probs: list[float], names: list[str], accuracy: int = 10000) -> DataFrame:
    """One row per group: ``n`` (non-null values) and one column per quantile.

    Group columns must not be null; rows with a null value are ignored.
    """
    delta = 3.0 / accuracy
    # The narrow (group, value) projection is read by every pass; writing it
    # once is cheaper than recomputing the pipeline that produced it.
    values = (df.select(*group_cols, F.col(value_col).cast("double").alias("_v"))
              .where(F.col("_v").isNotNull()).checkpoint(eager=True))
    bounds = ([max(0.0, q - delta) for q in probs] + [min(1.0, q + delta) for q in probs])
    k = len(probs)
    stats = (values.groupBy(*group_cols)
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.percentile_approx("_v", bounds, accuracy).alias("_b")))
    for i, q in enumerate(probs):
        pos = F.lit(1.0) + (F.col("_n") - 1) * F.lit(q)
        stats = (stats.withColumn(f"_lo{i}", F.col("_b")[i])
                 .withColumn(f"_hi{i}", F.col("_b")[k + i])
                 .withColumn(f"_f{i}", F.floor(pos).cast("long"))
                 .withColumn(f"_c{i}", F.ceil(pos).cast("long"))
                 .withColumn(f"_w{i}", pos - F.floor(pos)))
    stats = stats.drop("_b").checkpoint(eager=True)

    with_stats = values.join(stats, group_cols)
    counts = with_stats.groupBy(*group_cols).agg(
        *[F.count(F.when(F.col("_v") < F.col(f"_lo{i}"), 1)).alias(f"_lt{i}")
          for i in range(k)],
        *[F.count(F.when(F.col("_v") <= F.col(f"_hi{i}"), 1)).alias(f"_le{i}")
          for i in range(k)])
    checked = stats.join(counts, group_cols)
    for i in range(k):
        ok = (F.col(f"_lt{i}") < F.col(f"_f{i}")) & (F.col(f"_le{i}") >= F.col(f"_c{i}"))
        checked = (checked
                   .withColumn(f"_lo{i}", F.when(ok, F.col(f"_lo{i}")))
                   .withColumn(f"_hi{i}", F.when(ok, F.col(f"_hi{i}")))
                   .withColumn(f"_lt{i}", F.when(ok, F.col(f"_lt{i}")).otherwise(F.lit(0))))
    checked = checked.checkpoint(eager=True)

    joined = values.join(checked, group_cols)
    picks = []
    for i in range(k):
        band = joined.where(
            (F.col(f"_lo{i}").isNull() | (F.col("_v") >= F.col(f"_lo{i}")))
            & (F.col(f"_hi{i}").isNull() | (F.col("_v") <= F.col(f"_hi{i}"))))
        w = Window.partitionBy(*group_cols).orderBy("_v")
        ranked = band.withColumn("_at", F.col(f"_lt{i}") + F.row_number().over(w))
        picks.append(
            ranked.where((F.col("_at") == F.col(f"_f{i}")) | (F.col("_at") == F.col(f"_c{i}")))
            .groupBy(*group_cols)
            .agg(F.max(F.when(F.col("_at") == F.col(f"_f{i}"), F.col("_v"))).alias("_vf"),
                 F.max(F.when(F.col("_at") == F.col(f"_c{i}"), F.col("_v"))).alias("_vc"),
                 F.first(f"_w{i}").alias("_wt"))
            .select(*group_cols,
                    (F.col("_vf") + F.col("_wt") * (F.col("_vc") - F.col("_vf")))
                    .alias(names[i])))
    result = stats.select(*group_cols, F.col("_n").alias("n"))
    return reduce(lambda acc, p: acc.join(p, group_cols, "left"), picks, result)
