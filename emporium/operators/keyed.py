"""Keyed deduplication and insert-or-ignore.

A keyed table stores at most one row per key with no null part. When a batch
carries several rows with the same key, the first by a position column wins
(``keep_first``) or, for snapshot upserts, the last (``keep_last``). Rows with
a null key part conflict with nothing and always pass.

The survivors are chosen with a grouped ``min_by``/``max_by`` aggregate rather
than a window: the aggregate is combined map-side before the shuffle, so a key
that holds a large share of the rows costs one partial row per map task
instead of a single oversized window partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class NullKeyError(ValueError):
    """A primary key with a null part was found in a batch."""


def any_null(key: tuple[str, ...] | list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])


def no_null(key: tuple[str, ...] | list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])


def _pick(df: DataFrame, key: tuple[str, ...] | list[str], order: str, newest: bool) -> DataFrame:
    key = list(key)
    cols, types = df.columns, dict(df.dtypes)
    # What is shuffled holds each value once: keys come from the groups (save floats, whose zeros lose
    # their sign there), and Spark leaves out the order where it is dropped afterwards.
    grouped = [c for c in key if types[c] not in ("float", "double")]
    row = F.struct(*[c for c in cols if c != order and c not in grouped] or key)
    chooser, best = (F.max_by, F.max) if newest else (F.min_by, F.min)
    picked = (df.where(no_null(key))
              .groupBy(*key)
              .agg(chooser(row, F.col(order)).alias("_row"), best(order).alias("_order"))
              .select(*[F.col(c) if c in grouped else F.col("_order").alias(c) if c == order
                        else F.col(f"_row.{c}").alias(c) for c in cols]))
    return picked.unionByName(df.where(any_null(key)))


def keep_first(df: DataFrame, key, order: str) -> DataFrame:
    """One row per non-null key: the smallest ``order``; null-key rows all kept."""
    return _pick(df, key, order, newest=False)


def keep_last(df: DataFrame, key, order: str) -> DataFrame:
    """One row per non-null key: the largest ``order``; null-key rows all kept."""
    return _pick(df, key, order, newest=True)


def new_rows(batch: DataFrame, stored: DataFrame | None, key, order: str) -> DataFrame:
    """Rows of ``batch`` that an insert-or-ignore adds to ``stored``.

    A row is admitted when a key part is null, or when its key is not stored
    and it is the first batch row with that key by ``order``.

    The batch is read once: a row with a null key part is numbered, which makes
    it a group of its own beside the groups of equal keys.
    """
    key, number, types = list(key), "_null_key", dict(batch.dtypes)

    def numbered(df: DataFrame) -> DataFrame:
        return df.withColumn(number, F.when(any_null(key), F.monotonically_increasing_id()).otherwise(-1))

    rank = F.col(order)
    if batch.schema[order].nullable:  # a null would leave nothing of a row that is alone in its group
        rank = F.when(rank.isNotNull() | (F.col(number) >= 0), F.struct(rank))
    from_key = [c for c in key if types[c] not in ("float", "double")]  # in groups, zeros lose their sign
    others = [c for c in batch.columns if c != order and c not in from_key] or key
    firsts = numbered(batch).groupBy(*key, number).agg(
        F.min_by(F.struct(*others), rank).alias("_row"), F.min(order).alias("_order"))
    if stored is not None:
        firsts = firsts.join(numbered(stored.select(*key)), on=[*key, number], how="left_anti")
    return firsts.select(*[F.col(c) if c in from_key else F.col("_order").alias(c) if c == order
                           else F.col(f"_row.{c}").alias(c) for c in batch.columns])


def check_primary_key(df: DataFrame, key, table: str) -> None:
    """Fail when any row has a null key part (an action over the key columns)."""
    bad = df.where(any_null(list(key))).select(*key).limit(1).collect()
    if bad:
        raise NullKeyError(f"primary key {tuple(key)} of {table} has a null value")
