"""As-of joins: to each event, the last row of a history at or before it.

Both sides are merged in time order per key and the last history row is carried forward, so no
pairs are formed. A key with very many rows is split over time: rows are partitioned by key and
spans of time as long as the limit. Only the last row of each span can matter in the next one, so
that row alone is handed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(events: DataFrame, history: DataFrame, key: str, event_time: str, history_time: str,
                tie: str, within_seconds: int, found: str = "last") -> DataFrame:
    """``events`` with the struct ``found``: the last ``history`` row of the same ``key``.

    That row is at or before the event and at most ``within_seconds`` older; of several at one time
    the largest ``tie`` counts. ``found`` is null where there is none, or where the key or a time is
    null. Every event stays exactly once. Times are timestamps without time zone.
    """
    def seconds(time):
        return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))

    def span(time):
        return F.floor(seconds(time) / within_seconds)

    last = F.struct(F.col(history_time).alias("_at"), F.col(tie).alias("_tie"), F.struct("*").alias("_row"))
    known = history.where(F.col(key).isNotNull() & F.col(history_time).isNotNull()).select(
        F.col(key).alias("_key"), span(history_time).alias("_span"), last.alias("_seen"))
    handed_on = known.groupBy("_key", (F.col("_span") + 1).alias("_span")).agg(
        F.max_by("_seen", F.struct("_seen._at", "_seen._tie")).alias("_seen"))
    known = known.unionByName(handed_on).select("*", F.col("_seen._at").alias("_time"),
                                                F.lit(None).cast(events.schema).alias("_event"))

    # Events that can match nothing go round the merge: their null keys would meet in one task.
    usable = F.col(key).isNotNull() & F.col(event_time).isNotNull()
    asked = events.where(usable).select(
        F.col(key).alias("_key"), span(event_time).alias("_span"),
        F.lit(None).cast(known.schema["_seen"].dataType).alias("_seen"),
        F.col(event_time).alias("_time"), F.struct("*").alias("_event"))
    in_time = Window.partitionBy("_key", "_span").orderBy(
        "_time", F.col("_event").isNotNull(), "_seen._tie").rowsBetween(Window.unboundedPreceding, 0)
    carried = known.unionByName(asked).withColumn(
        "_last", F.last("_seen", ignorenulls=True).over(in_time)).where("_event is not null")
    fresh = F.timestamp_diff("MICROSECOND", F.col("_last._at"), F.col("_time")) <= within_seconds * 1_000_000
    return carried.select("_event.*", F.when(fresh, F.col("_last._row")).alias(found)).unionByName(
        events.where(~usable).withColumn(found, F.lit(None).cast(history.schema)))
