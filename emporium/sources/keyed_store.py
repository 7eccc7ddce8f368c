"""A keyed table stored by key, so that an insert does not shuffle the rows it already holds.

The rows are dealt to a fixed number of buckets by their key (a bucketed Spark table, one partition
per insert). An insert deals only its own new rows to the same buckets and compares bucket by bucket.
An insert counts once its mark exists; what a stopped insert has left behind is never read.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.keyed import any_null, check_primary_key, keep_first, no_null
from emporium.sources.extracts import POS
from emporium.sources.files import Files
from emporium.sources.specs import TableSpec


class KeyedStore:
    """The table of ``spec`` under ``root``; one writer at a time.

    Choose ``buckets`` so that one bucket of the full table suits one task. It is fixed when the
    table is made: later sessions read it from the folder, whatever they ask for.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec, buckets: int = 64):
        self.spark, self.spec, self._files = spark, spec, Files(spark)
        self.root = root.rstrip("/")
        made = self._files.subdirs(f"{self.root}/buckets")
        if not made:
            self._files.mark(f"{self.root}/buckets/{buckets}/_made")
        self.buckets = int(made[0]) if made else buckets
        self._table = f"{spec.name}_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema)
        keys = ", ".join(f"`{name}`" for name in spec.key)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self._table} ({columns}, _insert string) USING parquet "
                  f"PARTITIONED BY (_insert) CLUSTERED BY ({keys}) INTO {self.buckets} BUCKETS "
                  f"LOCATION '{self.root}/rows'")
        if self._files.exists(f"{self.root}/rows"):
            spark.sql(f"MSCK REPAIR TABLE {self._table}")   # inserts made by other sessions

    def read(self) -> DataFrame:
        """All rows of completed inserts."""
        done = self._files.subdirs(f"{self.root}/done")
        return self.spark.table(self._table).where(F.col("_insert").isin(done)).drop("_insert")

    def new_rows(self, batch: DataFrame, order: str = POS) -> DataFrame:
        """Rows of ``batch`` that an insert adds: null keys, and the first row of each key not stored."""
        key = list(self.spec.key)
        firsts = keep_first(batch.where(no_null(key)), key, order).select(*self.spec.columns)
        stored = self.read().where(no_null(key)).select(*key, F.lit(True).alias("_stored"))
        # An anti join would be moved before the dealing, and then both sides would be shuffled.
        fresh = firsts.repartition(self.buckets, *key).join(stored.hint("merge"), key, "left").where(
            F.col("_stored").isNull())
        return fresh.select(*self.spec.columns).unionByName(
            batch.where(any_null(key)).select(*self.spec.columns))

    def insert_or_ignore(self, batch: DataFrame, order: str = POS, tag: str | None = None) -> None:
        """Add the new keys of ``batch``; stored rows win. A ``tag`` that is stored already is skipped.

        Rows with a null key part always enter under a unique key and fail the insert under a primary one.
        """
        tag = tag or uuid.uuid4().hex
        if any(name.endswith(f"-{tag}") for name in self._files.subdirs(f"{self.root}/done")):
            return
        if self.spec.is_primary:
            check_primary_key(batch, self.spec.key, self.spec.name)
        name = f"{time.time_ns():020d}-{tag}"
        self.new_rows(batch, order).withColumn("_insert", F.lit(name)).write.insertInto(self._table)
        self._files.mark(f"{self.root}/done/{name}/_made")
