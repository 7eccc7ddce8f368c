"""A folder of Parquet tables with keyed inserts, appends and safe restarts.

Layout: ``<root>/<table>/<segment>/`` where each segment is one committed
Spark write (it holds ``_SUCCESS``). A table's rows are the union of its
committed segments from the newest ``base`` segment onward; ``add`` segments
append. A write that did not complete has no ``_SUCCESS`` and is ignored, so a
reader never sees a partly written table. Segments may carry a step tag: a
tagged write that already committed is skipped, which makes each warehouse
step safe to repeat after a stop. Segments written together name a marker file
that is made once all of them are complete; until then none of them counts.

Like the single connection it replaces, a warehouse expects one writer at a
time per table.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.operators.keyed import check_primary_key, new_rows
from emporium.sources.extracts import POS
from emporium.sources.files import Files
from emporium.sources.specs import TableSpec


class Warehouse:
    """Tables stored as committed Parquet segments under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = Files(spark)

    # -- segments ---------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _committed(self, name: str) -> list[str]:
        table_dir = self._table_dir(name)
        return [s for s in self._files.subdirs(table_dir)
                if s.startswith("seg-") and self._files.exists(f"{table_dir}/{s}/_SUCCESS")
                and self._marked(s)]

    def _marked(self, segment: str) -> bool:
        """False for a segment whose companions were not all written."""
        _, together, number = segment.partition("-together_")
        return not together or self._files.exists(f"{self.root}/_together/{number}")

    def _live_segments(self, name: str) -> list[str]:
        segs = self._committed(name)
        bases = [i for i, s in enumerate(segs) if s.split("-")[3] == "base"]
        if not bases:
            return []
        return segs[bases[-1]:]

    def _has_tag(self, name: str, tag: str | None) -> bool:
        return tag is not None and any(s.endswith(f"-{tag}") for s in self._committed(name))

    def _write(self, name: str, df: DataFrame, kind: str, tag: str | None) -> None:
        label = tag or uuid.uuid4().hex[:12]
        seg = f"seg-{time.time_ns():020d}-{uuid.uuid4().hex[:6]}-{kind}-{label}"
        # ids of random letters and digits hardly shrink under Parquet's default compression
        df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{self._table_dir(name)}/{seg}")

    # -- public surface ---------------------------------------------------
    def exists(self, name: str) -> bool:
        """True when the table has a completed write."""
        return bool(self._live_segments(name))

    def version(self, *names: str) -> str:
        """A short digest that changes with every write to one of the tables."""
        segments = [f"{name}/{s}" for name in names for s in self._live_segments(name)]
        return hashlib.sha256("\n".join(segments).encode()).hexdigest()[:16]

    def read(self, name: str) -> DataFrame:
        segs = self._live_segments(name)
        if not segs:
            raise FileNotFoundError(f"table {name} does not exist in {self.root}")
        paths = [f"{self._table_dir(name)}/{s}" for s in segs]
        return self.spark.read.parquet(*paths)

    def segments(self, name: str) -> list[str]:
        """Names of the writes that make up the table, oldest first; a write never changes."""
        return self._live_segments(name)

    def read_segments(self, name: str, segments: list[str]) -> DataFrame:
        """The table's rows that came with the given writes."""
        if not segments:
            return self.read(name).limit(0)
        return self.spark.read.parquet(*[f"{self._table_dir(name)}/{s}" for s in segments])

    def read_tagged(self, name: str, tag: str) -> DataFrame | None:
        """The rows of the committed segment written under ``tag``, if any."""
        segs = [s for s in self._committed(name) if s.endswith(f"-{tag}")]
        if not segs:
            return None
        return self.spark.read.parquet(f"{self._table_dir(name)}/{segs[-1]}")

    def create_if_absent(self, name: str, schema: StructType) -> None:
        """Create an empty typed table; leave an existing one alone."""
        if not self.exists(name):
            empty = self.spark.createDataFrame([], schema)
            self._write(name, empty.coalesce(1), "base", "create")

    def overwrite(self, name: str, df: DataFrame, tag: str | None = None) -> None:
        """Replace the table's rows (skipped if the tagged step already ran)."""
        if not self._has_tag(name, tag):
            self._write(name, df, "base", tag)

    def append(self, name: str, df: DataFrame, tag: str | None = None) -> None:
        """Append rows without any key check (skipped if the tagged step ran)."""
        if not self.exists(name):
            raise FileNotFoundError(f"table {name} does not exist in {self.root}")
        if not self._has_tag(name, tag):
            self._write(name, df, "add", tag)

    def replace_together(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables so that readers see all the new ones or all the old ones."""
        self._write_together(tables, lambda name: "base")

    def append_together(self, tables: dict[str, DataFrame]) -> None:
        """Append to several tables (made if absent) so that readers see all the rows or none."""
        self._write_together(tables, lambda name: "add" if self.exists(name) else "base")

    def _write_together(self, tables: dict[str, DataFrame], kind: Callable[[str], str]) -> None:
        number = uuid.uuid4().hex
        for name, df in tables.items():
            self._write(name, df, kind(name), f"together_{number}")
        self._files.mark(f"{self.root}/_together/{number}")

    def refresh(self, name: str, version: str, report: Callable[[], DataFrame]) -> bool:
        """Replace a report unless it was made from ``version``; returns whether it wrote.

        ``report`` is not called when the stored report is of that version.
        """
        if any(s.endswith(f"-{version}") for s in self._live_segments(name)):
            return False
        self._write(name, report(), "base", version)
        return True

    def superseded(self, name: str) -> list[str]:
        """Folders of the table that no reader uses any more; they stay until their owner deletes them."""
        live = set(self._live_segments(name))
        return [f"{self._table_dir(name)}/{s}" for s in self._files.subdirs(self._table_dir(name))
                if s not in live]

    def create_as_if_absent(self, name: str, report: Callable[[], DataFrame]) -> bool:
        """Materialise ``report()`` unless the table exists; returns whether it wrote.

        ``report`` is not called when the table exists, so none of its jobs run again.
        """
        if self.exists(name):
            return False
        self._write(name, report(), "base", "report")
        return True

    def insert_or_ignore(self, spec: TableSpec, batch: DataFrame, order: str = POS,
                         tag: str | None = None) -> None:
        """Keyed insert: stored rows win and each new key enters once.

        ``batch`` carries ``order`` (file position by default) to decide which
        of several incoming rows with one key is first. Rows with a null key
        part always enter under a unique key; under a primary key they fail
        the load before anything is written.
        """
        if self._has_tag(spec.name, tag):
            return
        if spec.is_primary:
            check_primary_key(batch, spec.key, spec.name)
        if not self.exists(spec.name):
            # Creating the table and inserting into it is one committed write.
            admitted = new_rows(batch, None, spec.key, order).select(*spec.columns)
            self._write(spec.name, admitted, "base", tag)
            return
        stored = self.read(spec.name)
        admitted = new_rows(batch, stored, spec.key, order).select(*spec.columns)
        self._write(spec.name, admitted, "add", tag)

    def preview(self, name: str, key: list[str] | tuple[str, ...], n: int = 20) -> DataFrame:
        """The first ``n`` rows by key, as a DataFrame rather than printed."""
        return self.read(name).orderBy(*[F.asc_nulls_last(k) for k in key]).limit(n)

    def row_counts(self, names: list[str]) -> DataFrame:
        """One row per table with the number of rows it holds."""
        rows = [(n, self.read(n).count()) for n in names]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")
