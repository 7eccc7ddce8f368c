"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Rows stream past blocks of anchors in groups. For each group an inverted index, from dimensions to
rows, is searched by threshold. It omits a row's last dimensions where their norm bounds what they
could add below the threshold. Partial scores that the remaining norms cannot lift over it are
dropped, the rest are computed in full. The threshold falls until every window of scores has its
rows or reaches its lower end; full windows raise it for the next group of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.session import fresh_location, written

GROUP_ROWS = 8_192          # rows indexed together
PART_ROWS = 16_384          # rows a task passes by
BLOCK_NUMBERS = 1 << 20     # components of the anchors searched together, 8 MB
SCORED_AT_ONCE = 128        # anchors
STEPS = 8                   # groups of dimensions in the index
DROPS = (0.25, 0.375, 0.5, 1.0)   # thresholds, as shares of the way from highest to lowest score
LARGEST = 1 << 28           # components beyond it could overflow a score of 128 dimensions


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, short ones filled up with zeros."""
    sizes = pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class SuffixBoundIndex:
    """Dimensions of a group of rows, strongest first, with the norm of all that follow."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        values = vectors.astype(np.float64)
        self.order = np.argsort(-(values ** 2).sum(0), kind="stable")
        self.groups = [g for g in np.array_split(self.order, STEPS) if len(g)]
        self.columns = [values[:, group] for group in self.groups]
        self.left = self._remaining(values)
        self.largest = self.left[:, 0].max(initial=0)

    def _remaining(self, values: np.ndarray) -> np.ndarray:
        """Norms of the dimensions from each group on, rounded up; zero after the last."""
        squares = np.stack([(values[:, g] ** 2).sum(1) for g in self.groups] + [np.zeros(len(values))], 1)
        return np.sqrt(np.cumsum(squares[:, ::-1], 1)[:, ::-1]) * (1 + 1e-9)

    def search(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of all pairs that score at least the query's threshold."""
        values = queries.astype(np.float64)
        left = self._remaining(values)
        needed = np.min(least / np.maximum(left[:, 0], 1e-9))
        partial = np.zeros((len(queries), len(self.vectors)))
        depth = np.zeros(len(self.vectors), np.int64)
        for step, group in enumerate(self.groups):
            listed = np.flatnonzero(self.left[:, step] >= needed)
            if not len(listed):
                break
            partial[:, listed] += values[:, group] @ self.columns[step][listed].T
            depth[listed] = step + 1
        bound = partial + left[:, depth] * self.left[np.arange(len(depth)), depth]
        query, row = np.nonzero(bound >= least[:, None] - 1)
        scores = np.concatenate([np.empty(0, np.int64)] + [
            np.einsum("pd,pd->p", queries[query[at:at + 65_536]], self.vectors[row[at:at + 65_536]])
            for at in range(0, len(query), 65_536)])
        good = scores >= least[query]
        return query[good], row[good], scores[good]


class ScoreWindows:
    """The best ``k`` rows found so far whose score lies in each window of an anchor's scores."""

    def __init__(self, anchors: dict[str, np.ndarray], anchor: np.ndarray, low: np.ndarray,
                 high: np.ndarray, same_label: bool, k: int):
        self.anchors, self.anchor, self.same_label, self.k = anchors, anchor, same_label, k
        self.low, self.high = low.astype(np.float64), high.astype(np.float64)
        self.of_anchor = np.searchsorted(anchor, np.arange(len(anchors["id"]) + 1))
        self.held = np.zeros((3, 0), np.int64)     # window, vec_id, score

    def _best(self, found: np.ndarray) -> np.ndarray:
        """The first ``k`` of each window, higher scores and then smaller ids first."""
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        first = np.searchsorted(found[0], found[0])
        return found[:, np.arange(found.shape[1]) - first < self.k]

    def offer(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take in the rows of one group that belong into some window."""
        index = SuffixBoundIndex(vectors)
        reach = np.linalg.norm(self.anchors["vector"].astype(np.float64), axis=1)[self.anchor] \
            * index.largest + 1
        floor, top = np.maximum(self.low, -reach), np.minimum(self.high, reach)
        filled = np.bincount(self.held[0], minlength=len(floor)) >= self.k
        last = np.concatenate([np.flatnonzero(np.diff(self.held[0])), [self.held.shape[1] - 1]]
                              ) if self.held.size else np.empty(0, np.int64)
        worst = np.full(len(floor), -np.inf)
        worst[self.held[0, last]] = self.held[2, last]
        floor = np.where(filled, np.maximum(worst, floor), floor)
        waiting = floor <= top
        for drop in DROPS:
            least = np.where(filled, floor, np.ceil(top - (top - floor) * drop))
            found = [self.held[:, :0]]
            wanted = np.unique(self.anchor[waiting])
            for at in range(0, len(wanted), SCORED_AT_ONCE):
                found.append(self._matches(index, wanted[at:at + SCORED_AT_ONCE], waiting, least, ids, labels))
            found = self._best(np.concatenate(found, 1))
            enough = np.bincount(found[0], minlength=len(floor)) >= self.k
            done = waiting & (enough | filled | (drop == DROPS[-1]))
            self.held = np.concatenate([self.held, found[:, done[found[0]]]], 1)
            waiting &= ~done
            if not waiting.any():
                break
        self.held = self._best(self.held)

    def _matches(self, index, anchors, waiting, least, ids, labels) -> np.ndarray:
        lowest = np.full(len(self.anchors["id"]), np.inf)
        np.minimum.at(lowest, self.anchor[waiting], least[waiting])
        query, row, score = index.search(self.anchors["vector"][anchors], lowest[anchors])
        anchor = anchors[query]
        fits = ((self.anchors["label"][anchor] == labels[row]) == self.same_label) & (
            self.anchors["id"][anchor] != ids[row])
        anchor, row, score = anchor[fits], row[fits], score[fits]
        windows = self.of_anchor[anchor + 1] - self.of_anchor[anchor]
        pair = np.repeat(np.arange(len(anchor)), windows)
        window = self.of_anchor[anchor][pair] + np.arange(len(pair)) - np.repeat(
            np.cumsum(windows) - windows, windows)
        inside = waiting[window] & (score[pair] >= least[window]) & (score[pair] <= self.high[window])
        window, pair = window[inside], pair[inside]
        return np.stack([window, ids[row[pair]], score[pair]])


def _search(make_windows, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, held = make_windows(), []

        def offer():
            rows = pa.Table.from_batches(held).combine_chunks()
            windows.offer(rows["vec_id"].to_numpy(), rows["label"].to_numpy(),
                          _matrix(rows["vector"].combine_chunks(), width))
            held.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, GROUP_ROWS):
                held.append(batch.slice(at, GROUP_ROWS))
                if sum(b.num_rows for b in held) >= GROUP_ROWS:
                    offer()
        if held:
            offer()
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in windows.held],
                                         names=["window", "vec_id", "score"])
    return run


def scored_rows(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: every component times ``scale``, rounded down.

    Rows with a null id, label, vector or component take no part, nor do those with a component that
    is infinite, NaN or beyond 2^28 after scaling. Of several rows under one id the smallest stands.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x)
                   | (F.abs(x.cast("double")) * scale >= LARGEST))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                         & F.col("embedding").isNotNull() & ~bad).groupBy(F.col("vec_id").cast("long")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"))).alias("row")
        ).select("vec_id", "row.*")


def _first(rows: DataFrame, make_windows, width: int, k: int) -> DataFrame:
    """``window``, ``rank``, ``vec_id`` and ``score`` of the first ``k`` rows of every window."""
    order = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    return rows.mapInArrow(_search(make_windows, width), "window long, vec_id long, score long").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Negatives for each anchor (a row that ``is_anchor`` selects) and each of its positives.

    A score is the inner product of two scaled vectors. Positives are the ``positives`` best other
    rows of the anchor's label; their negatives are the best ``negatives`` rows of other labels that
    score at most like the positive and at least ``least_percent`` of it. Ties go to the smaller id.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; fewer rows where fewer fit. Missing last components count as zero, repeated
    rows once, and further columns play no part; see ``scored_rows`` for rows that take none either.

    Anchors are searched in blocks of bounded size, one after the other, each against all rows.
    """
    spark = vectors.sparkSession
    rows = written(scored_rows(vectors, scale), "scored-rows")
    count, width, anchors = rows.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count_if(is_anchor)).first()
    width = max(1, width)
    rows = written(rows.repartition(max(1, math.ceil(count / PART_ROWS))), "scored-rows")
    blocks = max(1, math.ceil(anchors * width / BLOCK_NUMBERS))
    out = fresh_location(spark, "hard-negatives")
    for block in range(blocks):
        table = rows.where(is_anchor & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
                           ).orderBy("vec_id").toArrow().combine_chunks()
        held = {"id": table["vec_id"].to_numpy(), "label": table["label"].to_numpy(),
                "vector": _matrix(pa.concat_arrays(table["vector"].chunks or [pa.array(
                    [], pa.list_(pa.int64()))]), width)}
        each = np.arange(len(held["id"]))
        best = _first(rows, lambda: ScoreWindows(
            held, each, np.full(len(each), -np.inf), np.full(len(each), np.inf), True, positives),
            width, positives).orderBy("window", "rank").toArrow()
        anchor, positive, top = [best[c].to_numpy() for c in ("window", "vec_id", "score")]
        low = -((-least_percent * top) // 100)
        names = spark.createDataFrame(pa.table({
            "window": np.arange(len(top)), "anchor_id": held["id"][anchor], "positive_id": positive,
            "positive_score": top}))
        _first(rows, lambda: ScoreWindows(held, anchor, low, top, False, negatives), width, negatives).join(
            names, "window").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(out)
    return spark.read.parquet(out)
