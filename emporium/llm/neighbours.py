"""Nearest neighbours through a few random projections and a kd-tree.

Projections onto Gaussian directions are stable: a squared projected distance over the squared
true one follows a chi-square law. Each shard of the vectors is cut into kd-tree leaves in the
projected space. A query takes the leaves in order of projected distance, measures their vectors
exactly, and stops as soon as a vector nearer than its k-th best would have shown up by now with
the wanted confidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DIRECTIONS = 8   # even, for the closed form of the chi-square law
LEAF_ROWS = 128


def chi_square_share(x: float, degrees: int = DIRECTIONS) -> float:
    """Share of a chi-square law with an even number of degrees that lies below ``x``."""
    half, term, total = x / 2, 1.0, 1.0
    for i in range(1, degrees // 2):
        term *= half / i
        total += term
    return 1 - math.exp(-half) * total


def kd_leaves(points: np.ndarray, rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers by leaf; nodes split at the median of their widest side."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        node = open_nodes.pop()
        if len(node) <= rows:
            leaves.append(node)
            continue
        inside = points[node]
        side = int(np.argmax(inside.max(0) - inside.min(0)))
        order = np.argpartition(inside[:, side], len(node) // 2)
        open_nodes += [node[order[:len(node) // 2]], node[order[len(node) // 2:]]]
    return leaves


class ProjectedTree:
    """The vectors of one shard under a kd-tree of their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.directions = np.random.default_rng(9).standard_normal((vectors.shape[1], DIRECTIONS))
        projected = vectors @ self.directions
        leaves = kd_leaves(projected)
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order]
        self.ends = np.cumsum([len(leaf) for leaf in leaves])
        self.low = np.array([projected[leaf].min(0) for leaf in leaves])
        self.high = np.array([projected[leaf].max(0) for leaf in leaves])

    def nearest(self, query_id: int, query: np.ndarray, k: int, confidence: float
                ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found, without ``query_id`` itself."""
        at = query @ self.directions
        away = (np.maximum(np.maximum(self.low - at, at - self.high), 0) ** 2).sum(1)
        ids, distances = np.empty(0, np.int64), np.empty(0)
        order = np.argsort(away, kind="stable")
        done, step = 0, 2
        while done < len(order):
            if len(ids) == k and (distances[-1] == 0 and away[order[done]] > 0 or distances[-1] > 0
                                  and chi_square_share(away[order[done]] / distances[-1] ** 2)
                                  >= confidence):
                break
            rows = np.concatenate([np.arange(self.ends[leaf - 1] if leaf else 0, self.ends[leaf])
                                   for leaf in order[done:done + step]])
            done += step
            found = np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))
            near = self.ids[rows] != query_id
            if len(ids) == k:
                near &= found <= distances[-1]
            ids = np.concatenate([ids, self.ids[rows[near]]])
            distances = np.concatenate([distances, found[near]])
            best = np.lexsort((ids, distances))[:k]
            ids, distances = ids[best], distances[best]
        return ids, distances


def _search(k: int, confidence: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted: the vectors of a shard, then the queries to it."""
        shard, held, tree = None, [], None
        for batch in batches:
            out = ([], [], [])
            for key, is_query, vec_id, vector in zip(
                    batch["shard"].to_pylist(), batch["is_query"].to_pylist(),
                    batch["vec_id"].to_pylist(), _vectors(batch["embedding"])):
                if key != shard:
                    shard, held, tree = key, [], None
                if not is_query:
                    held.append((vec_id, vector))
                    continue
                if held:
                    ids, vectors = zip(*held)
                    tree, held = ProjectedTree(np.array(ids), np.array(vectors)), []
                if tree is not None:
                    ids, distances = tree.nearest(vec_id, vector, k, confidence)
                    out[0].extend([vec_id] * len(ids))
                    out[1].extend(ids.tolist())
                    out[2].extend(distances.tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()),
                 pa.array(out[2], pa.float64())], names=["query_id", "vec_id", "score"])
    return run


def _vectors(column: pa.Array) -> list[np.ndarray]:
    values = column.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(pa.compute.list_value_length(column).to_numpy())
    return np.split(values, ends[:-1]) if len(ends) else []


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles), one row per id, of vectors that can be compared.

    Null ids, null or zero vectors and vectors with a null, infinite or NaN component are left
    out. Of several vectors under one id the smallest (component by component) stands for it.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col("vec_id").cast("long"),
                          F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad
        & F.exists("embedding", lambda x: x != 0)).groupBy("vec_id").agg(
        F.min("embedding").alias("embedding"))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, confidence: float = 0.98,
                       shard_rows: int = 16_384) -> DataFrame:
    """The ``k`` nearest vectors (Euclidean) found for each vector that ``is_query`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties by the smaller id; fewer
    rows where there are fewer candidates. Every row is indexed, in shards of about
    ``shard_rows``; queries stream past each shard. Only vectors of equal length are compared.
    See ``usable_vectors`` for rows that take no part; further columns play none either.
    """
    usable = usable_vectors(vectors)
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    size = F.size("embedding")
    rows = usable.select((size * F.lit(shards).cast("long") + F.pmod(F.xxhash64("vec_id"), F.lit(shards))
                          ).alias("shard"), F.lit(0).alias("is_query"), "vec_id", "embedding")
    queries = usable.where(is_query).select(
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                              lambda s: size * F.lit(shards).cast("long") + s)).alias("shard"),
        F.lit(1).alias("is_query"), "vec_id", "embedding")
    found = rows.unionByName(queries).repartition(shards, "shard").sortWithinPartitions(
        "shard", "is_query", "vec_id").mapInArrow(
        _search(k, confidence), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector of ``folder``'s embeddings."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"),
                              F.col("vec_id") % 100 == 0)
