"""Hard negatives against brute force, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double, vector string"


def expected(rows, every, k=5, least=80, scale=256):
    scored = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            vector = tuple(math.floor(scale * float(np.float32(x))) for x in vector)
            scored[vec_id] = min(scored.get(vec_id, (label, vector)), (label, vector))
    out = []
    for anchor, (label, vector) in scored.items():
        if anchor % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, other)), vec_id, other_label)
                        for vec_id, (other_label, other) in scored.items() if vec_id != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:k]:
            fitting = [r for r in ranked if r[2] != label and -least * score <= -100 * r[0] <= -100 * score]
            out += [(anchor, positive, i + 1, r[1], -score, -r[0]) for i, r in enumerate(fitting[:k])]
    return sorted(out)


def vectors(spark, rows):
    return spark.createDataFrame([(*r, 1.0, "x") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Clusters with ties and copies; short, empty, null and infinite vectors; a tiny label."""
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    out = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(centres)], rng.randrange(4)) for i in range(900)]
    out += [(1000 + i, out[i % 5][1], i % 3) for i in range(60)]
    out += [(2000 + i, [float(rng.randint(-1, 1))] * rng.randint(0, 12), 1) for i in range(40)]
    out += [(3000, None, 1), (3010, [1.0, None], 1), (3020, [math.inf] * 12, 1), (3030, [math.nan], 2),
            (3040, out[0][1], None), (None, out[0][1], 1), (3050, out[0][1], 77), (3060, [], 2)]
    out += [out[10], out[10], (10, [0.5] * 12, 3)]
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("group, block", [(8192, 1 << 20), (100, 200)])
def test_equal_to_brute_force(spark, rows, monkeypatch, group, block):
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", group)
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", block)
    got = hard_negatives.hard_negatives(vectors(spark, rows), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, 50)


def test_no_rows_and_no_anchors(spark, rows):
    frame = vectors(spark, rows)
    assert hard_negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(frame, F.lit(False)).count() == 0


def test_index_finds_all_pairs_above_the_threshold():
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(300, 20)) * rng.exponential(40, 20) * rng.exponential(1, (300, 1))).astype(np.int64)
    queries = rows[::9]
    scores = queries @ rows.T
    index = hard_negatives.SuffixBoundIndex(rows)
    for share in (0.999, 0.9, 0.5, 0.0):
        least = np.quantile(scores, share, axis=1)
        query, row, score = index.search(queries, least)
        assert set(zip(query, row)) == set(zip(*np.nonzero(scores >= least[:, None])))
        assert (score == scores[query, row]).all()
