"""Small helpers the document operators share: words and vocabularies."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR", "")


class WordCache(dict):
    """Remembers a value per word and computes it at first use.

    It starts afresh after ``limit`` words, and long words are never kept, so that a worker's
    memory stays bounded whatever the corpus holds.
    """

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096
                   ) -> Iterator[pa.RecordBatch]:
    """Pack tuples into Arrow batches of at most ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _packed(held, schema)
            held = []
    if held:
        yield _packed(held, schema)


def batch_rows(batch: pa.RecordBatch, size: int = 128) -> Iterator[tuple]:
    """The rows of a batch, made into Python objects a few at a time, as texts may be long."""
    for start in range(0, batch.num_rows, size):
        yield from zip(*[column.to_pylist() for column in batch.slice(start, size).columns])


def _packed(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LETTER = mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_up, _down = _powers(_BASE, 1 << 16), _powers(pow(_BASE, -1, 2**64), 1 << 16)


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums of the bytes' numbers, each times a power that grows with its place."""
    global _up, _down
    if len(data) >= len(_up):
        _up, _down = _powers(_BASE, 2 * len(data)), _powers(pow(_BASE, -1, 2**64), 2 * len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * _up[:len(data)], out=sums[1:])
    return sums


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte run ``data[start:end]``, alike wherever the run lies."""
    sums = _sums(data)
    return mixed((sums[ends] - sums[starts]) * _down[starts])


def all_run_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The hashes of all runs of ``width`` bytes, in place order and less thoroughly mixed."""
    sums = _sums(data)
    hashes = sums[width:] - sums[:-width]
    hashes *= _down[:len(hashes)]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    return hashes
