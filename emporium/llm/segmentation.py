"""Sampling different subword segmentations of a text, without replacement, and decoding them.

All segmentations of a text form a lattice. Each one gets its log probability plus Gumbel noise,
and the ``k`` highest are emitted. They are found best first: a region of the lattice (a common
beginning and the edges that must not follow it) has one noisy bound, the highest value inside
it. Taking the region with the highest bound yields the next segmentation and splits the rest of
the region along that segmentation, so no segmentation is ever drawn twice or enumerated in vain.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import TOKENIZER_DIR, record_batches
from emporium.llm.likelihood import MARK, _model, score_weights

_CHUNKS = re.compile(r" ?[^ \n]+| |\n")
MOST_WORDS = 300_000         # lattices a worker keeps before it starts afresh
GROUP_LETTERS = 300_000    # of texts whose new words are added together
_BASE = np.uint64(0x9E3779B97F4A7C15)   # odd, for hashes of runs of letters
_caches: dict[str, "Lattices"] = {}


class Lattices:
    """Edges of the lattices of all words met so far, as flat arrays.

    Every letter of a word is a node, and so is every further byte of a letter that is spelt out.
    The edges of a node stand together from ``first`` on. ``below`` is the share of the node's
    probability up to and with an edge, so a uniform draw picks the first edge above it.
    """

    def __init__(self, file: str):
        model = _model(file)
        logs = np.log(np.maximum(score_weights(file), 1e-300))
        self.byte, self.shown, hashes = {}, [], {}
        for i in range(model.get_piece_size()):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte[int(name[3:5], 16)] = i
                self.shown.append(bytes([int(name[3:5], 16)]))
                continue
            self.shown.append(name.replace(MARK, " ").encode())
            if not (model.is_control(i) or model.is_unknown(i)):
                value = 0
                for letter in name:
                    value = (value + ord(letter) + 1) * int(_BASE) % 2**64
                hashes[value] = i
                self.longest = max(getattr(self, "longest", 1), len(name))
        self.hashes = np.array(sorted(hashes), np.uint64)
        self.piece_of = np.array([hashes[h] for h in self.hashes.tolist()])
        self.log_of = logs[self.piece_of]
        self.likely = np.zeros(1 << 20, bool)      # by the leading 20 bits of a hash
        self.likely[self.hashes >> np.uint64(44)] = True
        self.forget()

    def forget(self) -> None:
        self.start: dict[str, int] = {}
        self.nodes = self.edges = 0
        self.first = np.empty(0, np.int64)
        self.below, self.share = np.empty(0), np.empty(0)
        self.piece, self.following, self.own = (np.empty(0, kind) for kind in ("i4", "i8", "i8"))

    def _append(self, used: int, **columns: tuple[np.ndarray, ...]) -> None:
        """Write to the arrays' free ends, which double in size when they run out."""
        for name, parts in columns.items():
            held, end = getattr(self, name), used + sum(map(len, parts))
            if end > len(held):
                held = np.concatenate([held[:used], np.empty(2 * end - used, held.dtype)])
                setattr(self, name, held)
            np.concatenate(parts, out=held[used:end], casting="same_kind")

    def _matches(self, letters: np.ndarray, left: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and table rows of all vocabulary pieces of one, two, three ... letters."""
        found, starts, hashes = [], np.arange(len(letters)), np.uint64(0)
        for length in range(1, min(self.longest, int(left.max())) + 1):
            hashes = (hashes + letters[starts + length - 1]) * _BASE
            likely = np.flatnonzero(self.likely[hashes >> np.uint64(44)])
            row = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
            same = self.hashes[row] == hashes[likely]
            found.append((starts[likely[same]], row[same]))
            longer = left[starts] > length
            starts, hashes = starts[longer], hashes[longer]
        return found

    def add(self, words: list[str]) -> None:
        """Build the lattices of new words, all at once."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        signs = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        n, ends = len(signs), np.cumsum(sizes)
        left = np.repeat(ends, sizes) - np.arange(n)      # letters up to the end of the word
        letters = signs.astype(np.uint64) + np.uint64(1)
        letters[signs == ord(MARK)] = 1 << 21             # no letter: the sign itself is spelt out
        opening = ends - sizes
        letters[opening[signs[opening] == ord(" ")]] = ord(MARK) + 1

        found = self._matches(letters, left)
        unknown = np.ones(n, bool)
        unknown[found[0][0]] = False
        unknown = np.flatnonzero(unknown)
        kinds, kind = np.unique(signs[unknown], return_inverse=True)
        spelt = [[self.byte[b] for b in chr(sign).encode()] for sign in kinds.tolist()]
        spelling = np.array([b + [0] * (4 - len(b)) for b in spelt], np.int64).reshape(-1, 4)
        further = np.array([len(b) - 1 for b in spelt], np.int64)[kind]

        node = self.nodes
        after = np.where(left[unknown] == 1, -1, node + unknown + 1)
        chain = node + n + np.cumsum(further) - further

        # edges by letter, the longest first
        degree = np.bincount(np.concatenate([unknown, *(places for places, _ in found)]), minlength=n)
        first = np.cumsum(degree) - degree
        at = np.repeat(np.arange(n), degree)
        length, piece = np.ones(len(at), np.int64), np.empty(len(at), np.int64)
        log, free = np.empty(len(at)), first.copy()
        for size, (places, row) in reversed(list(enumerate(found, 1))):
            slot = free[places]
            free[places] += 1
            length[slot], piece[slot], log[slot] = size, self.piece_of[row], self.log_of[row]
        spelt_at = free[unknown]
        piece[spelt_at], log[spelt_at] = spelling[kind, 0], -20.0 * (further + 1)
        last = length == left[at]
        following = np.where(last, -1, node + at + length)
        following[spelt_at] = np.where(further > 0, chain, after)

        # log weight of everything that can follow a letter, from the ends of all words backwards
        onward = np.zeros(n + 1)
        ahead = np.where(last, n, at + length)
        by_left = np.argsort(left.astype(np.min_scalar_type(int(left.max())))[at], kind="stable")
        for edges in np.split(by_left, np.flatnonzero(np.diff(left[at[by_left]])) + 1):
            heads = np.flatnonzero(np.diff(at[edges], prepend=-1))
            onward[at[edges[heads]]] = np.logaddexp.reduceat(log[edges] + onward[ahead[edges]], heads)
        share = np.exp(log + onward[ahead] - onward[at])
        below = share.copy()
        for k in range(1, int(degree.max())):
            edges = first[degree > k] + k
            below[edges] += below[edges - 1]
        below[first + degree - 1] = 1.0

        # further bytes of letters that are spelt out: one edge each
        letter = np.repeat(np.arange(len(unknown)), further)
        k = np.arange(len(letter)) - np.repeat(np.cumsum(further) - further, further) + 1
        links = node + n + np.arange(len(letter))
        sure = np.ones(len(letter))
        self._append(self.nodes, first=(self.edges + first, self.edges + len(at) + np.arange(len(k))))
        self._append(
            self.edges, below=(below, sure), share=(share, sure), piece=(piece, spelling[kind[letter], k]),
            following=(following, np.where(k == further[letter], after[letter], links + 1)),
            own=(node + at, links))
        self.nodes += n + len(k)
        self.edges += len(at) + len(k)
        self.start.update(zip(words, (node + opening).tolist()))

    def nodes_of(self, texts: list[str]) -> list[np.ndarray]:
        """The first nodes of the words of each text; valid until the next call."""
        if len(self.start) > MOST_WORDS:
            self.forget()
        words = [_CHUNKS.findall(" " + text) for text in texts]
        new = dict.fromkeys(word for found in words for word in found if word not in self.start)
        if new:
            self.add(list(new))
        return [np.fromiter(map(self.start.__getitem__, found), np.int64, len(found))
                for found in words]


def _complete(lattices: Lattices, nodes: np.ndarray, draw) -> tuple[np.ndarray, np.ndarray]:
    """Draw edges from each node to the end of its word; returns edges and their word numbers."""
    words, edges = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    open_words = np.arange(len(nodes))
    while len(nodes):
        taken, drawn = lattices.first[nodes], draw(len(nodes))
        passed = np.flatnonzero(drawn >= lattices.below[taken])
        while len(passed):
            taken[passed] += 1
            passed = passed[drawn[passed] >= lattices.below[taken[passed]]]
        words.append(open_words)
        edges.append(taken)
        nodes = lattices.following[taken]
        more = nodes >= 0
        nodes, open_words = nodes[more], open_words[more]
    words, edges = np.concatenate(words), np.concatenate(edges)
    order = np.argsort(words, kind="stable")
    return edges[order], words[order]


def sample_segmentations(lattices: Lattices, starts: np.ndarray, k: int, seed: int
                         ) -> Iterator[tuple[float, float, float, np.ndarray]]:
    """Up to ``k`` different segmentations of the words at ``starts`` by falling noisy score.

    Yields the log probability given the text, the noisy score, the probability of being among
    the ``k`` (given the bound of all that was not drawn) and the piece ids.
    """
    share, piece, following = lattices.share, lattices.piece, lattices.following
    random = np.random.default_rng(seed & (2**64 - 1))
    draws, paths, regions = [], [], []

    def grow(edges, words, at: int, before: float, banned: frozenset, bound: float) -> None:
        """Record a path and the regions that branch off it from token ``at`` on."""
        logs = np.log(share[edges[at:]])
        ahead = before + np.concatenate([[0.0], np.cumsum(logs)])
        rest = 1 - share[edges[at:]]
        if banned:
            rest[0] -= share[list(banned)].sum()
        with np.errstate(divide="ignore"):
            mass = ahead[:-1] + np.where(rest > 1e-12, np.log(np.maximum(rest, 1e-300)), -np.inf)
        noisy = mass - np.log(random.exponential(size=len(mass)))
        capped = -np.logaddexp(-bound, -noisy)
        draws.append((float(ahead[-1]), bound))
        paths.append((edges, words))
        live = np.flatnonzero(np.isfinite(mass))
        if len(live) > k:  # no more than k regions of one path can ever be taken
            live = live[np.argpartition(capped[live], -k)[-k:]]
        for j in live.tolist():
            heapq.heappush(regions, (-float(capped[j]), len(paths) - 1, at + j, float(ahead[j]),
                                     (banned if j == 0 else frozenset()) | {int(edges[at + j])}))

    edges, words = _complete(lattices, starts, random.random)
    grow(edges, words, 0, 0.0, frozenset(), -math.log(random.exponential()))
    while len(paths) < k and regions:
        bound, parent, at, before, banned = heapq.heappop(regions)
        edges, words = paths[parent]
        node = lattices.own[edges[at]]
        begin = end = int(lattices.first[node])
        while lattices.below[end] < 1:
            end += 1
        options = [e for e in range(begin, end + 1) if e not in banned]
        weights = share[options]
        edge = options[int(random.choice(len(options), p=weights / weights.sum()))]
        word = int(words[at])
        after = starts[word + 1:]
        inside = following[edge] >= 0
        tail, tail_words = _complete(
            lattices, np.append(following[edge], after) if inside else after, random.random)
        grow(np.concatenate([edges[:at], [edge], tail]),
             np.concatenate([words[:at], [word], tail_words + word + (not inside)]),
             at, before, banned, -bound)
    limit = -regions[0][0] if regions else -math.inf
    for (log_probability, noisy), (edges, _) in zip(draws, paths):
        included = -math.expm1(-math.exp(min(log_probability - limit, 700.0)))
        yield log_probability, noisy, included, piece[edges]


def _lattices(file: str) -> Lattices:
    if file not in _caches:
        _caches[file] = Lattices(file)
    return _caches[file]


def encode_samples(docs: DataFrame, k: int = 2, seed: int = 0, file: str | None = None) -> DataFrame:
    """Up to ``k`` distinct segmentations of every whole text, one row each.

    Columns: ``doc_id``, ``sample`` from 1, ``n_tokens``, ``log_probability``, ``noisy_score``,
    ``inclusion`` and ``ids`` (packed 32-bit piece ids). The same ``doc_id``, text and seed give
    the same samples in any run. Null texts count as empty, which has a single segmentation.
    Repeated rows get equal samples; further columns play no part.
    """
    file = file or os.path.join(TOKENIZER_DIR, "piece_bpe_32k.model")
    schema = pa.schema([("doc_id", pa.int64()), ("sample", pa.int32()), ("n_tokens", pa.int64()),
                        ("log_probability", pa.float64()), ("noisy_score", pa.float64()),
                        ("inclusion", pa.float64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = _lattices(file)

        def groups():
            held, letters = [], 0
            for batch in batches:
                for row in zip(*[c.to_pylist() for c in batch.columns]):
                    held.append(row)
                    letters += len(row[1] or "")
                    if letters > GROUP_LETTERS:
                        yield held
                        held, letters = [], 0
            if held:
                yield held

        def rows():
            for held in groups():
                starts = lattices.nodes_of([text or "" for _, text, _ in held])
                for (doc_id, _, row_seed), nodes in zip(held, starts):
                    drawn = sample_segmentations(lattices, nodes, k, row_seed)
                    for sample, (log_p, noisy, included, ids) in enumerate(drawn, 1):
                        yield (doc_id, sample, len(ids), log_p, noisy, included,
                               ids.astype("<u4").tobytes())
        yield from record_batches(rows(), schema, 2048)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.xxhash64("doc_id", "text", F.lit(seed))).mapInArrow(
        run, "doc_id long, sample int, n_tokens long, log_probability double, noisy_score double, "
             "inclusion double, ids binary")


def decode(samples: DataFrame, file: str | None = None) -> DataFrame:
    """``samples`` with their ``ids`` turned back into ``text``."""
    file = file or os.path.join(TOKENIZER_DIR, "piece_bpe_32k.model")
    rest = [c for c in samples.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shown = _lattices(file).shown
        for batch in batches:
            texts = [None if ids is None else b"".join(
                [shown[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")[1:]
                for ids in batch["ids"].to_pylist()]
            yield pa.record_batch([*[batch[c] for c in rest], pa.array(texts, pa.string())],
                                  names=[*rest, "text"])

    kept = samples.select(*rest, "ids")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "ids")
    return kept.mapInArrow(run, f"{schema}, text string" if schema else "text string")


def segmentation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every document of ``folder``."""
    return encode_samples(spark.read.parquet(f"{folder}/documents.parquet"))
