"""Packing documents into training windows next to documents that use the same rare tokens.

Long documents fill whole windows by themselves. What is left of each document is a piece. Pieces
from anywhere in the table that share rare tokens are linked, linked pieces form groups and groups
form larger ones; laid out group by group, the table is cut into shards. Within a shard a seed opens
a window and the unused pieces that score best under BM25 fill it, the last one being cut where the
window ends. Document frequencies and lengths behind the scores are those of the whole table.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import TOKENIZER_DIR, batch_rows, record_batches
from emporium.session import written

# How byte-level BPE cuts a text before merging.
PRETOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
             r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "sequence_id long, offset long, ids binary")
_PIECE_SCHEMA = pa.schema([(name, pa.int64()) for name in
                           ("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                            "sequence_id", "offset")] + [("ids", pa.binary())])
RARE_SHARE = 0.01  # of documents: tokens in fewer of them link pieces across the table
RAREST = 8         # tokens of a piece that link it in any case
REACH = 2          # following pieces in a token's list that a piece is linked with
LEVELS = 2         # times that groups are joined to larger ones


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Token ids of a byte-level BPE vocabulary, equal to those of the ``tokenizers`` library."""

    def __init__(self, file: str):
        import tiktoken
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self._encoding = lambda pattern: tiktoken.Encoding(
            os.path.basename(file), pat_str=pattern, mergeable_ranks=ranks, special_tokens=self.special)
        self.text = self._encoding(PRETOKENS)

    @cached_property
    def part(self):
        """Encodes a pretoken as a whole; made only for texts that need it."""
        return self._encoding(r"(?s).+")

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit integers."""
        try:
            return self.text.encode_to_numpy(text, allowed_special="all").tobytes()
        except ValueError:  # a very long run of white space is too much for the library's pattern
            return b"".join(self._cut_first(text))

    def _cut_first(self, text: str) -> Iterator[bytes]:
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if (
            self.special) else [text]
        for part in parts:
            for token in [part] if part in self.special else regex.findall(PRETOKENS, part):
                yield self.part.encode_to_numpy(token, allowed_special="all").tobytes()


def tokenize(docs: DataFrame, file: str, end_id: int = 0) -> DataFrame:
    """``row``, ``doc_id`` and ``ids`` (packed 32-bit, closed by ``end_id``) per document.

    ``row`` is unique; write the result before using it more than once.
    """
    end = np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteBpe(file).encode     # freed with the task: later stages need the memory
        schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("ids", pa.binary())])
        row = count(TaskContext.get().partitionId() << 36)
        rows = ((next(row), doc_id, encode(text or "") + end) for batch in batches
                for doc_id, text in batch_rows(batch))
        yield from record_batches(rows, schema, 512)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "row long, doc_id long, ids binary")


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, docs, length = np.zeros(1, np.int64), 0, 0
    for batch in batches:
        for packed, in batch_rows(batch):
            ids = np.unique(np.frombuffer(packed, "<u4"))
            if ids[-1] >= len(counts):
                counts = np.concatenate([counts, np.zeros(int(ids[-1]) + 1, np.int64)])
            counts[ids] += 1
            docs, length = docs + 1, length + len(packed) // 4
    seen = np.flatnonzero(counts)
    # two further rows carry the number of documents (-1) and of tokens (-2)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, [-1, -2])),
                                      pa.array(np.append(counts[seen], [docs, length]))],
                                     names=["token", "n"])


def _postings(frequency: np.ndarray, n_docs: int):
    """The rare tokens of every piece, each with the piece's two rarest others."""
    by_rarity = np.lexsort((np.arange(len(frequency)), frequency))
    rank = np.empty(len(frequency), np.int64)
    rank[by_rarity] = np.arange(len(frequency))
    alone = int((frequency < 2).sum())  # tokens of a single document link nothing
    rare = int((frequency <= RARE_SHARE * n_docs).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, others, rows = [], [], []
            for row, packed in batch_rows(batch):
                found = np.unique(rank[np.frombuffer(packed, "<u4")])
                found = found[np.searchsorted(found, alone):]
                found = found[:max(RAREST, np.searchsorted(found, rare))]
                first = np.append(found[:3], [0, 0, 0])
                pair = np.full(len(found), first[0] << 32 | first[1])
                pair[:2] = [first[1] << 32 | first[2], first[0] << 32 | first[2]][:len(found)]
                tokens.append(found)
                others.append(pair)
                rows.append(np.full(len(found), row))
            if rows:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in (tokens, others, rows)],
                                      names=["token", "others", "row"])
    return run


def _links(weight: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each piece with the pieces that follow it in a token's list."""
        token, row = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            held = len(token)
            token = np.concatenate([token, batch.column(0).to_numpy()])
            row = np.concatenate([row, batch.column(1).to_numpy()])
            for step in range(1, REACH + 1):
                start = max(held - step, 0)
                same = start + np.flatnonzero(token[start:-step] == token[start + step:])
                a, b = row[same], row[same + step]
                yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)),
                                       pa.array(weight[token[same]])], names=["a", "b", "weight"])
            token, row = token[-REACH:], row[-REACH:]
    return run


def _joined(links: DataFrame) -> DataFrame:
    """``node`` and ``component``: every node with the ones that its heaviest links lead to.

    No two links count as equally heavy, so following them ends at a pair that prefer each other.
    """
    ranked = links.select("a", "b", F.struct("weight", F.xxhash64("a", "b")).alias("rank"))
    best = written(ranked.union(ranked.select("b", "a", "rank")).groupBy("a").agg(
        F.max_by("b", "rank").alias("b")), "partners")
    ahead = best
    for _ in range(3):  # 2, 4 and 8 links ahead
        ahead = ahead.join(ahead.toDF("b", "next"), "b").select("a", F.col("next").alias("b"))
    return ahead.join(best.toDF("b", "other"), "b").select(
        F.col("a").alias("node"), F.least("b", "other").alias("component"))


def related_groups(pieces: DataFrame, frequency: np.ndarray, idf: np.ndarray, n_docs: int) -> DataFrame:
    """``row``, ``inner`` and ``outer`` group of every piece that shares a rare token with another.

    In the list of each token, pieces that have further rare tokens in common stand side by side
    and are linked; the work grows with the lists' lengths, not with their squares. Every piece
    then joins the one with which its links weigh most, and every group likewise.
    """
    lists = written(pieces.select("row", "ids").mapInArrow(
        _postings(frequency, n_docs), "token long, others long, row long"), "postings")
    weight = np.sort(idf)[::-1].copy()  # tokens are numbered from the rarest
    links = written(lists.repartitionByRange("token", "others", "row").sortWithinPartitions(
        "token", "others", "row").select("token", "row").mapInArrow(
        _links(weight), "a long, b long, weight double").groupBy("a", "b").agg(
        F.sum("weight").alias("weight")), "links")
    groups = None
    for level in range(LEVELS):
        found = written(_joined(links), "groups")
        if groups is None:
            groups = found.select(F.col("node").alias("row"), F.col("component").alias("inner"),
                                  F.col("component").alias("outer"))
        else:
            groups = groups.join(found.withColumnRenamed("node", "outer"), "outer", "left").select(
                "row", "inner", F.coalesce("component", "outer").alias("outer"))
        if level + 1 < LEVELS:
            links = written(links.join(found.toDF("a", "group_a"), "a").join(
                found.toDF("b", "group_b"), "b").where(F.col("group_a") != F.col("group_b")).groupBy(
                F.least("group_a", "group_b").alias("a"), F.greatest("group_a", "group_b").alias("b")
            ).agg(F.sum("weight").alias("weight")), "links")
    return groups


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens up to and with each piece of a task."""
    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        sums = total + np.cumsum(batch.column(1).to_numpy())
        total = int(sums[-1]) if len(sums) else total
        yield pa.record_batch([batch.column(0), pa.array(np.full(len(sums), part)), pa.array(sums)],
                              names=["row", "part", "upto"])


def shards(pieces: DataFrame, groups: DataFrame, shard_tokens: int) -> DataFrame:
    """``row``, ``shard`` and ``place``: the pieces laid out by group and cut into even shards."""
    order = [F.coalesce("outer", "row"), F.coalesce("inner", "row"), F.col("row")]
    keyed = pieces.select("row", (F.octet_length("ids") / 4).cast("long").alias("n")).join(
        groups, "row", "left").select("row", "n", *[c.alias(f"k{i}") for i, c in enumerate(order)])
    laid = written(keyed.repartitionByRange("k0", "k1", "k2").sortWithinPartitions("k0", "k1", "k2")
                   .select("row", "n").mapInArrow(_running, "row long, part long, upto long"), "layout")
    before, offsets = 0, []
    # one row per task
    for part, n in sorted(laid.groupBy("part").agg(F.max("upto")).collect()):
        offsets.append((part, before))
        before += n
    starts = laid.sparkSession.createDataFrame(offsets, "part long, before long")
    place = F.col("before") + F.col("upto")
    return laid.join(F.broadcast(starts), "part").select(
        "row", F.floor((place - 1) / shard_tokens).alias("shard"), place.alias("place"))


class Shard:
    """An inverted BM25 index over some pieces."""

    def __init__(self, pieces: list[np.ndarray], idf: np.ndarray, mean_length: float,
                 k1: float = 1.2, b: float = 0.75):
        lengths = np.array([len(p) for p in pieces])
        vocabulary = np.int64(len(idf))
        pairs = np.repeat(np.arange(len(pieces)), lengths) * vocabulary + np.concatenate(pieces)
        pairs, counts = np.unique(pairs, return_counts=True)
        owner, token = pairs // vocabulary, pairs % vocabulary
        norm = k1 * (1 - b + b * lengths[owner] / mean_length)
        weight = idf[token] * counts * (k1 + 1) / (counts + norm)
        self.size = len(pieces)
        self.own = np.searchsorted(owner, np.arange(len(pieces) + 1))
        self.token = token
        order = np.argsort(token, kind="stable")
        self.posted, self.posted_weight = owner[order], weight[order]
        self.first = np.searchsorted(token[order], np.arange(len(idf) + 1))

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """Unused pieces that share a token with the seed, by falling score."""
        spans = [slice(self.first[t], self.first[t + 1])
                 for t in self.token[self.own[seed]:self.own[seed + 1]]]
        score = np.bincount(np.concatenate([self.posted[s] for s in spans]),
                            np.concatenate([self.posted_weight[s] for s in spans]), self.size)
        score *= unused
        best = np.argpartition(score, -16)[-16:] if self.size > 16 else np.arange(self.size)
        best = best[np.argsort(-score[best], kind="stable")]
        yield from best[score[best] > 0].tolist()
        score[best] = 0
        rest = np.flatnonzero(score)
        yield from rest[np.argsort(-score[rest], kind="stable")].tolist()


def pack_shard(pieces: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int
               ) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (piece, start, length); only the last may be short."""
    shard = Shard(pieces, idf, mean_length)
    start = [0] * len(pieces)
    unused = np.ones(len(pieces), bool)
    following, cut = 0, None
    while True:
        if cut is None:
            while following < len(pieces) and not unused[following]:
                following += 1
            if following == len(pieces):
                return
        seed = following if cut is None else cut
        unused[seed] = False
        room, out, cut = window, [], None

        def take(piece: int) -> bool:
            """Put a piece into the window; true if that fills it."""
            nonlocal room, cut
            unused[piece] = False
            length = min(room, len(pieces[piece]) - start[piece])
            out.append((piece, start[piece], length))
            start[piece] += length
            room -= length
            if start[piece] < len(pieces[piece]):
                cut = piece
            return not room

        full = take(seed)
        if not full:
            for piece in shard.neighbours(seed, unused):
                if full := take(piece):
                    break
        while not full:  # no piece left shares a token with the seed
            while following < len(pieces) and not unused[following]:
                following += 1
            if following == len(pieces):
                break
            full = take(following)
        yield out


def _whole_windows(window: int):
    """The windows that documents fill by themselves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = count(TaskContext.get().partitionId() << 36)

        def rows():
            for batch in batches:
                for doc_id, packed in batch_rows(batch):
                    n = len(packed) // 4
                    for start in range(0, n // window * window, window):
                        piece = packed[4 * start:4 * (start + window)]
                        yield doc_id, start, window, zlib.crc32(piece), n, next(sequence), 0, piece

        yield from record_batches(rows(), _PIECE_SCHEMA, 2048)
    return run


def _pack(idf: np.ndarray, mean_length: float, window: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        doc_ids, starts, totals = (table[c].to_pylist() for c in ("doc_id", "start", "doc_tokens"))
        packed = [np.frombuffer(ids, "<u4") for ids in table["ids"].to_pylist()]
        # apart from the numbers of the windows that one document fills
        sequence = (1 << 62) + (table["shard"][0].as_py() << 36)

        def windows():
            """Pieces by window, a short last window cut at powers of two."""
            for pieces in pack_shard(packed, idf, mean_length, window):
                length = sum(p[2] for p in pieces)
                while length:
                    size = window if length == window else 1 << (length.bit_length() - 1)
                    part, room = [], size
                    while room:
                        d, start, n = pieces.pop(0)
                        part.append((d, start, min(n, room)))
                        if n > room:
                            pieces.insert(0, (d, start + room, n - room))
                        room -= part[-1][2]
                    yield part
                    length -= size

        def rows():
            for number, part in enumerate(windows(), sequence):
                offset = 0
                for d, start, length in part:
                    piece = packed[d][start:start + length].tobytes()
                    yield (doc_ids[d], starts[d] + start, length, zlib.crc32(piece), totals[d],
                           number, offset, piece)
                    offset += length

        return pa.Table.from_batches(record_batches(rows(), _PIECE_SCHEMA, 2048), _PIECE_SCHEMA)
    return run


def pack(docs: DataFrame, file: str | None = None, window: int = 1024,
         shard_tokens: int = 2_000_000) -> DataFrame:
    """Every token of every document in exactly one piece of one window.

    Windows hold ``window`` tokens; where a shard runs out of pieces its last tokens go to
    windows whose lengths are powers of two, so no window needs padding. Columns: ``doc_id``,
    ``start`` in the document, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the window and the packed 32-bit ``ids``. Null or empty texts are a single end
    token. Repeated rows and rows without ``doc_id`` are packed like any other; further columns
    play no part. A shard holds about ``shard_tokens`` tokens of related pieces, wherever in the
    table they stand.
    """
    tokens = written(tokenize(docs, file or os.path.join(TOKENIZER_DIR, "byte_bpe_50k.json")),
                     "tokens")
    # at most one row per vocabulary entry, whatever the number of documents
    found = tokens.select("ids").mapInArrow(_document_frequencies, "token long, n long").groupBy(
        "token").agg(F.sum("n").alias("n")).toPandas().set_index("token")["n"]
    n_docs = max(int(found.get(-1, 0)), 1)
    mean_length = max(int(found.get(-2, 0)) / n_docs, 1.0)
    df = found[found.index >= 0]
    frequency = np.zeros(int(df.index.max() if len(df) else 0) + 1)
    frequency[df.index.to_numpy(np.int64)] = df.to_numpy()
    idf = np.log1p((n_docs - frequency + 0.5) / (frequency + 0.5))

    n = (F.octet_length("ids") / 4).cast("int")
    start = n - n % window
    pieces = tokens.where(n % window > 0).select(
        "row", "doc_id", start.cast("long").alias("start"), n.cast("long").alias("doc_tokens"),
        F.substring("ids", start * 4 + 1, n % window * 4).alias("ids"))
    placed = pieces.join(shards(pieces, related_groups(pieces, frequency, idf, n_docs), shard_tokens),
                         "row")
    return tokens.where(n >= window).select("doc_id", "ids").mapInArrow(
        _whole_windows(window), _PIECES).union(placed.drop("row").groupBy("shard").applyInArrow(
            _pack(idf, mean_length, window), _PIECES))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of ``folder``'s documents lies in the packed windows."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet")).drop("ids")
