"""Removing passages that an earlier document holds already, byte by byte.

Every ``WINDOW``-byte string has an anchor: its ``GRAM``-byte part with the smallest hash. Equal
strings have equal anchors, so only surroundings of anchors that several documents share can hold
a repeat. Where the whole surroundings agree too, their order by ``doc_id`` settles the matter.
The surroundings that differ - mostly the two ends of a shared passage - are cut to the stretch that
others may hold as well. Equal stretches are settled by their order too; the others are put in a
suffix array per shard, where equal strings stand side by side.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import all_run_hashes, batch_rows, record_batches, run_hashes
from emporium.llm.suffix_array import suffix_array
from emporium.session import written

WINDOW, GRAM = 50, 24
REACH = WINDOW - GRAM       # a string starts at most this far before its anchor
BUCKET_BYTES = 8_000_000    # of text behind the anchors that are compared at once
SHARD_BYTES = 64_000_000    # of documents whose repeats are gathered at once
CHUNK_BYTES = 16_000_000
ARRAY_BYTES = 400_000       # per suffix array, unless one anchor needs more
_ANCHORS = ("bucket int, keys binary, ids binary, counts binary, grams binary, contexts binary, "
            "places binary, repeated_keys binary, repeated binary")
# places in the documents of one shard; open ones still have to be settled
_FOUND = pa.schema([("shard", pa.int32()), ("open", pa.bool_()), ("keys", pa.binary()),
                    ("places", pa.binary())])
_FOUND_COLUMNS = "shard int, open boolean, keys binary, places binary"


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    reached = 1
    while 2 * reached <= width:
        values = pick(values[:-reached], values[reached:])
        reached *= 2
    rest = width - reached
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all ``WINDOW``-byte strings of a text."""
    if len(data) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = all_run_hashes(data, GRAM)
    least = _sliding(grams, REACH + 1, np.minimum)
    highest = _sliding(np.pad(least, REACH), REACH + 1, np.maximum)
    places = np.flatnonzero(grams == highest)
    return places, grams[places]


def _split(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every value with the indices at which it stands."""
    order = np.argsort(values, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
        if len(part):
            yield int(values[part[0]]), part


def _by_shard(keys: np.ndarray, places: np.ndarray, shards: int, is_open: bool = False
              ) -> Iterator[tuple[int, bool, bytes, bytes]]:
    """Places packed for all documents of a shard together.

    A document's places come from many buckets. A row for each of them would make more rows per
    document the more buckets there are.
    """
    for shard, at in _split(keys % shards):
        yield shard, is_open, keys[at].tobytes(), places[at].astype(np.uint32).tobytes()


def _gather(table: pa.Table) -> pa.Table:
    """The places of every document of a shard, each once."""
    keys, places = (np.frombuffer(b"".join(table[name].to_pylist()), kind)
                    for name, kind in (("keys", np.int64), ("places", np.uint32)))
    order = np.lexsort((places, keys))
    keys, places = keys[order], places[order]
    new = np.append(True, (np.diff(keys) != 0) | (np.diff(places) != 0))
    keys, places = keys[new], places[new]
    heads = np.flatnonzero(np.append(True, np.diff(keys) != 0))
    ends = np.append(heads[1:], len(keys))
    return pa.table([pa.array(keys[heads]), pa.array(np.full(len(heads), table["open"][0].as_py())),
                     pa.array([places[a:z].tobytes() for a, z in zip(heads, ends)], pa.binary())],
                    names=["_key", "open", "places"])


def _per_document(found: DataFrame) -> DataFrame:
    return found.groupBy("shard", "open").applyInArrow(_gather, "_key long, open boolean, places binary")


def _emit_anchors(buckets: int):
    schema = pa.schema([("bucket", pa.int32()), *[(name, pa.binary()) for name in (
        "keys", "ids", "counts", "grams", "contexts", "places", "repeated_keys", "repeated")]])

    def chunk(held: list[tuple]) -> Iterator[tuple]:
        keys, ids = (np.array([row[i] for row in held], np.int64) for i in (0, 1))
        doc = np.repeat(np.arange(len(held)), [len(row[2]) for row in held])
        places, grams, contexts = (np.concatenate([row[i] for row in held]) for i in (2, 3, 4))
        # of equal surroundings in this chunk only the earliest document's have to travel
        order = np.lexsort((ids[doc], contexts))
        same = np.diff(contexts[order], prepend=contexts[order[:1]] ^ np.uint64(1)) == 0
        lead = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
        later = same & (ids[doc[order]] > ids[doc[order[lead]]])
        again, rest = order[later], np.sort(order[~later])
        for bucket, at in _split(keys[doc[again]] % buckets):
            yield (bucket, *[None] * 6, keys[doc[again[at]]].tobytes(),
                   places[again[at]].astype(np.uint32).tobytes())
        for bucket, at in _split((grams[rest] >> np.uint64(32)) % np.uint64(buckets)):
            at = rest[at]
            heads = np.flatnonzero(np.diff(doc[at], prepend=-1))
            docs = doc[at[heads]]
            yield (bucket, keys[docs].tobytes(), ids[docs].tobytes(),
                   np.diff(heads, append=len(at)).astype(np.uint32).tobytes(),
                   grams[at].astype(np.uint32).tobytes(), contexts[at].tobytes(),
                   places[at].astype(np.uint32).tobytes(), None, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            held, size = [], 0
            for batch in batches:
                for key, doc_id, text in batch_rows(batch):
                    data = np.frombuffer(text or b"", np.uint8)
                    places, grams = anchors(data)
                    around = run_hashes(data, np.maximum(places - REACH, 0),
                                        np.minimum(places + WINDOW, len(data)))
                    held.append((key, doc_id, places, grams, around))
                    size += len(data)
                    if size > CHUNK_BYTES:
                        yield from chunk(held)
                        held, size = [], 0
            if held:
                yield from chunk(held)
        yield from record_batches(rows(), schema, 256)
    return run


def _match(shards: int):
    def run(table: pa.Table) -> pa.Table:
        """Anchors repeated from an earlier document, and those whose surroundings differ."""
        def column(name: str, kind) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].drop_null().to_pylist()), kind)

        counts = column("counts", np.uint32)
        keys, ids = (np.repeat(column(name, np.int64), counts) for name in ("keys", "ids"))
        grams, contexts, places = (column("grams", np.uint32), column("contexts", np.uint64),
                                   column("places", np.uint32))
        known = column("repeated_keys", np.int64), column("repeated", np.uint32)
        order = np.argsort(grams, kind="stable")
        again = grams[order[1:]] == grams[order[:-1]]
        order = order[np.append(again, False) | np.append(False, again)] if len(order) else order
        later = unsettled = np.zeros(0, bool)
        if len(order):
            order = order[np.lexsort((ids[order], contexts[order], grams[order]))]
            gram, context, doc = grams[order], contexts[order], ids[order]
            new_gram = np.diff(gram, prepend=gram[0] ^ np.uint32(1)) != 0
            new_context = new_gram | (np.diff(context, prepend=context[0]) != 0)
            first = np.maximum.accumulate(np.where(new_context, np.arange(len(order)), 0))
            later = doc > doc[first]
            heads = np.flatnonzero(new_gram)
            mixed_docs = np.minimum.reduceat(doc, heads) < np.maximum.reduceat(doc, heads)
            several = np.add.reduceat(new_context.astype(np.int64), heads) > 1
            unsettled = ~later & np.repeat(mixed_docs & several, np.diff(heads, append=len(order)))
        repeated, is_open = order[later], order[unsettled]
        rows = [*_by_shard(np.append(known[0], keys[repeated]), np.append(known[1], places[repeated]), shards),
                *_by_shard(keys[is_open], places[is_open], shards, True)]
        return pa.Table.from_batches(record_batches(iter(rows), _FOUND), _FOUND)
    return run


def _surroundings(buckets: int):
    schema = pa.schema([("bucket", pa.int32()), ("gram", pa.int64()), ("key", pa.int64()),
                        ("doc_id", pa.int64()), ("start", pa.int64()), ("bytes", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for key, doc_id, text, packed in batch_rows(batch):
                    places = np.frombuffer(packed, np.uint32).astype(np.int64)
                    grams = all_run_hashes(np.frombuffer(text, np.uint8), GRAM)[places]
                    bucket = (grams >> np.uint64(32)) % np.uint64(buckets)
                    for at, gram, b in zip(places.tolist(), grams.view(np.int64).tolist(),
                                           bucket.tolist()):
                        start = max(0, at - REACH)
                        yield b, gram, key, doc_id, start, text[start:at + WINDOW]
        yield from record_batches(rows(), schema, 8192)
    return run


def repeated_strings(texts: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, offset) of every ``WINDOW``-byte string that a text of a smaller id holds."""
    joined = b"\xff".join(texts)  # a byte that UTF-8 never uses
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(lengths + 1) - lengths - 1
    order = np.array(suffix_array(joined), np.int64)
    owner = np.searchsorted(begins, order, "right") - 1
    offset = order - begins[owner]
    fits = offset + WINDOW <= lengths[owner]
    order, owner, offset = order[fits], owner[fits], offset[fits]
    if not len(order):
        return owner, offset
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), WINDOW)
    heads = np.flatnonzero(np.append(True, (strings[order[1:]] != strings[order[:-1]]).any(1)))
    earliest = np.repeat(np.minimum.reduceat(ids[owner], heads), np.diff(heads, append=len(order)))
    later = ids[owner] > earliest
    return owner[later], offset[later]


def shared_stretches(texts: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start, end) of the stretch of each text that may repeat.

    It runs from the first to the last ``WINDOW``-byte string whose hash a text of another id has too.
    Texts without such a string are left out, so only strings that may matter have to be sorted.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    strings = all_run_hashes(np.frombuffer(b"\xff".join(texts), np.uint8), WINDOW)
    counts = np.maximum(lengths - WINDOW + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    strings = strings[offset + np.repeat(np.cumsum(lengths + 1) - lengths - 1, counts)]
    if not len(strings):
        return owner, offset, offset
    order = np.argsort(strings)
    heads = np.flatnonzero(np.diff(strings[order], prepend=~strings[order[:1]]))
    holders = ids[owner[order]]
    several = np.minimum.reduceat(holders, heads) < np.maximum.reduceat(holders, heads)
    shared = np.sort(order[np.repeat(several, np.diff(heads, append=len(order)))])
    edges = np.flatnonzero(np.diff(owner[shared], prepend=-1, append=len(texts)))
    first, last = shared[edges[:-1]], shared[edges[1:] - 1]
    return owner[first], offset[first], offset[last] + WINDOW


def later_copies(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
    """Numbers of the texts that a smaller id holds byte for byte; all their strings are repeats."""
    earliest: dict[bytes, int] = {}
    for text, doc_id in zip(texts, ids.tolist()):
        earliest[text] = min(doc_id, earliest.get(text, doc_id))
    return np.flatnonzero(np.fromiter(map(earliest.__getitem__, texts), np.int64, len(texts)) < ids)


def _settle(shards: int):
    def run(table: pa.Table) -> pa.Table:
        """Starts of repeated strings among surroundings that share anchors."""
        table = table.sort_by("gram")
        grams = table["gram"].to_numpy()
        texts = table["bytes"].to_pylist()
        keys, ids, starts = (table[name].to_numpy() for name in ("key", "doc_id", "start"))
        heads = np.append(np.flatnonzero(np.diff(grams, prepend=grams[:1] ^ 1)), len(grams))
        held, begin, size = [(keys[:0], starts[:0])], 0, 0
        for head, z in zip(heads[:-1], heads[1:]):
            size += sum(map(len, texts[head:z]))
            if size >= ARRAY_BYTES or z == len(grams):
                left, cut, end = shared_stretches(texts[begin:z], ids[begin:z])
                left += begin
                cuts = [texts[i][a:b] for i, a, b in zip(left.tolist(), cut.tolist(), end.tolist())]
                cut += starts[left]
                copy = later_copies(cuts, ids[left])
                counts = np.array([len(cuts[i]) - WINDOW + 1 for i in copy], np.int64)
                inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                held.append((keys[np.repeat(left[copy], counts)], np.repeat(cut[copy], counts) + inside))
                rest = np.delete(np.arange(len(left)), copy)
                if len(rest):
                    owner, offset = repeated_strings([cuts[i] for i in rest], ids[left[rest]])
                    held.append((keys[left[rest[owner]]], cut[rest[owner]] + offset))
                begin, size = z, 0
        rows = _by_shard(*map(np.concatenate, zip(*held)), shards)
        return pa.Table.from_batches(record_batches(rows, _FOUND), _FOUND)
    return run


def kept_bytes(text: bytes, repeated: bytes | None, strings: bytes | None) -> np.ndarray:
    """True for every byte that no repeated string covers."""
    n = len(text)
    edges = np.zeros(n + 1, np.int64)
    for packed, before, after in ((repeated, REACH, WINDOW), (strings, 0, WINDOW)):
        places = np.frombuffer(packed or b"", np.uint32).astype(np.int64)
        np.add.at(edges, np.maximum(places - before, 0), 1)
        np.add.at(edges, np.minimum(places + after, n), -1)
    return np.cumsum(edges[:-1]) == 0


def _with_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_key", F.xxhash64(docs["doc_id"].cast("long"), docs["text"]))


def find_repeats(docs: DataFrame) -> DataFrame:
    """``_key``, ``repeated`` and ``strings`` for the rows that hold repeated passages.

    ``_key`` is the hash of ``doc_id`` and text. A row without ``doc_id`` counts as the last one;
    rows of one ``doc_id`` do not take passages from each other.
    """
    last = F.lit(2**63 - 1)
    rows = _with_key(docs).select(
        "_key", F.coalesce(docs["doc_id"].cast("long"), last).alias("doc_id"),
        docs["text"].cast("string").cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, shards = (max(1, math.ceil(size / most)) for most in (BUCKET_BYTES, SHARD_BYTES))
    found = written(_per_document(rows.mapInArrow(_emit_anchors(buckets), _ANCHORS).groupBy(
        "bucket").applyInArrow(_match(shards), _FOUND_COLUMNS)), "anchors")
    settled = rows.join(found.where("open").select("_key", "places"), "_key").select(
        "_key", "doc_id", "text", "places").mapInArrow(
        _surroundings(buckets),
        "bucket int, gram long, key long, doc_id long, start long, bytes binary").groupBy(
        "bucket").applyInArrow(_settle(shards), _FOUND_COLUMNS)
    return written(found.where("not open").select("_key", F.col("places").alias("repeated")).join(
        _per_document(settled).select("_key", F.col("places").alias("strings")), "_key", "full"), "repeats")


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept_sha256", pa.string())])

    def rows():
        for batch in batches:
            for doc_id, text, repeated, strings in batch_rows(batch):
                text = text or b""
                if not (repeated or strings):
                    yield doc_id, len(text), 0, 0, hashlib.sha256(text).hexdigest()
                    continue
                kept = kept_bytes(text, repeated, strings)
                left = np.frombuffer(text, np.uint8)[kept].tobytes()
                yield (doc_id, len(text), len(text) - len(left),
                       int((np.diff(kept.astype(np.int8), prepend=1) == -1).sum()),
                       hashlib.sha256(left).hexdigest())
    yield from record_batches(rows(), schema, 8192)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [None if text is None else np.frombuffer(text, np.uint8)[
            kept_bytes(text, repeated, strings)].tobytes().decode("utf-8", "ignore")
            if repeated or strings else text.decode() for text, repeated, strings in zip(
                *[batch[name].to_pylist() for name in ("text", "repeated", "strings")])]
        yield pa.record_batch([batch["row"], pa.array(texts, pa.string())], names=["row", "text"])


def summarise_repeats(docs: DataFrame) -> DataFrame:
    """Bytes, repeated bytes and spans, and a digest of what is left, for every row.

    A byte is repeated if a ``WINDOW``-byte string around it also starts in a document with a
    smaller ``doc_id``. Null texts count as empty; short texts hold no repeats; further columns
    play no part.
    """
    return _with_key(docs).select("_key", docs["doc_id"].cast("long").alias("doc_id"),
                                  docs["text"].cast("string").cast("binary").alias("text")).join(
        find_repeats(docs), "_key", "left").select("doc_id", "text", "repeated", "strings").mapInArrow(
        _summary, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, repeated bytes cut out of ``text``.

    Characters that lose some of their bytes go as a whole. No row is dropped.
    """
    marked = _with_key(docs).select("_key", F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                                    docs["text"].cast("string").cast("binary").alias("text")).join(
        find_repeats(docs), "_key", "left").select("row", "text", "repeated", "strings")
    row = marked.schema["row"].dataType.simpleString()
    cut = marked.mapInArrow(_cut, f"row {row}, text string")
    return cut.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c)
                        for c in docs.columns])


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document of ``folder`` without passages of earlier ones."""
    return summarise_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
