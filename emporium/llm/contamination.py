"""Benchmark passages in training documents, found with a suffix automaton of the test items.

The automaton knows every run of words that occurs in some item. A document's words stream through
it while it keeps the length of the longest run that ends at the current word. A run of ``window``
words is a match, and so is a whole item of fewer words; the document's words inside matches can be
cut out.

Words are runs of letters, digits and all signs beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from emporium.session import written


WINDOW = 10
PIECE_WORDS = 1_000        # longer items are cut into overlapping pieces of this many windows
AUTOMATON_WORDS = 100_000  # item words in one automaton: some 100 MB of a Python worker

_WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")
_TO_WORDS = bytes(c if _WORD_BYTES.match(bytes([c])) else 32 for c in bytes(range(256)).lower())
_MATCHES = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in lower case; none for a missing text."""
    return (text or b"").translate(_TO_WORDS).split()


class SuffixAutomaton:
    """All runs of words of the given pieces; each piece is (item, words, whole item or not)."""

    def __init__(self, pieces: Iterable[tuple[str, list[bytes], bool]], window: int = WINDOW):
        self.window = window
        self.steps: list[dict[bytes, int]] = [{}]
        self.suffix = [-1]    # the state of the longest run that ends alike but elsewhere too
        self.length = [0]     # words in the longest run of a state
        self.items: dict[int, set[str]] = defaultdict(set)  # by state of a window or short item
        self.whole: set[int] = set()                        # states of short items
        pieces = list(pieces)
        for item, words, whole in pieces:
            state = 0
            for word in words:
                state = self._extended(state, word)
            if whole and 0 < len(words) < window:
                self.whole.add(state)
                self.items[state].add(item)
        for item, words, _ in pieces:
            for _, state, length in self._longest_runs(words):
                if length >= window:
                    self.items[self._window_state(state)].add(item)
        self._set_alarms()

    def _state(self, length: int, steps: dict[bytes, int], suffix: int) -> int:
        self.length.append(length)
        self.steps.append(steps)
        self.suffix.append(suffix)
        return len(self.length) - 1

    def _extended(self, last: int, word: bytes) -> int:
        """The state of the run of ``last`` with one more word, made if it is new."""
        if word in self.steps[last]:
            return self._exact(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.suffix[last]
        if last != -1:
            self.suffix[new] = self._exact(last, word)
        return new

    def _exact(self, last: int, word: bytes) -> int:
        """The next state, split off if it also stands for longer runs than that of ``last``."""
        known = self.steps[last][word]
        if self.length[known] == self.length[last] + 1:
            return known
        split = self._state(self.length[last] + 1, dict(self.steps[known]), self.suffix[known])
        self.suffix[known] = split
        while last != -1 and self.steps[last].get(word) == known:
            self.steps[last][word] = split
            last = self.suffix[last]
        return split

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a run that is at least as long."""
        while self.length[self.suffix[state]] >= self.window:
            state = self.suffix[state]
        return state

    def _set_alarms(self) -> None:
        """The least match length at which a state stands for a window or short item."""
        never = 1 << 60
        self.alarm = [never] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            own = self.length[state] if state in self.whole else never
            if self.length[state] >= self.window:
                own = min(own, self.window)
            self.alarm[state] = min(own, self.alarm[self.suffix[state]])

    def _longest_runs(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(place after the word, state, length) of the longest known run ending at each word."""
        steps, suffix, lengths = self.steps, self.suffix, self.length
        state = length = 0
        for place, word in enumerate(words, 1):
            following = steps[state].get(word)
            while following is None and state:
                state = suffix[state]
                length = lengths[state]
                following = steps[state].get(word)
            if following is not None:
                state = following
                length += 1
                yield place, state, length

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of matched words (end exclusive, apart from each other) and the matched items."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        alarm = self.alarm
        for place, state, length in self._longest_runs(words):
            if length < alarm[state]:
                continue
            longest = 0
            if length >= self.window:
                state = self._window_state(state)
                items |= self.items[state]
                longest, state = self.window, self.suffix[state]
            while state > 0:
                if state in self.whole and self.length[state] <= length:
                    items |= self.items[state]
                    longest = max(longest, self.length[state])
                state = self.suffix[state]
            _add_span(spans, place - longest, place)
        return spans, items


def _add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Add a span that ends after all others, merged with those it touches."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def _pieces(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(item, number, b" ".join(words[start:start + PIECE_WORDS + window - 1]),
                     len(words) < window, min(len(words), PIECE_WORDS))
                    for item, text in zip(*[c.to_pylist() for c in batch.columns])
                    for words in [words_of(text)]
                    for number, start in enumerate(range(0, len(words), PIECE_WORDS))
                    if start == 0 or len(words) - start >= window]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(
                    (pa.string(), pa.int64(), pa.binary(), pa.bool_(), pa.int64()))],
                names=["item", "number", "words", "whole", "n_words"])
    return run


def _scan(pieces: list[tuple[str, bytes, bool]], window: int):
    """Add the matches of one automaton to those that documents already have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton([(i, words.split(), whole) for i, words, whole in pieces], window)
        for batch in batches:
            n_words, all_spans, all_items = [], [], []
            for text, spans, items in zip(*[batch[name].to_pylist()
                                            for name in ("text", "spans", "items")]):
                words = words_of(text)
                new_spans, new_items = automaton.matches(words)
                if spans:
                    earlier = [(span["start"], span["end"]) for span in spans]
                    ordered, new_spans = sorted(earlier + new_spans, key=lambda s: s[1]), []
                    for start, end in ordered:
                        _add_span(new_spans, start, end)
                n_words.append(len(words))
                all_spans.append([{"start": start, "end": end} for start, end in new_spans])
                all_items.append(sorted(new_items.union(items)))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["text"], pa.array(n_words, pa.int64()),
                 pa.array(all_spans, _SPANS), pa.array(all_items, pa.list_(pa.string()))],
                names=["row", "text", "n_words", "spans", "items"])
    return run


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with what it shares with ``items``.

    ``n_words`` counts the document's words, ``spans`` holds the word ranges inside matches and
    ``items`` the sorted ids (as text) of the items matched. Null texts have no words; null ids of
    items are left out, and rows under one id count as one item. Repeated documents each keep
    their row, and further columns only ride along in ``row``.

    Items are dealt into automata of bounded size. Documents pass each of them in turn, so any
    number of items is searched in full, one pass over the documents for each 100,000 words.
    """
    pieces = written(items.where("item_id is not null").select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")).mapInArrow(
        _pieces(window), "item string, number long, words binary, whole boolean, n_words long"),
        "benchmark-pieces")
    total = pieces.agg(F.sum("n_words")).first()[0] or 0
    automata = max(1, math.ceil(total / AUTOMATON_WORDS))
    dealt = F.pmod(F.xxhash64("item", "number"), F.lit(automata))
    found = docs.select(F.struct("*").alias("row"), F.col("text").cast("binary").alias("text"),
                        F.expr("0L n_words"), F.expr("cast(array() as array<struct<start:int,end:int>>) spans"),
                        F.expr("cast(array() as array<string>) items"))
    schema = f"row {docs.schema.simpleString()}, text binary, {_MATCHES}"
    for number in range(automata):
        block = [(p["item"], bytes(p["words"]), p["whole"])
                 for p in pieces.where(dealt == number).collect()]
        found = found.mapInArrow(_scan(block, window), schema)
        if number + 1 < automata:
            found = written(found, "benchmark-matches")
    return found.drop("text")


@F.udf(StringType(), useArrow=True)
def _without_spans(text: str | None, spans) -> str | None:
    if not spans:
        return text
    data = text.encode()
    places = [match.span() for match in _WORD_BYTES.finditer(data.lower())]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join(kept + [data[at:]]).decode()


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every matched run of words cut out of ``text``; other rows stay as they are.

    See ``benchmark_matches`` for what matches and for nulls and repeated rows.
    """
    found = benchmark_matches(docs, items, window)
    return found.select(F.col("row").withField(
        "text", _without_spans("row.text", "spans")).alias("row")).select("row.*")


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document, and which items, ``folder``'s benchmark shares with it."""
    found = benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
