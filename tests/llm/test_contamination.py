"""Benchmark matches against brute force, on made-up documents and test items."""

from __future__ import annotations

import random
import re

import pytest

from emporium.llm import contamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    """Per document: words, matched places and matched items, by comparing every window."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    out = []
    for doc_id, text in docs:
        words, places, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                hit = windows.get(tuple(words[i:i + size]), set())
                found |= hit
                places |= set(range(i, i + size)) if hit else set()
        out.append((doc_id, len(words), tuple(sorted(places)), tuple(sorted(found))))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def tables():
    """Few different words, so that runs repeat within and across items in many ways."""
    rng = random.Random(11)

    def text(n, letters="abc"):
        return " ".join(rng.choices(letters, k=n))

    items = [(i, text(rng.randint(1, 30))) for i in range(12)]
    items += [(20, "É-Clair, 7"), (21, "É-Clair, 7"), (22, None), (23, " ... "), (24, text(60, "abcd")),
              (25, "x y z " * 8), (26, "b " * 14)]
    docs = [(i, text(rng.randint(0, 80), "abcdef")) for i in range(80)]
    docs += [(100 + i, f"q {text(5, 'uv')} {item[1]} {text(5, 'uv')}") for i, item in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "éCLAIR"), (203, "É CLAIR 7 É,clair;7"), (204, "b " * 5000)]
    docs += [(205, "a b"), (205, "a b"), (None, items[3][1])]
    return docs, items


@pytest.fixture(scope="module")
def frames(spark, tables):
    docs, items = tables
    return (spark.createDataFrame([(i, t, 1, "s", "r") for i, t in docs],
                                  "doc_id long, text string, n_words int, spans string, row string"),
            spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, row int"))


def found(docs, items):
    return sorted(((r["row"]["doc_id"], r["n_words"],
                    tuple(p for s in r["spans"] for p in range(s["start"], s["end"])), tuple(r["items"]))
                   for r in contamination.benchmark_matches(docs, items).collect()), key=repr)


def test_matches_equal_brute_force(frames, tables):
    assert found(*frames) == expected(*tables)


def test_many_automata_and_pieces_find_the_same(frames, tables, monkeypatch):
    monkeypatch.setattr(contamination, "AUTOMATON_WORDS", 90)
    monkeypatch.setattr(contamination, "PIECE_WORDS", 7)
    assert found(*frames) == expected(*tables)


def test_random_automata_against_all_runs():
    rng = random.Random(2)
    for _ in range(60):
        items = [[rng.choice([b"a", b"b"]) for _ in range(rng.randint(1, 12))] for _ in range(3)]
        runs = {tuple(w[i:j]) for w in items for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
        automaton = contamination.SuffixAutomaton([(str(i), w, True) for i, w in enumerate(items)], 4)
        text = [rng.choice([b"a", b"b", b"c"]) for _ in range(60)]
        longest = {place: length for place, _, length in automaton._longest_runs(text)}
        for end in range(1, len(text) + 1):
            known = [end - i for i in range(end) if tuple(text[i:end]) in runs]
            assert longest.get(end, 0) == max(known, default=0)


def test_matched_runs_are_cut_out(spark):
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten"), (2, "Ünï")],
                                  "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "Keep this. One two, three four five SIX seven eight nine ten! And this."),
         (2, "one two three four five six seven eight nine"), (3, "a (Ünï) b Ünï"), (4, None)],
        "doc_id long, text string")
    got = contamination.without_benchmark(docs, items)
    assert got.schema == docs.schema
    assert dict(map(tuple, got.collect())) == {
        1: "Keep this. ! And this.", 2: "one two three four five six seven eight nine", 3: "a () b ", 4: None}


def test_empty_tables(frames):
    docs, items = frames
    assert contamination.benchmark_matches(docs.limit(0), items).count() == 0
    clean = contamination.benchmark_matches(docs, items.limit(0)).collect()
    assert len(clean) == docs.count() and not any(r["spans"] or r["items"] for r in clean)
