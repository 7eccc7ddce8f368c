"""The conversation trie against brute force. All chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from emporium.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, a string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def expected(turns, others=()):
    """All openings with their figures, from the list of every conversation's turns."""
    talks = {c: [] for c in others}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(own, key=lambda t: t[:2])) for c, own in talks.items()}
    members, children, ends = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id, talk in talks.items():
        ends[talk].append(conv_id)
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv_id)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    leaves, saved, rows = {}, {}, []
    for o in sorted(members, key=len, reverse=True):
        leaves[o] = sum(leaves[c] for c in children[o]) or 1
        saved[o] = sum(saved[c] for c in children[o]) + (
            (len(members[o]) - 1) * len(WORDS.findall(o[-1][1])) if o else 0)
        ids = ",".join(map(str, sorted(ends.get(o, []))))
        rows.append((min(members[o]), len(o), min(members[o[:-1]]) if o else None, len(members[o]),
                     len(children[o]), leaves[o], saved[o], hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def turns():
    """Few different turns, so openings are shared; copies, a long talk, nulls and empty texts."""
    rng = random.Random(4)
    texts = ["hi there", "hi", "", None, "tell me\tmore  now", "né"]
    out = [(c, t, rng.choice(["user", None]), rng.choice(texts))
           for c in range(-20, 60) for t in range(rng.randint(1, 6))]
    out += [(c, t, "user", "same") for c in range(100, 140) for t in range(3)]
    out += [(c, t, "user", f"step {t}") for c in (200, 5000) for t in range(40 if c == 200 else 25)]
    out += [(300, 1, "user", "twice"), (300, 1, "user", "twice"), (301, None, "user", "first"),
            (301, -5000, "user", "second"), (301, 9000, "user", "third"), (None, 1, "user", "lost")]
    rng.shuffle(out)
    return out


def found(frame, others=None):
    return sorted(map(tuple, prefix_trie.conversation_trie(frame, others).collect()), key=repr)


# Small limits cut talks into several rows and deal shared openings by 1, 2, 4 and more turns.
@pytest.mark.parametrize("shard, segment", [(200_000, 4096), (40, 4096), (25, 3)])
def test_trie_equals_brute_force(spark, turns, monkeypatch, shard, segment):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(prefix_trie, "SEGMENT_TURNS", segment)
    frame = spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA)
    others = spark.createDataFrame([(7,), (900,), (900,), (None,)], "conv_id long")
    assert found(frame, others) == expected(turns, (7, 900))


def test_no_conversations(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []


def test_double_array_holds_exactly_its_paths():
    rng = random.Random(8)
    paths = sorted({tuple(rng.randrange(200) for _ in range(rng.randint(1, 5))) for _ in range(500)}
                   | {(3, i) for i in range(200)})
    trie = prefix_trie.DoubleArray([list(p) for p in paths])
    openings = {p[:d] for p in paths for d in range(1, len(p) + 1)}
    slots = {tuple(p[:d]): slot for p in paths for d, slot in enumerate(trie.walk(p), 1)}
    assert slots.keys() == openings and len(set(slots.values())) == len(openings)
    assert sorted(slots.values()) == sorted(trie.slots[1:])
    with pytest.raises(KeyError):
        list(trie.walk([3, 999]))
