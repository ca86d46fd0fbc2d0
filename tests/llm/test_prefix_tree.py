"""The prefix tree against a plain dictionary of all prefixes, on small made-up conversations with odd ones among them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from turnaround.llm import prefix_tree

rng = random.Random(13)
SCHEMA = "conv_id long, turn long, role string, text string, node string, path int, n string"


def made_up_turns() -> list[tuple]:
    """Few different turns, so that conversations share beginnings; copies, one long one, missing roles and texts."""
    rows = [(i, turn, rng.choice(["user", None, ""]), rng.choice(["a", "bä", "", None, "c" * 50])) for i in range(120) for turn in range(rng.randrange(7))]
    rows += [(1000 + i, None if turn == 0 else turn, "user", "the same") for i in range(40) for turn in range(3)]
    return rows + [(-5, turn, "user", f"turn {turn}") for turn in range(3000)] + [(None, 0, "user", "of nobody")]


def plain(turns: list[tuple], ids: list[int]) -> set[tuple]:
    said = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        if conv is not None:
            said[conv].append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted({*said, *ids}):
        sequence = tuple(said[conv])
        ends[sequence].append(str(conv))
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {
        (m[0], len(node), members[node[:-1]][0] if node else None, len(m), children[node], leaves[node], saved[node],
         sha256(",".join(ends[node]).encode()).hexdigest())
        for node, m in members.items()
    }


@pytest.mark.parametrize("shard_turns", [1_000_000, 100])
def test_equals_a_dictionary_of_all_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", shard_turns)
    turns = made_up_turns()
    frame = spark.createDataFrame([(*row, "x", 1, "y") for row in turns], SCHEMA)
    ids = spark.createDataFrame([(5000,), (5001,), (3,), (None,)], "conv_id long")
    found = [tuple(row) for row in prefix_tree.prefix_nodes(frame, ids).collect()]
    assert set(found) == plain(turns, [5000, 5001, 3]) and len(found) == len(set(found))


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree.prefix_nodes(none).count() == 0
    alone = prefix_tree.prefix_nodes(none, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(row)[:7] for row in alone] == [(7, 0, None, 1, 0, 1, 0)]


def test_double_array_finds_every_sequence():
    sequences = sorted({tuple(rng.choices([0, 1, 2, 500, 9000], k=rng.randrange(8))) for _ in range(2000)})
    lengths = np.array([len(s) for s in sequences])
    tree = prefix_tree.DoubleArray(np.array([c for s in sequences for c in s]), np.cumsum(lengths) - lengths, lengths)
    slots = {(): 0}
    for depth, rows, reached in tree.walk():
        for row, slot in zip(rows, reached, strict=True):
            assert slots.setdefault(sequences[row][:depth], slot) == slot
    assert len(set(slots.values())) == len(slots) == (tree.check != prefix_tree.FREE).sum()
