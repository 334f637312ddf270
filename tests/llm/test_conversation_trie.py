"""The tree of shared beginnings against one built from sets in memory; all conversations are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from tablegate.llm import conversation_trie as trie


def expected(conversations):
    """(conv_id, depth, parent, members, children, leaves, saved bytes, digest) of every node."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].append(str(c))
    out = set()
    for path, inside in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        out.add((min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside),
                 sum(len(p) == len(path) + 1 for p in below), len(leaves),
                 sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                 hashlib.sha256(",".join(ends.get(path, [])).encode()).hexdigest()))
    return out


def found(spark, conversations, extra=()):
    rows = [(c, i or None, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    schema = "conv_id long, turn int, role string, text string, conv string, k1 int"
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = trie.conversation_trie(spark.createDataFrame([*rows, *extra], schema), conversations=ids).collect()
    assert len(set(got)) == len(got)
    return {tuple(r) for r in got}


@pytest.mark.parametrize("block, rows", [(4096, 1 << 18), (7, 1 << 18), (1, 1), (30, 20)])
def test_equals_a_tree_of_sets(spark, monkeypatch, block, rows):
    monkeypatch.setattr(trie, "BLOCK", block)
    monkeypatch.setattr(trie, "ROWS", rows)
    rng = random.Random(block)
    said = lambda: (rng.choice(["user", "model"]), rng.choice(["", "é", "ab", "漢字 x"]))
    conversations = {i * 3 - 90: [said() for _ in range(rng.randint(0, 6))] for i in range(150)}
    for i in range(60):  # copies, and one long conversation with another that leaves it late
        conversations[1000 + i] = conversations[0]
    conversations[5] = [said() for _ in range(70)]
    conversations[4] = conversations[5][:60] + [("user", "other")]
    assert found(spark, conversations, [(None, 1, "user", "no conversation", None, None)]) == expected(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "a"), (1, 2, "u", None), (1, 2, "u", None), (2, 0, "", "a"), (2, 5, "u", "")]
    got = trie.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {tuple(r) for r in got.collect()} == expected({1: [("", "a"), ("u", ""), ("u", "")], 2: [("", "a"), ("u", "")]})
    assert trie.conversation_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
