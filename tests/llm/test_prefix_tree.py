"""The tree of shared beginnings against a plain one built in memory."""

from __future__ import annotations

import hashlib
import random

import pytest

from window_uniques.llm import prefix_tree as tree


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}
    out = set()
    for path, found in members.items():
        below = [q for q in members if q[: len(path)] == path]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below if q)
        leaves = sum(not children[q] for q in below)
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        out.add((min(found), len(path), parent, len(found), len(children[path]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def invented_conversations() -> dict[int, list[tuple[str, str]]]:
    """Conversations made up for the test, with shared beginnings, exact copies and one very long pair."""
    rnd = random.Random(4)
    out = {c: [(rnd.choice("ua"), rnd.choice(["a", "b c", ""])) for _ in range(rnd.randint(0, 6))] for c in range(300)}
    long = [("u", f"word {i}") for i in range(150)]
    return out | {400: long, 401: long, 402: [*long[:100], ("a", "other end")], 403: out[7], 404: out[7]}


@pytest.mark.parametrize("sizes", [(4096, 64), (16, 4), (7, 1)])
def test_nodes_equal_a_plain_tree(spark, monkeypatch, sizes):
    monkeypatch.setattr(tree, "SLICE_CONVERSATIONS", sizes[0])
    monkeypatch.setattr(tree, "BLOCK_TURNS", sizes[1])
    want = invented_conversations()
    rows = [(c, i, r or None, t or None, 0) for c, turns in want.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "u", "a", 0)], "conv_id long, turn long, role string, text string, depth int")
    got = tree.prefix_tree(turns, spark.createDataFrame([(c,) for c in [*want, 7, None]], "conv_id long")).collect()
    assert len(got) == len({(r.conv_id, r.depth) for r in got})
    assert {tuple(r) for r in got} == plain_tree(want)


def test_no_conversations_and_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(5,), (3,)], "conv_id long")
    assert tree.prefix_tree(turns, ids.where("false")).collect() == []
    root = (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())
    assert [tuple(r) for r in tree.prefix_tree(turns, ids).collect()] == [root]
