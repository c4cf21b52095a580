"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from window_uniques.llm.turn_order import number_turns
from window_uniques.llm.turn_repair import repair_report, repair_turns

SOUND = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults, cheapest cost and alphabetically first edits of one conversation, by trying all."""
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(i: int, last: str, inserts: int) -> tuple:
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []

        def then(cost, edit, role, text, to, left, at):
            rest = best(at, to, left)
            if rest:
                found.append((cost + rest[0], edit + rest[1], (() if role is None else (f"{role}:{text}",)) + rest[2]))

        if inserts:
            for r in "ua":
                if (last, r) in SOUND:
                    then(5, "I", NAMES[r], "", r, inserts - 1, i)
        if i < len(turns):
            _, role, text = turns[i]
            then(2, "D", None, None, last, 3, i + 1)
            if faults[i] in ("", "truncated"):
                more = 5 if faults[i] else 0
                if (last, role[:1]) in SOUND:
                    then(more, "K", role, text, role[:1], 3, i + 1)
                for r in "ua":
                    if (last, r) in SOUND:
                        then(1 + more, "R", NAMES[r], text, r, 3, i + 1)
        return min(found) if found else ()

    cost, audit, lines = best(0, "", 3)
    numbers = [t for t, _, _ in turns if t is not None]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def invented_conversations() -> dict[int, list]:
    """Damaged conversations made up for the test; turn numbers are distinct, so their order is fixed."""
    rnd = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "cut off", " \n", "", "é.", "done. ", "ends here .\t"]
    out = {}
    for c in range(150):
        roles = rnd.choice([["user", "assistant"], ["user", "assistant", "system", "tool", ""], ["user"], ["system"]])
        numbers = sorted(rnd.sample(range(40), rnd.randint(1, 14)))
        out[c] = [(t, rnd.choice(roles), rnd.choice(texts) if rnd.random() < 0.5 else f"text {t}.") for t in numbers]
        if c % 10 == 0:
            out[c][0] = (None, *out[c][0][1:])
    return out


@pytest.mark.parametrize("chunk_turns", [65_536, 3, 1])
def test_repairs_equal_a_search_over_all_edits(spark, chunk_turns):
    want = invented_conversations()
    rows = [(c, t, r, x, "extra") for c, turns in want.items() for t, r, x in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    got = {r.conv_id: r.asDict() for r in repair_report(repair_turns(turns, chunk_turns)).collect()}
    assert set(got) == set(want)
    for c, turns in want.items():
        assert got[c] == {"conv_id": c, **plain_repair(turns)}, (c, turns)


def test_odd_rows_have_defined_results(spark):
    """Made-up rows: nulls, repeated rows, a row without a conversation, a very long text."""
    long = "word " * 200_000 + "."
    rows = [(1, 0, None, None), (1, 1, "user", long), (1, 1, "user", long), (1, 2, "assistant", "ok."), (None, 0, "user", "lost."), (2, None, None, "x.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.audit, r.blank, r.duplicate, r.cost) for r in repair_report(repair_turns(turns)).collect()}
    assert got == {1: ("DKDK", 1, 1, 4), 2: ("D", 0, 0, 2)}
    assert repair_report(repair_turns(turns.where("false"))).collect() == []


def test_numbering_spans_parts(spark):
    """One conversation holds most rows, with equal ones among them, and lies in several sorted parts."""
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(7).alias("conv_id"), (F.col("id") % 100).alias("turn"))
    got = number_turns(rows, ["turn"]).toPandas().sort_values(["rank", "position"])
    assert (got["rank"].drop_duplicates().to_numpy() == range(got.conv_id.nunique())).all()
    assert (got.conv_id.drop_duplicates().to_numpy() == sorted(got.conv_id.unique())).all()
    for _, part in got.groupby("conv_id"):
        assert list(part.position) == list(range(len(part))) and part.turn.is_monotonic_increasing
        assert list(part.final) == [False] * (len(part) - 1) + [True]
