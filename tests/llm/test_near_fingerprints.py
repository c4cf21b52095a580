"""Near-duplicate fingerprints against a plain computation over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from window_uniques.llm import near_fingerprints as near


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    """Smallest id reachable over fingerprints that differ in at most four bits."""
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            least = min(group[j] for j in ids if (prints[i] ^ prints[j]).bit_count() <= 4)
            changed |= least < group[i]
            group[i] = min(least, group[i])
    return group


def invented_texts() -> list[tuple[int, str | None]]:
    """Texts made up for the test: near copies, exact copies, short, empty and long ones."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choices("abcdeÉÄ", k=rnd.randint(1, 6)))
    texts: list[str | None] = []
    for _ in range(12):
        base = [word() for _ in range(400)]
        for _ in range(6):
            copy = list(base)
            copy[rnd.randrange(400)] = word()
            texts.append(rnd.choice([" ", "\n", "\t "]).join(copy))
    texts += [texts[0]] * 5 + [None, "", " \n", "one", "One", "one two three", "a b c d e f", " ".join(word() for _ in range(70_000))]
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("bucket_rows", [16_384, 8])
def test_groups_equal_all_pairs(spark, monkeypatch, bucket_rows):
    """Small buckets are cut again and then compared chunk by chunk; the groups stay the same."""
    monkeypatch.setattr(near, "BUCKET_ROWS", bucket_rows)
    rows = invented_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, simhash string")
    got = {r.doc_id: r for r in near.near_text_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "a b"), (7, "a b"), (None, "a b"), (None, "z"), (3, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near.near_text_groups(docs).collect())
    assert got == [(0, 0), (0, 7), (3, 3), (7, 7), (7, 7)]
    assert near.near_text_groups(docs.where("false")).collect() == []


def test_comparison_finds_every_near_pair_within_its_bucket():
    make = np.random.default_rng(0)
    values = make.integers(0, 2**63, 9, dtype=np.uint64)[make.integers(0, 9, 500)]
    for _ in range(4):
        values ^= np.uint64(1) << make.integers(0, 64, 500).astype(np.uint64)
    edges = np.array([0, 1, 66, 200, 500])
    starts, ends = np.repeat(edges[:-1], np.diff(edges)), np.repeat(edges[1:], np.diff(edges))
    got = near.near_links(values, starts, ends)
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        own = {int(i): int(v) for i, v in zip(range(a, b), values[a:b], strict=True)}
        assert plain_groups(own) == {i: int(got[i]) for i in own}
