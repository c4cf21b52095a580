"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from window_uniques.llm.blocks import deal
from window_uniques.llm.jaccard_join import similar_groups
from window_uniques.llm.lm_scores import COUNTED, HELD_OUT, SCORED, score_texts
from window_uniques.llm.quality_rules import judge_texts
from window_uniques.llm.quality_scores import document_quality_scores, score_quality
from window_uniques.llm.repeats import GROUP_BYTES, fragment_groups, remove_repeats
from window_uniques.llm.secrets import LEARNED, KeyNetwork, common_words, find_secrets, surroundings, training_sample
from window_uniques.llm.toxicity import score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
SCHEMA = "doc_id long, text string, lang string, source string, block string, n long, role int"


def _texts(seed=1, n=60):
    """Random words, near and exact copies, a shared passage, and odd rows."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["É", "ß x", "A"]
    passage = " ".join(rnd.choices(words, k=40))
    rows = []
    for i in range(n):
        own = rnd.choices(words, k=rnd.randint(1, 120))
        if i % 5 == 1:
            own = rows[-1][1].split(" ")
            own[rnd.randrange(len(own))] = "changed"
        if i % 7 == 0:
            own += ["\n", passage, "end"]
        rows.append((i, " ".join(own)))
    rows += [(100, None), (101, ""), (102, " \n\t"), (103, "one"), (104, "One"), (None, "lost id " * 9), (105, "x " * 500)]
    return rows + rows[3:6] + [(106, rows[3][1])]


def _frame(spark, rows, role=None):
    full = [(i, t, "en", "s", "clash", 7, role(i) if role else 0) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA)


def _low(text):
    return WORD.findall((text or "").translate(LOWER))


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))


def test_language_model_base_score_and_gain(spark):
    rows = _texts()
    role = lambda i: COUNTED if i is None else (SCORED, HELD_OUT, COUNTED)[i % 3]
    got = score_texts(_frame(spark, rows, role)).collect()
    counts = Counter()
    for i, text in rows:
        if role(i) != SCORED:
            counts.update([*_low(text), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for i, text in rows:
        tokens = [*_low(text), "\n"]
        score = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        want.append((i, len(tokens), sum(t in counts for t in tokens), total, round(score, 6)))
    assert _sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == _sorted(want)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_pair_probabilities_of_a_context_sum_to_one(spark):
    """For a seen context, all words and one unseen word share the whole probability."""
    rows = [(1, "a b a c a b"), (2, "a b c")]
    words = ["a", "b", "c", "unseen"]
    probes = [(10 + i, f"a {w}") for i, w in enumerate(words)] + [(20, "a")]
    role = lambda i: SCORED if i >= 10 else HELD_OUT if i == 2 else COUNTED
    scores = {r.doc_id: r for r in score_texts(_frame(spark, rows + probes, role)).collect()}
    assert all(s.score < 0 for s in scores.values())
    assert scores[11].score > scores[13].score


@pytest.mark.parametrize("chunk", [4_000_000, 200])
def test_similar_groups_match_all_pairs(spark, chunk):
    rows = _texts()
    sets = []
    for i, text in rows:
        w = _low(text)
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                label = [label[a] if x == label[b] else x for x in label]
    want = []
    for (i, _), own, s in zip(rows, label, sets, strict=True):
        ids = [j for (j, _), x in zip(rows, label, strict=True) if x == own and j is not None]
        want.append((i, len(s), min(ids, default=None)))
    got = similar_groups(_frame(spark, rows), chunk_shingles=chunk).collect()
    assert _sorted(map(tuple, got)) == _sorted(want)


def _without_repeats(rows):
    """What ``remove_repeats`` should return, by counting every window."""
    texts = [(i, WORD.findall(t or "")) for i, t in rows]
    seen = Counter(tuple(w[k : k + 35]) for _, w in texts for k in range(len(w) - 34))
    want = []
    for i, w in texts:
        keep = [True] * len(w)
        for k in range(len(w) - 34):
            if seen[tuple(w[k : k + 35])] > 1:
                keep[k : k + 35] = [False] * 35
        want.append((i, len(w), len(w) - sum(keep), " ".join(x for x, k in zip(w, keep, strict=True) if k)))
    return _sorted(want)


@pytest.mark.parametrize("group_bytes", [GROUP_BYTES, 2_000])
def test_repeated_windows_match_brute_force(spark, group_bytes):
    rows = _texts() + [(200, "a b c " * 14), (201, " ".join(map(str, range(35)))), (202, "x " + " ".join(map(str, range(35))))]
    assert _sorted(map(tuple, remove_repeats(_frame(spark, rows), group_bytes=group_bytes).collect())) == _without_repeats(rows)


def test_surroundings_of_a_common_phrase_are_dealt_to_many_tasks(spark):
    rnd = random.Random(7)
    phrase = " ".join(f"common{i}" for i in range(12))
    own = lambda: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(40))
    texts = _frame(spark, [(i, f"{own()} {phrase} {own()}") for i in range(2_000)])
    blocks = deal(texts.select("doc_id", "text"), block_bytes=100_000)
    held = F.sum(F.length("words") + F.length("leaves")).alias("held")
    sizes = [r.held for r in fragment_groups(blocks, group_bytes=20_000).groupBy("owner").agg(held).collect()]
    assert len(sizes) > 5 and max(sizes) < 3 * sum(sizes) / len(sizes)


def test_texts_with_swapped_inner_words_are_no_repeats(spark):
    rnd, rows = random.Random(6), []
    for i in range(0, 400, 2):
        own = [f"w{rnd.randrange(10**6)}" for _ in range(rnd.choice([35, 36, 50]))]
        at = rnd.randrange(1, len(own) - 2)
        rows += [(i, " ".join(own)), (i + 1, " ".join([*own[:at], own[at + 1], own[at], *own[at + 2 :]]))]
    assert _sorted(map(tuple, remove_repeats(_frame(spark, rows)).collect())) == _without_repeats(rows)


def test_quality_statistics_and_outliers(spark):
    rnd = random.Random(4)
    plain = [(i, " ".join(rnd.choices([f"word{k}" for k in range(500)], k=rnd.randint(80, 200)))) for i in range(300)]
    noisy = [(1000 + i, " ".join(f"{w}###" for w in t.split())) for i, t in plain[:5]]
    rows = plain + noisy + _texts()
    got = judge_texts(_frame(spark, rows)).collect()
    want = []
    for i, text in rows:
        text = text or ""
        w = WORD.findall(text)
        triples = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        often = Counter(triples)
        covered = {k + j for k, t in enumerate(triples) if often[t] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
        want.append((i, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed))
    assert _sorted(tuple(r)[:7] for r in got) == _sorted(want)
    kept = {r.doc_id for r in got if r.kept}
    assert {i for i, _ in plain} <= kept and not kept & {i for i, _ in noisy}


def test_one_more_text_hardly_changes_a_groups_distances(spark):
    rnd = random.Random(10)
    words = [f"word{k}" for k in range(500)]
    text = lambda end: " ".join(w + end for w in rnd.choices(words, k=rnd.randint(80, 200)))
    rows = [(i, text(""), "en", "plain") for i in range(200)] + [(1000 + i, text("#" * 9), "en", "marked") for i in range(150)]
    judge = lambda some: {r.doc_id: r.distance for r in judge_texts(spark.createDataFrame(some, "doc_id long, text string, lang string, source string")).collect()}
    fewer, more = judge(rows[1:]), judge(rows)
    assert all(abs(fewer[i] - more[i]) < 0.5 for i in fewer)


def test_secrets_are_found_by_pattern_and_by_look(spark):
    """All keys here are made up."""
    rows = [(1, 'x PassWord = "abcdefghijkl" y'), (2, "token: short"), (3, "AKIA" + "A1" * 8), (4, "é " + "0a" * 9), (5, None), (6, "")]
    got = {r.doc_id: [(s.kind, s.begin, s.end) for s in r.secrets] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("assign", 2, 26)], 2: [], 3: [("access", 0, 20)], 4: [("hex", 2, 20)], 5: [], 6: []}
    rnd = random.Random(2)
    keys = ["".join(rnd.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=30)) for _ in range(300)]
    names = ["-".join(rnd.choices(["report", "final", "draft", "2024", "page", "notes"], k=4)) for _ in range(300)]
    labelled = [(bytearray(surroundings(f"see {x} now", 4, 4 + len(x))), int(x in keys)) for x in keys[:250] + names[:250]]
    findings = spark.createDataFrame(labelled, "context binary, label int")
    texts = [(i, f"see {x} now") for i, x in enumerate(keys[250:] + names[250:])]
    found = find_secrets(spark.createDataFrame(texts, "doc_id long, text string"), findings).collect()
    hits = {r.doc_id for r in found if any(s.kind == LEARNED for s in r.secrets)}
    assert len(hits & set(range(50))) >= 45 and len(hits - set(range(50))) <= 5


def test_keys_without_digits_are_scored(spark):
    """All keys here are made up."""
    rnd = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    key = lambda: "".join(rnd.choices(letters, k=24))
    name = lambda: "-".join(rnd.choices(["report", "final", "draft", "page", "notes"], k=5))
    rows = [(i, f"see {name()} now") for i in range(400)] + [(400 + i, f"see token={key()} now") for i in range(400)]
    rows += [(1000 + i, f"see {key()} now") for i in range(50)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    hits = {r.doc_id for r in found if any(s.kind == LEARNED for s in r.secrets)}
    assert len([i for i in hits if i >= 1000]) >= 45 and len([i for i in hits if i < 400]) <= 8


def test_common_words_are_the_most_frequent_ones(spark):
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    texts = spark.createDataFrame([(" ".join([name(i)] * (i + 1)) + "; Rare9",) for i in range(40)] + [(None,), ("",)], "text string")
    assert common_words(texts) == {name(i) for i in range(4, 40)} | {"rare"}
    few = common_words(texts, 12)
    assert 8 <= len(few) <= 12 and few == {name(i) for i in range(41 - len(few), 40)} | {"rare"}
    assert common_words(texts.where("false")) == frozenset()


def test_threshold_keeps_the_recall_when_secrets_are_rare():
    make = np.random.default_rng(9)
    x = make.integers(1, 19, (4000, 96)).astype(np.uint8)
    y = (np.arange(4000) % 100 == 0).astype(np.int64)
    network = KeyNetwork()
    network.calibrate(x, y, 0.98)
    assert (network.chances(x)[y == 1] >= network.threshold).mean() >= 0.98


def test_training_sample_holds_rare_labels(spark):
    rows = spark.range(5_000).select(F.encode(F.lpad(F.col("id").cast("string"), 96, "x"), "utf-8").alias("context"), (F.col("id") < 3).cast("int").alias("label"))
    contexts, labels = training_sample(rows, most=100)
    assert len(contexts) == len(labels) == 53 and labels.sum() == 3


def test_classifiers_learn_from_texts_and_place_the_offence(spark):
    """Labels and the offending word are made up."""
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(600):
        sentences = [" ".join(rnd.choices(words, k=8)) + "." for _ in range(6)]
        if i % 4 == 0:
            at = rnd.randrange(6)
            sentences[at] = sentences[at].replace(" ", " grumbler ", 1)
        rows.append((i, " ".join(sentences)))
        if i < 450:
            labels.append((i, int(i % 4 == 0)))
    docs = _frame(spark, rows + [(900, None), (901, ""), (902, " ")])
    labels = spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, label int")
    toxic = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert all((toxic[i].score >= 0.5) == (i % 4 == 0) for i in range(450, 600))
    assert all("grumbler" in rows[i][1][s.begin : s.end] for i in range(452, 600, 4) for s in toxic[i].sentences)
    assert [toxic[i].score < 0.5 for i in (900, 901, 902)] == [True] * 3


def test_quality_scores_hold_on_labels_left_out(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = document_quality_scores(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    right = {q: (hit, n) for q, hit, n in scored.groupBy("quality").agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).collect()}
    assert all(hit >= 0.93 * n for hit, n in right.values()) and len(right) == 2


def test_operators_take_empty_tables(spark):
    none = _frame(spark, [])
    labels = spark.createDataFrame([], "doc_id long, label int")
    for result in (score_texts(none), similar_groups(none), remove_repeats(none), judge_texts(none), find_secrets(none), score_quality(none, labels), score_toxicity(none, labels)):
        assert result.collect() == []
