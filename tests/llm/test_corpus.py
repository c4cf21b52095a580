"""Vectors, mixing, packing and the whole pipeline."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from window_uniques.llm import packing
from window_uniques.llm.mixing import mix_texts
from window_uniques.llm.neighbours import nearest_vectors
from window_uniques.llm.packing import TOKENIZER_FILE, WordIds, pack_texts


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    make = np.random.default_rng(1)
    centres = make.normal(size=(20, 24))
    points = centres[make.integers(0, 20, 3000)] + make.normal(size=(3000, 24)) * 0.4
    points[100:160] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (None, [1.0] * 24), rows[7]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), shard_vectors=1000).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for q in range(0, 3000, 50):
        away = np.sqrt(((points - points[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(3000), away)) if i != q][:10]
        assert sorted(found[q]) == list(range(1, 11))
        assert all(abs(away[i] - d) < 1e-9 for i, d in found[q].values())
        hits += len({i for i, _ in found[q].values()} & set(best))
    assert len(found) == 60 and hits >= 0.9 * 600
    assert [found[0][k][0] for k in range(1, 11)] == list(range(100, 110))


def test_mixture_meets_its_targets(spark):
    rnd = random.Random(2)
    rows = [(i, "w " * rnd.randint(1, 50), rnd.choice("aaab"), rnd.choice(["en", "en", None]), "t") for i in range(4000)]
    docs = spark.createDataFrame(rows + [(None, None, None, None, None)], "doc_id long, text string, source string, lang string, topic string")
    targets = {
        "source": spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, target double"),
        "lang": spark.createDataFrame([("en", 1.0), ("(none)", 1.0)], "lang string, target double"),
    }
    mixed = mix_texts(docs, targets, share=0.3, groupings=("source", "lang")).toPandas()
    assert len(mixed) == 4001
    expected = mixed.tokens * mixed.probability
    for name in ("source", "lang"):
        shares = expected.groupby(mixed[name]).sum() / expected.sum()
        assert all(abs(x - 0.5) < 0.02 for x in shares[shares > 0])
    drawn = mixed[mixed.sampled].tokens.sum() / mixed.tokens.sum()
    assert abs(drawn - 0.3) < 0.03
    assert mix_texts(docs.where("false")).collect() == []


def test_targets_come_before_the_size_of_the_sample(spark):
    rnd = random.Random(5)
    rows = [(i, "w " * rnd.randint(1, 50), "hot" if rnd.random() < 0.75 else f"s{rnd.randrange(9)}", rnd.choice(["en"] * 20 + ["es"]), "x") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    halves = {"lang": spark.createDataFrame([("en", 1.0), ("es", 1.0)], "lang string, target double")}
    shares = {}
    for name, mixed in {"halves": mix_texts(docs, halves, groupings=("lang",)), "default": mix_texts(docs)}.items():
        mixed = mixed.toPandas()
        expected = mixed.tokens * mixed.probability
        shares[name] = expected.groupby(mixed.lang).sum() / expected.sum()
        assert abs(expected.sum() / mixed.tokens.sum() - mixed.sample_share[0]) < 1e-6
    assert abs(shares["halves"]["es"] - 0.5) < 0.01
    spanish = mixed.tokens[mixed.lang == "es"].sum() / mixed.tokens.sum()
    assert 1.1 < shares["default"]["es"] / spanish < 1.2 and mixed.sample_share[0] > 0.6


def test_the_tokenizer_gets_few_new_words_at_once():
    encoder = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer, sizes = encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(sum(len(t.split()) for t in texts))
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    text = " ".join(f"w{i}" for i in range(30_000))
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert max(sizes) < 10_000


def test_the_tokenizer_gets_often_used_words_once(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 200)
    encoder, learned = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)), []
    learn = encoder._learn
    encoder._learn = lambda hashes, words: (learned.extend(words), learn(hashes, words))
    common = [f"common{i}" for i in range(40)]
    for piece in range(6):
        text = " ".join([*common, *(f"rare{piece}x{i}" for i in range(70))])
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(w for w in learned if w in common) == sorted(common)


def test_packing_keeps_every_token_and_the_mixture(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    rnd = random.Random(5)
    words = ["the", "Tokenizer's", "a,b", "é", " x", "<|endoftext|>", "\x01odd", "12345", "ΑΣ", "é"]
    rows = [(i, " ".join(rnd.choices(words, k=rnd.randint(0, 400))), rnd.choice(["big", "big", "big", "small"])) for i in range(200)]
    rows += [(900, None, None), (901, "", "big")]
    got = pack_texts(spark.createDataFrame(rows, "doc_id long, text string, source string"), path, window=512).toPandas()
    tokenizer = Tokenizer.from_file(path)
    slices = dict(list(got.sort_values("start").groupby("doc_id")))
    for i, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own, at = slices[i], 0
        for s in own.itertuples():
            assert (s.start, s.doc_tokens) == (at, len(ids))
            assert s.ids_crc32 == zlib.crc32(ids[at : at + s.length].tobytes())
            at += s.length
        assert at == len(ids)
    got = got.sort_values(["sequence_id", "offset"])
    for _, window in got.groupby("sequence_id"):
        assert window.offset.tolist() == [0, *window.length.cumsum()[:-1]]
    fill = got.groupby("sequence_id").length.sum()
    assert (fill.iloc[:-1] == 512).all()
    small = {i for i, _, s in rows if s == "small"}
    share = got[got.doc_id.isin(small)].length.sum() / got.length.sum()
    each = got[got.doc_id.isin(small)].groupby("sequence_id").length.sum().reindex(fill.index[:-1], fill_value=0) / 512
    assert (abs(each - share) < 0.15).all()


def test_different_texts_under_one_id_both_stay(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcd"]
    rows = [(1, texts[0]), (1, texts[1] + " longer"), (2, texts[1] + " longer"), (3, texts[2]), (3, texts[2]), (4, texts[2] + " more"), (None, texts[3]), (5, texts[3])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text[0]) for r in kept) == [(1, "a"), (1, "b"), (3, "c"), (5, "d")]


def test_pipeline_stages_keep_the_columns(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    odd = docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")).unionByName(docs.limit(1))
    docs = docs.unionByName(odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns
        docs = after.checkpoint()
        assert docs.count() > 0
    assert docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").where("length <= 0").count() == 0
