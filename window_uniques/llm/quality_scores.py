"""Quality scores: logistic regression over hashed word n-grams.

The features of a text are its words and word pairs, hashed into buckets, and one
bucket each for words and pairs that the text has already used.  Each counts by
its share of the text.  The weights are learned by follow-the-regularised-leader
updates on a bounded sample of labelled texts; a score is one sparse dot product.
Scoring reads whole texts in a single pass without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from window_uniques.llm.blocks import small_batches
from window_uniques.llm.labelled import FollowTheLeader, labelled_sample
from window_uniques.llm.words import find_words, pieces, runs

BUCKETS = 1 << 18
#: Weight of a whole text's features; its words share it.
SCALE = 20.0
#: Reserved buckets: no text, each text, repeated words, repeated pairs.
_EMPTY, _ANY, _AGAIN, _PAIR_AGAIN = range(4)
PASSES = 4


def _text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all texts, one text after another, and the texts' bounds."""
    words = find_words(texts, fold_case=True)
    pairs, pair_at = runs(words, 2)
    grams = []
    for hashes, at, again in ((words.hashes, np.arange(len(words.hashes)), _AGAIN), (pairs, pair_at, _PAIR_AGAIN)):
        row = words.row[at]
        order = np.lexsort((at, hashes, row))
        same = (np.diff(hashes[order]) == 0) & (np.diff(row[order]) == 0)
        bucket = (hashes % np.uint64(BUCKETS - 4)).astype(np.int64) + 4
        grams += [(row, bucket), (row[order[1:][same]], np.full(int(same.sum()), again))]
    rows = np.arange(words.rows)
    grams.append((rows, np.where(words.counts > 0, _ANY, _EMPTY)))
    row, bucket = (np.concatenate([g[k] for g in grams]) for k in (0, 1))
    order = np.argsort(row, kind="stable")
    return bucket[order], np.searchsorted(row[order], np.arange(words.rows + 1))


def fit(labels: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Weights of all buckets, learned from labelled texts."""
    encoded = []
    for _, part in pieces(texts):
        buckets, first = _text_features(part)
        for a, b in zip(first[:-1], first[1:], strict=True):
            at, counts = np.unique(buckets[a:b], return_counts=True)
            encoded.append((at, counts * (SCALE / (b - a))))
    leader = FollowTheLeader(BUCKETS, rate=0.5, l1=0.02, l2=0.1)
    for _ in range(PASSES):
        for label, (at, value) in zip(labels.tolist(), encoded, strict=True):
            score = 1 / (1 + np.exp(-np.clip(leader.weights(at) @ value, -30, 30)))
            leader.learn(at, (score - label) * value)
    return leader.weights()


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each text of ``docs(doc_id, text)`` has label 1.

    Learns from ``labels(doc_id, label)``.  Returns ``doc_id, score`` for every row;
    null and empty texts share one score, repeated rows score alike, and without any
    labels all score 0.5.  Columns besides these are ignored.
    """
    weights = fit(*labelled_sample(docs, labels))

    def score(batches):
        for batch in batches:
            scores = [np.zeros(0)]
            for _, part in pieces(batch["text"]):
                buckets, first = _text_features(part)
                total = np.add.reduceat(weights[buckets], first[:-1]) * SCALE / np.diff(first)
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(scores), pa.float64())], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return small_batches(texts).mapInArrow(score, "doc_id long, score double")


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(docs, labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
