"""Toxicity by multiple-instance learning: labels on texts, scores on sentences.

A text is toxic when at least one sentence is, so its probability combines those
of its sentences by noisy-or, ``1 - prod(1 - p)``.  The sentence model is a logistic
regression over hashed words and word beginnings, which stand for inflected forms; its gradient flows through the noisy-or, so it learns
which sentences offend although only whole texts are labelled.  The same sentence
scores then point to the offending places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from window_uniques.llm.blocks import small_batches
from window_uniques.llm.labelled import FollowTheLeader, labelled_sample
from window_uniques.llm.words import Words, beginnings, find_words, pieces

BUCKETS = 1 << 20
#: Log-odds of a sentence without known words.
BASE_ODDS = -7.0
#: Words in fewer labelled texts are not learned.
LEAST_TEXTS = 4
#: Bytes of the word beginnings that are features besides the word.
STEMS = (5, 6, 7, 8, 10)
PASSES = 8
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?\n")] = True


def _sentence_ends(words: Words) -> np.ndarray:
    """Whether each word ends a sentence: by its last character, a line break after it, or the text's end."""
    after = words.data[np.minimum(words.ends, len(words.data) - 1)] == 10
    stops = _STOPS[words.data[words.ends - 1]] | after
    last = words.first[1:][words.counts > 0] - 1
    stops[last] = True
    return stops


def _buckets(words: Words) -> np.ndarray:
    """Feature buckets of each word, one row a word; bucket 0 stands for none."""
    hashes = np.stack([words.hashes, *beginnings(words, STEMS)], 1)
    return np.where(hashes > 0, hashes % np.uint64(BUCKETS - 1) + np.uint64(1), np.uint64(0)).astype(np.int64)


def fit(labels: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Feature weights learned from texts labelled as a whole."""
    encoded, spread = [], np.zeros(BUCKETS, np.int64)
    for _, part in pieces(texts):
        words = find_words(part, plain=True)
        if not len(words.hashes):
            encoded += [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(part)
            continue
        buckets, stops = _buckets(words), _sentence_ends(words)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            sentence = np.concatenate([[0], np.cumsum(stops[a:b])[:-1]]).astype(np.int64)[: b - a]
            encoded.append((buckets[a:b].ravel().astype(np.int32), np.repeat(sentence.astype(np.int32), buckets.shape[1])))
            spread[np.unique(encoded[-1][0])] += 1
    known = spread >= LEAST_TEXTS
    known[0] = False
    learned = []
    for label, (features, sentence) in zip(labels.tolist(), encoded, strict=True):
        use = known[features]
        if use.any():
            learned.append((label, *np.unique(features[use], return_inverse=True), sentence[use]))
    leader = FollowTheLeader(BUCKETS, rate=0.5, l1=0.5, l2=0.01)
    for _ in range(PASSES):
        for label, at, inverse, sentence in learned:
            odds = BASE_ODDS + np.bincount(sentence, leader.weights(at)[inverse])
            chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            clean = np.exp(np.log1p(-np.minimum(chance, 1 - 1e-9)).sum())
            slope = -chance * clean / max(1 - clean, 1e-9) if label else chance
            leader.learn(at, np.bincount(inverse, slope[sentence], len(at)))
    return leader.weights()


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of each text of ``docs(doc_id, text)`` and the sentences behind it.

    Learns from ``labels(doc_id, label)``.  Returns ``doc_id, score, sentences`` for
    every row; ``sentences`` lists begin, end (code points, end exclusive) and score
    of each sentence that is more likely toxic than not.  Null and empty texts score
    0; repeated rows score alike; without labels nothing is found toxic.  Columns
    besides these are ignored.
    """
    weights = fit(*labelled_sample(docs, labels))
    found_type = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches):
        for batch in batches:
            scores, places = [], []
            for _, part in pieces(batch["text"]):
                words = find_words(part, plain=True)
                clean, spots = np.zeros(words.rows), [[] for _ in range(words.rows)]
                if len(words.hashes):
                    stops = np.flatnonzero(_sentence_ends(words))
                    begins = np.concatenate([[0], stops[:-1] + 1])
                    odds = BASE_ODDS + np.add.reduceat(weights[_buckets(words)].sum(1), begins)
                    chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                    row = np.searchsorted(words.first, begins, "right") - 1
                    clean = np.bincount(row, np.log1p(-np.minimum(chance, 1 - 1e-9)), words.rows)
                    for k in np.flatnonzero(chance >= 0.5):
                        text = words.offsets[row[k]]
                        cut = lambda to, text=text: len(words.data[text:to].tobytes().decode())
                        spots[row[k]].append({"begin": cut(words.starts[begins[k]]), "end": cut(words.ends[stops[k]]), "score": float(chance[k])})
                scores.append(1 - np.exp(clean))
                places += spots
            total = pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], total, pa.array(places, found_type)], ["doc_id", "score", "sentences"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return small_batches(texts).mapInArrow(score, "doc_id long, score double, sentences array<struct<begin:int,end:int,score:double>>")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scores = score_toxicity(docs, labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")
