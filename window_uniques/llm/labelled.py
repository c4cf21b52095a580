"""Learning from labelled texts: a bounded sample of hashed features and a sparse optimiser."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts that a classifier is fitted on at most, taken in the order of their ids' hashes.
SAMPLE_TEXTS = 8_000
#: Longer texts are not learned from, which bounds the sample's size; scoring reads every text whole.
LONGEST_SAMPLE = 200_000


class FollowTheLeader:
    """Follow-the-regularised-leader with adaptive rates and an L1 and L2 penalty.

    Weights of features that never moved far enough are exactly zero, so the
    model stays sparse.
    """

    def __init__(self, size: int, rate: float = 0.1, l1: float = 1.0, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((1 + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, at: np.ndarray, gradient: np.ndarray) -> None:
        """Move the distinct features ``at`` against a loss gradient."""
        n = self.n[at]
        grown = n + gradient * gradient
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.rate * self.weights(at)
        self.n[at] = grown


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_TEXTS) -> tuple[np.ndarray, pa.Array]:
    """Labels and texts of at most ``most`` labelled rows, in a fixed random order.

    ``docs(doc_id, text)`` joins ``labels(doc_id, label)``; null ids and labels take
    no part, and repeated rows count once.
    """
    chosen = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= LONGEST_SAMPLE)
    rows = texts.join(chosen, "doc_id").groupBy("doc_id").agg(F.min("label").alias("label"), F.min("text").alias("text")).toArrow()
    rows = rows.sort_by("doc_id").combine_chunks()
    order = np.random.default_rng(7).permutation(len(rows))
    rows = rows.take(pa.array(order)).combine_chunks()
    texts = rows["text"].chunk(0) if len(rows) else pa.array([], pa.string())
    return rows["label"].to_numpy(), texts
