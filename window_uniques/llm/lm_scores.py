"""Language-model scores by deleted interpolation of word pairs and words.

The probability of a word after its predecessor mixes the maximum-likelihood
estimate of the pair with a smoothed word frequency:

    P(w | h) = a * c(h, w) / c(h) + (1 - a) * (c(w) + 0.5) / (N + 0.5 (V + 1))

The weight ``a`` depends on how often the context ``h`` was seen: contexts are
bucketed by the logarithm of their count, and each bucket's weight is learned by
expectation-maximisation on texts whose own counts are left out.  A text ends
with one end token, which also is the context of the first word.

Counts cover every training text.  They are summed with ``blocks.key_totals``,
so a word that makes up a tenth of the corpus costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from window_uniques.llm.blocks import block_words, count_by_key, deal, key_totals, pack, unpack, with_totals
from window_uniques.llm.words import Words, mix
from window_uniques.session import work_path

#: What a text is used for: scored only, counted, or counted and held out to learn the weights.
SCORED, COUNTED, HELD_OUT = 0, 1, 2
CONTEXT_BUCKETS = 24
_END = np.uint64(0x1F3D5B79A2C4E687)
#: The lowest travelling bit of a key tells words (0) from pairs (1).
_KIND = np.uint64(1 << 12)
#: Ratios of the two estimates are binned by 1/20 of a power of two for learning the weights.
_BINS_PER_OCTAVE = 20


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with an end token for each text, their contexts, and the texts' bounds."""
    first = words.first + np.arange(words.rows + 1)
    tokens = np.full(first[-1], _END, np.uint64)
    tokens[np.arange(len(words.hashes)) + words.row] = words.hashes
    before = np.concatenate([[_END], tokens[:-1]]).astype(np.uint64)
    return tokens, before, first


def _keys(tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
    return tokens & ~_KIND, pairs | _KIND


def _emit(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Counts of words and pairs in the block: in all training texts, and in those not held out."""
    tokens, before, first = _tokens(block_words(table["text"], fold_case=True))
    role = np.repeat(table["role"].to_numpy(), np.diff(first))
    keys = np.concatenate(_keys(tokens, before)) >> np.uint64(12) << np.uint64(12)
    use = np.concatenate([role, role])
    order = np.argsort(keys)
    keys, use = keys[order], use[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = [np.add.reduceat(x.astype(np.int64), at) if len(at) else at for x in (use != SCORED, use == COUNTED)]
    return keys[at], np.stack(counts, 1)


def _summary(keys: np.ndarray, totals: np.ndarray) -> list[int]:
    """Tokens and distinct words, in all training texts and in those not held out."""
    words = totals[keys & np.uint64(1) == 0]
    return [*words.sum(0), *(words > 0).sum(0)]


def _look_up(rows: pa.Table, totals: np.ndarray, about: np.ndarray) -> pa.Table:
    """For each text its base score, and what the pair model needs for each token."""
    tokens, before, first = _tokens(block_words(rows["text"], fold_case=True))
    words, pairs = (k >> np.uint64(12) for k in _keys(tokens, before))
    known = count_by_key(np.concatenate([words, pairs]))[0]
    word_at, pair_at = np.searchsorted(known, words), np.searchsorted(known, pairs)
    context_at = np.searchsorted(known, (before & ~_KIND) >> np.uint64(12))
    role = rows["role"].to_numpy()
    held = np.repeat(role == HELD_OUT, np.diff(first))

    def estimates(k: int) -> tuple[np.ndarray, ...]:
        n, v = about[k], about[2 + k]
        base = (totals[word_at, k] + 0.5) / (n + 0.5 * (v + 1))
        seen = np.maximum(totals[context_at, k], 1)
        bucket = np.minimum(np.log2(seen).astype(np.uint8), CONTEXT_BUCKETS - 1)
        return base, (totals[pair_at, k] / seen / base).astype(np.float32), np.where(totals[context_at, k] > 0, bucket + 1, 0).astype(np.uint8)

    base, ratio, bucket = estimates(0)
    _, held_ratio, held_bucket = estimates(1)
    sums = np.add.reduceat(np.log10(base), first[:-1])
    n_known = np.add.reduceat((totals[word_at, 0] > 0).astype(np.int64), first[:-1])
    spans = list(zip(first[:-1], first[1:], strict=True))
    learn = [held[a] for a, _ in spans]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "role": rows["role"],
            "n_tokens": pa.array(np.diff(first), pa.int64()),
            "n_known": pa.array(n_known, pa.int64()),
            "train_tokens": pa.array(np.full(len(spans), int(about[0])), pa.int64()),
            "base_score": pa.array(sums, pa.float64()),
            "ratios": pa.array([pack(ratio[a:b]) for a, b in spans], pa.binary()),
            "buckets": pa.array([pack(bucket[a:b]) for a, b in spans], pa.binary()),
            "held_ratios": pa.array([pack(held_ratio[a:b]) if x else None for (a, b), x in zip(spans, learn, strict=True)], pa.binary()),
            "held_buckets": pa.array([pack(held_bucket[a:b]) if x else None for (a, b), x in zip(spans, learn, strict=True)], pa.binary()),
        }
    )


_LOOKED_UP = (
    "doc_id long, role int, n_tokens long, n_known long, train_tokens long, base_score double, "
    "ratios binary, buckets binary, held_ratios binary, held_buckets binary"
)


def _histogram(batches):
    """Held-out events by context bucket and binned ratio of the two estimates."""
    for batch in batches:
        cells = [np.zeros(0, np.int64)]
        for n, ratios, buckets in zip(batch["n_tokens"].to_pylist(), batch["held_ratios"], batch["held_buckets"], strict=True):
            ratio = unpack(ratios.as_py(), n, np.float32)
            level = np.where(ratio > 0, np.rint(np.log2(np.maximum(ratio, 1e-30)) * _BINS_PER_OCTAVE) + 5000, 0)
            cells.append(unpack(buckets.as_py(), n, np.uint8).astype(np.int64) * 10_000 + level.astype(np.int64))
        cell, count = np.unique(np.concatenate(cells), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), pa.array(count, pa.int64())], ["cell", "events"])


def mixture_weights(cells: np.ndarray, events: np.ndarray, steps: int = 200) -> np.ndarray:
    """Expectation-maximisation of each context bucket's pair weight on held-out events.

    Buckets without events take the weight of the next lower one.  Unseen
    contexts (bucket 0) have weight 0.
    """
    weights = np.zeros(CONTEXT_BUCKETS + 1)
    bucket, level = cells // 10_000, cells % 10_000
    ratio = np.where(level > 0, 2.0 ** ((level - 5000) / _BINS_PER_OCTAVE), 0.0)
    for b in range(1, CONTEXT_BUCKETS + 1):
        own = bucket == b
        if not own.any():
            weights[b] = weights[b - 1]
            continue
        r, n, a = ratio[own], events[own], 0.5
        for _ in range(steps):
            a = float((n * a * r / (a * r + 1 - a)).sum() / n.sum())
            a = min(max(a, 1e-6), 1 - 1e-3)
        weights[b] = a
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs(doc_id, text, role)`` by the interpolated model.

    ``role`` is SCORED, COUNTED or HELD_OUT; counts come from the latter two,
    weights from HELD_OUT alone.  Null and empty texts are one end token.  Every
    row gets a result, repeated rows too; an empty table gives none.  Columns
    besides the three are ignored.
    """
    spark = docs.sparkSession
    blocks = deal(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.col("role").cast("int")))
    totals = key_totals(blocks, _emit, 2, _summary)
    path = work_path(spark, "pair-estimates")
    with_totals(blocks, totals, _look_up, _LOOKED_UP, 2).write.parquet(path)
    looked_up = spark.read.schema(_LOOKED_UP).parquet(path)
    held = looked_up.where(F.col("role") == HELD_OUT).select("n_tokens", "held_ratios", "held_buckets")
    cells = held.mapInArrow(_histogram, "cell long, events long").groupBy("cell").agg(F.sum("events").alias("events")).toPandas()
    weights = mixture_weights(cells["cell"].to_numpy(np.int64), cells["events"].to_numpy(np.int64))

    def score(batches):
        for batch in batches:
            gains = []
            for n, ratios, buckets in zip(batch["n_tokens"].to_pylist(), batch["ratios"], batch["buckets"], strict=True):
                a = weights[unpack(buckets.as_py(), n, np.uint8)]
                gains.append(float(np.log10(1 - a + a * unpack(ratios.as_py(), n, np.float32)).sum()))
            keep = ["doc_id", "role", "n_tokens", "n_known", "train_tokens", "base_score"]
            total = np.array(gains) + batch["base_score"].to_numpy()
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(total, pa.float64())], [*keep, "score"])

    wanted = looked_up.drop("held_ratios", "held_buckets")
    return wanted.mapInArrow(score, "doc_id long, role int, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of the training fold.

    Documents whose ``crc32(doc_id) % 5`` is 1 are held out of all counts; those
    with remainder 2 are counted and also teach the mixture weights.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5
    role = F.when(fold == 1, SCORED).when(fold == 2, HELD_OUT).otherwise(COUNTED)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", role.alias("role"))
    scores = score_texts(docs)
    return scores.select("doc_id", (F.col("role") == SCORED).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
