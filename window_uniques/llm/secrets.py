"""Secrets in texts: fixed patterns, and a character network over everything that looks like a key.

Three patterns always count: assignments to a password-like name, access key ids and
long hexadecimal strings.  A *candidate* is any other long unbroken run of key
characters, with digits or without.  A small convolutional network reads each candidate with the
characters around it and adds those it takes for secrets.

The network learns from labelled findings.  Without any given, the patterns label a
bounded sample of the corpus's own candidates: pattern matches are secrets, and runs
made of words that are common in the corpus are none.  Half of these lose their
surroundings, so that the network also knows a key by its looks.  A part of the
labels is held back to calibrate the scores and to set the threshold, the
highest one that keeps the demanded recall.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from window_uniques.llm.blocks import small_batches
from window_uniques.session import reliable_checkpoint, work_path

#: Kind, pattern, group whose length counts, and its least length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]
LEARNED = "learned"
#: Texts without a match of this cannot hold any finding or candidate.
_WORTH_READING = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}"""
    r"|AKIA[A-Z0-9]{14}|[A-Za-z0-9+/_=-]{16}"
)
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: Words in this many places are common; at most so many, the most frequent ones, are known.
COMMON_PLACES, COMMON_WORDS = 5, 50_000

#: Characters read before and after a candidate, and of its head and tail.
AROUND, INSIDE = 24, 48
SAMPLE_FINDINGS = 6_000
LEAST_RECALL = 0.98
WIDTH, FILTERS = 5, 16

_CLASSES = np.full(256, 1, np.uint8)
for _i, _members in enumerate(["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", " ", "\t\n\r", "=", ":", "\"'", "+/", "-_", ".", "@", ",;", "()[]{}<>", "#$%&*|"]):
    _CLASSES[[ord(c) for c in _members]] = _i + 2
N_CLASSES = 19

#: What is known of a run of key characters: part of a finding, open, or made of common words.
_KNOWN, _OPEN, _WORD = 1, 0, -1
_FOUND = "doc_id long, kinds array<string>, begins array<int>, ends array<int>, contexts array<binary>, labels array<int>"


def base_findings(text: str) -> list[tuple[int, int, str]]:
    """``(begin, order of kind, end)`` of all pattern matches, by position."""
    found = []
    for order, (_, pattern, group, least) in enumerate(PATTERNS):
        pattern = _HEX if order == 2 else pattern
        found += [(m.start(), order, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def surroundings(text: str, begin: int, end: int) -> bytes:
    """Character classes of a candidate's head and tail and of what stands around it."""
    inside = text[begin:end]
    if len(inside) > INSIDE:
        inside = inside[: INSIDE // 2] + inside[-INSIDE // 2 :]
    read = text[max(0, begin - AROUND) : begin].rjust(AROUND, "\0") + inside.ljust(INSIDE, "\0") + text[end : end + AROUND].ljust(AROUND, "\0")
    codes = np.frombuffer(read.encode("latin-1", "replace"), np.uint8)
    return np.where(codes == 0, 0, _CLASSES[codes]).astype(np.uint8).tobytes()


def common_words(texts: DataFrame, most: int = COMMON_WORDS) -> frozenset[str]:
    """The most frequent words of ``texts(text)``, ``most`` or somewhat fewer, in lower case.

    How often a word must occur is found from the number of words at each of a few hundred
    levels of frequency, so only the words that are kept are sent to the driver.
    """
    words = texts.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where("word <> ''")
    often = reliable_checkpoint(words.groupBy("word").count().where(F.col("count") >= COMMON_PLACES))
    level = F.floor(F.log2("count") * 16)
    known, least = 0, None
    for row in often.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        known += row.words
        if known > most:
            break
        least = row.level
    return frozenset(r.word for r in often.where(level >= F.lit(least)).select("word").collect())


def made_of_words(run: str, common: frozenset[str]) -> bool:
    """Whether a run is common words and short numbers; a random key falls into parts too short for that."""
    parts = _PART.findall(run)
    return len(run) >= 3 * len(parts) > 0 and all(len(x) <= 4 if x.isdigit() else x.lower() in common for x in parts)


def _scan(batches, common: frozenset[str] = frozenset()):
    """Pattern findings of every text, then its candidates with their surroundings."""
    for batch in batches:
        worth = pc.match_substring_regex(batch["text"], _WORTH_READING).to_pylist()
        rows = {name: [] for name in ("kinds", "begins", "ends", "contexts", "labels")}
        for i, reads in enumerate(worth):
            text = batch["text"][i].as_py() if reads else ""
            base = base_findings(text)
            places = [(b, e, PATTERNS[k][0], None, None) for b, k, e in base]
            for m in _CANDIDATE.finditer(text):
                known = any(b < m.end() and m.start() < e for b, _, e in base)
                label = _KNOWN if known else _WORD if made_of_words(m[0], common) else _OPEN
                places.append((m.start(), m.end(), LEARNED, surroundings(text, m.start(), m.end()), label))
            for k, name in ((2, "kinds"), (0, "begins"), (1, "ends"), (3, "contexts"), (4, "labels")):
                rows[name].append([p[k] for p in places])
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.int32()]
        columns = [pa.array(v, pa.list_(t)) for v, t in zip(rows.values(), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *rows])


class KeyNetwork:
    """One convolution over character classes, pooled inside and around the candidate."""

    def __init__(self, seed: int = 5):
        make = np.random.default_rng(seed)
        self.filters = make.normal(0, 0.3, (WIDTH, N_CLASSES, FILTERS))
        self.bias = np.zeros(FILTERS)
        self.out = make.normal(0, 0.3, 2 * FILTERS)
        self.shift = np.zeros(1)
        self.scale, self.offset, self.threshold = 1.0, 0.0, 2.0

    def _pool(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = x.shape[1] - WIDTH + 1
        seen = sum(self.filters[k][x[:, k : k + steps]] for k in range(WIDTH)) + self.bias
        inner = slice(AROUND, AROUND + INSIDE - WIDTH + 1)
        inside, around = seen[:, inner], seen.copy()
        around[:, inner] = -1e9
        at = np.concatenate([inside.argmax(1) + AROUND, around.argmax(1)], 1)
        return np.maximum(np.concatenate([inside.max(1), around.max(1)], 1), 0), at

    def odds(self, x: np.ndarray) -> np.ndarray:
        parts = [self._pool(x[i : i + 256])[0] @ self.out + self.shift for i in range(0, len(x), 256)]
        return np.concatenate([np.zeros(0), *parts])

    def learn(self, x: np.ndarray, y: np.ndarray, passes: int = 12, rate: float = 0.01) -> None:
        """Adam on the cross-entropy, both classes weighing the same."""
        values = [self.filters, self.bias, self.out, self.shift]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
        shuffle, step = np.random.default_rng(11), 0
        for _ in range(passes):
            order = shuffle.permutation(len(x))
            for own in np.array_split(order, max(1, len(x) // 128)):
                pooled, at = self._pool(x[own])
                slope = (1 / (1 + np.exp(-np.clip(pooled @ self.out + self.shift, -30, 30))) - y[own]) * weight[own] / len(own)
                back = slope[:, None] * self.out * (pooled > 0)
                grads = [np.zeros_like(self.filters), (back[:, :FILTERS] + back[:, FILTERS:]).sum(0), pooled.T @ slope, slope.sum(keepdims=True)]
                column = np.tile(np.arange(FILTERS), 2)
                for k in range(WIDTH):
                    np.add.at(grads[0], (k, x[own[:, None], at + k], column[None, :]), back)
                step += 1
                for v, g, m, s in zip(values, grads, first, second, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, x: np.ndarray, y: np.ndarray, recall: float) -> None:
        """Fit a logistic curve to held-back scores, and the highest threshold with this recall."""
        odds = self.odds(x)
        for _ in range(500):
            miss = 1 / (1 + np.exp(-np.clip(self.scale * odds + self.offset, -30, 30))) - y
            self.scale -= 0.05 * float((miss * odds).mean())
            self.offset -= 0.05 * float(miss.mean())
        found = np.sort(self.chances(x)[y == 1])
        self.threshold = float(found[int((1 - recall) * len(found))]) if len(found) else 2.0

    def chances(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.odds(x) + self.offset, -30, 30)))


def fit(contexts: np.ndarray, labels: np.ndarray, recall: float = LEAST_RECALL) -> KeyNetwork:
    """Train on three quarters of the labelled findings and calibrate on the rest."""
    network = KeyNetwork()
    if len(np.unique(labels)) < 2:
        return network
    order = np.argsort(labels, kind="stable")
    contexts, labels = contexts[order], labels[order]
    held = np.arange(len(labels)) % 4 == 3
    blank = np.arange(len(labels)) % 2 == 0
    contexts[blank, :AROUND] = 0
    contexts[blank, AROUND + INSIDE :] = 0
    network.learn(contexts[~held], labels[~held])
    if len(np.unique(labels[held])) < 2:
        held[:] = True
    network.calibrate(contexts[held], labels[held], recall)
    return network


def training_sample(findings: DataFrame, most: int = SAMPLE_FINDINGS) -> tuple[np.ndarray, np.ndarray]:
    """Contexts and labels of at most ``most`` distinct findings, half of them for each label."""
    each = [findings.where(F.col("label") == k).distinct().orderBy(F.xxhash64("context"), "context").limit(most // 2) for k in (0, 1)]
    sample = each[0].unionByName(each[1]).toPandas()
    return np.frombuffer(b"".join(map(bytes, sample["context"])), np.uint8).reshape(-1, 2 * AROUND + INSIDE), sample["label"].to_numpy(np.int64)


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, recall: float = LEAST_RECALL) -> DataFrame:
    """Secrets in every text of ``docs(doc_id, text)``.

    Returns ``doc_id, secrets`` for every row, ``secrets`` being an array of
    ``(begin, kind, end, score)`` by position, in code points with the end
    exclusive; pattern findings have no score.  ``findings(context, label)`` may
    give labels for ``surroundings`` of known candidates; without examples of both
    labels nothing can be learned, and only patterns count.  Null and empty texts
    have no secrets, repeated rows the same ones.  Columns besides the two are
    ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = work_path(spark, "candidates")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    common = common_words(texts) if findings is None else frozenset()
    small_batches(texts).mapInArrow(lambda batches: _scan(batches, common), _FOUND).write.parquet(path)
    found = spark.read.schema(_FOUND).parquet(path)
    if findings is None:
        each = found.select(F.explode(F.arrays_zip("contexts", "labels")).alias("x")).where(F.col("x.labels").isin(_KNOWN, _WORD))
        findings = each.select(F.col("x.contexts").alias("context"), F.greatest("x.labels", F.lit(0)).alias("label"))
    network = fit(*training_sample(findings), recall)
    result = pa.list_(pa.struct([("begin", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("score", pa.float64())]))

    def decide(batches):
        for batch in batches:
            rows = batch.to_pylist()
            new = [c for r in rows for c, known in zip(r["contexts"], r["labels"], strict=True) if known in (_OPEN, _WORD)]
            chances = iter(network.chances(np.frombuffer(b"".join(new), np.uint8).reshape(-1, 2 * AROUND + INSIDE)).tolist())
            out = []
            for r in rows:
                places = []
                for kind, begin, end, known in zip(r["kinds"], r["begins"], r["ends"], r["labels"], strict=True):
                    chance = next(chances) if known in (_OPEN, _WORD) else None
                    if known is None or (chance is not None and chance >= network.threshold):
                        places.append({"begin": begin, "kind": kind, "end": end, "score": chance})
                out.append(sorted(places, key=lambda p: p["begin"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, result)], ["doc_id", "secrets"])

    return found.mapInArrow(decide, "doc_id long, secrets array<struct<begin:int,kind:string,end:int,score:double>>")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in every document: counts by kind, and all places as text."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    listed = lambda of: F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != LEARNED)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )
