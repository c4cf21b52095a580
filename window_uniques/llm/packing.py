"""Packing of tokenised texts into training windows with a steady mixture of sources.

Every source has a queue of texts.  Deficit round-robin serves the queues: each window
gives a source its share of tokens, and what a source could not use, because its
share is a fraction of a token or less than the smallest slice, is carried over.  Slices
follow each other without gaps and are cut at window ends, so only the last window
can have padding.

A source's deficit after any number of windows follows from its share alone, so no
state passes between tasks: the place of a text in its queue, a running total over
task and source totals, tells which windows it fills.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from window_uniques.llm.blocks import small_batches
from window_uniques.llm.words import find_words, pieces
from window_uniques.operators.sequence import running_offsets
from window_uniques.session import reliable_checkpoint, work_path

WINDOW_TOKENS = 4096
END_ID = 2
#: A source takes a turn only every few windows if its share of one is smaller than this.
LEAST_SLICE = 64
#: Windows whose slices are placed in one group.
WINDOWS_TOGETHER = 256
TOKENIZER_FILE = "word_bpe_49k.json"
#: Distinct words whose ids a Python worker remembers; beyond that it forgets the less used half.
REMEMBERED_WORDS = 500_000
#: New words that are encoded in one text, and such texts that the tokenizer gets at once: it takes far more memory than their ids.
WORDS_TOGETHER, TEXTS_TOGETHER = 256, 16
_MARK = "\x01"


class WordIds:
    """Token ids of whole texts by a tokenizer that never joins words across spaces.

    Words are encoded once and remembered by hash; texts are put together from
    their words' ids.
    """

    _loaded: dict[str, WordIds] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # A task has one core; threads of the tokenizer's own would each hold memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        (self.mark,) = self._encode([_MARK])[0]
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begin, self.size, self.uses = np.zeros((3, 0), np.int32)

    @classmethod
    def of(cls, path: str) -> WordIds:
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _ids_of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the known words ``at``, one after another, and the words' bounds."""
        size, begin = self.size[at], self.begin[at]
        ends = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        return self.ids[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])], ends

    def _forget(self) -> None:
        """Keep the half of the words that most pieces of text had."""
        kept = np.sort(np.argpartition(self.uses, len(self.uses) // 2)[len(self.uses) // 2 :])
        self.ids, ends = self._ids_of(kept)
        self.known, self.uses, self.begin, self.size = self.known[kept], self.uses[kept], ends[:-1].astype(np.int32), self.size[kept]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = []
        for i in range(0, len(texts), TEXTS_TOGETHER):
            encoded = self.tokenizer.encode_batch_fast(texts[i : i + TEXTS_TOGETHER], add_special_tokens=False)
            found += [np.array(x.ids, np.uint32) for x in encoded]
        return found

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        odd = [i for i, w in enumerate(words) if _MARK in w]
        plain = [w if _MARK not in w else "" for w in words]
        groups = [f" {_MARK} ".join(plain[i : i + WORDS_TOGETHER]) for i in range(0, len(plain), WORDS_TOGETHER)]
        flat = np.concatenate([np.append(ids, np.uint32(self.mark)) for ids in self._encode(groups)])
        marks = np.flatnonzero(flat == self.mark)
        begin = np.concatenate([[0], marks[:-1] + 1])
        size = marks - begin
        for i, ids in zip(odd, self._encode([words[i] for i in odd]), strict=True):
            begin[i], size[i] = len(flat), len(ids)
            flat = np.concatenate([flat, ids])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.begin = np.concatenate([self.begin, (begin + len(self.ids)).astype(np.int32)])[order]
        self.size = np.concatenate([self.size, size.astype(np.int32)])[order]
        self.uses = np.concatenate([self.uses, np.zeros(len(hashes), np.int32)])[order]
        self.known, self.ids = known[order], np.concatenate([self.ids, flat])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the texts' bounds."""
        words = find_words(texts)
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = self.known[at] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if new.any():
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
            data = words.data.tobytes()
            self._learn(distinct[new], [data[a:b].decode() for a, b in spans])
        if not len(distinct):
            return np.zeros(0, np.uint32), np.zeros(words.rows + 1, np.int64)
        at = np.searchsorted(self.known, distinct)
        self.uses[at] += 1
        ids, ends = self._ids_of(at[inverse])
        return ids, ends[words.first]


def _tokenise(path: str, end_id: int):
    def run(batches):
        """Each text's ids, and how many ids of its source came before it in this task."""
        encoder, task, served = WordIds.of(path), TaskContext.get().partitionId(), {}
        row = 0
        for batch in batches:
            sizes, before, packed = [], [], []
            sources = batch["source"].to_pylist()
            for _, part in pieces(batch["text"]):
                ids, bounds = encoder.encode(part)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    source = sources[len(sizes)]
                    own = np.append(ids[a:b], np.uint32(end_id))
                    before.append(served.get(source, 0))
                    served[source] = before[-1] + len(own)
                    sizes.append(len(own))
                    packed.append((own.astype(np.uint16) if own.max() < 1 << 16 else own.astype(np.uint32)).tobytes())
            n = len(sizes)
            columns = [pa.array(np.arange(row, row + n) + (task << 33)), batch["doc_id"], batch["source"], pa.array([task] * n, pa.int64())]
            columns += [pa.array(sizes, pa.int64()), pa.array(before, pa.int64()), pa.array(packed, pa.binary())]
            row += n
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "source", "task", "n", "before", "ids"])

    return run


_TOKENISED = "row long, doc_id long, source string, task long, n long, before long, ids binary"


def _cut(batches):
    """One row for every slice of a text, with the checksum of its ids."""
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    for batch in batches:
        columns = [[] for _ in names]
        slices = batch["slices"].to_pylist()
        for doc_id, n, data, own in zip(batch["doc_id"].to_pylist(), batch["n"].to_pylist(), batch["ids"], slices, strict=True):
            data = data.as_py()
            ids = np.frombuffer(data, np.uint16 if len(data) == 2 * n else np.uint32).astype("<u4")
            for s in own:
                crc = zlib.crc32(ids[s["start"] : s["start"] + s["length"]].tobytes())
                for column, value in zip(columns, (doc_id, s["start"], s["length"], crc, n, s["sequence_id"], s["offset"]), strict=True):
                    column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def pack_texts(docs: DataFrame, tokenizer_path: str, shares: DataFrame | None = None, window: int = WINDOW_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Place every token of ``docs(doc_id, text, source)`` in windows of ``window`` tokens.

    Returns a row for each slice: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.  ``shares(source, share)`` gives the wanted proportions;
    by default they are those of the corpus, so that all queues last to the end.  A
    source without a positive share is served at its corpus proportion.  Null and empty texts are one end
    token, null sources one queue, and repeated rows are packed each.  Columns besides
    the three are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    path = work_path(spark, "token-ids")
    small_batches(texts).mapInArrow(_tokenise(tokenizer_path, end_id), _TOKENISED).write.parquet(path)
    tokens = spark.read.schema(_TOKENISED).parquet(path)

    parts = tokens.groupBy("source", "task").agg(F.sum("n").alias("part"))
    earlier = Window.partitionBy("source").orderBy("task")
    parts = parts.withColumn("ahead", F.sum("part").over(earlier) - F.col("part"))
    sizes = parts.groupBy("source").agg(F.sum("part").cast("double").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1.0
    share = F.col("size") / total
    if shares is not None:
        whole = shares.agg(F.sum("share")).first()[0] or 1.0
        sizes = sizes.join(shares.select(F.coalesce("source", F.lit("")).alias("source"), (F.col("share") / whole).alias("wanted")), "source", "left")
        share = F.when(F.col("wanted") > 0, F.col("wanted")).otherwise(share)
    every = F.greatest(F.lit(1), F.ceil(LEAST_SLICE / (share * window))).cast("long")
    turns = sizes.select("source", every.alias("every"), (every * share * window).alias("quantum"), F.pmod(F.xxhash64("source"), every).alias("phase"))
    queues = reliable_checkpoint(parts.select("source", "task", "ahead").join(turns, "source"))

    placed = tokens.select("row", "source", "task", "n", "before").join(queues, ["source", "task"]).withColumn("queue", F.col("ahead") + F.col("before"))
    edge = lambda turn: F.floor(turn * F.col("quantum")).cast("long")
    guess = lambda at: F.floor(at / F.col("quantum")).cast("long")
    first, last = F.greatest(guess(F.col("queue")) - 1, F.lit(0)), guess(F.col("queue") + F.col("n")) + 1
    slices = placed.withColumn("turn", F.explode(F.sequence(first, last)))
    begin, end = F.greatest(edge(F.col("turn")), F.col("queue")), F.least(edge(F.col("turn") + 1), F.col("queue") + F.col("n"))
    slices = slices.select(
        "row", "source", "queue", (F.col("turn") * F.col("every") + F.col("phase")).alias("round"), begin.alias("begin"), (end - begin).alias("length")
    ).where("length > 0")
    slices = slices.withColumn("group", F.floor(F.col("round") / WINDOWS_TOGETHER))
    groups = running_offsets(slices.groupBy("group").agg(F.sum("length").alias("size")), "group", "size", "base").select("group", "base")
    order = Window.partitionBy("group").orderBy("round", "source", "begin")
    at = F.col("base") + F.sum("length").over(order) - F.col("length")
    slices = slices.join(groups, "group").withColumn("at", at)
    slices = slices.withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("at") / window), F.floor((F.col("at") + F.col("length") - 1) / window))))
    cut = F.greatest(F.col("at"), F.col("sequence_id") * window)
    stop = F.least(F.col("at") + F.col("length"), (F.col("sequence_id") + 1) * window)
    each = F.struct(
        (F.col("begin") - F.col("queue") + cut - F.col("at")).alias("start"), (stop - cut).alias("length"), "sequence_id", (cut - F.col("sequence_id") * window).alias("offset")
    )
    by_text = slices.select("row", each.alias("slice")).groupBy("row").agg(F.collect_list("slice").alias("slices"))
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return tokens.select("row", "doc_id", "n", "ids").join(by_text, "row").select("doc_id", "n", "ids", "slices").mapInArrow(_cut, schema)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 4,096 tokens, sources in even proportion.

    ``tokenizer_dir`` holds the vocabulary file and defaults to ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source"), path)
