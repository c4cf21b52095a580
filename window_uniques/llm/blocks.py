"""Totals of hashed keys over all texts, returned to the texts that hold them.

Counting every word pair or shingle of a corpus with one row per occurrence
makes the shuffle many times larger than the text.  Here texts are dealt into
*blocks* of bounded size.  A block sends each distinct key once, in sorted,
compressed arrays split by key range; each range is summed in one task; the
sums travel back in the order of the block's sorted keys, so the keys
themselves never return.  A frequent key costs one entry a block, however
often it occurs, and all memory is bounded by the block size (one text longer
than a block makes a block of its own size).
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_uniques.llm.words import Words, find_words, pieces

BLOCK_BYTES = 8 << 20
#: Low bits of a key that do not travel: 52 bits tell keys apart but for about one pair in 10^15.
SPARE_BITS = 12

BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(rows: DataFrame) -> DataFrame:
    """``rows``, in a session that hands texts to Python by the thousand.

    Spark's default of 10,000 rows a batch is made for numbers; with texts it takes
    tens of megabytes a task on both sides.  A value that the user has set stays.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_SETTING) == "10000":
        conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    return rows


def deal(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``block``: texts dealt by the hash of id and text into blocks of about ``block_bytes``."""
    small_batches(docs)
    size = docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n = max(1, math.ceil(size / block_bytes), min(cores, size >> 20))
    return docs.withColumn("block", F.pmod(F.xxhash64(id_col, text_col), F.lit(n))).withColumn("blocks", F.lit(n))


def pack(values: np.ndarray) -> bytes:
    """Compress the rows of an array of numbers, byte plane by byte plane."""
    if not len(values):
        return b""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes, n: int, dtype, width: int = 0) -> np.ndarray:
    """The ``n`` rows that ``pack`` was given; ``width`` columns, or a flat array."""
    size = np.dtype(dtype).itemsize * max(width, 1)
    planes = np.frombuffer(pa.decompress(data, n * size, codec="zstd") if n else b"", np.uint8)
    rows = np.ascontiguousarray(planes.reshape(size, n).T).view(dtype)
    return rows.reshape(n, width) if width else rows.ravel()


def distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def count_by_key(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs (or its sum of weights)."""
    order = np.argsort(keys) if weights is not None else None
    keys = keys[order] if order is not None else np.sort(keys)
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if weights is None:
        return keys[at], np.diff(np.append(at, len(keys)))
    return keys[at], np.add.reduceat(weights[order], at) if len(at) else np.zeros(0, weights.dtype)


def block_words(texts: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> Words:
    """``find_words`` over a whole block in slices; only hashes and bounds are kept."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        for _, part in pieces(chunk):
            found = find_words(part, fold_case)
            hashes.append(found.hashes)
            counts.append(found.counts)
    none = np.zeros(0, np.int64)
    return Words(none, none, none, none, np.concatenate([[0], np.cumsum(np.concatenate(counts))]), np.concatenate(hashes))


def key_totals(blocks: DataFrame, emit: Callable, width: int = 1, summary: Callable | None = None) -> DataFrame:
    """Sum what the blocks emit for each key.

    ``emit`` maps a block's rows to sorted distinct keys and an array of
    ``width`` counts for each.  The result has one row for each block and key
    range, for ``with_totals``.  ``summary(keys, totals)`` may return numbers
    about a key range, which ``with_totals`` adds up over all ranges.
    """

    def send(table: pa.Table) -> pa.Table:
        keys, counts = emit(table)
        keys, n = keys >> np.uint64(SPARE_BITS), table["blocks"][0].as_py()
        cuts = np.searchsorted(keys, np.array([(i << (64 - SPARE_BITS)) // n for i in range(n)] + [2**63], np.uint64))
        counts = np.asarray(counts).reshape(len(keys), width).astype(np.uint32)
        spans = list(zip(cuts[:-1], cuts[1:], strict=True))
        return pa.table(
            {
                "block": pa.array([table["block"][0].as_py()] * n, pa.int64()),
                "key_range": pa.array(range(n), pa.int64()),
                "n": pa.array([int(b - a) for a, b in spans], pa.int64()),
                "keys": pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                "counts": pa.array([pack(counts[a:b]) for a, b in spans], pa.binary()),
            }
        )

    def add_up(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_pylist()
        keys = [np.cumsum(unpack(x.as_py(), n, np.uint64), dtype=np.uint64) for x, n in zip(table["keys"], sizes, strict=True)]
        known = distinct(np.concatenate(keys))
        at = [np.searchsorted(known, k) for k in keys]
        sums = np.zeros((len(known), width), np.int64)
        for where, x, n in zip(at, table["counts"], sizes, strict=True):
            sums[where] += unpack(x.as_py(), n, np.uint32, width)
        about = [float(x) for x in summary(known, sums)] if summary else []
        sums = np.minimum(sums, 2**32 - 1).astype(np.uint32)
        return pa.table(
            {
                "block": table["block"],
                "key_range": table["key_range"],
                "n": table["n"],
                "totals": pa.array([pack(sums[where]) for where in at], pa.binary()),
                "about": pa.array([about] * len(at), pa.list_(pa.float64())),
            }
        )

    sent = blocks.groupBy("block").applyInArrow(send, "block long, key_range long, n long, keys binary, counts binary")
    return sent.groupBy("key_range").applyInArrow(add_up, "block long, key_range long, n long, totals binary, about array<double>")


def with_totals(blocks: DataFrame, totals: DataFrame, use: Callable, schema: str, width: int = 1) -> DataFrame:
    """Call ``use(rows, totals, about)`` for every block.

    ``totals`` follow the sorted distinct keys that ``emit`` gave for the same
    rows; ``about`` sums the summaries of all key ranges.
    """

    def receive(rows: pa.Table, sums: pa.Table) -> pa.Table:
        sums = sums.sort_by("key_range")
        parts = [unpack(x.as_py(), n, np.uint32, width) for x, n in zip(sums["totals"], sums["n"].to_pylist(), strict=True)]
        return use(rows, np.concatenate(parts), np.array(sums["about"].to_pylist()).sum(0))

    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(receive, schema)
