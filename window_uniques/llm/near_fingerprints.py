"""Near-duplicate texts by 64-bit SimHash fingerprints, compared bit-sliced.

Every bit of a fingerprint is the majority of that bit over the hashes of the text's
word runs, so texts that share most runs differ in few bits.  Two texts are linked when
their fingerprints differ in at most ``MOST_BITS`` bits, and groups are what links connect.

Equal fingerprints are one from the start, so copies are never compared.  The others are
put into buckets in which any two linked ones are sure to meet: fingerprints that differ in
four bits agree on at least one of five bands of bits.  A bucket that is still large is cut
into five bands again.  What stays large after that (texts made from one template) is
compared chunk by chunk, two chunks a task.

Inside a task fingerprints lie in *bit planes*: one 64-bit word holds one bit of 64
fingerprints.  A fingerprint meets 64 others at once: planes where they differ are added up
by carry-save counters, and a block is abandoned as soon as all its 64 are over the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from window_uniques.llm.blocks import small_batches
from window_uniques.llm.components import connected_components
from window_uniques.session import reliable_checkpoint

RUN_WORDS = 4
MOST_BITS = 4
BANDS = MOST_BITS + 1
#: Fingerprints that are compared in one piece.
BUCKET_ROWS = 16_384
#: A fingerprint held by more than this share of all texts is joined by sending it to every task.
FREQUENT_SHARE = 1_000

_ALL = (1 << 64) - 1
_ONE, _SIX = np.uint64(1), np.uint64(63)
#: Blocks of 64 fingerprints that are compared at once, and planes between two looks at what can be abandoned.
_BLOCKS, _LOOK = 1 << 17, 8


def fingerprint(text: str | None) -> int:
    """SimHash of the text's four-word runs in lower case (A-Z only); zero without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(RUN_WORDS, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(last), 1 << 16):  # a long text's hashes are counted piece by piece
        runs = zip(first[at : at + (1 << 16)], last[at : at + (1 << 16)], strict=True)
        hashes = np.array([digest(joined[a:b], 42) for a, b in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<u8")[0])


def text_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``simhash``, the fingerprint as a signed long, of every row of ``docs(doc_id, text)``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py()) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values)], ["doc_id", "simhash"])

    docs = small_batches(docs).select("doc_id", "text")
    return docs.mapInArrow(read, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, simhash long")


def _bands(fixed: int) -> list[int]:
    """Masks that cut the bits outside ``fixed`` into equal bands, as signed longs."""
    free = [b for b in range(64) if not fixed >> b & 1]
    masks = [sum(1 << b for b in free[i * len(free) // BANDS : (i + 1) * len(free) // BANDS]) | fixed for i in range(BANDS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _cut(rows: DataFrame) -> DataFrame:
    """Each row once for every band of the bits that its bucket has not fixed yet."""
    fixed = [0, *_bands(0)]
    bands = F.map_from_arrays(F.array(*(F.lit(m) for m in fixed)), F.array(*(F.array(*(F.lit(x) for x in _bands(m & _ALL))) for m in fixed)))
    masked = rows.withColumn("mask", F.explode(F.element_at(bands, F.col("mask"))))
    return masked.withColumn("value", F.col("simhash").bitwiseAND(F.col("mask")))


def _sizes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split buckets into those to compare now and those above ``BUCKET_ROWS``; lone rows go."""
    sizes = reliable_checkpoint(rows.groupBy("mask", "value").agg(F.count("*").alias("rows")).where("rows > 1"))
    large = F.broadcast(sizes.where(F.col("rows") > BUCKET_ROWS))  # at most all rows / BUCKET_ROWS buckets
    return rows.join(large, ["mask", "value"], "left_anti"), rows.join(large, ["mask", "value"])


def _least(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give everything that the links ``a - b`` connect the smallest label among it."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def near_links(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of ``values`` the first one that it is connected with in its bucket.

    ``values`` are unsigned 64-bit fingerprints; value ``i`` is compared with those after it
    before ``ends[i]`` and from ``starts[i]`` on.
    """
    n = len(values)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    labels = np.arange(n)
    low = np.maximum(starts, np.arange(n) + 1)
    blocks = np.where(low < ends, (ends - 1) // 64 - low // 64 + 1, 0)
    upto = np.cumsum(blocks)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + _BLOCKS, "right")))
        row = np.repeat(np.arange(at, to), blocks[at:to])
        word = np.arange(len(row)) - np.repeat(upto[at:to] - blocks[at:to] - (upto[at - 1] if at else 0), blocks[at:to]) + low[row] // 64
        a, b = _compare(values, planes, row, word)
        met = (b >= low[a]) & (b < ends[a])
        _least(labels, a[met], b[met])
        at = to
    return labels


def _compare(values: np.ndarray, planes: np.ndarray, row: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the fingerprints of their blocks that differ in at most ``MOST_BITS`` bits."""
    one, two, four, over = (np.zeros(len(row), np.uint64) for _ in range(4))
    for p in range(64):
        differs = planes[p][word] ^ (np.uint64(0) - (values[row] >> np.uint64(p) & _ONE))
        carry = one & differs
        one ^= differs
        more = two & carry
        two ^= carry
        over |= four & (more | one | two)  # five or more
        four |= more
        if p % _LOOK == _LOOK - 1:
            left = np.flatnonzero(over != np.uint64(_ALL))
            if len(left) < len(row):
                row, word, one, two, four, over = (x[left] for x in (row, word, one, two, four, over))
    near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    block, lane = np.nonzero(near)
    return row[block], word[block] * 64 + lane


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` inside the buckets of a partition that is sorted by bucket."""
    kept = None
    for batch in [*_gathered(batches), None]:
        if batch is not None and kept is not None:
            batch = pa.concat_tables([kept, batch])
        table = kept if batch is None else batch
        if table is None or not len(table):
            continue
        mask, value, mine = (table[c].to_numpy() for c in ("mask", "value", "simhash"))
        edge = np.flatnonzero(np.concatenate([[True], (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])]))
        whole = len(table) if batch is None else int(edge[-1])
        kept = table.slice(whole)
        edge = np.append(edge[edge < whole], whole)
        starts, ends = np.repeat(edge[:-1], np.diff(edge)), np.repeat(edge[1:], np.diff(edge))
        mine = mine[:whole]
        first = near_links(mine.view(np.uint64), starts, ends)
        linked = first != np.arange(whole)
        yield pa.RecordBatch.from_arrays([pa.array(mine[linked]), pa.array(mine[first[linked]])], ["a", "b"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they hold a good many rows."""
    some, rows = [], 0
    for batch in batches:
        some.append(batch)
        rows += len(batch)
        if rows >= 4 * BUCKET_ROWS:
            yield pa.Table.from_batches(some).combine_chunks()
            some, rows = [], 0
    if some:
        yield pa.Table.from_batches(some).combine_chunks()


def _chunk_links(rows: DataFrame) -> DataFrame:
    """Links inside very large buckets: every two of a bucket's chunks meet in a task of their own."""
    chunks = F.ceil(2 * F.col("rows") / BUCKET_ROWS).cast("int")
    dealt = rows.withColumns({"chunks": chunks, "chunk": F.pmod(F.xxhash64("simhash"), chunks).cast("int")})
    others = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda o: F.struct(F.least("chunk", o).alias("i"), F.greatest("chunk", o).alias("j")))
    sent = dealt.withColumn("pair", F.explode(others)).select("mask", "value", "pair", "chunk", "simhash")

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        mine, chunk = table["simhash"].to_numpy(), table["chunk"].to_numpy()
        n, second = len(mine), int(np.searchsorted(chunk, chunk[-1]))
        starts = np.where(np.arange(n) < second, second, 0)
        ends = np.full(n, n) if second == 0 else np.where(np.arange(n) < second, n, 0)
        first = near_links(mine.view(np.uint64), starts, ends)
        linked = first != np.arange(n)
        return pa.table({"a": mine[linked], "b": mine[first[linked]]})

    return sent.groupBy("mask", "value", "pair").applyInArrow(meet, "a long, b long")


def fingerprint_groups(prints: DataFrame) -> DataFrame:
    """Map each of the distinct ``prints(simhash)`` that has near ones to the smallest in its group.

    Returns ``node, root`` for all but the smallest ones.
    """
    small, large = _sizes(_cut(prints.select("simhash", F.lit(0).cast("long").alias("mask"))))
    again, left = _sizes(_cut(large.select("simhash", "mask")))
    buckets = small.unionByName(again).select("mask", "value", "simhash")
    sorted_buckets = buckets.repartition("mask", "value").sortWithinPartitions("mask", "value", "simhash")
    links = sorted_buckets.mapInArrow(_bucket_links, "a long, b long").union(_chunk_links(left))
    return connected_components(reliable_checkpoint(links))


def _hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def near_text_groups(docs: DataFrame) -> DataFrame:
    """Fingerprint and group of every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` of the group.  Null, empty and blank texts have fingerprint zero and are
    linked like any other; texts of any length are read whole.  Repeated rows appear as often
    as they are given, null ids are grouped too but never name a group unless alone in it.  An empty table
    gives no rows; further columns are ignored.
    """
    rows = reliable_checkpoint(text_fingerprints(docs))
    prints = reliable_checkpoint(rows.groupBy("simhash").agg(F.min("doc_id").alias("first"), F.count("*").alias("texts")))
    roots = fingerprint_groups(prints)
    named = prints.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = reliable_checkpoint(named.select("simhash", "root", "texts").join(least, "root").select("simhash", "texts", "component_id"))
    frequent = F.col("texts") > max(1, rows.count() // FREQUENT_SHARE)
    common = F.broadcast(named.where(frequent).select("simhash", F.col("component_id").alias("common_id"), F.lit(True).alias("common")))
    known = rows.join(common, "simhash", "left")  # fewer than FREQUENT_SHARE rows are sent
    rare = known.where("common is null").join(named.where(~frequent).drop("texts"), "simhash")
    found = known.where("common").select("doc_id", "simhash", F.col("common_id").alias("component_id"))
    return found.unionByName(rare.select("doc_id", "simhash", "component_id")).select("doc_id", _hex(F.col("simhash")).alias("fingerprint"), "component_id")


def document_near_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by fingerprint, over all documents."""
    return near_text_groups(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
