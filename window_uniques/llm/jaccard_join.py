"""Exact join of texts by the Jaccard similarity of their word shingles.

Two texts link when the distinct five-word shingles they share are at least
three quarters of those that either has.  The result is the connected
components of these links.

1. Texts with equal shingle sets form one class; only classes are compared.
2. The document frequency of every shingle is summed with ``blocks.key_totals``.
   A text of which less than three quarters occurs elsewhere has no partner.
3. Linked texts share at least one of the rarest quarter of their shingles.
   Classes connected through such shingles form a cell; no link leaves a cell.
4. Inside a cell, shingles are hashed into groups and each class becomes a point
   of group counts in an R-tree.  The summed coordinate minima of two points, or
   of a point and a node's upper corner, bound the shared shingles; whatever
   passes the bound is verified on the shingles themselves.
5. Cells beyond a size are cut into chunks.  Between chunks only classes outside
   their chunk's main component, and one member of it, are compared, unless main
   components stay apart; then those are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from window_uniques.llm.blocks import block_words, count_by_key, deal, distinct, key_totals, pack, unpack, with_totals
from window_uniques.llm.components import connected_components
from window_uniques.llm.words import mix, runs
from window_uniques.session import reliable_checkpoint, work_path

SHINGLE_WORDS = 5
PERCENT = 75
#: Coordinates of a point.
GROUPS = 64
#: Entries of an R-tree node.
FANOUT = 32
#: Shingles compared in one task at most, but for a single text with more.
CHUNK_SHINGLES = 4_000_000


def shingle_sets(texts) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and the texts' bounds.

    A text with fewer words than a shingle has its whole word sequence as its only one.
    """
    words = block_words(texts, fold_case=True)
    hashes, at = runs(words, SHINGLE_WORDS)
    first = np.searchsorted(at, words.first)
    sets = []
    for row, n in enumerate(words.counts):
        if n >= SHINGLE_WORDS:
            sets.append(distinct(hashes[first[row] : first[row + 1]]))
        elif n:
            total = np.array([n], np.uint64)
            for h in words.hashes[words.first[row] : words.first[row + 1]]:
                total = mix(total + h)
            sets.append(total)
        else:
            sets.append(np.zeros(0, np.uint64))
    sizes = np.array([0, *map(len, sets)])
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum(sizes)


def _emit(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return count_by_key(shingle_sets(table["text"])[0] >> np.uint64(12) << np.uint64(12))


_SETS = "doc_id long, n_shingles long, set_id long, rare array<long>, shared binary, n_shared long, point binary"


def _possible_partners(percent: int):
    def find(rows: pa.Table, totals: np.ndarray, _) -> pa.Table:
        """Every text's set size and identity; what the join needs of those that may have partners."""
        flat, first = shingle_sets(rows["text"])
        short = flat >> np.uint64(12)
        spread = totals[np.searchsorted(distinct(short), short), 0]
        out, told = [], set()
        for doc_id, a, b in zip(rows["doc_id"].to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
            n, own, df = b - a, flat[a:b], spread[a:b]
            if not n:
                out.append((doc_id, 0, None, None, None, None, None))
                continue
            identity = int(mix(np.array([np.add.reduce(mix(own)) + np.uint64(n)], np.uint64)).view(np.int64)[0])
            common = df > 1
            if identity in told or 100 * int(common.sum()) < percent * n:
                out.append((doc_id, n, identity, None, None, None, None))
                continue
            told.add(identity)
            rarest = np.lexsort((own, df))[: n - -(-percent * n // 100) + 1]
            rare, shared = own[rarest[common[rarest]]], own[common]
            point = np.bincount((shared % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.uint32)
            out.append((doc_id, n, identity, rare.view(np.int64), pack(shared), len(shared), pack(point)))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.int64(), pa.binary()]
        names = [x.split()[0] for x in _SETS.split(", ")]
        return pa.table([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names=names)

    return find


class CountTree:
    """R-tree over points of group counts, as flat arrays of upper corners.

    Points are packed by recursive halving along the widest coordinate; every
    node covers ``FANOUT`` consecutive entries of the level below.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.percent, order, open_ = percent, [], [np.arange(len(points))]
        while open_:
            own = open_.pop()
            if len(own) <= FANOUT:
                order.append(own)
                continue
            spread = np.ptp(points[own], axis=0)
            own = own[np.argsort(points[own, spread.argmax()], kind="stable")]
            half = -(-len(own) // 2 // FANOUT) * FANOUT
            open_ += [own[half:], own[:half]]
        self.order = np.concatenate(order)
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            upper, least = self.levels[-1]
            at = np.arange(0, len(upper), FANOUT)
            self.levels.append((np.maximum.reduceat(upper, at), np.minimum.reduceat(least, at)))

    def near(self, point: np.ndarray, size: int) -> np.ndarray:
        """Points that may share enough shingles with ``point``."""
        entries = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            upper, least = self.levels[depth]
            overlap = np.minimum(upper[entries], point).sum(1, dtype=np.int64)
            entries = entries[(100 + self.percent) * overlap >= self.percent * (size + least[entries])]
            if depth:
                entries = (entries[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                entries = entries[entries < len(self.levels[depth - 1][0])]
        return self.order[entries]


def similar(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int, percent: int) -> bool:
    """Whether two texts link, given their sorted shared shingles and full set sizes."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return False
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * both >= percent * (n_a + n_b - both)


def link(points: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], labels: np.ndarray, percent: int, only: np.ndarray | None = None) -> np.ndarray:
    """Component labels of texts, starting from known ones.

    Texts of the largest component need no search of their own: any link between
    two components is found from the one that is not the largest.  With ``only``,
    no other text searches.
    """
    labels = labels.copy()
    tree = CountTree(points, sizes, percent)
    waiting = np.ones(len(sizes), bool) if only is None else only.copy()
    while True:
        names, counts = np.unique(labels, return_counts=True)
        if len(names) == 1:
            return labels
        left = np.flatnonzero(waiting & (labels != names[counts.argmax()]) if only is None else waiting)
        if not len(left):
            return labels
        for i in left[: max(1, len(left) // 4)]:
            waiting[i] = False
            for j in tree.near(points[i], sizes[i]):
                if labels[j] != labels[i] and similar(sets[i], sets[j], sizes[i], sizes[j], percent):
                    low, high = sorted((labels[i], labels[j]))
                    labels[labels == high] = low


def _link_cells(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Link the classes of every cell in the group; ``part`` is the least class of a component."""
        table = table.sort_by([("cell", "ascending"), ("set_id", "ascending")])
        cells, ids = table["cell"].to_numpy(), table["set_id"].to_numpy()
        sizes, counts = table["n_shingles"].to_numpy(), table["n_shared"].to_pylist()
        parts, probe = table["part"].to_numpy(), table["probe"].to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)]
        out = parts.copy()
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            points = np.stack([unpack(x.as_py(), GROUPS, np.uint32) for x in table["point"][a:b]])
            sets = [unpack(x.as_py(), n, np.uint64) for x, n in zip(table["shared"][a:b], counts[a:b], strict=True)]
            out[a:b] = link(points, sizes[a:b], sets, parts[a:b], percent, probe[a:b] if probe[a:b].any() else None)
        return pa.table({"cell": table["cell"], "chunk": table["chunk"], "set_id": pa.array(ids), "was": pa.array(parts), "part": pa.array(out)})

    return run


_LINKED = "cell long, chunk long, set_id long, was long, part long"


def _across_chunks(classes: DataFrame, parts: DataFrame, percent: int, chunk_shingles: int) -> DataFrame:
    """Join the parts of cells that were cut into chunks; returns ``node, root`` over parts.

    Texts that search other chunks are dealt into portions of a chunk's size, and every portion meets
    every chunk of its cell in a task of its own, which so holds two chunks at most.
    """
    edges = None
    main = parts.groupBy("cell", "chunk", "part").count().groupBy("cell", "chunk").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    main = reliable_checkpoint(main)
    for everything in (False, True):
        held = classes.drop("part").join(parts.select("set_id", "part"), "set_id").join(main, ["cell", "chunk"])
        if everything:
            roots = connected_components(edges)
            apart = main.join(roots, F.col("main") == F.col("node"), "left").select("cell", "chunk", F.coalesce("root", "main").alias("top"))
            top = apart.groupBy("cell", "top").count().groupBy("cell").agg(F.max_by("top", F.struct("count", "top")).alias("most"))
            lone = reliable_checkpoint(apart.join(top, "cell").where("top <> most").select("cell", "chunk"))
            if lone.isEmpty():
                return roots
            probes = held.join(lone, ["cell", "chunk"])
        else:
            probes = held.where("part <> main or set_id = part")
        sizes = probes.groupBy("cell").agg(F.greatest(F.ceil(F.sum("n_shared") / chunk_shingles), F.lit(1)).alias("portions"))
        sizes = reliable_checkpoint(sizes)
        upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        sent = probes.join(sizes, "cell").withColumn("portion", F.pmod(F.xxhash64(F.lit("portion"), "set_id"), F.col("portions")))
        sent = sent.withColumn("own", F.col("chunk")).withColumn("chunk", upto("chunks"))
        sent = sent.where("chunk <> own").drop("own").withColumn("probe", F.lit(True))
        met = held.withColumn("probe", F.lit(False)).join(sizes, "cell").withColumn("portion", upto("portions")).unionByName(sent)
        met = met.groupBy("cell", "chunk", "portion").applyInArrow(_link_cells(percent), _LINKED)
        found = met.where("was <> part").select(F.col("was").alias("a"), F.col("part").alias("b")).distinct()
        edges = reliable_checkpoint(found if edges is None else edges.union(found))
    return connected_components(edges)


def similar_groups(docs: DataFrame, percent: int = PERCENT, chunk_shingles: int = CHUNK_SHINGLES) -> DataFrame:
    """Groups of similar texts in ``docs(doc_id, text)``.

    Returns ``doc_id, n_shingles, component_id`` for every row; ``component_id``
    is the smallest id that links reach.  Texts that are null or without words have
    no shingles and are alone, under their own id.  Repeated rows are copies of
    each other; a null id never names a component that has another.  Columns
    besides the two are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    blocks = deal(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))
    path = work_path(spark, "shingle-sets")
    with_totals(blocks, key_totals(blocks, _emit), _possible_partners(percent), _SETS).write.parquet(path)
    texts = spark.read.schema(_SETS).parquet(path)

    rare = texts.where("rare is not null").select("set_id", F.explode("rare").alias("shingle")).distinct()
    lead = rare.groupBy("shingle").agg(F.min("set_id").alias("b"), F.max("set_id").alias("c")).where("b <> c").drop("c")
    cells = connected_components(rare.join(lead, "shingle").select(F.col("set_id").alias("a"), "b"))
    cells = reliable_checkpoint(cells.union(cells.select("root", "root").distinct()).toDF("set_id", "cell"))

    data = texts.where("rare is not null").drop("rare", "doc_id").join(cells, "set_id").dropDuplicates(["set_id"])
    weight = texts.where("rare is not null").select("set_id", "n_shared").distinct().join(cells, "set_id").groupBy("cell").agg(F.sum("n_shared").alias("weight"))
    chunks = reliable_checkpoint(weight.select("cell", F.ceil(F.col("weight") / chunk_shingles).alias("chunks"), "weight"))
    total, most = chunks.agg(F.sum("weight"), F.max("chunks")).first()
    bundles = max(spark.sparkContext.defaultParallelism, -(-(total or 0) // chunk_shingles))
    classes = data.join(chunks.drop("weight"), "cell").withColumns(
        {"chunk": F.pmod(F.xxhash64("set_id"), F.col("chunks")), "part": F.col("set_id"), "probe": F.lit(False)}
    )
    bundle = F.when(F.col("chunks") > 1, F.xxhash64("cell", "chunk")).otherwise(F.pmod(F.xxhash64("cell"), F.lit(bundles)))
    parts = reliable_checkpoint(classes.groupBy(bundle.alias("bundle")).applyInArrow(_link_cells(percent), _LINKED))
    groups = parts.select("set_id", "part")
    if (most or 0) > 1:
        large = chunks.where("chunks > 1").select("cell")
        roots = _across_chunks(classes.join(large, "cell", "left_semi"), parts.join(large, "cell", "left_semi"), percent, chunk_shingles)
        groups = groups.join(roots, F.col("part") == F.col("node"), "left").select("set_id", F.coalesce("root", "part").alias("part"))

    placed = texts.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
    placed = placed.withColumn("part", F.coalesce("part", "set_id"))
    least = placed.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "part", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def document_similarity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their five-word shingles."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
