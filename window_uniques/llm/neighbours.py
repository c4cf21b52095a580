"""Approximate nearest neighbours: a navigable small-world graph for each shard of vectors.

Vectors are dealt into shards of bounded size.  A shard's graph has several levels,
each a random part of the one below.  Vectors are inserted one by one; a new node's
neighbours are chosen from the nearest ones that a search finds, so that none is
closer to another than to the node, which keeps links in all directions.  Graphs
are stored as flat neighbour arrays, one row a shard.  Queries walk every shard's
graph from the top, and the shards' answers are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from window_uniques.session import work_path

SHARD_VECTORS = 32_768
QUERY_BLOCK = 2_048
#: Neighbours a node chooses, how many it may have once others have chosen it, and how many it keeps when they get more.
CHOSEN, LINKS, KEPT = 32, 64, 48
#: Nearest vectors that neighbours are chosen from.
NEAREST = 64
LEVEL_SHARE = 16
#: Nodes that a search keeps open.
BREADTH = 128
#: Nodes whose neighbours a search looks at in one step.
AT_ONCE = 6


def _diverse(points: np.ndarray, near: np.ndarray, away: np.ndarray, most: int) -> list[int]:
    """Of ``near``, nearest first and ``away`` from a node, at most ``most`` of which none is closer to another than to the node."""
    group = points[near]
    norms = (group * group).sum(1)
    closer = norms[:, None] + norms[None, :] - 2 * group @ group.T < away[:, None]
    shadowed = np.zeros(len(near), bool)
    taken = []
    for k in range(len(near)):
        if not shadowed[k]:
            taken.append(k)
            if len(taken) == most:
                break
            shadowed |= closer[:, k]
    return near[taken].tolist()


def _link(points: np.ndarray, links: np.ndarray, counts: list[int], node: int, near: np.ndarray, away: np.ndarray) -> None:
    """Link a new node with diverse ones of the nodes found near it, in both directions."""
    chosen = _diverse(points, near, away, CHOSEN)
    links[node, : len(chosen)] = chosen
    counts[node] = len(chosen)
    for other in chosen:
        if counts[other] == LINKS:
            rivals = np.append(links[other], node)
            away = ((points[rivals] - points[other]) ** 2).sum(1)
            order = away.argsort(kind="stable")
            kept = _diverse(points, rivals[order], away[order], KEPT)
            links[other] = kept + [-1] * (LINKS - len(kept))
            counts[other] = len(kept)
        else:
            links[other, counts[other]] = node
            counts[other] += 1


def build(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels from the whole shard upwards: the members' positions and their neighbour array.

    Points are inserted one by one in random order, those of the highest level first.  A new
    point's neighbours are searched in the graph built so far.
    """
    order = np.random.default_rng(3).permutation(len(points))
    sizes = [len(points)]
    while sizes[-1] > 2 * LEVEL_SHARE:
        sizes.append(sizes[-1] // LEVEL_SHARE)
    levels = [(np.sort(order[:size]), np.full((size, LINKS), -1, np.int32)) for size in sizes]
    inside = [points[members] for members, _ in levels]
    counts = [[0] * size for size in sizes]
    for count, node in enumerate(order[1:].tolist(), 1):
        starts = np.searchsorted(levels[-1][0], order[:1])
        for depth in range(len(levels) - 1, -1, -1):
            members, links = levels[depth]
            joins = count < sizes[depth]
            near, away = _walk(inside[depth], links, points[node], starts, NEAREST if joins else 4)
            if joins:
                _link(inside[depth], links, counts[depth], int(np.searchsorted(members, node)), near, away)
            if depth:
                starts = np.searchsorted(levels[depth - 1][0], members[near[:4]])
    return levels


def _walk(points: np.ndarray, links: np.ndarray, query: np.ndarray, starts: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """Nearest nodes found from ``starts``, nearest first, and their squared distances."""
    seen = np.zeros(len(points) + 1, bool)
    seen[-1] = True  # empty places of the neighbour array
    nodes, away, unread, new = np.empty(0, np.int64), np.empty(0), np.empty(0, bool), starts
    while True:
        if len(new):
            seen[new] = True
            apart = points[new] - query
            away = np.concatenate([away, np.einsum("ij,ij->i", apart, apart)])
            order = away.argsort(kind="stable")[:breadth]
            nodes, away = np.concatenate([nodes, new])[order], away[order]
            unread = np.concatenate([unread, np.ones(len(new), bool)])[order]
        at = np.flatnonzero(unread)[:AT_ONCE]
        if not len(at):
            return nodes, away
        unread[at] = False
        new = links[nodes[at]].ravel()
        new = np.unique(new[~seen[new]])


def search(points: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], query: np.ndarray, breadth: int = BREADTH) -> np.ndarray:
    """Positions of the nearest points found, nearest first."""
    starts = np.array([0])
    for depth in range(len(levels) - 1, -1, -1):
        members, links = levels[depth]
        if depth == len(levels) - 1:
            starts = np.arange(min(4, len(members)))
        # The lowest level holds every point in its place.
        found, _ = _walk(points[members] if depth else points, links, query, starts, 12 if depth else breadth)
        if depth:
            starts = np.searchsorted(levels[depth - 1][0], members[found])
    return found


def _index(k: int):
    def index(table: pa.Table) -> pa.Table:
        """One row with a shard's distinct vectors, the ids that have each, and its graph."""
        ids = table["vec_id"].to_numpy()
        order = np.argsort(ids)
        raw = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)[order]
        points, inverse = np.unique(raw, axis=0, return_inverse=True)
        members = [[] for _ in points]
        for vec_id, at in zip(ids[order].tolist(), inverse.ravel().tolist(), strict=True):
            if len(members[at]) <= k:
                members[at].append(vec_id)
        levels = build(points)
        return pa.table(
            {
                "shard": table["shard"][:1],
                "size": table["size"][:1],
                "points": pa.array([points.tobytes()], pa.binary()),
                "ids": pa.array([members], pa.list_(pa.list_(pa.int64()))),
                "members": pa.array([[m.astype(np.int64).tolist() for m, _ in levels]], pa.list_(pa.list_(pa.int64()))),
                "links": pa.array([[x.tobytes() for _, x in levels]], pa.list_(pa.binary())),
            }
        )

    return index


def _ask(k: int):
    def ask(batches):
        """The nearest vectors of one shard for every query of a block."""
        for batch in batches:
            rows = []
            for r in range(batch.num_rows):
                size = batch["size"][r].as_py()
                points = np.frombuffer(batch["points"][r].as_py(), np.float64).reshape(-1, size)
                links = [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in batch["links"][r].as_py()]
                levels = list(zip(map(np.array, batch["members"][r].as_py()), links, strict=True))
                ids = batch["ids"][r].as_py()
                for query in batch["queries"][r].as_py():
                    asked = np.array(query["embedding"], np.float64)
                    at = search(points, levels, asked)
                    away = np.sqrt(((points[at] - asked) ** 2).sum(1))
                    found = sorted((d, i) for d, p in zip(away.tolist(), at.tolist(), strict=True) for i in ids[p] if i != query["vec_id"])
                    rows += [(query["vec_id"], i, d) for d, i in found[:k]]
            columns = [pa.array([x[c] for x in rows], t) for c, t in enumerate([pa.int64(), pa.int64(), pa.float64()])]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return ask


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest of ``vectors(vec_id, embedding)`` for each of ``queries``.

    Returns ``query_id, rank, vec_id, score`` with the Euclidean distance as score;
    a vector is never its own neighbour, and ties go to the smaller id.  Null or zero
    vectors, those with null or non-finite components, and null ids take no part.  An
    id that occurs more than once counts once, with its smallest vector.  Vectors of
    different lengths are never compared.  Columns besides the two are ignored.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id is not null").where(usable)
        return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("size", F.size("embedding"))

    shards = max(1, math.ceil(vectors.count() / shard_vectors))
    dealt = clean(vectors).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    schema = "shard long, size int, points binary, ids array<array<long>>, members array<array<long>>, links array<binary>"
    path = work_path(spark, "vector-graphs")
    dealt.groupBy("size", "shard").applyInArrow(_index(k), schema).write.parquet(path)
    graphs = spark.read.schema(schema).parquet(path)

    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    asked = clean(queries).groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    asked = asked.agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    found = graphs.join(asked, ["size", "shard"]).mapInArrow(_ask(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
