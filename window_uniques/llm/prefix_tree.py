"""The tree of shared beginnings of conversations, found with vertical bitmaps.

Conversations that begin with the same turns can share the work done on them.  Every
distinct beginning is a node; its members are the conversations that start with it.

Conversations are dealt by id into slices, and long ones along their turns into blocks, so a task
holds at most ``SLICE_CONVERSATIONS`` times ``BLOCK_TURNS`` short records.  There every
(position, turn) has a bitmap of the conversations that hold it.  A search in depth
intersects a node's bitmap with those of the next position: what is left are its children, their
sizes are the bits set, and the members without a further turn end there.

Nodes of all slices meet by a key, the exclusive or of the hashes of their (position, turn)
pairs, which also tells a later block where it goes on.  So one beginning may be shared by any number of
conversations: each slice sends it once.

Sums over subtrees need no walk over the tree.  Each node belongs to its smallest member, so every
conversation owns one chain of nodes down to its end.  A subtree is made of its
members' chains, less the part of the owner's chain that lies above.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from window_uniques.llm.mixing import count_words
from window_uniques.llm.turn_order import number_turns
from window_uniques.session import reliable_checkpoint

SLICE_CONVERSATIONS = 4_096
BLOCK_TURNS = 64

_NODES = "slice long, a long, b long, above_a long, above_b long, depth long, words long, members array<long>, ends array<long>"


def _ids(bits: int, ids: np.ndarray) -> list[int]:
    """The ids whose bits are set."""
    if bits & (bits - 1) == 0:
        return [int(ids[bits.bit_length() - 1])] if bits else []
    packed = np.frombuffer(bits.to_bytes(-(-len(ids) // 8), "little"), np.uint8)
    return ids[np.flatnonzero(np.unpackbits(packed, bitorder="little")[: len(ids)])].tolist()


def slice_nodes(table: pa.Table) -> pa.Table:
    """All beginnings inside one slice and block, with their members and the members that end there."""
    place, depth, a, b, words = (table[c].to_pylist() for c in ("place", "depth", "a", "b", "words"))
    ids = np.zeros(max(place) + 1, np.int64)
    ids[place] = table["conv_id"].to_numpy()
    postings, turning, ending, rows = defaultdict(int), defaultdict(int), defaultdict(int), {}
    entries, first = defaultdict(int), min(depth)
    for i, (p, d, final, entry) in enumerate(zip(place, depth, table["final"].to_pylist(), zip(table["from_a"].to_pylist(), table["from_b"].to_pylist(), strict=True), strict=True)):
        bit = 1 << p
        rows[d, p] = i
        postings[d, a[i], b[i]] |= bit
        turning[d] |= bit
        if final:
            ending[d] |= bit
        if d == first:
            entries[entry] |= bit
    out = {name: [] for name in ("a", "b", "above_a", "above_b", "depth", "words", "members", "ends")}
    stack = [(*entry, first, bits) for entry, bits in entries.items()]
    while stack:
        above_a, above_b, d, parent = stack.pop()
        left = parent & turning[d]
        while left:
            i = rows[d, (left & -left).bit_length() - 1]
            child = parent & postings[d, a[i], b[i]]
            left ^= child
            node = (above_a ^ a[i], above_b ^ b[i])
            for name, value in zip(out, (*node, above_a, above_b, d, words[i], _ids(child, ids), _ids(child & ending[d], ids)), strict=True):
                out[name].append(value)
            if turning[d + 1] & child:
                stack.append((*node, d + 1, child))
    types = {"members": pa.list_(pa.int64()), "ends": pa.list_(pa.int64())}
    columns = {name: pa.array(values, types.get(name, pa.int64())) for name, values in out.items()}
    return pa.table({"slice": pa.array([table["slice"][0].as_py()] * len(out["a"]), pa.int64()), **columns})


def _hashed_ends(slices: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids that end at each node, comma-joined, from one list a slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, text = None, None
        for batch in batches:
            done = []
            for a, b, ends in zip(*(batch[c].to_pylist() for c in ("a", "b", "ends")), strict=True):
                if (a, b) != now:
                    done += [(*now, text.hexdigest())] if now else []
                    now, text = (a, b), hashlib.sha256()
                else:
                    text.update(b",")
                text.update(",".join(map(str, ends)).encode())
            yield _digests(done)
        if now:
            yield _digests([(*now, text.hexdigest())])

    ordered = slices.where("size(ends) > 0").select("a", "b", "slice", "ends").repartition("a", "b").sortWithinPartitions("a", "b", "slice")
    return ordered.mapInArrow(run, "a long, b long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    names, types = ("a", "b", "ends_sha256"), (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def _saved_above(shared: DataFrame) -> DataFrame:
    """Add ``above``: what the nodes before this one on its owner's chain save, in pieces of bounded length."""
    piece = F.floor(F.col("depth") / SLICE_CONVERSATIONS)
    before = lambda by, order: Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = shared.withColumn("piece", piece)
    pieces = rows.groupBy("conv_id", "piece").agg(F.sum("saved").alias("s"))
    pieces = pieces.select("conv_id", "piece", F.coalesce(F.sum("s").over(before(["conv_id"], "piece")), F.lit(0)).alias("earlier"))
    inside = F.coalesce(F.sum("saved").over(before(["conv_id", "piece"], "depth")), F.lit(0))
    rows = rows.withColumn("inside", inside).join(pieces, ["conv_id", "piece"])
    return rows.withColumn("above", F.col("inside") + F.col("earlier")).drop("piece", "inside", "earlier")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, one row each.

    ``turns(conv_id, turn, role, text)`` are taken by ``turn`` (nulls first), then role and a hash of the text;
    ``conversations(conv_id)`` lists all integer ids, those without turns too.  Returns ``conv_id``, the
    smallest member; ``depth``, the number of turns (0 for the root, which all share); ``parent_conv_id``, the
    parent's ``conv_id``; ``n_convs`` members; ``n_children``; ``n_leaves``, childless nodes in the subtree;
    ``saved_tokens``, the words that need not be read again: over the subtree, those of each
    node's last turn times its members but one; ``ends_sha256``, a hash of the members that have no further turn.

    Null roles and texts count as empty.  Turns without ``conv_id``, or of conversations that are not listed, are left out.
    Repeated rows are turns of their own.  Without conversations there are no nodes.
    """
    heads = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").join(heads, "conv_id", "left_semi").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("said"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit("turn"), text, role).alias("y"), count_words(text).alias("words"),
    )
    zero = F.lit(0).cast("long")
    start = heads.select("conv_id", F.lit(0).alias("said"), zero.alias("turn"), F.lit("").alias("role"), zero.alias("x"), zero.alias("y"), zero.alias("words"))
    placed = number_turns(said.unionByName(start), ["said", "turn", "role", "x", "y"])
    rows = placed.select(
        "conv_id", "words", "final", F.col("position").alias("depth"),
        F.xxhash64("position", "x", "y").alias("a"), F.xxhash64(F.lit("at"), "position", "y", "x").alias("b"),
        F.floor(F.col("rank") / SLICE_CONVERSATIONS).alias("slice"), F.pmod("rank", F.lit(SLICE_CONVERSATIONS)).alias("place"),
        F.floor(F.col("position") / BLOCK_TURNS).alias("block"),
    )
    rows = reliable_checkpoint(rows)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    entries = blocks.select("conv_id", "block", F.bit_xor("a").over(earlier).alias("from_a"), F.bit_xor("b").over(earlier).alias("from_b")).where("block > 0")
    begun = rows.where("block = 0").withColumns({"from_a": zero, "from_b": zero})
    begun = begun.unionByName(rows.where("block > 0").join(entries, ["conv_id", "block"]))
    slices = reliable_checkpoint(begun.groupBy("slice", "block").applyInArrow(slice_nodes, _NODES))

    nodes = slices.groupBy("a", "b").agg(
        F.min(F.element_at("members", 1)).alias("conv_id"), F.sum(F.size("members")).alias("n_convs"),
        *(F.min(c).alias(c) for c in ("depth", "words", "above_a", "above_b")),
    )
    children = nodes.where("depth > 0").groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["a", "b"], "left").withColumn("n_children", F.coalesce("n_children", zero))
    nodes = reliable_checkpoint(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")).drop("words", "above_a", "above_b"))

    chains = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count(F.when(F.col("n_children") == 0, 1)).alias("leaves"))
    shared = nodes.where("n_convs > 1")
    owned = shared.select("a", "b", "depth", F.col("conv_id").alias("owner"))
    members = slices.select("a", "b", "members").join(owned, ["a", "b"]).select("a", "b", "depth", "owner", F.explode("members").alias("conv_id"))
    members = reliable_checkpoint(members)
    sums = members.join(chains, "conv_id").groupBy("a", "b").agg(F.sum("saved").alias("all_saved"), F.sum("leaves").alias("n_leaves"))
    joints = members.where("owner <> conv_id").groupBy("conv_id").agg(F.max(F.struct("depth", "owner")).alias("j"))
    joints = joints.select("conv_id", (F.col("j.depth") + 1).alias("depth"), F.col("j.owner").alias("joined_to"))

    above = _saved_above(shared.select("a", "b", "conv_id", "depth", "saved")).select("a", "b", "above")
    sums = sums.join(above, ["a", "b"]).select("a", "b", "n_leaves", (F.col("all_saved") - F.col("above")).alias("saved_tokens"))
    whole = nodes.drop("saved").join(sums, ["a", "b"], "left").join(_hashed_ends(slices), ["a", "b"], "left").join(joints, ["conv_id", "depth"], "left")
    return whole.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("joined_to", "conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1).cast("long")).alias("n_leaves"), F.coalesce("saved_tokens", zero).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
