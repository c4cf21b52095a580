"""Removal of long passages that occur more than once anywhere in the corpus.

A word goes when some window of 35 words around it starts a second time, in any
text or in its own.  Such windows are the leaves below deep internal nodes of the
corpus's suffix tree, which is built in parts:

1. Every window names its *anchor*, the eight-word run in it with the smallest
   hash, so equal windows name equal anchors.  Anchors are counted over the corpus
   (``blocks.key_totals``); windows whose anchor occurs once are unique.  Only about
   one word in fourteen starts an anchor.
2. Neighbouring windows with the same repeated anchor travel as one fragment of
   text to the task that owns the anchor.  A block sends equal fragments once, with
   their number, so a passage found in a third of all texts stays small.
   An anchor whose fragments could exceed ``GROUP_BYTES`` is split further: there the
   prefix that names a group grows from the anchor to all words of the window, so
   each of its windows is a leaf by itself.  Leaves travel as hashes, once a block,
   to the tasks that own them, so no task holds all that surrounds a common phrase.
3. Each task builds the subtree of its fragments' suffixes by doubling prefixes:
   nodes at depth 1, 2, 4, ... 32 and 35 words.  Suffixes that are alone below a
   prefix drop out, and the rest splits further, so memory follows what still repeats.
   Nodes at full depth with two or more leaves are the repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from window_uniques.llm.blocks import block_words, count_by_key, deal, distinct, key_totals, pack, unpack, with_totals
from window_uniques.llm.words import Words, mix, runs, spans, text_bytes

WINDOW = 35
ANCHOR = 8
#: Fragments that one anchor may bring to a task; the windows of larger groups are dealt one by one.
GROUP_BYTES = 2 << 20


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` over every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor of every window (0 where a text ends sooner), anchor runs' hashes, and which runs are some window's."""
    n = len(words.hashes)
    if n < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    hashes = words.hashes[: n - ANCHOR + 1].copy()
    for k in range(1, ANCHOR):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words.hashes[k : k + len(hashes)]
    hashes = mix(hashes) | np.uint64(1 << 12)
    across = window - ANCHOR + 1
    named = _slide(hashes, across, np.minimum)
    left = np.repeat(words.first[1:], words.counts)[: len(named)] - np.arange(len(named))
    named[left < window] = 0
    margin = np.zeros(across - 1, np.uint64)
    chosen = _slide(np.concatenate([margin, named, margin]), across, np.maximum) == hashes
    return named, hashes, chosen


def repeated_windows(hashes: np.ndarray, first: np.ndarray, weights: np.ndarray, window: int) -> np.ndarray:
    """Starts of windows that occur at least twice, in fragments given by their word hashes.

    Fragment ``f`` is ``hashes[first[f]:first[f + 1]]`` and stands for
    ``weights[f]`` equal ones.
    """
    at = np.arange(len(hashes))
    sizes = np.diff(first)
    end, weight = np.repeat(first[1:], sizes), np.repeat(weights, sizes)
    node = np.searchsorted(distinct(hashes), hashes)
    depth, live = 1, at[at + window <= end]
    while len(live):
        known, inverse = np.unique(node[live], return_inverse=True)
        leaves = np.bincount(inverse, weight[live], len(known))
        live = live[leaves[inverse] > 1]
        if depth == window:
            return live
        step = min(depth, window - depth)
        pairs = node[: len(node) - step] * np.int64(len(hashes) + 1) + node[step:]
        pairs[at[: len(pairs)] + depth + step > end[: len(pairs)]] = -1
        node = np.searchsorted(distinct(pairs), pairs)
        depth += step
    return live


def _fragments(window: int, group_bytes: int):
    most = max(1, group_bytes // (8 * (2 * window - ANCHOR)))

    def cut(rows: pa.Table, totals: np.ndarray, _) -> pa.Table:
        """Distinct runs of windows that name the same repeated anchor, by the task that owns it."""
        words, n = block_words(rows["text"]), rows["blocks"][0].as_py()
        named, hashes, chosen = _anchors(words, window)
        keys = distinct(hashes[chosen] >> np.uint64(12))
        often, crowded = np.zeros(len(named), bool), np.zeros(len(named), bool)
        if len(keys):
            at = np.minimum(np.searchsorted(keys, named >> np.uint64(12)), len(keys) - 1)
            crowded = (named > 0) & (totals[at, 0] > most)
            often = (named > 0) & (totals[at, 0] > 1) & ~crowded
        starts = np.flatnonzero(often & ~(np.concatenate([[False], often[:-1]]) & (named == np.concatenate([named[:1], named[:-1]]))))
        stops = np.flatnonzero(often & ~(np.concatenate([often[1:], [False]]) & (named == np.concatenate([named[1:], named[-1:]])))) + window
        same = spans(words.hashes, starts, stops)
        _, pick, weight = np.unique(same, return_index=True, return_counts=True) if len(same) else (None, np.zeros(0, np.int64), np.zeros(0, np.int64))
        starts, stops, owner = starts[pick], stops[pick], (named[starts[pick]] >> np.uint64(12)).astype(np.int64) % n
        leaves, leaf_owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if crowded.any():
            at = np.flatnonzero(crowded)
            found, times = count_by_key(runs(words, window)[0][np.searchsorted(np.flatnonzero(named), at)])
            leaves = np.repeat(found, np.minimum(times, 2))
            leaf_owner = (leaves >> np.uint64(12)).astype(np.int64) % n
            order = np.argsort(leaf_owner, kind="stable")
            leaves, leaf_owner = leaves[order], leaf_owner[order]
        out = []
        for task in np.union1d(owner, leaf_owner).tolist():
            own = owner == task
            sizes = (stops - starts)[own]
            offset = np.repeat(starts[own] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
            text = words.hashes[np.arange(sizes.sum()) + offset]
            out.append((task, len(sizes), pack(sizes.astype(np.uint32)), pack(weight[own].astype(np.uint32)), text.tobytes(), leaves[slice(*np.searchsorted(leaf_owner, [task, task + 1]))].tobytes()))
        block = rows["block"][0].as_py()
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
        columns = [pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)]
        return pa.table([pa.array([block] * len(out), pa.int64()), *columns], names=["block", "owner", "n", "sizes", "weights", "words", "leaves"])

    return cut


def _subtree(window: int):
    def grow(table: pa.Table) -> pa.Table:
        """Hashes of the repeated windows among the fragments of one task, for each block that holds them."""
        counts = table["n"].to_pylist()
        sizes = [unpack(x.as_py(), n, np.uint32).astype(np.int64) for x, n in zip(table["sizes"], counts, strict=True)]
        weights = np.concatenate([unpack(x.as_py(), n, np.uint32) for x, n in zip(table["weights"], counts, strict=True)])
        hashes = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in table["words"]])
        first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        leaves = [np.frombuffer(x.as_py(), np.uint64) for x in table["leaves"]]
        known, times = count_by_key(np.concatenate(leaves))
        again = known[times > 1]
        found = repeated_windows(hashes, first, weights.astype(np.int64), window)
        none = np.zeros(0, np.int64)
        keys, at = runs(Words(none, none, none, none, first, hashes), window)
        keys = keys[np.searchsorted(at, found)]
        cuts = np.searchsorted(found, np.concatenate([[0], np.cumsum([s.sum() for s in sizes])]))
        sent = [distinct(np.concatenate([keys[a:b], np.intersect1d(own, again)])) for a, b, own in zip(cuts[:-1], cuts[1:], leaves, strict=True)]
        return pa.table({"block": table["block"], "n": pa.array([len(s) for s in sent], pa.int64()), "windows": pa.array([s.tobytes() for s in sent], pa.binary())})

    return grow


def _strip(window: int):
    def strip(rows: pa.Table, found: pa.Table) -> pa.Table:
        """Drop every word that a repeated window covers."""
        words = block_words(rows["text"])
        keys, at = runs(words, window)
        repeated = distinct(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.as_py(), np.uint64) for x in found["windows"])]))
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        if len(repeated) and len(keys):
            hit = at[repeated[np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)] == keys]
            np.add.at(cover, hit, 1)
            np.add.at(cover, hit + window, -1)
        keep = np.cumsum(cover[:-1]) == 0
        texts, removed, row = [], [], 0
        for chunk in rows["text"].chunks:
            data, bounds = text_bytes(chunk)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = keep[words.first[row] : words.first[row + 1]]
                found_words = data[a:b].tobytes().split()
                removed.append(len(own) - int(own.sum()))
                texts.append(b" ".join([w for w, k in zip(found_words, own.tolist(), strict=True) if k] if removed[-1] else found_words))
                row += 1
        return pa.table({"doc_id": rows["doc_id"], "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string())})

    return strip


def fragment_groups(blocks: DataFrame, window: int = WINDOW, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """What each block sends to each ``owner``: fragments of text, and leaves of the anchors too common for one task."""

    def emit(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, hashes, chosen = _anchors(block_words(table["text"]), window)
        return count_by_key(hashes[chosen] >> np.uint64(12) << np.uint64(12))

    cut = "block long, owner long, n long, sizes binary, weights binary, words binary, leaves binary"
    return with_totals(blocks, key_totals(blocks, emit), _fragments(window, group_bytes), cut)


def remove_repeats(docs: DataFrame, window: int = WINDOW, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Drop all words of ``docs(doc_id, text)`` that lie in a repeated window.

    Returns ``doc_id, n_words, n_removed, text`` for every row; ``text`` has the
    words that stay, joined by single spaces.  All copies of a repeated passage go,
    whole repeated texts too.  Null texts have no words.  Texts shorter than a window
    stay whole.  Columns besides the two are ignored; an empty table gives no rows.
    """
    if window < ANCHOR:
        raise ValueError(f"a window needs at least {ANCHOR} words")
    blocks = deal(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))
    fragments = fragment_groups(blocks, window, group_bytes)
    found = fragments.groupBy("owner").applyInArrow(_subtree(window), "block long, n long, windows binary")
    done = blocks.groupBy("block").cogroup(found.where("n > 0").groupBy("block"))
    return done.applyInArrow(_strip(window), "doc_id long, n_words long, n_removed long, text string")


def document_repeats_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing passages of 35 or more repeated words leaves of every document."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
