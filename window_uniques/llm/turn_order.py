"""Numbers the turns of conversations in order, however long one conversation is.

Rows are sorted over the whole table by conversation and turn, so one conversation may
spread over many tasks.  A first pass tells of every sorted part how it begins and ends;
from that, one row a part, the second pass knows where its first conversation stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_uniques.session import reliable_checkpoint

_SUMMARY = "part long, conversations long, first long, last long, run long"


def _begins(keys: np.ndarray, before: int | None) -> np.ndarray:
    """Whether each row begins a conversation, given the key of the row before all."""
    return np.concatenate([[before is None or keys[0] != before], keys[1:] != keys[:-1]])


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = last = part = None
    conversations = run = 0
    for batch in batches:
        if not len(batch):
            continue
        keys = batch["_key"].to_numpy()
        begins = np.flatnonzero(_begins(keys, last))
        first, part = int(keys[0]) if first is None else first, batch["_part"][0].as_py()
        conversations += len(begins)
        run = len(keys) - int(begins[-1]) if len(begins) else run + len(keys)
        last = int(keys[-1])
    if part is not None:
        row = {"part": part, "conversations": conversations, "first": first, "last": last, "run": run}
        yield pa.RecordBatch.from_pylist([row], pa.schema([(name, pa.int64()) for name in row]))


def number_turns(turns: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, ``position`` and ``final`` to every row of ``turns(conv_id, ...)``.

    ``rank`` numbers the conversations by ``conv_id`` from 0, ``position`` the turns of each by the
    columns ``order`` (nulls first) from 0, and ``final`` marks its last turn.  Equal rows get
    positions of their own.  ``conv_id`` must not be null.
    """
    keyed = turns.withColumns({"_key": F.xxhash64("conv_id"), "_row": F.monotonically_increasing_id()})
    by = ["conv_id", *order, "_row"]
    ordered = keyed.repartitionByRange(*by).sortWithinPartitions(*by).drop("_row").withColumn("_part", F.spark_partition_id().cast("long"))
    ordered = reliable_checkpoint(ordered)
    parts = sorted(ordered.select("_key", "_part").mapInArrow(_summarise, _SUMMARY).collect())  # one row a part
    starts, rank, run, last = {}, -1, 0, None
    for i, p in enumerate(parts):
        ahead = parts[i + 1]["first"] if i + 1 < len(parts) else None
        starts[p["part"]] = (rank, run, last, ahead)
        goes_on = p["first"] == last
        run = run + p["run"] if goes_on and p["conversations"] == 1 else p["run"]
        rank, last = rank + p["conversations"] - goes_on, p["last"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, held = None, None
        for batch in _with_end(batches):
            if held is not None:
                following = state[3] if batch is None else int(batch["_key"][0].as_py())
                keys = held["_key"].to_numpy()
                begins = _begins(keys, state[2])
                rank = state[0] + np.cumsum(begins)
                at = np.arange(len(keys))
                since = np.maximum.accumulate(np.where(begins, at, -state[1]))
                position = at - since
                final = np.concatenate([begins[1:], [following is None or following != keys[-1]]])
                state = (int(rank[-1]), int(position[-1]) + 1, int(keys[-1]), state[3])
                kept = held.drop_columns(["_key", "_part"])
                columns = [*kept.columns, pa.array(rank), pa.array(position), pa.array(final)]
                yield pa.RecordBatch.from_arrays(columns, [*kept.schema.names, "rank", "position", "final"])
            if batch is not None and state is None:
                state = starts[batch["_part"][0].as_py()]
            held = batch

    schema = turns.schema.add("rank", "long").add("position", "long").add("final", "boolean")
    return ordered.mapInArrow(number, schema)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches that hold rows, then ``None``."""
    for batch in batches:
        if len(batch):
            yield batch
    yield None
