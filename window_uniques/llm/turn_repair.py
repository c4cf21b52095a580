"""Least-cost repair of conversations whose turns were lost, repeated, cut off or mislabelled.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn.  Turns can be kept, given another role, deleted or inserted; each edit has a
cost, and the cheapest edits are found by dynamic programming over four states: which role
came last.

*Rank-convergence parallel Viterbi* makes that work on conversations of any length.  A
conversation is cut into chunks, and every chunk runs backwards at once from a speculated
vector of costs.  Fix-up passes run those chunks again whose right neighbour arrived at
another vector.  Vectors that differ only by a constant lead to the same edits, and after a few
turns most do, so few passes are needed.  The stitched costs then tell, from the first turn on,
which edit still leads to the cheapest end; of several, the alphabetically first is taken.

A run of chunks that are all made of half-finished texts can hand on a difference from chunk
to chunk; each of these takes a pass of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from window_uniques.llm.turn_order import number_turns
from window_uniques.session import reliable_checkpoint

SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
#: Turns of one conversation that are solved in one piece.
CHUNK_TURNS = 65_536

#: States: nothing yet, after the system's turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEEP = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after the one turn of a user or assistant that may follow, and whose turn that is.
_FOLLOW = (USER, USER, ASSISTANT, USER)
_ROLES = {USER: "user", ASSISTANT: "assistant"}

Costs = tuple[int, ...]


def _with_inserts(costs: Costs) -> Costs:
    """Costs when turns may also be inserted first."""
    for _ in range(3):
        costs = tuple(min(c, INSERT + costs[_FOLLOW[q]]) for q, c in enumerate(costs))
    return costs


#: Costs from each state when no turn is left: only a finished pair, or nothing, may end a conversation.
END = _with_inserts((0, 10**6, 10**6, 0))


def _edits(kind: str, state: int, after: Costs) -> list[tuple[str, int, int]]:
    """Edits of a turn as (initial, next state, cost to the end), in alphabetical order."""
    edits = [("D", state, DELETE + after[state])]
    if kind != "x":
        more = UNFINISHED if kind.isupper() else 0
        kept = _KEEP.get((state, kind.lower()))
        if kept is not None:
            edits.append(("K", kept, more + after[kept]))
        edits.append(("R", _FOLLOW[state], REROLE + more + after[_FOLLOW[state]]))
    return edits


@cache
def _before(after: Costs, kind: str) -> Costs:
    """Costs before a turn from those after it, less their minimum."""
    costs = _with_inserts(tuple(min(e[2] for e in _edits(kind, q, after)) for q in range(4)))
    return tuple(c - min(costs) for c in costs)


@cache
def _steps(after: Costs, kind: str, state: int) -> tuple[tuple[tuple[str, int], ...], int]:
    """The cheapest edits of a turn, inserts before it included, and the state they lead to."""
    costs = _with_inserts(tuple(min(e[2] for e in _edits(kind, q, after)) for q in range(4)))
    steps = []
    while True:
        delete, *others = _edits(kind, state, after)
        insert = ("I", _FOLLOW[state], INSERT + costs[_FOLLOW[state]])
        edit, to, _ = next(e for e in (delete, insert, *others) if e[2] == costs[state])
        steps.append((edit, to))
        state = to
        if edit != "I":
            return tuple(steps), state


def _vectors(kinds: str, end: Costs) -> list[Costs]:
    """Costs after each turn, and before the first one at the end of the list."""
    out = [end]
    for kind in reversed(kinds):
        out.append(_before(out[-1], kind))
    return out


def _leaving(kinds: str, end: Costs, state: int) -> int:
    """The state in which a chunk that is entered in ``state`` is left."""
    for after, kind in zip(reversed(_vectors(kinds, end)[:-1]), kinds, strict=True):
        state = _steps(after, kind, state)[1]
    return state


_CHUNKS = "conv_id {id}, chunk long, kinds string, follows long, end array<long>, begin array<long>"


def _solve(table: DataFrame) -> DataFrame:
    """Run the chunks whose neighbour's costs, ``wanted``, are not those that they ended with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                wanted = row.pop("wanted")
                if row["begin"] is None or wanted != row["end"]:
                    row["end"], row["begin"] = wanted, _vectors(row["kinds"], tuple(wanted))[-1]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([f for f in batch.schema if f.name != "wanted"]))

    return table.mapInArrow(run, _CHUNKS.format(id=table.schema["conv_id"].dataType.simpleString()))


def _stitched(chunks: DataFrame) -> DataFrame:
    """Add the costs at the ``end`` of every chunk and the state in which it is entered.

    Chunks of deletions alone hand costs on as they are, so the others look past them.
    """
    costs = lambda c: F.array(*(F.lit(x).cast("long") for x in c))
    none = F.lit(None).cast("array<long>")
    later = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(1, Window.unboundedFollowing)
    turning = F.when(F.translate("kinds", "x", "") != "", F.col("chunk"))
    linked = chunks.withColumn("follows", F.first(turning, ignorenulls=True).over(later))
    guess = F.when(F.col("follows").isNull(), costs(END)).otherwise(costs((0, 0, 0, 0)))
    solved = reliable_checkpoint(_solve(linked.select("conv_id", "chunk", "kinds", "follows", none.alias("end"), none.alias("begin"), guess.alias("wanted"))))
    while True:
        ahead = solved.select("conv_id", F.col("chunk").alias("follows"), F.col("begin").alias("arrived"))
        met = solved.join(ahead, ["conv_id", "follows"], "left")
        met = met.select("conv_id", "chunk", "kinds", "follows", "end", "begin", F.coalesce("arrived", "end").alias("wanted"))
        if met.where("wanted <> end").isEmpty():
            break
        solved = reliable_checkpoint(_solve(met))

    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [[_leaving(k, tuple(e), q) for q in range(4)] for k, e in zip(batch["kinds"].to_pylist(), batch["end"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["chunk"], pa.array(left, pa.list_(pa.int64()))], ["conv_id", "chunk", "leaves"])

    def enter(table: pa.Table) -> pa.Table:
        table, state, entered = table.sort_by("chunk"), START, []
        for leaves in table["leaves"].to_pylist():
            entered.append(state)
            state = leaves[state]
        return pa.table({"conv_id": table["conv_id"], "chunk": table["chunk"], "state": pa.array(entered, pa.int64())})

    kind = solved.schema["conv_id"].dataType.simpleString()
    left = solved.mapInArrow(leave, f"conv_id {kind}, chunk long, leaves array<long>")
    states = left.groupBy("conv_id").applyInArrow(enter, f"conv_id {kind}, chunk long, state long")
    return solved.join(states, ["conv_id", "chunk"]).select("conv_id", "chunk", "kinds", "follows", "end", "state")


def _traced(chunks: DataFrame, chunk_turns: int) -> DataFrame:
    """The edits of every chunk in order: one row an edit, inserts with the turn they stand beside."""

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                position, part, edit, role = [], [], [], []
                state, at = row["state"], row["chunk"] * chunk_turns
                for after, kind in zip(reversed(_vectors(row["kinds"], tuple(row["end"]))[:-1]), row["kinds"], strict=True):
                    steps, state = _steps(after, kind, state)
                    for i, (e, to) in enumerate(steps):
                        position.append(at)
                        part.append(i)
                        edit.append(e)
                        role.append(_ROLES[to] if e in "IR" else None)
                    at += 1
                while row["final"] and state in (SYSTEM, USER):
                    state = _FOLLOW[state]
                    position.append(at - 1)
                    part.append(part[-1] + 1)
                    edit.append("I")
                    role.append(_ROLES[state])
                ids = pa.array([row["conv_id"]] * len(edit), batch.schema.field("conv_id").type)
                columns = [ids, pa.array(position, pa.int64()), pa.array(part, pa.int64()), pa.array(edit, pa.string()), pa.array(role, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "position", "part", "edit", "new_role"])

    kind = chunks.schema["conv_id"].dataType.simpleString()
    return chunks.mapInArrow(trace, f"conv_id {kind}, position long, part long, edit string, new_role string")


def repair_turns(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns(conv_id, turn, role, text)`` sound.

    Returns one row an edit: ``conv_id``; ``position`` and ``part``, which order a conversation's
    edits; ``edit`` (K keep, R other role, D delete, I insert); ``turn``, ``old_role`` and ``fault`` of the turn it stands
    beside; ``role`` and ``text`` of the repaired turn, null where it is deleted.

    Turns are taken by ``turn`` (nulls first), then by role and a hash of the text.  ``fault`` is the first that applies:
    *blank* (no visible character), *duplicate* (role and text seen earlier in the conversation) or
    *truncated* (does not end in a full stop, exclamation or question mark).  The first two
    must be deleted.  Null roles and texts count as empty, rows without ``conv_id`` are left out,
    repeated rows are duplicates, an empty table has no edits, further columns are ignored.
    """
    given = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    keys = {"a": F.xxhash64("conv_id", "role", "text"), "b": F.xxhash64(F.lit("text"), "text", "role", "conv_id")}
    blank = F.translate("text", SPACES, "") == ""
    cut = ~F.substring(F.rtrim(F.col("text"), F.lit(SPACES)), -1, 1).isin(".", "!", "?")
    narrow = given.select("conv_id", "turn", "role", *(k.alias(name) for name, k in keys.items()), blank.alias("blank"), cut.alias("cut"))
    placed = reliable_checkpoint(number_turns(narrow, ["turn", "role", "a", "b"]))
    first = placed.groupBy("a", "b").agg(F.min(F.struct("position", "conv_id")).alias("f")).select("f.*", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut"), "truncated")
    judged = reliable_checkpoint(placed.join(first, ["conv_id", "position"], "left").withColumn("fault", fault).drop("blank", "cut", "first", "rank"))

    initial = F.substring("role", 1, 1)
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind)
    chunk = F.floor(F.col("position") / chunk_turns)
    chunks = judged.groupBy("conv_id", chunk.alias("chunk")).agg(F.sort_array(F.collect_list(F.struct("position", kind.alias("kind")))).alias("k"), F.max("final").alias("final"))
    chunks = reliable_checkpoint(chunks.select("conv_id", "chunk", F.array_join("k.kind", "").alias("kinds"), "final"))
    whole = (F.col("chunk") == 0) & F.col("final")
    long = chunks.where(~whole)
    solved = chunks.where(whole).select("conv_id", "chunk", "kinds", "final", F.array(*(F.lit(c).cast("long") for c in END)).alias("end"), F.lit(START).cast("long").alias("state"))
    if not long.isEmpty():
        stitched = _stitched(long.drop("final")).join(long.select("conv_id", "chunk", "final"), ["conv_id", "chunk"])
        solved = solved.unionByName(stitched.select(*solved.columns))

    edits = _traced(solved, chunk_turns).join(judged.drop("final").withColumnRenamed("role", "old_role"), ["conv_id", "position"])
    edits = reliable_checkpoint(edits.withColumn("role", F.when(F.col("edit") == "K", F.col("old_role")).otherwise(F.col("new_role"))).drop("new_role"))
    texts = given.select(*(k.alias(name) for name, k in keys.items()), "text").dropDuplicates(["a", "b"])
    out = ["conv_id", "position", "part", "edit", "turn", "old_role", "fault", "role"]
    kept = edits.where("edit in ('K', 'R')").join(texts, ["a", "b"]).select(*out, "text")
    others = edits.where("edit in ('D', 'I')").select(*out, F.when(F.col("edit") == "I", "").alias("text"))
    return kept.unionByName(others)


_SOUND = {"su", "ua", "au"}
_COST = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}


class _Report:
    """What is known of one conversation while its edits pass by in order."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.distinct, self.before = conv_id, None, 0, None
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.audit, self.text = [], hashlib.sha256()
        self.lines = 0

    def add(self, edit: str, turn: int | None, old_role: str, fault: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += _COST[edit] + (UNFINISHED if fault == "truncated" and edit in "KR" else 0)
        if edit != "D":
            self.text.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.lines += 1
        if edit == "I":
            return
        if fault:
            self.counts[fault] += 1
        if self.before is not None:
            self.illegal += self.before[:1] + old_role[:1] not in _SOUND
        self.before = old_role
        if turn is not None:
            self.distinct += self.turns is None or turn != self.turns[1]
            self.turns = (self.turns[0] if self.turns else turn, turn)

    def row(self) -> dict:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        found = {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "illegal": self.illegal, "cost": self.cost}
        return found | {"audit": "".join(self.audit), "repaired_sha256": self.text.hexdigest()}


def repair_report(edits: DataFrame) -> DataFrame:
    """One row a conversation from the edits of ``repair_turns``.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the smallest and the largest;
    the turns that are ``blank``, ``duplicate`` and ``truncated``; ``illegal``, neighbouring roles that may not follow each
    other; ``cost`` and ``audit``, the edits' initials; ``repaired_sha256``, the hash of the repaired ``role:text`` lines.
    A conversation passes through its task edit by edit and is never held whole.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            columns = (batch[c].to_pylist() for c in ("conv_id", "edit", "turn", "old_role", "fault", "role", "text"))
            for conv_id, *edit in zip(*columns, strict=True):
                if now is None or conv_id != now.conv_id:
                    done += [now.row()] if now else []
                    now = _Report(conv_id)
                now.add(*edit)
            yield pa.RecordBatch.from_pylist(done, schema)
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], schema)

    id_type = edits.schema["conv_id"].dataType
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", to_arrow_type(id_type)), *((n, pa.int64()) for n in numbers), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "position", "part")
    return ordered.mapInArrow(report, f"conv_id {id_type.simpleString()}, {', '.join(f'{n} long' for n in numbers)}, audit string, repaired_sha256 string")
