"""Cheapest edits that turn damaged conversations into alternating ones.

A repaired conversation is empty, or has user and assistant turns in alternation, ended by the
assistant and perhaps opened by a system turn.  Each turn is kept (K), given the other role (R)
or deleted (D), and empty turns are inserted (I) where one is missing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgetext.llm.staging import staged
from lodgetext.operators.numbering import number_rows
from lodgetext.session import ship_library

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5      # costs; a truncated turn that stays costs TRUNCATED more
FAULTS = [None, "truncated", "duplicate", "blank"]

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
_OTHER = ["u", "u", "a", "u"]                       # the role that a new or changed turn takes in a state
_AT_END = (0, 2 * INSERT, INSERT, 0)
_ROLES = "sua?"                                     # initials, and any other
_FORBIDDEN = 1 << 40
_NAMES = {"u": "user", "a": "assistant"}


def _choices(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn as (letter, cost, next state); small letters stand for the assistant's role."""
    role, fault = _ROLES[symbol % 4], FAULTS[symbol // 4]
    stays, other = TRUNCATED * (fault == "truncated"), _OTHER[state]
    out = [("D", DELETE, state)]
    if fault in (None, "truncated"):
        if role in _NEXT[state]:
            out.append(("K", stays, _NEXT[state][role]))
        out.append(("R" if other == "u" else "r", REROLE + stays, _NEXT[state][other]))
    return out


def _then(matrix: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Min-plus product: the least cost of a step followed by what ``values`` costs from each state."""
    return np.minimum((matrix[:, :, None] + values[None]).min(1), _FORBIDDEN)


@lru_cache(None)
def _power(symbol: int, k: int) -> np.ndarray:
    """Cost of getting from state to state over 2**k equal turns."""
    if k:
        half = _power(symbol, k - 1)
        return _then(half, half)
    step = np.full((4, 4), _FORBIDDEN)
    for state in range(4):
        for _, cost, after in _choices(symbol, state):
            step[state, after] = min(step[state, after], cost)
    for _ in range(2):      # turns inserted before this one
        step = np.minimum(step, INSERT + step[[_NEXT[q][_OTHER[q]] for q in range(4)]])
    return step


def _before(symbol: int, length: int, values: np.ndarray) -> np.ndarray:
    """Costs from each state before a run of equal turns, from those after it."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            values = _then(_power(symbol, k), values)
    return values


@lru_cache(1 << 16)
def _least_before(symbol: int, length: int, after: tuple) -> tuple:
    """As ``_before``, relative to the cheapest state, so that few different values occur."""
    values = _before(symbol, length, np.array(after)[:, None])[:, 0]
    return tuple((values - values.min()).tolist())


@lru_cache(1 << 16)
def _unroll(symbol: int, length: int, state: int, after: tuple) -> tuple[str, int]:
    """Edits of a run of equal turns and the state behind it; of the cheapest ones, the least text."""
    if length > 1:
        half = 1 << (length - 1).bit_length() - 1
        left, state = _unroll(symbol, half, state, _least_before(symbol, length - half, after))
        right, state = _unroll(symbol, length - half, state, after)
        return left + right, state
    inserted = ""
    while True:
        costs = {letter: (cost + after[q], q) for letter, cost, q in _choices(symbol, state)}
        new = _NEXT[state][_OTHER[state]]
        costs["I" if new == 2 else "i"] = (INSERT + int(_before(symbol, 1, np.array(after)[:, None])[new, 0]), new)
        least = min(cost for cost, _ in costs.values())
        letter = min((x for x, (cost, _) in costs.items() if cost == least), key=str.upper)
        state = costs[letter][1]
        if letter in "DKRr":
            return inserted + letter, state
        inserted += letter


def _runs(symbols: bytes) -> list[tuple[int, int]]:
    return [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]


@lru_cache(1 << 14)
def _repair(symbols: bytes, state: int, after: tuple, last: bool) -> tuple[str, int]:
    """Edits of a stretch of turns that starts in ``state``, and the state behind it."""
    runs = _runs(symbols)
    costs = [after]
    for symbol, length in reversed(runs[1:]):
        costs.append(_least_before(symbol, length, costs[-1]))
    edits = []
    for (symbol, length), then in zip(runs, reversed(costs)):
        letters, state = _unroll(symbol, length, state, then)
        edits.append(letters)
    while last and _AT_END[state]:
        edits.append("I" if _OTHER[state] == "u" else "i")
        state = _NEXT[state][_OTHER[state]]
    return "".join(edits), state


def _conversations(batches: Iterator[pa.RecordBatch], previous: dict) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Whole conversations of this partition, as far as it has them: rows, symbols and borders.

    Equal rows of one turn are neighbours; all but the first are duplicates.  ``previous`` has the
    keys of the last row before each partition.
    """
    part = TaskContext.get().partitionId()
    last_keys = previous.get(part, (None, None))
    waiting: list[pa.RecordBatch] = []

    def ready(rows: list[pa.RecordBatch]):
        nonlocal last_keys
        table = pa.Table.from_batches(rows).combine_chunks()
        keys = [table[c].to_numpy() for c in ("key", "key2")]
        same = np.ones(len(table), bool)
        for k, last in zip(keys, last_keys):
            same[1:] &= k[1:] == k[:-1]
            same[0] &= last is not None and k[0] == last
        last_keys = tuple(k[-1] for k in keys)
        fault = table["fault"].to_numpy()
        fault = np.where(same & (fault < 2), 2, fault)
        ids = table["id"].to_numpy()
        return table, (4 * fault + table["initial"].to_numpy()).astype(np.uint8), np.array(
            [0, *np.flatnonzero(ids[1:] != ids[:-1]) + 1, len(ids)])

    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column("id").to_numpy()
        start = int(np.searchsorted(ids, ids[-1]))      # sorted by id
        if start or waiting and waiting[-1].column("id")[-1].as_py() != ids[0]:
            rows = [*waiting, batch.slice(0, start)]
            waiting = []
            if sum(map(len, rows)):
                yield ready(rows)
        waiting.append(batch.slice(start))
    if waiting:
        yield ready(waiting)


def _transitions(previous: dict, after: dict | None = None):
    """Per stretch of a conversation: costs from state to state or, if the costs ``after`` it are
    known, the state that each first state leads to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for table, symbols, borders in _conversations(batches, previous):
            ids = table["id"].to_numpy()[borders[:-1]]
            out = []
            for name, (a, b) in zip(ids.tolist(), pairwise(borders)):
                stretch = symbols[a:b].tobytes()
                if after is None:
                    costs = np.where(np.eye(4, dtype=bool), 0, _FORBIDDEN)
                    for symbol, length in reversed(_runs(stretch)):
                        costs = _before(symbol, length, costs)
                    out.append(costs.reshape(-1).tolist())
                else:
                    out.append([_repair(stretch, q, after[part, name], False)[1] for q in range(4)])
            yield pa.RecordBatch.from_pydict({"part": pa.array([part] * len(ids), pa.int32()), "id": ids,
                                              "found": pa.array(out, pa.list_(pa.int64()))})

    return run


def _edit_rows(previous: dict, first: dict, after: dict, unfinished: set):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for table, symbols, borders in _conversations(batches, previous):
            ids = table["id"].to_numpy()
            edits = [_repair(symbols[a:b].tobytes(), first.get((part, name), 0), after.get((part, name), _AT_END),
                             (part, name) not in unfinished)[0]
                     for name, (a, b) in zip(ids[borders[:-1]].tolist(), pairwise(borders))]
            letters = np.frombuffer("".join(edits).encode(), "S1")
            conversation = np.repeat(np.arange(len(edits)), [len(e) for e in edits])
            new = np.isin(letters, [b"I", b"i"])
            row = np.cumsum(~new) - ~new                # of the turn itself, or the one that follows
            # Up to two new turns stand before a turn, or behind the last one of a conversation.
            nth = np.where(new, np.concatenate([[False], new[:-1]]) & (np.diff(conversation, prepend=-1) == 0), 2)
            trailing = row >= borders[conversation + 1]
            own = np.minimum(row, borders[conversation + 1] - 1)
            place = 3 * (table["row_number"].to_numpy()[own] + trailing) + nth
            take = pa.array(np.where(new, -1, own), mask=new)
            role = table["role"].take(take).combine_chunks()
            names = pa.array([_NAMES["u"], _NAMES["a"], None], pa.string()).take(
                pa.array(np.select([np.isin(letters, [b"I", b"R"]), np.isin(letters, [b"i", b"r"])], [0, 1], 2)))
            kept = pa.array(letters == b"K")
            yield from pa.table({
                "id": ids[own], "place": place, "turn": table["turn"].take(take), "role": role,
                "text": table["text"].take(take), "edit": pa.array(np.char.upper(letters).astype(str).tolist(), pa.string()),
                "fault": pa.array(FAULTS, pa.string()).take(pa.array(symbols // 4)).take(take),
                "new_role": pc.if_else(kept, role, names)}).combine_chunks().to_batches()

    return run


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation alternate, one row per edit.

    Turns go by ``turn_col``, nulls first; those of one turn by role and text.  A turn's fault is
    the first that holds: ``blank``, ``duplicate`` (role and text occurred before) or ``truncated`` (does
    not end with ``.``, ``!`` or ``?``).  Blank and duplicate turns are deleted.  Equal role and fault
    symbols in a row form a run, which is passed by binary powers of its min-plus transition;
    the choices are then unrolled.  Of equally cheap edits, those whose letters sort first win.

    A conversation may be of any length: its turns are spread over range partitions, of which
    each gives the costs from state to state, and these few numbers fix the states at the
    borders.  ``turns`` is read twice and must be the same each time.

    Returns ``id``, ``place`` (order of the edits within a conversation), ``turn``, ``role``, ``text``, ``fault``,
    ``edit`` and ``new_role``; inserted turns have only the last two, deleted ones no new role.  A
    null role or text counts as empty.  Rows without an id belong to no conversation and are
    left out.  No rows give no edits.
    """
    spark = turns.sparkSession
    ship_library(spark)
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    same = F.struct("id", "role", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")).alias("same")
    order = F.struct("turn")    # as a field, null is the least turn
    repeated = staged(rows.select(same, order.alias("at")).groupBy("same").agg(F.min("at").alias("first"), F.max("at").alias("last"))
                      .where("first < last").drop("last"))
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = (F.when(end == "", 3).when(order > F.col("first"), 2).when(~end.isin(".", "!", "?"), 1).otherwise(0))
    initial = F.instr(F.lit(_ROLES[:3]), F.left("role", F.lit(1))) - 1
    marked = rows.withColumn("same", same).join(repeated, "same", "left").select(
        "id", "turn", "role", "text", fault.alias("fault"),
        F.when((F.col("role") == "") | (initial < 0), 3).otherwise(initial).alias("initial"),
        F.xxhash64("turn", "same").alias("key"), F.xxhash64(F.lit(1), "turn", "same").alias("key2"))
    # The random number splits up equal rows, should there be very many.
    numbered = number_rows(marked.withColumns({"_opening": F.left("text", F.lit(64)), "_any": F.rand(1)}),
                           "id", "turn", "role", "_opening", "key", "_any").drop("_opening", "_any")

    # One row per partition; a conversation on a border is found in two or more of them.
    edges = (numbered.groupBy(F.spark_partition_id().alias("part"))
             .agg(F.min("id").alias("low"), F.max("id").alias("high"), F.max_by(F.struct("key", "key2"), "row_number").alias("keys"))
             .orderBy("part").collect())
    previous = {b["part"]: tuple(a["keys"]) for a, b in pairwise(edges)}
    split = {a["high"] for a, b in pairwise(edges) if a["high"] == b["low"]}
    first, after, unfinished = {}, {}, set()
    if split:
        stretches: dict = {}
        some = numbered.where(F.col("id").isin(split))
        result = "part int, id long, found array<long>"
        for r in sorted(some.mapInArrow(_transitions(previous), result).collect()):
            stretches.setdefault(r["id"], []).append((r["part"], np.array(r["found"]).reshape(4, 4)))
        for name, found in stretches.items():
            costs = np.array(_AT_END)[:, None]
            for part, matrix in reversed(found):
                after[part, name] = tuple((costs[:, 0] - costs.min()).tolist())
                costs = _then(matrix, costs)
            unfinished |= {(part, name) for part, _ in found[:-1]}
        ends = {(r["part"], r["id"]): r["found"]
                for r in some.mapInArrow(_transitions(previous, after), result).collect()}
        for name, found in stretches.items():
            state = 0
            for part, _ in found:
                first[part, name] = state
                state = ends[part, name][state]
    kind = "id long, place long, turn long, role string, text string, edit string, fault string, new_role string"
    return numbered.mapInArrow(_edit_rows(previous, first, after, unfinished), kind)


class _Summary:
    """Figures of one conversation, from its edits in order."""

    def __init__(self):
        self.counts = dict.fromkeys(FAULTS[1:], 0)
        self.audit, self.cost, self.illegal, self.turns = [], 0, 0, 0
        self.least = self.turn = self.role = None
        self.lines, self.digest = 0, hashlib.sha256()

    def add(self, edit: str, fault: str | None, turn: int | None, initial: str | None, line: str | None):
        self.audit.append(edit)
        self.cost += {"K": 0, "D": DELETE, "R": REROLE, "I": INSERT}[edit]
        if edit != "I":
            self.counts[fault] = self.counts.get(fault, 0) + 1
            self.cost += TRUNCATED * (fault == "truncated" and edit != "D")
            self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
            self.role = initial
            if turn is not None and turn != self.turn:
                self.least, self.turn, self.turns = turn if self.least is None else self.least, turn, self.turns + 1
        if line is not None:
            self.digest.update(("\n" * (self.lines > 0) + line).encode())
            self.lines += 1

    def row(self, name: int) -> dict:
        gaps = 0 if self.turn is None else self.turn - self.least + 1 - self.turns
        return {"id": name, "gaps": gaps, **{c: self.counts[c] for c in reversed(FAULTS[1:])}, "illegal": self.illegal,
                "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


_SUMMARY = ("id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, repaired_sha256 string")


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, summary = None, None
    for batch in batches:
        done = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("id", "edit", "fault", "turn", "initial", "line"))):
            if row[0] != name:
                done += [summary.row(name)] if summary else []
                name, summary = row[0], _Summary()
            summary.add(*row[1:])
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if summary:
        yield pa.RecordBatch.from_pylist([summary.row(name)])


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, its edits and a digest.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbouring
    turns whose roles may not follow each other, ``audit`` joins the edits' letters and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.  A digest needs the lines in
    order, so each conversation streams through one task, which holds only its edits' letters.
    """
    ship_library(edits.sparkSession)
    return (edits.select("id", "place", "edit", "fault", "turn", F.left("role", F.lit(1)).alias("initial"),
                         F.when(F.col("edit") != "D", F.concat("new_role", F.lit(":"), F.coalesce("text", F.lit("")))).alias("line"))
            .repartition("id").sortWithinPartitions("id", "place").mapInArrow(_summarise, _SUMMARY))
