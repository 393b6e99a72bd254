"""Repair of conversations in which turns are lost, empty, repeated, cut off or said by the wrong side.

A sound conversation may begin with a system turn, and then goes from user to assistant and back,
ending with the assistant. The cheapest edits that make one sound are a shortest path through a
lattice: its nodes are the places between turns, each with who spoke last, and its arcs keep a turn,
give it another role, delete it, or insert an empty one.

The path is found by Bertsekas's auction algorithm. Every node has a price, a lower bound of its
distance to the end. A path grows from its origin along the arc that is cheapest in cost and price.
Where even that arc is dearer than the node's price, the price rises to it and the path is cut back by one
node. Origins are taken from the last turn to the first, so a path only has to reach the next turn,
whose prices have converged. Arcs whose cost equals the fall in price are tight: every cheapest
path consists of them, and following the first letter in alphabetical order gives the first of the
cheapest edit lists.

Only differences of prices matter, and between the four nodes of a place few combinations of them
exist. So the auction is held once for each combination and kind of turn, and its results are tables. With
them a long conversation is repaired in parts: each part says how it would turn any prices after
it into prices before it, and the parts' answers are put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsmith.session import ensure_checkpoint_dir
from barsmith.llm.staging import stage

#: Costs of edits; keeping a turn is free, and any kept turn that is cut off costs ``CUT_OFF`` more.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

_COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
_BATCH_ROWS = 1 << 13

#: Who spoke last: nobody, the system, the user, the assistant. A conversation may end at the first and last.
_NOBODY, _SYSTEM, _USER, _ASSISTANT = range(4)
_SOUND_ENDS = (_NOBODY, _ASSISTANT)
#: Who speaks when a user's or assistant's turn follows.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_KEPT = {"s": {_NOBODY: _SYSTEM}, "u": {_NOBODY: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
#: Kinds of turn: the role's initial or another, whole or cut off; and the end.
_INITIALS = "sua"
_END = 8


def _arcs(kind: int, node: int) -> list[tuple[str, int, bool, int]]:
    """Edits open at a node: letter, cost, whether they lead past the turn, and the node they lead to."""
    arcs = [("I", INSERT, False, _NEXT[node])]
    if kind == _END:
        return arcs + [("", 0, True, 0)] * (node in _SOUND_ENDS)
    initial, cut = divmod(kind, 2)
    arcs += [("D", DELETE, True, node), ("R", REROLE + cut * CUT_OFF, True, _NEXT[node])]
    kept = _KEPT.get(_INITIALS[initial : initial + 1], {})
    return arcs + ([("K", cut * CUT_OFF, True, kept[node])] if node in kept else [])


def auction(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Prices of the four nodes before a turn, from the converged prices ``after`` it."""
    prices = [min(after)] * 4
    for origin in range(4):
        path = [origin]
        while True:
            node = path[-1]
            best, past, head = min((cost + (after if past else prices)[head], past, head) for _, cost, past, head in _arcs(kind, node))
            if prices[node] < best:
                prices[node] = best
                path = path[:-1] or path
            elif past:
                break
            else:
                path.append(head)
    return tuple(prices)


def _trace(kind: int, prices: tuple[int, ...], after: tuple[int, ...], node: int) -> tuple[str, int]:
    """Letters of the tight arcs from a node past the turn, first in alphabetical order, and where they end."""
    letters = ""
    while True:
        letter, past, head = min((letter, past, head) for letter, cost, past, head in _arcs(kind, node) if cost + (after if past else prices)[head] == prices[node])
        letters, node = letters + letter, head
        if past:
            return letters, node


@dataclass
class Lattice:
    """Auction results by kind of turn and number of the prices after it: number of the prices before
    it; and by node before it also the edits and the node after it. ``last`` is the number of the prices before the end."""

    before: list[list[int]]
    edits: list[list[list[str]]]
    nodes: list[list[list[int]]]
    last: int


def solve_lattice() -> Lattice:
    """Hold the auction for all prices that can occur."""

    def level(prices: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(p - min(prices) for p in prices)

    end = auction(_END, (0, 0, 0, 0))
    known = {(0, 0, 0, 0): 0, level(end): 1}
    found: dict[tuple[int, int], tuple[int, list[tuple[str, int]]]] = {(_END, 0): (1, [_trace(_END, end, (0, 0, 0, 0), node) for node in range(4)])}
    todo = list(known)
    while todo:
        after = todo.pop()
        for kind in range(_END):
            prices = auction(kind, after)
            if level(prices) not in known:
                known[level(prices)] = len(known)
                todo.append(level(prices))
            found[kind, known[after]] = known[level(prices)], [_trace(kind, prices, after, node) for node in range(4)]
    nothing = (0, [("", 0)] * 4)
    table = [[found.get((kind, k), nothing) for k in range(len(known))] for kind in range(_END + 1)]
    return Lattice(
        [[before for before, _ in row] for row in table], [[[e for e, _ in steps] for _, steps in row] for row in table],
        [[[n for _, n in steps] for _, steps in row] for row in table], 1,
    )


def _facts(turns: DataFrame) -> DataFrame:
    """Turns without their texts; equal ones are one row with their number, ``n``.

    ``id`` stands for the whole turn, ``said`` for its role and text in the conversation. ``fault`` is
    the first that holds of blank, duplicate and truncated; of equal turns only the first can be no duplicate.
    """
    last = F.regexp_extract(F.reverse("text"), "[^\\x20\\x09-\\x0D]", 0)
    said = F.unhex(F.md5(F.to_json(F.struct("conv_id", "role", "text")).cast("binary")))
    facts = turns.select(
        "conv_id", "turn", F.coalesce("turn", F.lit(-(1 << 63))).alias("at"), "role", F.substring("text", 1, 32).alias("begins"), "id", said.alias("said"),
        (F.coalesce(last, F.lit("")) == "").alias("blank"), (~F.coalesce(last, F.lit("")).isin(*".!?")).alias("cut"),
    ).groupBy("conv_id", "turn", "at", "role", "begins", "id", "said", "blank", "cut").agg(F.count("*").alias("n"))
    facts = stage(facts, "turns")
    # Both sides have each pair once, so a text that is said all the time lands in no single task.
    first = facts.groupBy("said").agg(F.min("at").alias("at")).withColumn("first", F.lit(True))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut"), "truncated")
    return facts.join(first, ["said", "at"], "left").withColumn("fault", fault).drop("said", "first", "blank", "cut")


def _read(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A part's turns, where its conversations begin (and the end), and the kind of each turn; -1 is to be deleted."""
    table = pa.Table.from_batches(list(batches), schema)
    codes = table["conv_id"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1], [True]))) if len(codes) else np.zeros(1, np.int64)
    kinds = [
        -1 if fault in ("blank", "duplicate") else 2 * (_INITIALS.find(role[0]) if role and role[0] in _INITIALS else 3) + (fault == "truncated")
        for role, fault in zip(table["role"].to_pylist(), table["fault"].to_pylist())
    ]
    return table, starts, np.array(kinds, np.int64)


def _answers(lattice: Lattice, kinds: np.ndarray) -> tuple[list[int], list[list[int]]]:
    """For any prices after a run of turns: the prices before it, and the node after it for each node before it."""
    before, nodes = np.array(lattice.before), np.array(lattice.nodes)
    prices = np.arange(before.shape[1])
    ends = np.tile(np.arange(4), (len(prices), 1))
    for kind in kinds[::-1]:
        if kind >= 0:
            ends = np.take_along_axis(ends, nodes[kind][prices], axis=1)
            prices = before[kind][prices]
    return prices.tolist(), ends.tolist()


def _joints(facts: DataFrame, lattice: Lattice) -> dict[tuple[int, bool], tuple[int, int, bool]]:
    """For the first (false) and last (true) conversation of each part, if it goes on in another part:
    number of the prices after the part, node before it, and whether the conversation ends in it."""
    schema = to_arrow_schema(facts.schema)
    answer = StructType.fromDDL("part long, first boolean, last boolean, name string, prices array<long>, nodes array<array<long>>")
    written = to_arrow_schema(answer)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, starts, kinds = _read(batches, schema)
        for k in {0, len(starts) - 2} if len(table) else ():
            prices, nodes = _answers(lattice, kinds[starts[k] : starts[k + 1]])
            name = table["conv_id"][int(starts[k])].as_py()
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "first": k == 0, "last": k == len(starts) - 2, "name": None if name is None else str(name), "prices": prices, "nodes": nodes}], written)

    parts = sorted(facts.mapInArrow(ends, answer).collect(), key=lambda r: (r["part"], r["last"]))
    joints: dict[tuple[int, bool], tuple[int, int, bool]] = {}
    while parts:
        run = [parts.pop(0)]
        while parts and run[-1]["last"] and parts[0]["first"] and parts[0]["name"] == run[-1]["name"] and parts[0]["part"] != run[-1]["part"]:
            run.append(parts.pop(0))
        after = [lattice.last]
        for piece in run[:0:-1]:
            after.append(piece["prices"][after[-1]])
        node = _NOBODY
        for piece, prices in zip(run, after[::-1]):
            for last in {not piece["first"], piece["last"]}:
                joints[piece["part"], last] = prices, node, piece is run[-1]
            node = piece["nodes"][prices][node]
    return joints


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound: one row for each edit.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns play no part. A conversation's turns are taken by
    ``turn`` (nulls first), then by role and by how the text begins. Blank turns, and those whose role and text came before, are
    deleted. The others are kept (K), given the role of user or assistant (R) or deleted (D), and
    empty turns of either are inserted (I). Of equally cheap lists of edits the first in alphabetical order is taken.

    Returns ``conv_id``, ``place`` (ascending within a conversation), ``edit``, ``new_role`` and ``text`` (null if deleted), ``n`` (equal
    turns that are deleted together, else 1), ``cost``, and the turn's own ``turn``, ``role`` and ``fault`` (blank, duplicate, truncated or null; all
    null if inserted). A null role fits no place, a null text is blank, turns without ``conv_id`` are one conversation, and an
    empty table gives an empty one. Long conversations are spread over tasks, texts and all.
    """
    spark = turns.sparkSession
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    turns = turns.withColumn("id", F.unhex(F.md5(F.to_json(F.struct("conv_id", "turn", "role", "text")).cast("binary"))))
    ensure_checkpoint_dir(spark)
    order = "conv_id", "at", "role", "begins", "id"
    facts = _facts(turns).repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    lattice = solve_lattice()
    joints = spark.sparkContext.broadcast(_joints(facts, lattice))
    read = to_arrow_schema(facts.schema)
    schema = StructType([facts.schema["conv_id"], *StructType.fromDDL("place long, edit string, new_role string, n long, cost long, turn long, role string, fault string, id binary")])
    written = to_arrow_schema(schema)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, starts, kinds = _read(batches, read)
        part, kinds, counts = TaskContext.get().partitionId(), kinds.tolist(), table["n"].to_pylist()
        faults = table["fault"].to_pylist()
        made: list[tuple[int, int | None, str, str | None, int, int, str | None]] = []
        for k, (first, end) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
            prices, node, closes = lattice.last, _NOBODY, True
            if k in (0, len(starts) - 2):
                prices, node, closes = joints.value[part, k != 0]
            after = [prices]
            for kind in reversed(kinds[first + 1 : end]):
                after.append(after[-1] if kind < 0 else lattice.before[kind][after[-1]])
            for at, prices in [*zip(range(first, end), reversed(after)), *[(None, 0)] * closes]:
                kind = _END if at is None else kinds[at]
                if kind < 0:
                    made.append((first, at, "D", None, counts[at], DELETE * counts[at], faults[at]))
                    continue
                for letter in lattice.edits[kind][prices][node]:
                    if letter in "IR":
                        node = _NEXT[node]
                    elif letter == "K":
                        node = _KEPT[_INITIALS[kind // 2]][node]
                    cost = _COSTS[letter] + (letter in "KR" and kind % 2 * CUT_OFF)
                    role = ("user" if node == _USER else "assistant") if letter in "IR" else None
                    made.append((first, None, letter, role, 1, cost, None) if letter == "I" else (first, at, letter, role, 1, cost, faults[at]))
                if at is not None and counts[at] > 1:
                    made.append((first, at, "D", None, counts[at] - 1, DELETE * (counts[at] - 1), "duplicate"))
        for k in range(0, len(made), _BATCH_ROWS):
            conversations, rows, *columns = zip(*made[k : k + _BATCH_ROWS])
            edits, roles, n, costs, own_faults = columns
            own = table.take(pa.array(rows, pa.int64()))
            arrays = [
                table["conv_id"].take(pa.array(conversations)), range((part << 40) + k, (part << 40) + k + len(rows)), edits, roles, n, costs,
                own["turn"], own["role"], own_faults, own["id"],
            ]
            yield pa.RecordBatch.from_arrays([a.combine_chunks().cast(t) if isinstance(a, pa.ChunkedArray) else pa.array(a, t) for a, t in zip(arrays, written.types)], schema=written)

    edits = facts.mapInArrow(edit, schema)
    # Inserted turns have no text to look for; names of their own keep them from meeting in one task.
    edits = edits.withColumn("id", F.coalesce("id", F.col("place").cast("string").cast("binary")))
    edits = edits.join(turns.groupBy("id").agg(F.first("text").alias("said")), "id", "left").drop("id")
    text = F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.col("said"))
    return edits.withColumn("new_role", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role"))).withColumn("text", text).drop("said")


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation in the result of ``repair_conversations``.

    ``gaps`` (turn numbers missing between the first and the last), the numbers of ``blank``, ``duplicate`` and ``truncated``
    turns, ``illegal`` (neighbouring turns whose roles do not follow each other), ``cost``, ``audit`` (the edits' letters), and
    ``repaired_sha256`` of the repaired turns, ``role:text`` each and joined by line ends. A digest takes its
    input in order, so a conversation's turns pass through one task; it holds one batch of them at a time.
    """
    schema = StructType([edits.schema["conv_id"], *StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")])
    written = to_arrow_schema(schema)
    names = "edit", "new_role", "text", "n", "cost", "turn", "role", "fault"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, now, done = None, None, []

        def close() -> None:
            gaps = now["last"] - now["first"] + 1 - now["turns"] if now["turns"] else 0
            counts = [now[k] for k in ("blank", "duplicate", "truncated", "illegal", "cost")]
            done.append([name, gaps, *counts, "".join(now["audit"]), now["digest"].hexdigest()])

        def out() -> pa.RecordBatch:
            rows = [pa.array(values, t) for values, t in zip(zip(*done), written.types)]
            done.clear()
            return pa.RecordBatch.from_arrays(rows, schema=written)

        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in range(batch.num_columns)]
            for conversation, edit, new_role, text, n, cost, turn, role, fault in zip(*columns):
                if now is None or conversation != name:
                    if now is not None:
                        close()
                    name = conversation
                    now = {"turns": 0, "first": None, "last": None, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0,
                           "audit": [], "digest": hashlib.sha256(), "said": None, "begun": False}
                now["cost"] += cost
                now["audit"].append(edit * n)
                if edit != "D":
                    now["digest"].update((("\n" if now["begun"] else "") + f"{new_role}:{text}").encode())
                    now["begun"] = True
                if edit == "I":
                    continue
                if fault:
                    now[fault] += n
                initial = (role or "")[:1]
                if now["said"] is not None:
                    now["illegal"] += now["said"] + initial not in ("su", "ua", "au")
                now["illegal"] += n - 1
                now["said"] = initial
                if turn is not None and turn != now["last"]:
                    now["turns"] += 1
                    now["first"] = turn if now["first"] is None else now["first"]
                    now["last"] = turn
            if len(done) >= _BATCH_ROWS:
                yield out()
        if now is not None:
            close()
        if done:
            yield out()

    ordered = edits.select("conv_id", "place", *names).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.drop("place").mapInArrow(run, schema)
