"""Repairing the turns of conversations with as few edits as possible.

A sound conversation has an optional system turn and then user and assistant
turns in alternation, ending with the assistant. Each turn can be kept, given
the other role or deleted, and empty turns can be inserted; the cheapest edits
follow from the costs of going on from each state, worked out from the last
turn to the first. These costs are stored at checkpoints only, one for each
square root of the number of turns. Walking forward, each block between two
checkpoints is worked out again, and of equally cheap edits the one that comes
first in ASCII is taken.

Conversations of any length are split: all turns are sorted together, a task
handles the stretch it gets, and only the few conversations that run across two
stretches need more. For these, every possible set of costs at the border is
tried, and the right one is picked once all stretches are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import isqrt

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpflow.llm.staging import staged
from corpflow.llm.words import small_batches

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_SHORT = 1
FAULTS = ("", "truncated", "duplicate", "blank")
INITIALS = ("s", "u", "a")
LEGAL_PAIRS = {"su", "ua", "au"}
WHITE = " \t\n\x0b\x0c\r"

# The state is the last role that stands: none yet, system, user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
_DUE = (USER, USER, ASSISTANT, USER)
_AT_END = (0, 2 * COST[INSERT], COST[INSERT], 0)
_ROWS_OUT = ("conv_id", "turn", "old_role", "fault", "edit", "role", "text")


@cache
def _choices(code: int, state: int) -> list[tuple[str, int, int]]:
    """The edits that a turn allows in a state, in ASCII order: its initial, what it costs, and the next state."""
    initial, fault = INITIALS[code // 4:code // 4 + 1], FAULTS[code % 4]
    found = [(DELETE, COST[DELETE], state)]
    if fault in ("", "truncated"):
        extra = CUT_SHORT * (fault == "truncated")
        if initial == ("s",) and state == NOTHING:
            found.append((KEEP, extra, SYSTEM))
        elif initial and initial[0] == ROLES[_DUE[state]][0]:
            found.append((KEEP, extra, _DUE[state]))
        found.append((REROLE, COST[REROLE] + extra, _DUE[state]))
    return found


@cache
def _before(code: int, after: tuple) -> tuple[tuple, int]:
    """The costs before a turn, from those after it: less their minimum, and that minimum."""
    costs = [min(cost + after[then] for _, cost, then in _choices(code, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, COST[INSERT] + costs[_DUE[state]]) for state, cost in enumerate(costs)]
    return tuple(cost - min(costs) for cost in costs), min(costs)


@cache
def _edit(code: int, state: int, after: tuple) -> tuple[str, int]:
    """The first of the cheapest edits up to and with a turn, and the state they lead to."""
    costs, least = _before(code, after)
    options = [(name, then) for name, cost, then in _choices(code, state) if cost + after[then] == costs[state] + least]
    if COST[INSERT] + costs[_DUE[state]] == costs[state]:
        options.append((INSERT, _DUE[state]))
    name, then = min(options)
    if name != INSERT:
        return name, then
    more, end = _edit(code, then, after)
    return name + more, end


@cache
def _borders() -> list[tuple]:
    """All sets of costs that can stand between two turns."""
    found, new = {_AT_END}, [_AT_END]
    while new:
        new = list({_before(code, after)[0] for code in range(16) for after in new} - found)
        found.update(new)
    return sorted(found)


def tight_edits(codes: bytes, state: int = NOTHING, after: tuple = _AT_END, last: bool = True) -> tuple[str, int]:
    """The cheapest edits of a stretch of turns (see ``_code``) as initials, and the state after them."""
    size = isqrt(len(codes)) + 1
    marks, costs = {}, after
    for k in range(len(codes) - 1, -1, -1):
        if k == len(codes) - 1 or (k + 1) % size == 0:
            marks[k // size] = costs
        costs = _before(codes[k], costs)[0]
    edits = []
    for block in range(len(marks)):
        part, behind = codes[block * size:(block + 1) * size], [marks[block]]
        for code in reversed(part[1:]):
            behind.append(_before(code, behind[-1])[0])
        for code in part:
            names, state = _edit(code, state, behind.pop())
            edits.append(names)
    while last and state in (SYSTEM, USER):
        edits.append(INSERT)
        state = _DUE[state]
    return "".join(edits), state


def _code(first: Column) -> Column:
    """A turn as one number: four times its role's initial (s, u, a, other) plus its first fault."""
    core = F.rtrim("text", F.lit(WHITE))
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, INITIALS)), F.substring("role", 1, 1)), F.lit(0))
    fault = (F.when(core == "", 3).when(~first, 2).when(F.right(core, F.lit(1)).isin(*".!?"), 0).otherwise(1))
    return (F.when(initial == 0, len(INITIALS)).otherwise(initial - 1) * 4 + fault).cast("int")


def _order(text: str | Column = "text") -> list[Column]:
    """The order of a conversation's turns; of those with the same number, by role and text (its start, then its hash)."""
    return [F.col("conv_id"), F.col("turn"), F.col("role"), F.substring(text, 1, 100), F.sha2(text, 256)]


def _clean(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")))


def _stretches(turns: DataFrame) -> DataFrame:
    """The codes of all turns in order, one row for each conversation and task: ``conv_id``, ``stretch``, ``codes``.

    Equal rows are counted before they are compared, so repeats stay cheap.
    """
    names = ["conv_id", "turn", "role", "start", "hash"]
    slim = turns.select(*(c.alias(name) for c, name in zip(_order(), names, strict=True)), _code(F.lit(True)).alias("code"))
    counted = slim.groupBy(*names, "code").agg(F.count(F.lit(1)).alias("n"))
    firsts = counted.groupBy("conv_id", "role", "hash").agg(F.min(F.struct("turn")).alias("t"))
    firsts = firsts.select("conv_id", "role", "hash", "t.turn", F.lit(True)).toDF("a", "b", "c", "d", "first")
    same = [F.col(name).eqNullSafe(F.col(own)) for name, own in (("conv_id", "a"), ("role", "b"), ("hash", "c"), ("turn", "d"))]
    marked = counted.join(firsts, same, "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, open_one = TaskContext.get().partitionId(), []

        def rows(found: list[tuple[int | None, bytearray]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "conv_id": pa.array([conv_id for conv_id, _ in found], pa.int64()),
                "stretch": pa.array([task] * len(found), pa.int32()),
                "codes": pa.array([bytes(codes) for _, codes in found], pa.binary())})

        for batch in batches:
            for conv_id, code, n, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not open_one or open_one[-1][0] != conv_id:
                    open_one.append((conv_id, bytearray()))
                again = code if FAULTS[code % 4] == "blank" else code // 4 * 4 + FAULTS.index("duplicate")
                open_one[-1][1].extend(bytes([code if first else again]) + bytes([again]) * (n - 1))
            yield rows(open_one[:-1])
            open_one = open_one[-1:]
        yield rows(open_one)

    ordered = marked.repartitionByRange(*names).sortWithinPartitions(*names)
    return staged(ordered.select("conv_id", "code", "n", "first").mapInArrow(write, "conv_id long, stretch int, codes binary"))


def _joints(stretches: DataFrame) -> dict[tuple, tuple]:
    """For each stretch of a conversation that has several: its first state, the costs after it, and whether it is the last.

    Only conversations at the border of two tasks have several, so there are at most two such stretches a task.
    """
    split = stretches.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("conv_id").alias("split"))
    shared = stretches.join(F.broadcast(split), F.col("conv_id").eqNullSafe(F.col("split")), "left_semi")

    def try_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, stretch, codes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                before, ends = [], []
                for after in _borders():
                    ends.append([tight_edits(codes, state, after, last=False)[1] for state in range(4)])
                    for code in reversed(codes):
                        after = _before(code, after)[0]
                    before.append(_borders().index(after))
                yield pa.RecordBatch.from_pydict({
                    "conv_id": pa.array([conv_id], pa.int64()), "stretch": pa.array([stretch], pa.int32()),
                    "before": pa.array([before], pa.list_(pa.int32())), "ends": pa.array([ends], pa.list_(pa.list_(pa.int32())))})

    tried: dict[int | None, list] = {}
    for row in shared.mapInArrow(try_all, "conv_id long, stretch int, before array<int>, ends array<array<int>>").collect():
        tried.setdefault(row["conv_id"], []).append(row)
    joints = {}
    for conv_id, rows in tried.items():
        rows.sort(key=lambda row: row["stretch"])
        afters = [_borders().index(_AT_END)]
        for row in reversed(rows[1:]):
            afters.append(row["before"][afters[-1]])
        state = NOTHING
        for row, after in zip(rows, reversed(afters), strict=True):
            joints[conv_id, row["stretch"]] = (state, _borders()[after], row is rows[-1])
            state = row["ends"][after][state]
    return joints


def repair(conversations: DataFrame) -> DataFrame:
    """All turns with what becomes of them, and those put in between.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text
    counts as one space, turns without a number come first, and other columns
    are left out. Returns, in order and with each conversation whole in one
    partition: ``conv_id``, ``turn``, ``old_role``, ``fault`` (blank, duplicate,
    truncated or empty), ``edit`` (K keep, R give the other role, D delete,
    I insert), and the repaired ``role`` and ``text`` (null if deleted; an
    inserted turn has no number or old role, and an empty text). No rows give
    no rows. A conversation's texts stream through one task, batch by batch.
    """
    turns = _clean(conversations)
    stretches = _stretches(turns)
    joints = stretches.sparkSession.sparkContext.broadcast(_joints(stretches))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = [tight_edits(codes, *joints.value.get((conv_id, stretch), ()))[0]
                     for conv_id, stretch, codes in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, pa.string())], ["conv_id", "stretch", "codes", "edits"])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, codes, edits, state = None, iter(()), iter(()), NOTHING
        for batch in small_batches(batches, "text"):
            out: list[tuple] = []
            for conv_id, stretch, new_codes, new_edits, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != [conv_id]:
                    now, codes, edits, state = [conv_id], bytearray(), [], NOTHING
                    at = place = 0
                if stretch is not None:
                    codes += new_codes
                    edits.append(new_edits)
                    continue
                if isinstance(edits, list):
                    edits = "".join(edits)
                while edits[place] == INSERT:
                    state, place = _DUE[state], place + 1
                    out.append((conv_id, None, None, "", INSERT, ROLES[state], ""))
                edit, fault = edits[place], FAULTS[codes[at] % 4]
                at, place = at + 1, place + 1
                if edit == DELETE:
                    out.append((conv_id, turn, role, fault, edit, None, None))
                else:
                    state = SYSTEM if edit == KEEP and role[0] == "s" else _DUE[state]
                    out.append((conv_id, turn, role, fault, edit, role if edit == KEEP else ROLES[state], text))
                while at == len(codes) and place < len(edits):
                    state, place = _DUE[state], place + 1
                    out.append((conv_id, None, None, "", INSERT, ROLES[state], ""))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64() if name in ("conv_id", "turn") else pa.string())
                                                  for name, values in zip(_ROWS_OUT, zip(*out, strict=True), strict=True)], _ROWS_OUT)

    audits = stretches.mapInArrow(walk, "conv_id long, stretch int, codes binary, edits string")
    both = audits.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", F.col("stretch").asc_nulls_last(), *_order()[1:])
    return both.mapInArrow(apply, "conv_id long, turn long, old_role string, fault string, edit string, role string, text string")


def repair_reports(conversations: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``: its faults, the edits and their cost, and a digest of the result.

    ``gaps`` are turn numbers missing between the first and the last,
    ``illegal`` pairs of neighbours whose roles can't follow each other, and
    ``repaired_sha256`` covers the repaired turns as ``role:text`` lines.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    columns = pa.schema([*((name, pa.int64()) for name in ("conv_id", *counts)), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, found = None, {}

        def done() -> dict:
            gaps = found["last"] - found["first"] + 1 - found["turns"] if found["turns"] else 0
            return {"conv_id": now[0], **{name: found[name] for name in counts}, "gaps": gaps, "audit": "".join(found["audit"]),
                    "repaired_sha256": found["sha"].hexdigest()}

        for batch in batches:
            reports = []
            for conv_id, turn, old, fault, edit, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != [conv_id]:
                    reports += [done()] if now else []
                    now = [conv_id]
                    found = {**dict.fromkeys((*counts, "turns", "first"), 0), "last": None, "initial": None, "audit": [],
                             "lines": 0, "sha": hashlib.sha256()}
                found["audit"].append(edit)
                found["cost"] += COST[edit] + CUT_SHORT * (fault == "truncated" and edit != DELETE)
                if edit != INSERT:
                    if fault:
                        found[fault] += 1
                    found["illegal"] += found["initial"] is not None and found["initial"] + old[:1] not in LEGAL_PAIRS
                    found["initial"] = old[:1]
                    if turn is not None and turn != found["last"]:
                        found["first"] = found["first"] if found["turns"] else turn
                        found["turns"], found["last"] = found["turns"] + 1, turn
                if edit != DELETE:
                    found["sha"].update(f"{chr(10) * (found['lines'] > 0)}{role}:{text}".encode())
                    found["lines"] += 1
            yield pa.RecordBatch.from_pylist(reports, columns)
        if now:
            yield pa.RecordBatch.from_pylist([done()], columns)

    names = ", ".join(f"{name} long" for name in ("conv_id", *counts))
    return repair(conversations).mapInArrow(report, f"{names}, audit string, repaired_sha256 string")
