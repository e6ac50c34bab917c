"""Repair conversations, so that after an optional system turn user and assistant take turns.

Every conversation is written as a signature with one symbol per turn. Signatures that end
alike share the automaton nodes of that end, so each ending is solved once for all conversations.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molforge.llm.joins import broadcast_if_small, stored
from molforge.session import ship_package

#: What each edit of a turn costs: keep it, change its role, delete it, insert an empty one before it.
KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
#: Added for every truncated turn that stays.
TRUNCATED = 5

_INK = re.compile(r"[^\x20\x09-\x0D]")
_LAST_INK = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
#: States of the grammar (s?(ua)+)?: nothing yet, after the system turn, after a user, after an assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state that the next user or assistant turn leads to.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_NEVER = 1 << 60
_SIGNATURE = pa.struct([("signature", pa.string()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64())])
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def describe(turns: list[dict]) -> dict:
    """The signature of a conversation, and how many turns have each fault.

    A turn's symbol is ``x`` if it must go, because it is blank or says again what the same role said
    before. Otherwise it is the first letter of its role (``o`` for other roles), as a capital if the turn is truncated.
    """
    symbols, seen = [], set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        said = turn["role"], turn["text"]
        last = _LAST_INK.search(said[1][-200:]) or _LAST_INK.search(said[1])
        symbol = said[0][:1] if said[0][:1] in ("s", "u", "a") else "o"
        if last is None:
            faults["blank"] += 1
            symbol = "x"
        elif said in seen:
            faults["duplicate"] += 1
            symbol = "x"
        elif last[1] not in ".!?":
            faults["truncated"] += 1
            symbol = symbol.upper()
        seen.add(said)
        symbols.append(symbol)
    initials = [turn["role"][:1] for turn in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return {"signature": "".join(symbols), **faults, "illegal": illegal}


class _Node:
    """One ending of signatures: for each state of the grammar the least cost from here on, and the
    first edit on the way. Of equally cheap ways, the one whose edits sort first wins; as all edits
    possible in a state have different letters, the first letter decides."""

    __slots__ = ("symbol", "cost", "edit")

    def __init__(self, symbol: str, after: _Node | None):
        ways = []
        for state in range(4):
            options = []
            if after is None:
                options.append((0 if state in (_START, _ASSISTANT) else _NEVER, ""))
            else:
                options.append((DELETE + after.cost[state], "D"))
                if symbol != "x":
                    extra = TRUNCATED if symbol.isupper() else 0
                    kept = _kept(symbol, state)
                    if kept is not None:
                        options.append((KEEP + extra + after.cost[kept], "K"))
                    options.append((REROLE + extra + after.cost[_NEXT[state]], "R"))
            ways.append(min(options))
        first = list(ways)
        for state in (_USER, _ASSISTANT):  # a third insertion in a row never pays
            ways[state] = min(first[state], (INSERT + first[_NEXT[state]][0], "I"))
        for state in (_START, _SYSTEM):
            ways[state] = min(first[state], (INSERT + ways[_USER][0], "I"))
        self.symbol = symbol
        self.cost = tuple(cost for cost, _ in ways)
        self.edit = tuple(edit for _, edit in ways)


def _kept(symbol: str, state: int) -> int | None:
    """The state after keeping a turn, or None where its role can't stand."""
    role = symbol.lower()
    if role == "s":
        return _SYSTEM if state == _START else None
    goal = _NEXT[state]
    return goal if role == _ROLES[goal][0] else None


class SharedEndings:
    """Cheapest repairs for signatures that come written backwards and sorted.

    As they are sorted, signatures with the same ending follow each other. Only the nodes
    of the present one are in memory, and every node is made once.
    """

    def __init__(self):
        self._path, self._previous = [_Node("", None)], ""

    def repair(self, backward: str) -> tuple[int, str]:
        """Cost and edits of one signature."""
        same = len(os.path.commonprefix([backward, self._previous]))
        path, self._previous = self._path, backward
        del path[same + 1:]
        for symbol in backward[same:]:
            path.append(_Node(symbol, path[-1]))
        edits, state, left = [], _START, len(backward)
        while edit := path[left].edit[state]:
            edits.append(edit)
            if edit == "K":
                state = _kept(path[left].symbol, state)
            elif edit != "D":
                state = _NEXT[state]
            left -= edit != "I"
        return path[-1].cost[_START], "".join(edits)


def apply_edits(turns: list[dict], edits: str) -> list[dict]:
    """The conversation after its edits."""
    rest, repaired, state = iter(turns), [], _START
    for edit in edits:
        turn = {"text": ""} if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit == "K":
            state = _kept(turn["role"][:1], state)
            repaired.append({"role": turn["role"], "text": turn["text"]})
        else:
            state = _NEXT[state]
            repaired.append({"role": _ROLES[state], "text": turn["text"]})
    return repaired


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``), with the cheapest repair.

    Columns: ``gaps`` (numbers missing between the first and last turn), ``blank``, ``duplicate``, ``truncated``
    and ``illegal`` (neighbours whose roles can't follow each other), ``cost``, ``audit`` (a letter per edit: K,
    R, D, I) and ``repaired``, the turns after the edits. Turns are taken by number, nulls first, then by role and
    text. A null role or text counts as one space; a null ``conv_id`` is a conversation like any other. A conversation
    is held in one row, so each must fit in memory.
    """
    spark = rows.sparkSession
    ship_package(spark)

    def describe_all(column: pa.Array) -> pa.Array:
        return pa.array([describe(turns) for turns in column.to_pylist()], _SIGNATURE)

    def solve(batches):
        endings = SharedEndings()
        for batch in batches:
            found = [endings.repair(backward) for backward in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())],
                                             ["backward", "cost", "audit"])

    def edit_all(turns: pa.Array, audits: pa.Array) -> pa.Array:
        return pa.array([apply_edits(t, a) for t, a in zip(turns.to_pylist(), audits.to_pylist())], _TURNS)

    said = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    description = F.arrow_udf(describe_all, "struct<signature:string,blank:long,duplicate:long,truncated:long,illegal:long>")
    numbers = F.filter(F.col("turns.turn"), lambda t: t.isNotNull())
    gaps = F.when(F.size(numbers) > 0, F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))).otherwise(0)
    described = stored(whole.withColumn("d", description("turns")).select("conv_id", "turns", gaps.cast("long").alias("gaps"), "d.*")
                       .withColumn("backward", F.reverse("signature")).drop("signature"))
    repairs = stored(described.select("backward").distinct().repartitionByRange("backward").sortWithinPartitions("backward")
                     .mapInArrow(solve, "backward string, cost long, audit string"))
    edited = F.arrow_udf(edit_all, "array<struct<role:string,text:string>>")
    return described.join(broadcast_if_small(repairs), "backward").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", edited("turns", "audit").alias("repaired"))
