"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A conversation should be an optional system turn and then pairs of a user and an assistant
turn. An LR parser for that grammar reads the turns and, besides reading a turn as it is, may
delete it, give it another role, or insert a turn before it. All ways are followed at once. Their
stacks share their lower parts, and of equal stacks only the cheapest way goes on.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

ROLES = {"s": "system", "u": "user", "a": "assistant"}

# The LR automaton of: talk = nothing | pairs | s pairs; pairs = u a | pairs u a.
START, SYSTEM, USER, ASSISTANT, PAIRS, SYSTEM_PAIRS, NEXT_USER, NEXT_ASSISTANT = range(8)
SHIFT = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (PAIRS, "u"): NEXT_USER,
    (SYSTEM_PAIRS, "u"): NEXT_USER,
    (NEXT_USER, "a"): NEXT_ASSISTANT,
}
#: Symbols that a complete right-hand side takes off the stack; all become ``pairs``.
REDUCE = {ASSISTANT: 2, NEXT_ASSISTANT: 3}
GO_TO_PAIRS = {START: PAIRS, SYSTEM: SYSTEM_PAIRS}
ACCEPTED = {START, PAIRS, SYSTEM_PAIRS}

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF_COST = 5

BLANK, DUPLICATE, CUT_OFF, SOUND = "bdcs"
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Turns after which the edits that all ways have in common are put aside.
SETTLE = 256

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
TURNS = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
#: Conversations handed to Spark at a time.
BATCH_ROWS = 1000

# A stack is its top state and the stack below it.
Stack = tuple[int, "Stack | None"]


@cache
def read(stack: Stack, role: str) -> Stack | None:
    """The stack after a turn of this role, fully reduced, or None if the grammar has none here."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        for _ in range(REDUCE[state]):
            stack = stack[1]
        stack = (GO_TO_PAIRS[stack[0]], stack)
    return stack


def cheapest_edits(turns: Sequence[tuple[str, str]]) -> tuple[int, str]:
    """(cost, edits) that make turns, each an initial of its role and a fault, a legal conversation.

    Of equally cheap ways, the one whose edits come first as text is taken.
    """
    settled, ways = [], {}

    def offer(found: dict, stack: Stack | None, cost: int, edits: str) -> bool:
        better = stack is not None and (stack not in found or (cost, edits) < found[stack])
        if better:
            found[stack] = cost, edits
        return better

    def with_insertions(found: dict) -> dict:
        waiting = list(found)
        while waiting:
            stack = waiting.pop()
            cost, edits = found[stack]
            for role in "ua":
                longer = read(stack, role)
                if offer(found, longer, cost + COST[INSERT], edits + INSERT):
                    waiting.append(longer)
        return found

    ways = with_insertions({(START, None): (0, "")})
    for k, (role, fault) in enumerate(turns, 1):
        found = {}
        extra = CUT_OFF_COST if fault == CUT_OFF else 0
        for stack, (cost, edits) in ways.items():
            offer(found, stack, cost + COST[DELETE], edits + DELETE)
            if fault not in (BLANK, DUPLICATE):
                offer(found, read(stack, role), cost + COST[KEEP] + extra, edits + KEEP)
                for other in "ua":
                    offer(found, read(stack, other), cost + COST[REROLE] + extra, edits + REROLE)
        ways = with_insertions(found)
        if k % SETTLE == 0:
            common = os.path.commonprefix([x for _, x in ways.values()])
            settled.append(common)
            ways = {stack: (cost, x[len(common) :]) for stack, (cost, x) in ways.items()}
    cost, edits = min(way for stack, way in ways.items() if stack[0] in ACCEPTED)
    return cost, "".join([*settled, edits])


#: Short conversations often have the same roles and faults.
SHORT = 12
edits_of_short = lru_cache(100_000)(cheapest_edits)


def edited(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The turns (role, text) after their edits."""
    kept, left, stack = [], iter(turns), (START, None)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        initial = role[:1] if edit == KEEP else "a" if read(stack, "a") else "u"
        stack = read(stack, initial)
        kept.append({"role": role if edit == KEEP else ROLES[initial], "text": text})
    return kept


def repair(turns: list[tuple[int | None, str | None, str | None]]) -> dict:
    """The row of ``repair_conversations`` for one conversation's turns in order."""
    said, faults, seen = [(role or "", text or "") for _, role, text in turns], [], set()
    for turn in said:
        end = turn[1].rstrip(WHITE_SPACE)
        faults.append(BLANK if not end else DUPLICATE if turn in seen else SOUND if end[-1] in ".!?" else CUT_OFF)
        seen.add(turn)
    roles = [role[:1] for role, _ in said]
    cost, edits = (edits_of_short if len(said) <= SHORT else cheapest_edits)(tuple(zip(roles, faults)))
    numbers = {x for x, _, _ in turns if x is not None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(CUT_OFF),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        "cost": cost,
        "audit": edits,
        "repaired": edited(said, edits),
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with the cheapest repair of its turns (``turn``, ``role``, ``text``).

    A turn is blank, or repeats an earlier turn's role and text, or is truncated if it doesn't end
    in ``.``, ``!`` or ``?``; the first that holds counts. Deleting a turn costs 2, another role 1,
    an inserted turn without text 5 and leaving a truncated turn in 5; blank and repeated turns
    have to go. ``audit`` has the edits' initials (Keep, Rerole, Delete, Insert), ``repaired``
    the turns that remain. ``gaps`` counts turn numbers that are missing, ``illegal`` neighbouring
    roles that may not follow each other.

    Turns are taken by number, those without one first, and by role and text where numbers are
    equal. A NULL or unknown role has to be changed or its turn deleted; a NULL text is blank.
    Turns without a ``conv_id`` form one conversation. Other columns are ignored. A conversation
    is read by one task and becomes one row, so it has to fit in memory.
    """
    columns = ["conv_id", "turn", "role", "text"]
    own_id = pa.field("conv_id", to_arrow_type(turns.schema["conv_id"].dataType))
    schema = pa.schema([own_id, *((x, pa.int64()) for x in COUNTS), ("audit", pa.string()), ("repaired", TURNS)])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(x.to_pylist() for x in batch.columns)))
        found = ({"conv_id": key, **repair([x[1:] for x in own])} for key, own in groupby(rows, itemgetter(0)))
        while some := list(islice(found, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(some, schema)

    ordered = turns.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)
    return ordered.mapInArrow(repaired, from_arrow_schema(schema))
