"""Cheapest repair of damaged conversations.

A repaired conversation may begin with one system turn, and then user and
assistant take turns and the assistant has the last word; or it has no turns.
Every turn is kept, given another role, or deleted, and empty turns may be
inserted.  Blank and repeated turns must go, and one that breaks off costs more
if it stays.

The repair is the lightest derivation of a goal item in a weighted hypergraph.
An item says that the turns up to some place are repaired and which role came
last.  Together with one way to treat the next piece it yields an item behind
that piece.  Items leave an agenda in order of their weight, the cost and then
the audit, a letter for each edit; both only grow along a derivation, so the
first weight an item leaves with is its least (Knuth, 1977).

A piece is a single turn or a whole stretch of turns.  So a conversation that
lies in several tasks is repaired stretch by stretch, for every role that may
have come before, and the stretches are put together by the same deduction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "KRDI"
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 3, 4, 3, 3
STRETCH_TURNS = 1024
_ROWS = 4096

# What came last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {
    (NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}
_NEW_TURN = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
_WHOLE = (NOTHING, ASSISTANT)
_LEGAL = {"su", "ua", "au"}

_WHITE = " \t\n\x0b\x0c\r"
_WAYS = "array<struct<start: int, state: int, cost: long, audit: string>>"
_FAULTS = ("blank", "duplicate", "truncated")
_STRETCH = f"blank long, duplicate long, truncated long, illegal long, turns long, first_turn long, last_turn long, first string, last string, ways {_WAYS}"

# The ways to treat a piece: the weight of getting from one last role to another.
Ways = dict[tuple[int, int], tuple[int, str]]


def turn_edits(initial: str, fault: str | None) -> Ways:
    """The ways to treat one turn, given the first letter of its role and its fault."""
    ways = {(state, state): (DELETE_COST, DELETE) for state in range(4)}
    if fault in ("blank", "duplicate"):
        return ways
    more = TRUNCATED_COST if fault == "truncated" else 0
    for state, new in _NEW_TURN.items():
        ways[state, new] = (REROLE_COST + more, REROLE)
    for (state, role), new in _AFTER.items():
        if role == initial:
            ways[state, new] = (KEEP_COST + more, KEEP)
    return ways


def lightest_ways(pieces: list[Ways], starts: Iterable[int] = (NOTHING,)) -> Ways:
    """The least weight of getting through all pieces in order, from each start to every last role."""
    agenda = [((0, ""), 0, start, start) for start in starts]
    heapify(agenda)
    settled, out = set(), {}
    by_start: list[dict[int, list]] = []
    for piece in pieces:
        ways: dict[int, list] = {}
        for (state, new), weight in piece.items():
            ways.setdefault(state, []).append((new, *weight))
        by_start.append(ways)
    while agenda:
        (cost, audit), at, start, state = heappop(agenda)
        if (at, start, state) in settled:
            continue
        settled.add((at, start, state))
        if at < len(pieces):
            for new, more, edits in by_start[at].get(state, ()):
                heappush(agenda, ((cost + more, audit + edits), at + 1, start, new))
        else:
            out[start, state] = (cost, audit)
        heappush(agenda, ((cost + INSERT_COST, audit + INSERT), at, start, _NEW_TURN[state]))
    return out


def _stretch(turns: Iterable[tuple], starts: Iterable[int]) -> dict:
    """Faults and repairs of consecutive turns (turn, initial, fault) of one conversation."""
    turns, ways = iter(turns), []
    out = {**dict.fromkeys([*_FAULTS, "illegal", "turns"], 0), "first_turn": None, "last_turn": None, "first": None, "last": None}
    while part := list(islice(turns, STRETCH_TURNS)):
        for turn, initial, fault in part:
            if fault:
                out[fault] += 1
            if out["first"] is None:
                out["first"] = initial
            elif out["last"] + initial not in _LEGAL:
                out["illegal"] += 1
            out["last"] = initial
            if turn is not None and turn != out["last_turn"]:
                out["turns"] += 1
                out["last_turn"] = turn
                if out["first_turn"] is None:
                    out["first_turn"] = turn
        own = lightest_ways([turn_edits(initial, fault) for _, initial, fault in part], range(4) if ways else starts)
        ways = [lightest_ways([*ways, own], starts)] if ways else [own]
    return out | {"ways": [{"start": s, "state": t, "cost": cost, "audit": audit} for (s, t), (cost, audit) in ways[0].items()]}


def _join(stretches: list[dict]) -> dict:
    """The repair of a conversation from its stretches in order."""
    out = {kind: sum(s[kind] for s in stretches) for kind in (*_FAULTS, "illegal")}
    out["illegal"] += sum(a["last"] + b["first"] not in _LEGAL for a, b in zip(stretches, stretches[1:], strict=False))
    dated = [s for s in stretches if s["turns"]]
    turns = sum(s["turns"] for s in dated) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:], strict=False))
    out["gaps"] = dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - turns if dated else 0
    ways = lightest_ways([{(w["start"], w["state"]): (w["cost"], w["audit"]) for w in s["ways"]} for s in stretches])
    out["cost"], out["audit"] = min(ways[NOTHING, state] for state in _WHOLE)
    return out


def _in_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, _ROWS)):
        yield pa.RecordBatch.from_pylist(part, schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, len(batch), _ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(first, _ROWS).columns), strict=True)


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Conversation, turn number, first letter of the role, and fault of turns that come in order."""
    before = None
    for conversation, turn, key, initial, end, later in _rows(batches):
        copy = before == (conversation, turn, key)
        before = (conversation, turn, key)
        fault = "blank" if not end else "duplicate" if later or copy else None if end in ".!?" else "truncated"
        yield conversation, turn, initial, fault


def _ordered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with their nulls filled and a ``key``, equal for equal roles and texts."""
    known = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )
    return known.withColumn("key", F.unhex(F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text").cast("binary"), 256)))


_ORDER = ["turn", "role", "key"]


def plan_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest repair of every conversation, and what was wrong with it.

    A row per conversation: the column named by ``conversation``; ``gaps``, the
    turn numbers missing between its first and last; how many turns are
    ``blank``, ``duplicate`` (role and text came before) or else ``truncated``
    (no full stop, exclamation or question mark at the end); ``illegal``, the
    neighbours whose roles do not follow each other; ``cost``; and ``audit``, a
    letter for each edit in order: K keep, R change the role, D delete, I insert.
    Of equally cheap repairs the one with the least audit is taken.

    Turns are ordered by number, nulls first, then by role and a digest of role
    and text.  Null roles and texts count as one space.  Turns are spread by
    range, so a conversation of any length is repaired by many tasks; only the
    audits of its stretches meet in one.
    """
    end = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    known = _ordered(turns, conversation, turn, role, text).select("conversation", "turn", "role", "key", end.alias("end"))
    dated = F.struct(F.col("turn").isNotNull().alias("dated"), "turn")
    copies = known.groupBy("conversation", "key").agg(F.min(dated).alias("first"), F.count("key").alias("n")).where("n > 1")
    copies = copies.select(F.col("conversation").alias("__conversation"), F.col("key").alias("__key"), "first")
    same = known["conversation"].eqNullSafe(copies["__conversation"]) & (known["key"] == copies["__key"])
    later = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    light = known.join(copies, same, "left").select("conversation", "turn", "role", "key", "end", later.alias("later"))
    order = ["conversation", *_ORDER]
    spread = light.repartitionByRange(*order).sortWithinPartitions(*order)
    spread = spread.select("conversation", "turn", "key", F.left("role", F.lit(1)).alias("initial"), "end", "later", F.spark_partition_id().alias("part"))
    kind = known.schema["conversation"].dataType.simpleString()
    found_schema = StructType.fromDDL(f"conversation {kind}, part int, {_STRETCH}")
    plan_schema = StructType.fromDDL(
        f"conversation {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    )
    found_arrow, plan_arrow = to_arrow_schema(found_schema), to_arrow_schema(plan_schema)

    def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        head = next((batch for batch in batches if len(batch)), None)
        if head is None:
            return
        part = head["part"][0].as_py()
        rows = _turns(batch.drop_columns(["part"]) for batch in chain([head], batches))
        # Only the first conversation may have begun in another task.
        found = (
            {"conversation": name, "part": part, **_stretch((row[1:] for row in own), range(4) if not number else (NOTHING,))}
            for number, (name, own) in enumerate(groupby(rows, itemgetter(0)))
        )
        yield from _in_batches(found, found_arrow)

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = ({"conversation": name, **_join(own)} for name, own in _rows(batches))
        yield from _in_batches(plans, plan_arrow)

    found = spread.mapInArrow(stretches, found_schema)
    fields = [c for c in found.columns if c != "conversation"]
    whole = found.groupBy("conversation").agg(F.collect_list(F.struct(*fields)).alias("stretches"))
    whole = whole.withColumn("stretches", F.array_sort("stretches", lambda a, b: a["part"] - b["part"]))
    return whole.mapInArrow(join, plan_schema).withColumnRenamed("conversation", conversation)


def repair_conversations(
    turns: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of all conversations after the repairs that ``plan_repairs`` found for them.

    Columns are those named by the last four arguments and ``edit``, the letter
    of the edit; deleted turns are gone, and inserted ones have no number and an
    empty text.  A partition holds conversations one after the other, each whole
    and in order, and tasks pass turns on as they come.
    """
    known = _ordered(turns, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select(F.col(conversation).alias("conversation"), "audit")
    rows = known.unionByName(heads, allowMissingColumns=True).repartition("conversation")
    rows = rows.sortWithinPartitions("conversation", F.desc_nulls_last("audit"), *_ORDER)
    kind = known.schema["conversation"].dataType.simpleString()
    schema = StructType.fromDDL(f"conversation {kind}, turn long, role string, text string, edit string")
    arrow = to_arrow_schema(schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(_repaired(_rows(batches)), arrow)

    repaired = rows.select("conversation", "turn", "role", "text", "audit").mapInArrow(apply, schema)
    return repaired.toDF(conversation, turn, role, text, "edit")


def _repaired(rows: Iterable[tuple]) -> Iterator[dict]:
    """Apply the audit that heads each conversation to its turns."""
    for name, own in groupby(rows, itemgetter(0)):
        last = NOTHING
        for edit in next(own)[4]:
            number, role, text = next(own)[1:4] if edit != INSERT else (None, None, "")
            if edit == DELETE:
                continue
            last = _AFTER[last, role[0]] if edit == KEEP else _NEW_TURN[last]
            yield {"conversation": name, "turn": number, "role": role if edit == KEEP else _ROLE_NAMES[last], "text": text, "edit": edit}
