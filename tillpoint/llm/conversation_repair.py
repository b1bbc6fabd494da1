"""Repairing the structure of conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. For each one the cheapest edits are
found by a depth-first branch-and-bound search over its turns. The search sees
one character per turn, so equal patterns are solved once; the texts are only
read when the edits are applied. Both passes stream the turns of a conversation
in order and never hold more than a batch of them, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from tillpoint.llm.storage import small_batches, written

#: What has been said so far: nothing, a system turn, a user's or an assistant's turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FINISHED = frozenset((NOTHING, ASSISTANT))
#: The state after each kept initial, where it is allowed, and the one that a changed or added turn leads to.
KEEPS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
#: No state is worth more than this over another: two added turns bring any state
#: to a finished one, and one more deleted or added turn lets it follow the other's edits.
HEAD_START = 2 * INSERT + DELETE
#: Turns that one search covers; longer conversations join the results of several.
SEARCHED_TURNS = 12

#: White space at the end of a text.
BLANKS = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")
PLAN = dict.fromkeys(COUNTS, pa.int64()) | {"audit": pa.string()}


def least_cost(turn: str) -> int:
    """What ``turn`` costs at least, wherever it stands."""
    if turn == "d":
        return DELETE
    return min(DELETE, (CUT_OFF if turn.isupper() else 0) + (REROLE if turn in "xX" else 0))


def clash(turn: str, after: str) -> int:
    """What two neighbours cost at least beyond their own costs, since both can't stay as they are."""
    pair = turn + after
    if pair.lower() in ("su", "ua", "au") or set(pair) & set("dxX"):
        return 0
    return INSERT if pair.islower() else DELETE - CUT_OFF


def least_costs(turns: str) -> list[int]:
    """A lower bound of the cost from each turn on."""
    rest = [0]
    for at in reversed(range(len(turns))):
        rest.append(rest[-1] + least_cost(turns[at]))
        if at + 1 < len(turns):
            rest[-1] = max(rest[-1], rest[-3] + least_cost(turns[at]) + least_cost(turns[at + 1]) + clash(turns[at], turns[at + 1]))
    return rest[::-1]


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, entry: int, exits: frozenset[int]) -> tuple[int, str] | None:
    """Least cost, and of the edits that have it the first in ASCII order, that
    lead from state ``entry`` over ``turns`` to one of ``exits``.

    A turn is the initial of its role (``x`` for any but s, u and a), in capitals
    if its text is cut off, or ``d`` if it has to go. Edits are D(elete),
    I(nsert), K(eep) and R(erole).
    """
    rest = least_costs(turns)
    best: tuple[int, str] | None = None
    # Of two ways to one node, the worse never wins: neither is the other's beginning if they cost the same.
    reached: dict[tuple[int, int], tuple[int, str]] = {(0, entry): (0, "")}
    stack = [(0, entry, 0, "")]
    while stack:
        at, state, cost, edits = stack.pop()
        if reached[at, state] != (cost, edits) or (best and (cost + rest[at], edits) > best):
            continue
        if at == len(turns) and state in exits and (best is None or (cost, edits) < best):
            best = cost, edits
        steps = [(at, NEXT[state], cost + INSERT, edits + "I")]
        if at < len(turns):
            turn = turns[at]
            steps.append((at + 1, state, cost + DELETE, edits + "D"))
            if turn != "d":
                cost += CUT_OFF if turn.isupper() else 0
                steps.append((at + 1, NEXT[state], cost + REROLE, edits + "R"))
                if (state, turn.lower()) in KEEPS:
                    steps.append((at + 1, KEEPS[state, turn.lower()], cost, edits + "K"))
        for step in steps:
            node, found = step[:2], step[2:]
            if (node not in reached or found < reached[node]) and (best is None or (found[0] + rest[step[0]], found[1]) <= best):
                reached[node] = found
                stack.append(step)
    return best


def _flushed(rows: list[tuple], id_type: pa.DataType, fields: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """``rows``, each an id and ``fields``, as a batch; the list is emptied."""
    if rows:
        columns = zip(zip(*rows, strict=True), [id_type, *fields.values()], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["id", *fields])
        rows.clear()


def _produced(rows: DataFrame, run: Callable, fields: dict[str, pa.DataType]) -> DataFrame:
    made = T.StructType([rows.schema["id"], *(T.StructField(c, from_arrow_type(t)) for c, t in fields.items())])
    return rows.mapInArrow(run, made)


class Repair:
    """The cheapest edits of one conversation, whose turns come in pieces."""

    def __init__(self) -> None:
        self.settled: list[str] = []
        self.ways = {NOTHING: (0, "")}
        self.turns = ""

    def add(self, turn: str) -> None:
        if len(self.turns) == SEARCHED_TURNS:
            self._advance([frozenset((state,)) for state in range(4)])
        self.turns += turn

    def _advance(self, goals: list[frozenset[int]]) -> None:
        ways = {}
        for goal in goals:
            found = [(cost + more[0], edits + more[1]) for state, (cost, edits) in self.ways.items()
                     if (more := cheapest_edits(self.turns, state, goal))]
            if found:
                ways[min(goal)] = min(found)
        least = min(cost for cost, _ in ways.values())
        ways = {state: way for state, way in ways.items() if way[0] <= least + HEAD_START}
        same = len(commonprefix([edits for _, edits in ways.values()]))
        self.settled.append(next(iter(ways.values()))[1][:same])
        self.ways, self.turns = {state: (cost, edits[same:]) for state, (cost, edits) in ways.items()}, ""

    def finish(self) -> tuple[int, str]:
        self._advance([FINISHED])
        (cost, edits), = self.ways.values()
        return cost, "".join([*self.settled, edits])


def _ordered(rows: DataFrame, *order: str | Column) -> DataFrame:
    return rows.repartition("id").sortWithinPartitions("id", *order)


def _turns(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(" "))
    return turns.select(
        F.col(id_column).alias("id"), F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(F.col(role_column), F.lit(" ")).alias("role"), text.alias("text"), F.md5(text).alias("text_key"))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and edits of each conversation from its sorted turns."""
    current, repair, id_type = None, None, None
    out: list[tuple] = []

    def close() -> None:
        if repair:
            gaps = last - first + 1 - distinct if distinct else 0
            out.append((current, gaps, *counts, illegal, *repair.finish()))

    for batch in batches:
        id_type = batch.column(0).type
        for key, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if repair is None or key != current:
                close()
                current, repair, counts, illegal = key, Repair(), [0, 0, 0], 0
                first = last = before = None
                distinct = 0
            if turn is not None and (not distinct or turn != last):
                first, last, distinct = (turn if first is None else first), turn, distinct + 1
            if before is not None and before + initial not in ("su", "ua", "au"):
                illegal += 1
            before = initial
            if fault is not None:
                counts[fault] += 1
            known = initial if initial and initial in "sua" else "x"
            repair.add("d" if fault in (0, 1) else known.upper() if fault == 2 else known)
        yield from _flushed(out, id_type, PLAN)
    close()
    yield from _flushed(out, id_type, PLAN)


def plan_repairs(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                 text_column: str = "text") -> DataFrame:
    """One row per conversation: ``id``, ``gaps`` (missing turn numbers between the
    least and the greatest), the number of ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` (neighbours whose roles don't follow each
    other), ``cost`` and ``audit``, the initials of the cheapest edits.

    A NULL role or text counts as one space. Turns are taken by number, NULL
    first, those of one number by role and a hash of the text. An empty table
    gives an empty result. Other columns may have any names.
    """
    rows = _turns(turns, id_column, turn_column, role_column, text_column)
    end = F.rtrim(F.col("text"), F.lit(BLANKS))
    narrow = rows.select(
        "id", "turn", "role", "text_key", (end == "").alias("blank"), (~F.substring(end, -1, 1).isin(".", "!", "?")).alias("cut"))
    # Partitioned by conversation alone, which serves the search for repeats and the fold: the turns move once.
    seen = F.row_number().over(Window.partitionBy("id", "role", "text_key").orderBy("turn")) > 1
    judged = narrow.repartition("id").withColumn("seen", seen)
    fault = F.when(F.col("blank"), 0).when(F.col("seen"), 1).when(F.col("cut"), 2)
    sorted_turns = judged.sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text_key").select(
        "id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    return _produced(sorted_turns, _plans, PLAN)


def _edited(batches: Iterator[pa.RecordBatch], start: Callable, take: Callable, end: Callable) -> Iterator[pa.DataType]:
    """Walk over conversations, each a row with its edits and then its turns:
    ``take`` gets every turn of the repaired ones. Yields the type of ids after each batch."""
    edits, at, state, current = "", 0, NOTHING, None

    def inserted() -> None:
        nonlocal at, state
        while at < len(edits) and edits[at] == "I":
            state, at = NEXT[state], at + 1
            take(current, "I", ROLES[state], "")

    opened = False
    for batch in batches:
        for key, audit, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if audit is not None:
                if opened:
                    inserted()
                    end(current)
                edits, at, state, current, opened = audit, 0, NOTHING, key, True
                start(key)
                continue
            inserted()
            edit, at = edits[at], at + 1
            if edit == "K":
                state = KEEPS[state, role[0]]
                take(current, "K", role, text)
            elif edit == "R":
                state = NEXT[state]
                take(current, "R", ROLES[state], text)
        yield batch.column(0).type
    if opened:
        inserted()
        end(current)
        yield batch.column(0).type


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's edits, followed by its turns in order."""
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "bigint"), ("role", "string"), ("text", "string"), ("text_key", "string"))]
    both = plans.select("id", "audit", *nothing).union(turns.select("id", F.lit(None).cast("string"), "turn", "role", "text", "text_key"))
    return _ordered(small_batches(both), F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text_key").select(
        "id", "audit", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                   role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The turns of the repaired conversations: ``id``, ``place`` from 0,
    ``edit`` (K, R or I), ``role`` and ``text``. ``plans`` comes from
    ``plan_repairs`` of the same table."""
    rows = _turns(turns, id_column, turn_column, role_column, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        place = 0

        def start(_: object) -> None:
            nonlocal place
            place = 0

        def take(key: object, edit: str, role: str, text: str) -> None:
            nonlocal place
            out.append((key, place, edit, role, text))
            place += 1

        for id_type in _edited(batches, start, take, lambda _: None):
            yield from _flushed(out, id_type, fields)

    fields = {"place": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()}
    return _produced(_with_plans(rows, plans), run, fields)


def repaired_digests(turns: DataFrame, plans: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                     role_column: str = "role", text_column: str = "text") -> DataFrame:
    """``id`` and ``repaired_sha256`` of each repaired conversation, written as
    lines ``role:text``. The hash is fed turn by turn."""
    rows = _turns(turns, id_column, turn_column, role_column, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        digest, separator = hashlib.sha256(), ""

        def start(_: object) -> None:
            nonlocal digest, separator
            digest, separator = hashlib.sha256(), ""

        def take(_: object, edit: str, role: str, text: str) -> None:
            nonlocal separator
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"

        for id_type in _edited(batches, start, take, lambda key: out.append((key, digest.hexdigest()))):
            yield from _flushed(out, id_type, fields)

    fields = {"repaired_sha256": pa.string()}
    return _produced(_with_plans(rows, plans), run, fields)


def repair_report(turns: DataFrame, conversations: DataFrame, id_column: str = "conv_id", **columns: str) -> DataFrame:
    """The row of ``plan_repairs`` and the digest of the repaired conversation
    for every id in ``conversations``; those without turns need no repair."""
    plans = written(plan_repairs(turns, id_column, **columns), "repairs")
    done = plans.join(repaired_digests(turns, plans, id_column, **columns).withColumnRenamed("id", "same_id"), F.col("id").eqNullSafe(F.col("same_id")))
    names = conversations.select(F.col(id_column).alias("named")).distinct()
    zeros = {c: F.coalesce(c, F.lit(0).cast("long")) for c in COUNTS}
    return names.join(done, F.col("named").eqNullSafe(F.col("id")), "left").select(
        F.col("named").alias("id"), *(c.alias(name) for name, c in zeros.items()),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
