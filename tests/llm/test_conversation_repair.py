"""Repairs of conversations against trying out all edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pytest

from tillpoint.llm import conversation_repair as cr

WORDS = re.compile("[^\x20\x09-\x0D]")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, id string, audit string"


def faults(turns):
    """The first fault of each turn, in plain Python."""
    out, seen = [], set()
    for role, text in turns:
        solid = WORDS.findall(text)
        out.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def every_repair(turns, wrong, spare=3):
    """All edits of ``turns`` with up to ``spare`` added turns: cost, edits, result."""
    if spare:
        for role in ("user", "assistant"):
            for cost, edits, left in every_repair(turns, wrong, spare - 1):
                yield cost + 3, "I" + edits, [(role, ""), *left]
    if not turns:
        yield 0, "", []
        return
    (role, text), fault = turns[0], wrong[0]
    for cost, edits, left in every_repair(turns[1:], wrong[1:], spare):
        yield cost + 4, "D" + edits, left
        if fault not in ("blank", "duplicate"):
            cost += 3 * (fault == "truncated")
            yield cost, "K" + edits, [(role, text), *left]
            for other in ("user", "assistant"):
                yield cost + 3, "R" + edits, [(other, text), *left]


def best_repair(turns):
    fits = re.compile("(s?(ua)+)?")
    right = (r for r in every_repair(turns, faults(turns)) if fits.fullmatch("".join(role[:1] or "-" for role, _ in r[2])))
    return min(right, key=lambda r: r[:2])


def made_up(seed: int, turns: int) -> list[tuple]:
    """A conversation invented for the test, with faults of all kinds."""
    r = random.Random(seed)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "", "tool", None], ["Yes.", "No!", "Well", "", None, "\t\n", "So? ", "A.\x0b", "é…"]
    return [(r.choice([None, 0, 1, 1, 2, 3, 5, 9]), r.choice(roles), r.choice(texts)) for _ in range(turns)]


def order(turn):
    number, role, text = turn
    role, text = role if role is not None else " ", text if text is not None else " "
    return number is not None, number or 0, role, hashlib.md5(text.encode()).hexdigest(), text


def test_equals_trying_all_edits(spark):
    talks = {i: made_up(i, i % 5) for i in range(120)} | {None: made_up(500, 4)}
    rows = [(key, *turn, "x", None) for key, talk in talks.items() for turn in talk]
    turns, names = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(k,) for k in talks], "conv_id bigint")
    got = {r.id: r for r in cr.repair_report(turns, names).collect()}
    lines = sorted(cr.repaired_turns(turns, cr.plan_repairs(turns)).collect(), key=lambda r: (r.id is None, r.id or 0, r.place))
    texts = {key: [(r.role, r.text) for r in part] for key, part in groupby(lines, key=lambda r: r.id)}
    assert got.keys() == talks.keys()
    for key, talk in talks.items():
        keys = sorted(map(order, talk))
        plain = [(k[2], k[4]) for k in keys]
        numbers = {k[1] for k in keys if k[0]}
        cost, audit, left = best_repair(plain)
        row, wrong = got[key], faults(plain)
        assert (row.cost, row.audit) == (cost, audit)
        assert texts.get(key, []) == left
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in left).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(wrong.count, ("blank", "duplicate", "truncated")))
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(plain, plain[1:], strict=False))


@pytest.mark.parametrize("pattern", ["ua", "uUaAdsx", "x", "au", "sX", "d"])
def test_pieces_equal_one_search(monkeypatch, pattern):
    r = random.Random(pattern)
    for length in range(1, 14):
        turns = "".join(r.choice(pattern) for _ in range(length))
        whole = cr.cheapest_edits(turns, cr.NOTHING, cr.FINISHED)
        for size in (1, 2, 5):
            monkeypatch.setattr(cr, "SEARCHED_TURNS", size)
            repair = cr.Repair()
            for turn in turns:
                repair.add(turn)
            assert repair.finish() == whole


def test_very_long_conversation_and_text(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(20_000)] + [(2, 0, "user", "long " * 400_000 + "."), (2, 1, "assistant", "ok.")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.id: r for r in cr.repair_report(turns, turns).collect()}
    assert (got[1].cost, got[1].audit, got[2].audit) == (0, "K" * 20_000, "KK")


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cr.repair_report(empty, empty).count() == cr.repaired_turns(empty, cr.plan_repairs(empty)).count() == 0
