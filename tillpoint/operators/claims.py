"""Deciding in order which requests get the unique values that they ask for.

A value that one account or product alone holds or wants is granted at once.
Only requests of those that compete for a value depend on each other; they are
decided one after the other, in blocks of bounded size, each from the values
that all earlier ones left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.storage import stored

#: Competing requests that one task decides.
BLOCK_ROWS = 100_000
DECIDED = "seq bigint, claim string"


def _in_turn(values: Sequence[str], guarded: bool):
    """Decides sorted rows: holders (seq -1) first, then requests."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holders: dict[tuple, set] = defaultdict(set)
        held: dict[int, dict[str, str]] = defaultdict(dict)
        role_of: dict[int, str] = {}

        def take(owner: int, wanted: dict[str, str], role: str | None) -> None:
            for name, value in wanted.items():
                holders[name, held[owner].get(name)].discard(owner)
                holders[name, value].add(owner)
            held[owner].update(wanted)
            if role is not None:
                role_of[owner] = role

        for batch in batches:
            decided = []
            for row in batch.itertuples(index=False, name=None):
                seq, owner, *rest = row
                wanted = {name: value for name, value in zip(values, rest, strict=False) if isinstance(value, str)}
                role, own = (rest[-2] if isinstance(rest[-2], str) else None, rest[-1] is True) if guarded else (None, False)
                if seq >= 0:
                    if own and role_of.get(owner) == "admin" and role != "admin":
                        decided.append((seq, "self_demotion"))
                        continue
                    if any(holders[name, value] - {owner} for name, value in wanted.items()):
                        decided.append((seq, "duplicate"))
                        continue
                take(owner, wanted, role)
            yield pd.DataFrame(decided, columns=["seq", "claim"])

    return run


def refused_claims(requests: DataFrame, holders: DataFrame, values: Sequence[str], guarded: bool = False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``seq`` and ``claim`` (the reason) of requests that are refused.

    ``requests(seq, owner, *values)`` ask for values, NULL for none, in the order
    of ``seq``; ``holders(owner, *values)`` is what is held before. A request is a
    ``duplicate`` if another owner holds one of its values at that point; an
    accepted one gives up the values that it replaces. With ``guarded``, both
    tables have a ``role`` and requests ``own_role``: an admin who gives up that
    role by such a request is refused for ``self_demotion``.
    """
    columns = ["owner", *values, *(["role"] if guarded else [])]
    requests = stored(requests, "claims")
    every = requests.select("owner", *values).union(holders.select("owner", *values))
    rivals = [every.where(F.col(v).isNotNull()).groupBy(v).agg(F.min("owner").alias("a"), F.max("owner").alias("b")).where("a <> b").select(v) for v in values]
    involved = reduce(DataFrame.union, [every.join(r, v, "left_semi").select("owner") for r, v in zip(rivals, values, strict=True)])
    if guarded:
        involved = involved.union(requests.where("own_role").select("owner"))
    involved = stored(involved.distinct(), "involved")
    left, held = requests.join(involved, "owner", "left_semi"), holders.join(involved, "owner", "left_semi").select(*columns)
    refused: list[DataFrame] = []
    while True:
        block = stored(left.orderBy("seq").limit(block_rows), "block")
        size, last = block.agg(F.count(F.lit(1)), F.max("seq")).first()
        own = [F.lit(False).alias("own_role")] if guarded else []
        # Only holders of what the block asks for, and its own accounts, matter to it.
        asked = reduce(DataFrame.union, [held.join(block.select(v).distinct(), v, "left_semi").select("owner") for v in values], block.select("owner")).distinct()
        before = held.join(asked, "owner", "left_semi").select(F.lit(-1).cast("long").alias("seq"), *columns, *own)
        rows = before.union(block.select("seq", *columns, *(["own_role"] if guarded else [])))
        decided = stored(rows.coalesce(1).sortWithinPartitions("seq").mapInPandas(_in_turn(values, guarded), DECIDED), "refused")
        refused.append(decided)
        if size < block_rows:
            return reduce(DataFrame.union, refused)
        granted = block.join(decided, "seq", "left_anti").groupBy("owner").agg(
            *(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"new_{c}") for c in columns[1:]))
        held = stored(held.join(granted, "owner", "full_outer").select("owner", *(F.coalesce(f"new_{c}", c).alias(c) for c in columns[1:])), "held")
        left = left.where(F.col("seq") > last)
