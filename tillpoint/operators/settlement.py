"""Deciding in order which requests the stock suffices for.

A request takes units of one or several products and is accepted only if all of
them are left by the requests accepted before it. Each round bounds what is
left for every open request: at least as if all earlier open ones succeeded, at
most as if all failed. That settles most requests in parallel, even those of
one sold-out product. The earliest ones still open are then decided one after
the other, a block of bounded size from exact balances, after which the next
round starts. Every round settles at least the earliest open request, so the
result equals serial processing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.ordering import keyed_running_sum, order_cuts
from tillpoint.functions.storage import stored

#: Rows of open requests that one task decides one after the other between two rounds.
BLOCK_ROWS = 100_000


def _judged(state: DataFrame, order: Sequence[str], cuts: list[float]) -> DataFrame:
    """``state`` with the request's ``verdict``: A(ccepted), R(ejected) or U(ndecided)."""
    sums = state.withColumn("taken", F.when(F.col("accepted"), F.col("units")).otherwise(0)).withColumn(
        "asked", F.when(F.col("accepted"), 0).otherwise(F.col("units")))
    sums = keyed_running_sum(sums, "product_id", list(order), ["taken", "asked"], ["all_taken", "all_asked"], cuts=cuts)
    most = F.col("stock") - F.col("all_taken") + F.col("taken")
    least = most - F.col("all_asked") + F.col("asked")
    request = Window.partitionBy(*order)
    verdict = F.when(F.col("accepted"), "A").when(F.max(F.col("units") > most).over(request), "R").when(
        F.min(F.col("units") <= least).over(request), "A").otherwise("U")
    return sums.select(*order, "product_id", "units", "stock", verdict.alias("verdict"))


def _first_open(state: DataFrame, order: Sequence[str], cuts: list[float], rows: int) -> DataFrame:
    """The first ``rows`` of open requests, in order, with ``most``, the units
    left by all accepted requests before them, and the request's ``lines``."""
    taken = state.withColumn("taken", F.when(F.col("accepted"), F.col("units")).otherwise(0))
    left = keyed_running_sum(taken, "product_id", list(order), "taken", "all_taken", cuts=cuts).where("not accepted")
    lines = F.count(F.lit(1)).over(Window.partitionBy(*order))
    return left.select(*order, "product_id", "units", (F.col("stock") - F.col("all_taken")).alias("most"), lines.alias("lines")).orderBy(
        *order, "product_id").limit(rows)


def _decided_in_turn(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Decisions on the sorted ``rows`` of open requests, none of which has an
    earlier open request outside. A request cut off at the end stays open."""
    width = len(order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spent: dict[int, int] = defaultdict(int)
        lines: list[tuple] = []
        for batch in batches:
            decided = []
            for row in batch.itertuples(index=False, name=None):
                lines.append(row)
                if len(lines) == row[-1]:
                    fits = all(units <= most - spent[product] for product, units, most, _ in (r[width:] for r in lines))
                    for product, units, _, _ in (r[width:] for r in lines if fits):
                        spent[product] += units
                    decided.append((*row[:width], fits))
                    lines.clear()
            yield pd.DataFrame(decided, columns=[*order, "fits"])

    keys = ", ".join(f"{c} bigint" for c in order)
    return rows.select(*order, "product_id", "units", "most", "lines").mapInPandas(run, f"{keys}, fits boolean")


def short_requests(demand: DataFrame, order: Sequence[str] = ("seq",), block_rows: int = BLOCK_ROWS, cuts: list[float] | None = None) -> DataFrame:
    """The columns ``order`` (whole numbers that name a request and give its
    place) of all requests that the stock doesn't suffice for.

    ``demand`` has one row per request and product: ``order``, ``product_id``,
    ``units`` taken (below zero: brought, which always succeeds) and ``stock``,
    the product's units before the first request. ``cuts`` of the first order
    column, if known, save looking for them.
    """
    state = stored(demand.select(*order, "product_id", F.col("units").cast("long"), F.col("stock").cast("long"),
                                 (F.col("units") <= 0).alias("accepted")), "demand")
    cuts = order_cuts(state, order[0]) if cuts is None else cuts
    short: list[DataFrame] = []
    while True:
        judged = stored(_judged(state, order, cuts), "judged")
        short.append(judged.where("verdict = 'R'").select(*order))
        count = judged.where("verdict = 'U'").count()
        if not count:
            break
        contested = judged.where("verdict = 'U'").select("product_id").distinct()
        state = judged.where("verdict <> 'R'").join(contested, "product_id", "left_semi").withColumn("accepted", F.col("verdict") == "A").drop("verdict")
        turns = stored(_decided_in_turn(_first_open(state, order, cuts, block_rows), order), "turns")
        short.append(turns.where("not fits").select(*order))
        if count <= block_rows:
            break
        state = state.join(turns, list(order), "left").where("fits is null or fits").withColumn(
            "accepted", F.col("accepted") | F.coalesce("fits", F.lit(False))).drop("fits")
    return reduce(DataFrame.union, short).distinct()


def with_balances(entries: DataFrame, products: DataFrame, order: Sequence[str], cuts: list[float] | None = None) -> DataFrame:
    """Ledger entries with ``previous_stock`` and ``new_stock``: each product
    starts at its stored stock, entries apply in ``order``."""
    change = F.when(F.col("transaction_type") == "inward", F.col("quantity")).otherwise(-F.col("quantity")).cast("long")
    stock = products.select(F.col("id").alias("_stocked"), F.col("current_stock").cast("long").alias("_opening"))
    summed = keyed_running_sum(entries.withColumn("_change", change), "product_id", list(order), "_change", "_changes", cuts=cuts)
    after = F.col("_opening") + F.col("_changes")
    return summed.join(stock, F.col("product_id") == F.col("_stocked")).select(
        *entries.columns, (after - F.col("_change")).alias("previous_stock"), after.alias("new_stock"))
