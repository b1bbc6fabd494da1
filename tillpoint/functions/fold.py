"""Ordered folds: per-key sequential rules that no set operation expresses.

Rows are hash-partitioned on the key and sorted inside each partition by
(key, order...). A pandas function then walks the partition's Arrow batches
in order, carrying per-key state across batch boundaries. Memory stays at one
batch plus one key's state, and the sort spills, so a key with a very long
history costs time in one task but never memory.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

# Fold steps are shipped to Python workers by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


def ordered_fold(df: DataFrame, key: str | list[str], order: list[str | Column],
                 make_step: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]], schema: StructType | str) -> DataFrame:
    """Apply ``make_step()`` to each partition's sorted batches.

    ``make_step`` returns a function that takes one sorted pandas batch and
    returns the output rows for it; it keeps whatever state it needs between
    calls (the batches of one partition arrive in sort order). A step with a
    ``finish`` attribute is called once more at the end of the partition to
    emit rows it held back.
    """
    # No fixed partition count: adaptive execution may merge small partitions.
    keys = [key] if isinstance(key, str) else key
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = make_step()
        for batch in batches:
            out = step(batch)
            if len(out):
                yield out
        finish = getattr(step, "finish", None)
        if finish is not None:
            out = finish()
            if len(out):
                yield out

    return ordered.mapInPandas(run, schema)
