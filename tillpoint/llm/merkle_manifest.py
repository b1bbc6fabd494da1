"""A Merkle tree over a table, with a proof for every row.

Rows are leaves of one tree per group (say, a language), in order of their
ids; the groups' tops are the leaves of a last tree. Every eight neighbours are
hashed to one node until one is left. Leaves are dealt into superblocks that
reduce on their own. The nodes that a superblock's proofs need from outside are
few; they are cogrouped with its leaves, where the proofs are joined and folded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.ordering import with_order_buckets
from tillpoint.llm.storage import written

FAN = 8
#: Levels that a superblock reduces on its own: it holds so many powers of eight leaves.
HEIGHT = 4
OUTER = "tree string, place bigint, path array<struct<before: string, after: string>>, subroot string, root string"


def _by_block(nodes: DataFrame, height: int):
    return nodes.groupBy("tree", F.expr(f"place div {FAN**height}").alias("block"))


def leaf_hash(*fields: str | Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its value; NULL is a dash."""
    values = [F.col(f).cast("string") if isinstance(f, str) else f.cast("string") for f in fields]
    parts = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def node_hash(*nodes: str) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def steps_to_top(count: int) -> int:
    """Levels between ``count`` leaves and the single node above them."""
    steps = 0
    while count > 1:
        count, steps = -(-count // FAN), steps + 1
    return steps


def levels(nodes: Sequence[str], steps: int) -> list[list[str]]:
    """``nodes`` and the ``steps`` levels above them."""
    out = [list(nodes)]
    for _ in range(steps):
        out.append([node_hash(*out[-1][i: i + FAN]) for i in range(0, len(out[-1]), FAN)])
    return out


def paths(tree: list[list[str]]) -> Iterator[list[tuple[str, str]]]:
    """For each leaf of ``tree``, its siblings before and after it on every level."""
    known: dict[tuple[int, int], list[tuple[str, str]]] = {}

    def above(level: int, place: int) -> list[tuple[str, str]]:
        if level == len(tree) - 1:
            return []
        if (level, place) not in known:
            first = place - place % FAN
            run = tree[level][first: first + FAN]
            known[level, place] = [("".join(run[: place - first]), "".join(run[place - first + 1:])), *above(level + 1, place // FAN)]
        return known[level, place]

    return (above(0, place) for place in range(len(tree[0])))


def folded(node: str, path: Sequence[tuple[str, str]]) -> str:
    for before, after in path:
        node = node_hash(before, node, after)
    return node


def _numbered(leaves: DataFrame) -> DataFrame:
    """Rows of ``leaves(tree, id, …)`` with their ``place`` in the tree and the
    tree's ``leaves``. Ranges of ids are numbered on their own and moved up by
    the size of earlier ones, so that a large tree isn't sorted in one task."""
    ranges = with_order_buckets(leaves, "id", descending=False, nulls_first=True)
    within = F.row_number().over(Window.partitionBy("tree", "_order_bucket").orderBy(F.col("id").asc_nulls_first(), "leaf"))
    sizes = ranges.groupBy("tree", "_order_bucket").agg(F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    before = sizes.select("tree", "_order_bucket", F.sum("size").over(tree).alias("leaves"),
                          (F.sum("size").over(tree.orderBy("_order_bucket")) - F.col("size")).alias("before"))
    return ranges.withColumn("within", within).join(before, ["tree", "_order_bucket"]).withColumn(
        "place", F.col("before") + F.col("within") - 1).drop("_order_bucket", "within", "before")


def _reduced(part: pd.DataFrame, height: int) -> tuple[list[list[str]], int, int]:
    """Levels of a superblock's nodes in order, its number, and the superblocks of its tree."""
    leaves = int(part["leaves"].iat[0])
    steps = height if leaves > FAN**height else steps_to_top(leaves)
    return levels(part["leaf"].tolist(), steps), int(part["place"].iat[0]) // FAN**height, -(-leaves // FAN**height)


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top of each superblock of ``nodes(tree, place, leaves, leaf)``."""
    def top(part: pd.DataFrame) -> pd.DataFrame:
        tree, block, blocks = _reduced(part.sort_values("place"), height)
        return pd.DataFrame({"tree": part["tree"].iloc[:1].tolist(), "place": [block], "leaves": [blocks], "leaf": tree[-1]})

    return _by_block(nodes.select("tree", "place", "leaves", "leaf"), height).applyInPandas(
        top, "tree string, place bigint, leaves bigint, leaf string")


def _outer(tops: DataFrame, height: int) -> DataFrame:
    """For every node of ``tops`` what its proofs need from outside: ``path`` (the
    siblings up to the root), ``subroot`` and ``root``."""
    blocks = tops.agg(F.max("leaves")).first()[0] or 0
    if blocks > 1:
        above = _outer(written(_tops(tops, height), "tops"), height)

        def joined(part: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values("place")
            rest = [(p["before"], p["after"]) for p in outside["path"].iat[0]]
            full = [[{"before": a, "after": b} for a, b in [*path, *rest]] for path in paths(_reduced(part, height)[0])]
            return part[["tree", "place"]].assign(path=full, subroot=outside["subroot"].iat[0], root=outside["root"].iat[0])

        return written(_cogrouped(tops, above, height).applyInPandas(joined, OUTER), "outer")
    # One node per tree is left: these are the leaves of the last tree, whose only group is all of them.
    subroots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("leaf"))
    numbered = subroots.select("tree", "name", "leaf", (F.row_number().over(Window.partitionBy("tree").orderBy("name")) - 1).alias("place"))

    def crowned(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("place")
        tree = levels(part["leaf"].tolist(), steps_to_top(len(part)))
        full = [[{"before": a, "after": b} for a, b in path] for path in paths(tree)]
        return pd.DataFrame({"tree": part["name"], "place": 0, "path": full, "subroot": part["leaf"], "root": tree[-1][0]})

    return written(numbered.groupBy("tree").applyInPandas(crowned, OUTER), "outer")


def _cogrouped(nodes: DataFrame, outer: DataFrame, height: int):
    return _by_block(nodes, height).cogroup(outer.groupBy("tree", F.col("place").alias("block")))


def merkle_manifest(docs: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id_column: str = "doc_id",
                    tree_column: str = "lang", received: dict[str, str] | None = None, height: int = HEIGHT) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``leaf`` (hash of ``fields``),
    ``subroot`` of its tree, ``root``, ``siblings`` (the nodes of its proof from
    leaf to root, joined), ``folded_root`` and ``verified``.

    ``received`` names columns that hold the values of some fields as they were
    received: the proof is folded from a leaf of these, and ``verified`` tells
    whether it leads to the root. Rows without a tree's name form the first
    tree. Rows of equal ids, NULL among them, are ordered by leaf. Other columns
    may have any names. An empty table gives an empty result.
    """
    now = [F.col((received or {}).get(f, f)) for f in fields]
    same = F.lit(True)
    for field, value in zip(fields, now, strict=True):
        same = same & F.col(field).eqNullSafe(value)
    leaves = written(docs.select(
        F.col(id_column).alias("id"),
        F.when(F.col(tree_column).isNull(), "").otherwise(F.concat(F.lit("="), F.col(tree_column))).alias("tree"),
        leaf_hash(*fields).alias("leaf"),
        F.when(~same, leaf_hash(*now)).alias("received")), "leaves")
    nodes = written(_numbered(leaves), "numbered")
    outer = _outer(written(_tops(nodes, height), "tops"), height)

    def proved(part: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("place")
        rest = [(p["before"], p["after"]) for p in outside["path"].iat[0]]
        full = [[*path, *rest] for path in paths(_reduced(part, height)[0])]
        root = outside["root"].iat[0]
        tops = [folded(new or old, path) for old, new, path in zip(part["leaf"], part["received"], full, strict=True)]
        return part[["id", "leaf"]].assign(
            subroot=outside["subroot"].iat[0], root=root, siblings=["".join(a + b for a, b in path) for path in full],
            folded_root=tops, verified=[top == root for top in tops])

    made = f"id {nodes.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, siblings string, folded_root string, verified boolean"
    return _cogrouped(nodes, outer, height).applyInPandas(proved, made)
