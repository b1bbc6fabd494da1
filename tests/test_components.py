"""Connected components against a serial search over the same edges."""

from __future__ import annotations

import random

from tillpoint.functions.components import connected_components


def _serial(edges: list[tuple[int | None, int | None]]) -> dict[int, int]:
    label = {n: n for e in edges if None not in e for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a is not None and b is not None and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def _found(spark, edges) -> dict[int, int]:
    rows = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


def test_chains_stars_loops_and_missing_ends(spark):
    draw = random.Random(3)
    chain = list(range(100, 160))
    draw.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(7, n) for n in range(8, 40)] + [(3, 3), (None, 5), (4, None), (7, 8), (8, 7)]
    edges += [(draw.randrange(1000, 1080), draw.randrange(1000, 1080)) for _ in range(60)]
    assert _found(spark, edges) == _serial(edges)


def test_no_edges(spark):
    assert _found(spark, []) == {}
