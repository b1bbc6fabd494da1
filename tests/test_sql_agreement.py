"""Each job that has an SQL statement beside it agrees with DuckDB running it."""

from __future__ import annotations

import importlib

import pytest

from compare import assert_same, duck

MODULES = ["tillpoint.plans.reports", "tillpoint.plans.listing", "tillpoint.plans.quality", "tillpoint.plans.access"]


def _pairs():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(m)
        except ImportError:
            continue
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, name), id=name[:-4].lower()))
    return out


@pytest.fixture(scope="module", params=["sf", "odd"])
def root(request, sf, odd):
    return sf if request.param == "sf" else odd


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("fn,sql", _pairs())
def test_agrees_with_sql(spark, root, con, fn, sql):
    assert_same(fn(spark, root), con, sql)
