"""Command line: ``python -m tillpoint JOB TABLES_ROOT [OUTPUT]``.

Runs one job of ``tillpoint.plans`` over the tables under TABLES_ROOT and
writes its result as Parquet to OUTPUT, or shows the first rows when no
OUTPUT is given. ``python -m tillpoint --list`` names every job.
"""

from __future__ import annotations

import inspect
import sys

from tillpoint.plans import access, changes, exports, ledgers, listing, quality, reports, streams

MODULES = (reports, listing, quality, access, changes, ledgers, exports, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    available = jobs()
    if not argv or argv[0] in ("-h", "--help", "--list"):
        print("\n".join(sorted(available)))
        return 0
    if argv[0] not in available or len(argv) < 2:
        print(__doc__)
        return 2
    from tillpoint.session import build_session

    spark = build_session()
    result = available[argv[0]](spark, argv[1])
    if len(argv) > 2:
        result.write.mode("overwrite").parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
