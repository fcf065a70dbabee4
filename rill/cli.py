"""Command-line entry point: run a named job over a folder of tables.

    python -m rill list
    python -m rill run transactions_table_copy --tables /data/tables --out /lake/spend

``run`` executes the job on Spark and writes its result as Parquet to
``--out`` (or prints the row count when no output is given).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable
from inspect import isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from rill.plans import actions, cards, envelopes, locations, orders, pages, rates, rosters

_MODULES = (actions, cards, envelopes, locations, orders, pages, rates, rosters)
#: Functions of the same form that only read a table.
_TABLES = {"action_lines", "envelopes", "location_log", "orders", "page_hits", "rates", "rosters", "shoppers"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every named job of ``rill.plans`` by name: the functions of a session and a folder."""
    found = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if (isfunction(fn) and fn.__module__ == mod.__name__ and not name.startswith("_") and name not in _TABLES
                    and list(signature(fn).parameters)[:2] == ["spark", "folder"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rill")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding {name}.parquet tables")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--master", help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        print("\n".join(sorted(jobs())))
        return 0
    from rill.session import build_session

    spark = build_session(args.master, f"rill-{args.job}")
    df = jobs()[args.job](spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
