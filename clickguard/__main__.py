"""Run a named query over a folder of tables and write its result as Parquet.

    python -m clickguard <query> <table folder> <output folder> [--master local[8]]
    python -m clickguard --list
"""

from __future__ import annotations

import argparse
import inspect

from clickguard.plans import attention, bans, streams, visits, words
from clickguard.session import build_session, ship_package


def available() -> dict:
    """Every ``(spark, folder)`` query of the plans modules, by name."""
    found = {}
    for module in (visits, words, attention, bans, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="clickguard", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the queries")
    args = parser.parse_args()
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return
    if not (args.folder and args.out):
        parser.error("give the table folder and the output folder")
    spark = build_session(args.master)
    ship_package(spark)
    queries[args.query](spark, args.folder).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
