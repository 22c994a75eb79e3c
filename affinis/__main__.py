r"""Command line: run one named query or job over a folder of tables.

    python -m affinis news_profile /data/tables [--out /data/out/news] [--master local[8]]

The result is written as Parquet to ``--out`` (replacing it), or its row count
is printed when no output folder is given. ``--list`` prints the query names.

The profile job also runs on raw log files, named by comma-separated path lists:

    python -m affinis profile --preset news --clicks /logs/click/20240330,/logs/click/20240331 \
        --views /logs/inview/20240331 --items /logs/items --out /data/out/news
"""

from __future__ import annotations

import argparse
import sys

from affinis.plans import cells, devicelog, feeds, journeys, persons, profiling, text, weblog
from affinis.session import build_session
from affinis.streaming import queries as streams

MODULES = (profiling, journeys, feeds, persons, weblog, devicelog, cells, text, streams)


def available() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
            if params == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    queries = available()
    parser = argparse.ArgumentParser(prog="affinis")
    parser.add_argument("query", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    text = parser.add_argument_group("profile: the profile job on text files")
    text.add_argument("--preset", choices=profiling.PRESETS, default="news")
    text.add_argument("--as-of-ms", type=int, default=profiling.AS_OF_MS, help="the instant that events are aged to")
    for name in ("--clicks", "--views", "--items"):
        text.add_argument(name, help="files or folders, separated by commas")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query == "profile":
        if not (args.clicks and args.views and args.items and args.out):
            parser.error("profile needs --clicks, --views, --items and --out")
        spark = build_session("affinis-profile", master=args.master)
        profiling.run_profile_on_text(spark, args.clicks, args.views, args.items, profiling.PRESETS[args.preset],
                                      args.out, args.as_of_ms)
        spark.stop()
        return 0
    if args.query not in queries or not args.root:
        parser.error(f"unknown query {args.query!r} or missing table folder")
    spark = build_session(f"affinis-{args.query}", master=args.master)
    df = queries[args.query](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        print(df.count())
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
