"""Run one job over a folder of landed tables and write its result.

    python -m roadlake list
    python -m roadlake run flow_window_rollup --base /lake/landed --out /lake/out/rollup
    python -m roadlake run congestion_profile --base /lake/landed --show 20
"""

from __future__ import annotations

import argparse
import inspect

from roadlake.jobs import analytics, flow, incidents, ingest, live, streams, warehouse

MODULES = (flow, incidents, warehouse, ingest, analytics, streams, live)


def jobs() -> dict:
    """Every public job of ``(spark, base)`` by name."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = inspect.signature(fn).parameters
            required = [n for n, p in params.items() if p.default is p.empty]
            if required == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadlake")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--base", required=True, help="folder of landed Parquet tables")
    run.add_argument("--out", help="write the result here (Parquet)")
    run.add_argument("--mode", default="errorifexists")
    run.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    table = jobs()
    if args.cmd == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    from roadlake.session import build_session
    spark = build_session(f"roadlake-{args.job}", master=args.master)
    df = table[args.job](spark, args.base)
    if args.out:
        df.write.mode(args.mode).parquet(args.out)
    else:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
