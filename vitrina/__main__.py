"""Run one job from the command line.

    python -m vitrina list
    python -m vitrina run segment_distribution /data/tables --show 20
    python -m vitrina run salary_bands /data/tables --output /data/out/bands --format json

Every function of ``vitrina.plans`` that takes ``(spark, tables_dir)`` is a
job.  The result is shown, or written with ``--output``.
"""

from __future__ import annotations

import argparse
import inspect

from vitrina.plans import catalog, files, model, pages, reports, salaries, streams
from vitrina.session import build_session

MODULES = (catalog, reports, salaries, files, pages, model, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vitrina", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder of <table>.parquet input tables")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--output", default=None, help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see `python -m vitrina list`")
    spark = build_session(app_name=f"vitrina-{args.job}", master=args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
