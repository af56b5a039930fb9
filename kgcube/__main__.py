"""Run one job over a folder of tables and write its result.

    spark-submit --py-files kgcube.zip -m kgcube <job> <tables> <out> [--format parquet|csv|json]
    python -m kgcube --list

``<job>`` is the name of a function in ``kgcube.plans.airfield``,
``kgcube.plans.ingest``, ``kgcube.plans.shop`` or ``kgcube.plans.streams``
that takes ``(spark, tables)``.  The output folder must not exist.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from kgcube.plans import airfield, ingest, shop, streams


def jobs() -> dict:
    found = {}
    for module in (airfield, ingest, shop, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if ([p.name for p in params[:2]] == ["spark", "tables"] and not extra_required
                    and sig.return_annotation == "DataFrame" and fn.__doc__):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kgcube", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.tables or not args.out:
        parser.error("give a known job, a tables folder and an output folder (see --list)")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"kgcube-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
