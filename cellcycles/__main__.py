"""Run one job from the command line.

    python -m cellcycles <job> <folder of raw tables> [--out PATH] [--show N]

The job is looked up by name in ``cellcycles.plans``; its result is written as
Parquet to ``--out`` or a preview is printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

JOB_MODULES = ("listing", "cleaning", "tables", "quality", "analysis", "dashboards", "approximate")


def find_job(name: str):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"cellcycles.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cellcycles", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, for example gold_charge_cycles or full_refresh")
    parser.add_argument("root", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cellcycles {args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
