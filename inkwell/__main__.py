"""Run one job from the command line.

    python -m inkwell vw_kpis /data/esign --show 20
    python -m inkwell incremental_sync /data/esign --out /data/esign-out/envelopes

The folder holds the landed and stored tables as ``<name>.parquet`` datasets.
Jobs that keep state write it under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from inkwell.plans import jobs


def available_jobs() -> dict:
    """Every public job function of ``inkwell.plans.jobs`` taking (spark, folder)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name in jobs.PARAMETER_HELPERS:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="inkwell", description="Run an inkwell job on a folder of tables.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder", help="folder holding <name>.parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"inkwell-{args.job}").getOrCreate()
    result = known[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
