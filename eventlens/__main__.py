"""Run one job from the command line.

    python -m eventlens daily_summary /data/tables --out /data/reports/daily_summary
    spark-submit eventlens/__main__.py daily_summary /data/tables --out /data/reports/daily_summary

Without ``--out`` the first rows are printed. Jobs are the functions of
:mod:`eventlens.plans` that take ``(spark, tables_dir)``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from eventlens.session import build_session

MODULES = ["metrics", "sessions", "approx", "quality", "enrich", "series", "tables", "models"]


def available_jobs() -> dict:
    jobs = {}
    for name in MODULES:
        mod = importlib.import_module(f"eventlens.plans.{name}")
        for job_name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                jobs[job_name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="eventlens", description="Run an eventlens job on a tables folder.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
