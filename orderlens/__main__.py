"""Run one job over a folder of tables: ``python -m orderlens JOB TABLES_DIR [--output PATH]``.

With ``--output`` the result is written there as Parquet (replacing it);
otherwise the first rows are shown. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from orderlens.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__)
    parser.add_argument("job", nargs="?", choices=sorted(found))
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not args.tables_dir:
        parser.error("TABLES_DIR is required")
    spark = SparkSession.builder.appName(f"orderlens-{args.job}").getOrCreate()
    result = found[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
