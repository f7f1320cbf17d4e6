"""Command line: run the daily job, or any job, over a folder of landed tables.

    python -m earmark daily --root /data/landed --warehouse /data/warehouse \
        --run-time 2024-04-01T08:00:00Z [--base-logs /data/landed]
    python -m earmark job top_artists --root /data/landed --out /data/reports/top_artists
    python -m earmark list

The Spark session comes from the environment (``spark-submit`` or a local
session); every job sets its time zone to UTC.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from earmark.plans import daily, jobs

_HELPERS = {"mart_path", "raw_log_path", "staged", "enriched", "monthly_history"}


def job_names() -> list[str]:
    """Public jobs taking (spark, root)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in _HELPERS or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="earmark", description="Listening analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily", help="load landed pages, rebuild marts, check, snapshot")
    d.add_argument("--root", required=True, help="folder of landed tables")
    d.add_argument("--warehouse", required=True, help="folder for raw logs, marts and history")
    d.add_argument("--run-time", required=True, help="load time of this run, ISO-8601")
    d.add_argument("--base-logs", help="folder of raw logs loaded before (read only)")
    j = sub.add_parser("job", help="run one job and write its result as Parquet")
    j.add_argument("name", choices=job_names())
    j.add_argument("--root", required=True)
    j.add_argument("--out", required=True, help="folder to write the result to (replaced)")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = spark or SparkSession.builder.appName(f"earmark-{args.command}").getOrCreate()
    if args.command == "daily":
        counts = daily.run_daily(spark, args.root, args.warehouse, args.run_time, args.base_logs)
        for row in counts.collect():
            print(f"{row['table_name']}\t{row['row_count']}")
        return 0
    result = getattr(jobs, args.name)(spark, args.root)
    result.write.mode("overwrite").parquet(args.out)
    print(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
