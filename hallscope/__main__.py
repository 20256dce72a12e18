"""Run one job from the command line.

    python -m hallscope daily_report /data/tables --out /shared/reports/daily
    python -m hallscope ace_search /data/tables --show 20
    python -m hallscope --list

The job reads ``<data_dir>/<table>.parquet``; ``--out`` writes its result as
Parquet (``--format csv`` for CSV with a header), ``--show`` prints rows.
"""

from __future__ import annotations

import argparse
import sys

from hallscope import jobs


def job_names() -> list[str]:
    return sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hallscope", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. daily_report")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[*] (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")

    from hallscope.session import get_spark
    spark = get_spark(f"hallscope-{args.job}", master=args.master)
    result = getattr(jobs, f"{args.job}_job")(spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
