"""Command line: run one job, or a whole run, over a folder of input tables.

    python -m equiscan job weekly_plan --data /data/market --out /data/out/weekly_plan
    python -m equiscan run after-close --data /data/market --store /data/store --as-of 2024-12-30
    python -m equiscan list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from equiscan.plans import jobs, runs
from equiscan.session import build_session

RUNS = {
    "backfill": runs.history_backfill,
    "first": runs.new_deployment_run,
    "after-close": runs.after_close_run,
    "morning": runs.morning_run,
    "catch-up": runs.catch_up_run,
    "landed": runs.landed_run,
}


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="equiscan")
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    j = sub.add_parser("job", help="run one job and write its result as Parquet")
    j.add_argument("name", choices=job_names())
    j.add_argument("--data", required=True, help="folder holding the input tables")
    j.add_argument("--out", required=True, help="folder to write the result to")
    j.add_argument("--master", default=None)
    r = sub.add_parser("run", help="run a whole run that writes the stored tables")
    r.add_argument("name", choices=sorted(RUNS))
    r.add_argument("--data", required=True)
    r.add_argument("--store", required=True, help="folder of the stored tables")
    r.add_argument("--as-of", default=None, help="run date (default: newest delivered day)")
    r.add_argument("--master", default=None)
    args = ap.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(master=args.master)
    if args.cmd == "job":
        getattr(jobs, args.name)(spark, args.data).write.mode("overwrite").parquet(args.out)
        return 0
    kwargs = {} if args.name not in ("after-close", "morning") or not args.as_of else {"as_of": args.as_of}
    RUNS[args.name](spark, args.data, args.store, **kwargs).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
