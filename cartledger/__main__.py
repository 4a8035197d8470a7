"""Run one job from the command line and show or store its result.

    python -m cartledger JOB DATA_DIR [--master local[8]] [--out PATH] [--rows N]

JOB is a job function name from ``cartledger.plans`` (for example
``spend_by_age`` or ``ingest_purchase_stream``). Without ``--out`` the first
rows are shown; with it the whole result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from cartledger.plans import message_jobs, sale_jobs, store_jobs, stream_jobs, user_reports
from cartledger.session import build_session

MODULES = [message_jobs, sale_jobs, user_reports, store_jobs, stream_jobs]


def available_jobs() -> dict:
    """Public functions of the plan modules that take (spark, data_dir)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "data_dir"]:
                jobs[name.removesuffix("_job")] = fn
    return jobs


def main() -> None:
    """Parse the command line, run the job, and show or write its result."""
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="cartledger", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--out", default=None)
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args()
    spark = build_session(f"cartledger-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
