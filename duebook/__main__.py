"""Run one job from the command line.

    python -m duebook ledger_aging_reports --data s3a://bucket/ap --out s3a://bucket/runs
    python -m duebook ap_aging --data /data/ap --show 20

Jobs that store their results (reports, summaries, roster snapshots, streams) take
``--out``; others are written to ``--out`` as Parquet when it is given, or shown.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from duebook.plans import ledger_jobs, roster_jobs, stream_jobs, workbook_jobs
from duebook.session import builder, passing_tables

MODULES = (ledger_jobs, roster_jobs, workbook_jobs, stream_jobs)
OUTPUT_ARGS = ("out_root", "snapshot_root", "table_path")


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="duebook", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--data", required=True, help="folder holding the stored tables")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, help="run date (YYYY-MM-DD)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --out is given")
    args = parser.parse_args(argv)

    spark = builder(f"duebook-{args.job}").getOrCreate()
    fn = available[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.run_date and "run_date" in params:
        kwargs["run_date"] = args.run_date
    stores_itself = next((p for p in OUTPUT_ARGS if p in params), None)
    if args.out and stores_itself:
        kwargs[stores_itself] = args.out
    with passing_tables(spark):
        result = fn(spark, args.data, **kwargs)
        if args.out and not stores_itself:
            result.write.mode("overwrite").parquet(args.out)
        elif not args.out:
            result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
