"""Run one job from the command line.

    spark-submit --py-files zoneflow.zip zoneflow/__main__.py weekly_pick /data/landed \
        --output /data/reports/pick
    python -m zoneflow quality_gate /data/landed --master "local[8]" --show 20

    python -m zoneflow ingest /data/landed --database weekly --root /data/weekly

The job is any public function of ``zoneflow.jobs.books``, ``zoneflow.jobs.star``
or, for folders of landed files, ``zoneflow.jobs.landed``. Its result is written as Parquet to ``--output``
(replacing what is there) or shown on the console. The stages of the weekly job (ingest, unpack, clean, curate, pick)
also need ``--database`` and ``--root``, where later stages find what earlier ones made. Between commands, the database
lives on in the metastore that Spark is configured with.
"""

from __future__ import annotations

import argparse
import sys

from zoneflow.jobs import books, landed, star
from zoneflow.jobs.stages import STAGES
from zoneflow.plans.workspace import Workspace
from zoneflow.session import build_session


def available_jobs() -> dict:
    jobs = {}
    for module in (books, star, landed):
        for name in dir(module):
            fn = getattr(module, name)
            if not name.startswith("_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="zoneflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted([*jobs, *STAGES]))
    parser.add_argument("data_dir", help="folder with one <table>.parquet per input table, or with landed files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    parser.add_argument("--database", help="database that the stages of the weekly job share")
    parser.add_argument("--root", help="folder that the stages of the weekly job share")
    args = parser.parse_args(argv)
    if args.job in STAGES and not (args.database and args.root):
        parser.error(f"{args.job} needs --database and --root")

    spark = build_session(args.master)
    if args.job in STAGES:
        result = STAGES[args.job](Workspace.create(spark, args.job, args.root, args.database), args.data_dir)
    else:
        result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
