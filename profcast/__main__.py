"""Command line: list the jobs, or run one and write its result.

    python -m profcast list
    PYTHONPATH=. spark-submit profcast/__main__.py run profile_stats --tables /data/service --out /data/results/stats
    PYTHONPATH=. spark-submit profcast/__main__.py store validations --tables /data/service --results /data/results --run 2024-06-01

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings given
to ``spark-submit`` apply.  Results with a ``dataset_id`` column are written partitioned
by it with dynamic partition overwrite.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from profcast.plans import jobs
from profcast.plans.stored import JOBS
from profcast.sources.results import ResultStore
from profcast.sources.store import write_partitioned


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="profcast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    keep = sub.add_parser("store", help="run one workflow step and store its results, once per run name")
    keep.add_argument("job", choices=list(JOBS))
    keep.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    keep.add_argument("--results", required=True, help="folder of the stored results")
    keep.add_argument("--run", required=True, help="name of the run; a finished one is not repeated")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print("{:28s} {}".format(name, doc[0] if doc else ""))
        return 0
    if args.command == "store":
        store = ResultStore(SparkSession.builder.appName("profcast-" + args.job).getOrCreate(), args.tables, args.results)
        print("stored" if store.run(f"{args.job}-{args.run}", JOBS[args.job]) else "was stored before")
        return 0
    if args.job not in registry:
        parser.error("unknown job {}; see 'python -m profcast list'".format(args.job))
    spark = SparkSession.builder.appName("profcast-" + args.job).getOrCreate()
    result = registry[args.job](spark, args.tables)
    if "dataset_id" in result.columns:
        write_partitioned(result, args.out, "dataset_id", args.format)
    else:
        writer = result.write.mode("overwrite")
        writer = writer.option("header", True) if args.format == "csv" else writer
        writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
