"""Run a batch job from the command line and write its result.

    spark-submit eventlens/cli.py hot_items /data/tables /data/out/hot_items
    python -m eventlens.cli --list

The job name is a ``*_job`` function of :mod:`eventlens.plans` without the suffix; the input
folder holds ``<table>.parquet`` datasets; the result is written with ``--format`` (Parquet by
default), replacing the output folder.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans import basics, marketing, payments, security, sensors, traffic, weblog
from eventlens.session import CLUSTER_CONF, build_session
from eventlens.streaming import updates

MODULES = (traffic, weblog, marketing, security, payments, sensors, basics, updates)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every batch job of the plans, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.endswith("_job") and callable(fn):
                found[name[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run an eventlens batch job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. hot_items")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="output folder (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    parser.add_argument("--cluster", action="store_true", help="apply the cluster partition-sizing settings")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(catalog)))
        return 0
    if args.job not in catalog or not (args.tables and args.output):
        parser.error("give a known job name, the tables folder and the output folder")
    spark = build_session(conf=CLUSTER_CONF if args.cluster else None)
    writer = catalog[args.job](spark, args.tables).write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
