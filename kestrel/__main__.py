"""Run one job from the command line.

    python -m kestrel JOB TABLES_DIR [--show N] [--master local[*]]

``TABLES_DIR`` is a folder of Parquet tables (``link_lines.parquet`` ...).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from kestrel.plans.registry import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kestrel")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"kestrel-{args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    df = JOBS[args.job](spark, args.tables_dir)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
