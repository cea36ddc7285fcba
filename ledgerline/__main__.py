"""Run one job from the command line and show or save its result.

    python -m ledgerline plans.shop_cohorts.cohort_retention /data/exports --show 20
    python -m ledgerline plans.store_cleaning.clean_store_sales /data/exports --save /data/out/clean

The job is named by its module path under ``ledgerline`` and its function name; it is called
with the session and the folder of input tables. Extra ``--conf key=value`` pairs go to the
session builder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module path and function, e.g. plans.shop_reports.monthly_buyers_orders")
    parser.add_argument("base", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--save", help="write the result as Parquet to this folder (replacing it)")
    parser.add_argument("--conf", action="append", default=[], help="extra session setting key=value")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"ledgerline.{module_name}"), func_name)
    # The web UI stays off unless asked for with --conf spark.ui.enabled=true.
    builder = SparkSession.builder.appName(f"ledgerline {func_name}").config("spark.ui.enabled", "false")
    for pair in args.conf:
        key, _, value = pair.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = job(spark, args.base)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
