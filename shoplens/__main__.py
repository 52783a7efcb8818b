"""Run one job from the command line and write its result.

    spark-submit --py-files shoplens.zip shoplens/__main__.py commerce.area_top3_product_job /data/shop /out/top3
    python -m shoplens web.gap_sessionize /data/shop /out/sessions --format orc

The job is ``<module>.<function>`` in ``shoplens.plans``; the result is
written to ``out`` (overwriting it) in the given format.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from shoplens.session import DEFAULT_CONF


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens", description="Run a shoplens job and write its result.")
    parser.add_argument("job", help="plans module and function, e.g. commerce.area_top3_product_job")
    parser.add_argument("data_dir", help="folder holding the raw tables as <table>.parquet")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, orc, json, csv)")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"shoplens.plans.{module_name}"), function_name)
    builder = SparkSession.builder.appName(f"shoplens {args.job}")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    job(spark, args.data_dir).write.mode("overwrite").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
