"""Run one job from the command line.

    spark-submit -m fibrelake market.run_state_month_totals /data/published \\
        --out /lake/reports/state_month_totals

``JOB`` is ``<module>.<function>`` under ``fibrelake.plans``; the function
takes ``(spark, data_dir)``. Without ``--out`` the first rows are shown;
with it the result replaces the table at that path.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from fibrelake.sources.tables import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fibrelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under fibrelake.plans, e.g. gold.run_fact_table")
    parser.add_argument("data_dir", help="folder holding the published tables")
    parser.add_argument("--out", help="table path to write the result to")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"fibrelake.plans.{module_name}"), function_name)
    spark = (
        SparkSession.builder.appName(f"fibrelake {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = job(spark, args.data_dir)
    if args.out:
        print(f"{write_table(result, args.out)} rows written to {args.out}")
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
