"""Command line: run one job over a source folder and print or save its result.

    python -m strata refresh_warehouse --source /data/extracts --warehouse /data/warehouse
    python -m strata revenue_by_category --source /data/extracts --show 50
    python -m strata check_sales_amounts --source /data/extracts --output /data/reports/sales_amounts
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from strata import jobs


def _names() -> list[str]:
    return sorted(
        n
        for n in dir(jobs)
        if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_names())
    parser.add_argument("--source", required=True, help="folder holding the extracts (and landing_lines)")
    parser.add_argument("--format", default="parquet", help="format of the extracts: parquet or csv")
    parser.add_argument("--warehouse", help="folder for written tables (default: under spark.checkpoint.dir)")
    parser.add_argument("--at", help="load time, ISO format (default: now)")
    parser.add_argument("--as-of", help="run date, ISO format (default: today)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --output is not given")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    kwargs = {"fmt": args.format}
    if args.warehouse:
        kwargs["warehouse_dir"] = args.warehouse
    if args.at:
        kwargs["at"] = dt.datetime.fromisoformat(args.at)
    if args.as_of:
        kwargs["as_of"] = dt.date.fromisoformat(args.as_of)
    result = getattr(jobs, args.job)(spark, args.source, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
