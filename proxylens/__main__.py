"""Command line: run the report jobs with ``spark-submit`` or ``python -m proxylens``.

    python -m proxylens top-sites INPUT OUTPUT --token TOKEN [--unit K] [--top 10] [--shards 10]
    python -m proxylens lenient   INPUT OUTPUT --pattern '.*TOKEN.*' [--unit K] [--top 10]
    python -m proxylens report    RANKING_FOLDER [--unit G] [--top 10]

``top-sites`` saves every domain summary to OUTPUT/summary and the whole
ranking to OUTPUT/ranking, then prints the report lines. ``lenient`` saves
the tolerant report as comma-separated text in OUTPUT. ``report`` prints the
top rows of a saved ranking folder. The Spark session comes from the
environment (``spark-submit`` options or defaults).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from proxylens.functions import patterns as P
from proxylens.operators import formatting as fmt
from proxylens.plans import jobs


def _print_report(report) -> None:
    for row in fmt.report_lines(report).orderBy("rank").collect():
        print(row.line)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="proxylens", description="Web-proxy log reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    top = sub.add_parser("top-sites", help="strict report job over raw log files")
    top.add_argument("input")
    top.add_argument("output")
    top.add_argument("--unit", default="")
    top.add_argument("--token", required=True, help="lines that hold it are left out")
    top.add_argument("--shards", type=int, default=P.DEFAULT_SHARDS)
    top.add_argument("--top", type=int, default=P.DEFAULT_TOP_N)
    lenient = sub.add_parser("lenient", help="tolerant report job, saved as comma-separated text")
    lenient.add_argument("input")
    lenient.add_argument("output")
    lenient.add_argument("--unit", default=None)
    lenient.add_argument("--pattern", required=True, help="lines it matches in full are left out")
    lenient.add_argument("--top", type=int, default=P.DEFAULT_TOP_N)
    report = sub.add_parser("report", help="top rows of a saved ranking folder")
    report.add_argument("folder")
    report.add_argument("--unit", default="")
    report.add_argument("--top", type=int, default=P.DEFAULT_TOP_N)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"proxylens {args.command}").getOrCreate()
    if args.command == "top-sites":
        _print_report(jobs.run_top_sites_job(spark, args.input, args.output, args.token, args.unit, args.top, args.shards))
    elif args.command == "lenient":
        jobs.run_lenient_job(spark, args.input, args.output, args.pattern, args.unit, args.top).collect()
    else:
        _print_report(jobs.report_from_ranking_folder(spark, args.folder, args.unit, args.top))
    return 0


if __name__ == "__main__":
    sys.exit(main())
