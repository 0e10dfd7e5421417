"""Command-line monthly report: `python -m waitlens.cli <published root> [<year> <month 1-12>]`.

Prints a heading and a table with each class's min, max, mean and median wait and its first
jobs. Without a year and month it takes the latest month that has data.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from waitlens import build_session
from waitlens.functions.calendar import MONTHS
from waitlens.plans import reports
from waitlens.plans.counts import read_counts
from waitlens.plans.publish import latest_month


def report_table(spark: SparkSession, root: str, year: int, month_num: int) -> DataFrame:
    """The table's numbered lines, from that year's counts of waits only."""
    return reports.monthly_report_lines(read_counts(spark, root), year, month_num)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("root")
    parser.add_argument("year", type=int, nargs="?")
    parser.add_argument("month", type=int, nargs="?")
    args = parser.parse_args()
    if args.year is not None and args.month is None:
        parser.error("a year needs a month")
    spark = build_session()
    year, month = (args.year, args.month) if args.year is not None else latest_month(spark, args.root)
    if 1 <= month <= 12:
        print(f"First-job waits of {MONTHS[month - 1]} {year}")
    for row in report_table(spark, args.root, year, month).orderBy("line_no").collect():
        print(row["line"])


if __name__ == "__main__":
    main()
