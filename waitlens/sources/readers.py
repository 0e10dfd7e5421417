"""Readers for the input tables, each with a declared schema.

Reading with a declared schema keeps types stable whatever the files say and lets Parquet
push filters and column pruning down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from waitlens.sources import schemas


def read_accounting(spark: SparkSession, path: str) -> DataFrame:
    """Accounting records (one row per job, array task or MPI sub-task record)."""
    return spark.read.schema(schemas.ACCT_RECORDS).parquet(path)


def read_queue_info(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the queue classification file."""
    return spark.read.schema(schemas.QUEUE_INFO).parquet(path)


def read_queue_info_csv(spark: SparkSession, path: str) -> DataFrame:
    """The queue classification file as CSV with a header, numbered by line from 1.

    The file is small and read as one partition so the line order is the file order.
    """
    from pyspark.sql import functions as F, Window

    raw = spark.read.option("header", True).csv(path).coalesce(1)
    numbered = raw.withColumn("_pos", F.monotonically_increasing_id())
    return numbered.select(
        F.row_number().over(Window.orderBy("_pos")).cast("int").alias("line_no"),
        F.col("queuename"), F.col("class_user"), F.col("class_own"))


def read_legacy_waits(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the earlier yearly wait extracts, with their text-typed year and day."""
    return spark.read.schema(schemas.LEGACY_WAITS).parquet(path)


def read_report_requests(spark: SparkSession, path: str) -> DataFrame:
    """Logged dashboard report requests."""
    return spark.read.schema(schemas.REPORT_REQUESTS).parquet(path)


def read_yearly_wait_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Yearly wait extracts written as CSV with a header, in the nine-column layout."""
    return spark.read.schema(schemas.EXPORT_SCHEMA).option("header", True).csv(paths)


@dataclass(frozen=True)
class Tables:
    """The input tables of one data folder."""

    acct_records: DataFrame
    queue_info: DataFrame
    legacy_waits: DataFrame
    report_requests: DataFrame


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the four input tables stored as `<name>.parquet` inside `folder`."""
    folder = folder.rstrip("/")
    return Tables(
        acct_records=read_accounting(spark, f"{folder}/acct_records.parquet"),
        queue_info=read_queue_info(spark, f"{folder}/queue_info.parquet"),
        legacy_waits=read_legacy_waits(spark, f"{folder}/legacy_waits.parquet"),
        report_requests=read_report_requests(spark, f"{folder}/report_requests.parquet"),
    )


def read_accounting_feather(spark: SparkSession, path: str, year: int | None = None,
                            columns: Sequence[str] = schemas.ACCT_COLUMNS, years: Sequence[int] | None = None) -> DataFrame:
    """Accounting records from Feather files, cast to the declared schema; `year` fills
    acct_year when the files are one yearly extract without that column.

    Only `columns` are read. If the files lie in acct_year=... folders, `years` names those to open.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StructField, StructType

    from waitlens.sources.feather import partition_columns, read_feather

    stored = read_feather(spark, path).schema
    folders = partition_columns(spark, path)
    present = [schemas.ACCT_RECORDS[name] if name in folders else StructField(name, stored[name].dataType)
               for name in columns if name in stored.names]
    raw = read_feather(spark, path, StructType(present), {"acct_year": years} if years is not None else None)
    cols = []
    for field in (schemas.ACCT_RECORDS[name] for name in columns):
        if field.name in raw.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "acct_year" and year is not None:
            cols.append(F.lit(year).cast("int").alias("acct_year"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_yearly_wait_csvs(spark: SparkSession, path_of_year, first_year: int,
                          last_year: int) -> tuple[DataFrame | None, list[int]]:
    """The yearly wait extracts written as CSV, one path per year from `path_of_year(year)`.

    Returns (all present years in one DataFrame with their `src_year`, missing years). A
    missing year is reported and skipped.
    """
    from pyspark.sql import functions as F

    from waitlens.sources.paths import path_exists

    present = {y: path_of_year(y) for y in range(first_year, last_year + 1) if path_exists(spark, path_of_year(y))}
    missing = [y for y in range(first_year, last_year + 1) if y not in present]
    if not present:
        return None, missing
    years = [read_yearly_wait_csv(spark, [p]).select(F.lit(y).alias("src_year"), *schemas.EXPORT_COLUMNS)
             for y, p in present.items()]
    return reduce(DataFrame.unionAll, years), missing
