"""Ingest of raw accounting records: validate, set malformed rows aside, keep the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from waitlens.sources.schemas import ACCT_COLUMNS

# Malformed-row reasons, in the order they are tested; the first match is recorded.
REASONS = [
    ("null_submit", "ux_submission_time"),
    ("null_start", "ux_start_time"),
    ("null_end", "ux_end_time"),
    ("null_owner", "owner"),
]


def malformed_reason(prefix: str = "") -> Column:
    """The first malformed-row reason of a record, null for a well-formed one."""
    expr = None
    for reason, column in REASONS:
        cond = F.col(prefix + column).isNull()
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def ingest_accounting_records(raw: DataFrame) -> DataFrame:
    """Well-formed accounting records, all 20 columns unchanged, repeats kept.

    A start time of 0 (never started) or a start before submit is kept: later steps decide
    what those rows mean.
    """
    return raw.where(malformed_reason().isNull()).select(*ACCT_COLUMNS)


def quarantined_records(raw: DataFrame) -> DataFrame:
    """Malformed accounting records with their reason."""
    return (raw.withColumn("reason", malformed_reason())
            .where(F.col("reason").isNotNull())
            .select(*ACCT_COLUMNS, "reason"))


def quarantine_counts(raw: DataFrame) -> DataFrame:
    """Malformed records per accounting year and reason."""
    return (quarantined_records(raw).groupBy("acct_year", "reason")
            .agg(F.count(F.lit(1)).alias("records")))


def write_clean_records(clean: DataFrame, path: str) -> None:
    """Write well-formed records partitioned by accounting year, replacing what is there; Spark
    splits the years by their measured size."""
    clean.hint("rebalance", "acct_year").write.mode("overwrite").partitionBy("acct_year").parquet(path)


def write_quarantine(raw: DataFrame, path: str) -> None:
    """Write malformed records with their reason, partitioned by accounting year."""
    quarantined_records(raw).write.mode("overwrite").partitionBy("acct_year").parquet(path)


def run_ingest(spark, acct_path: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """The ingest job: read with the declared schema, write clean records and quarantined
    records (with their reason), both partitioned by accounting year, and return the
    quarantined counts per year and reason read back from what was written."""
    from waitlens.sources.readers import read_accounting

    raw = read_accounting(spark, acct_path)
    write_clean_records(ingest_accounting_records(raw), clean_path)
    write_quarantine(raw, quarantine_path)
    return (spark.read.parquet(quarantine_path).groupBy("acct_year", "reason")
            .agg(F.count(F.lit(1)).alias("records")))
