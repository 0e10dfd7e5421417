"""Continuous ingest of accounting records, with the batch ingest's validation.

The accounting log is read as a file stream with the declared schema. Clean rows and
quarantined rows go to two file sinks partitioned by accounting year; each sink commits
files through its own log in the checkpoint, so a stop and restart at any point neither
loses nor duplicates a record, and readers of the sink folders see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from waitlens.plans.ingest import malformed_reason
from waitlens.sources.schemas import ACCT_COLUMNS, ACCT_RECORDS


def accounting_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The accounting log folder as a stream of records with the declared schema."""
    reader = spark.readStream.schema(ACCT_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_accounting_ingest(spark: SparkSession, source_dir: str, clean_dir: str,
                            quarantine_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> list[StreamingQuery]:
    """Start the clean and quarantine sinks; returns both streaming queries."""
    stream = accounting_stream(spark, source_dir, max_files_per_trigger)
    reason = malformed_reason()
    clean = stream.where(reason.isNull()).select(*ACCT_COLUMNS)
    bad = stream.withColumn("reason", reason).where(F.col("reason").isNotNull())
    queries = []
    for name, df, path in [("clean", clean, clean_dir), ("quarantine", bad, quarantine_dir)]:
        writer = (df.writeStream.format("parquet").outputMode("append").partitionBy("acct_year")
                  .option("path", path).option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def read_ingested(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The committed clean records of the ingest sink, in the 20 accounting columns."""
    return spark.read.schema(ACCT_RECORDS).parquet(clean_dir).select(*ACCT_COLUMNS)


def quarantine_counts(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Quarantined records per reason and accounting year."""
    return (spark.read.parquet(quarantine_dir).groupBy("acct_year", "reason")
            .agg(F.count(F.lit(1)).alias("records")))
