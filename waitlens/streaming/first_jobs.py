"""First-job waits and the monthly class report, maintained from the accounting log stream.

A late record can change whether records already seen are first jobs (it may end before
they were submitted), so results are revised, not only appended. Each micro-batch:

1. appends its clean records to a record store partitioned by (acct_year, owner_bucket,
   batch), overwriting only its own batch partitions, so a replayed batch is idempotent;
2. recomputes first jobs for the (acct_year, owner_bucket) partitions the batch touched,
   from all their stored records, and replaces exactly those partitions of the result with
   dynamic partition overwrite; a sentinel row per partition makes the overwrite happen even
   when a partition's new result is empty;
3. optionally recomputes the monthly class report for the years whose waits changed.

First-job state is per (acct_year, owner, class), so an owner bucket holds whole groups and
partitions never depend on each other. The record store and the streaming checkpoint are
the state; a stop and restart at any point replays the unfinished batch with the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from waitlens.plans import extract, publish, reports
from waitlens.plans.ingest import ingest_accounting_records
from waitlens.plans.lookup import queue_class_lookup
from waitlens.sources.paths import partition_values, path_exists
from waitlens.sources.schemas import ACCT_COLUMNS, ACCT_RECORDS, WAITS_COLUMNS
from waitlens.streaming.ingest import accounting_stream

OWNER_BUCKETS = 64
_DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def owner_bucket(owner) -> F.Column:
    return F.pmod(F.xxhash64(owner), F.lit(OWNER_BUCKETS)).cast("int")


def _store_schema():
    from pyspark.sql import types as T

    return T.StructType([*ACCT_RECORDS.fields, T.StructField("owner_bucket", T.IntegerType()),
                         T.StructField("batch", T.LongType())])


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_store_schema()).parquet(store_dir)


def _recompute_waits(store: DataFrame, queue_info: DataFrame, parts: list[tuple[int, int]]) -> DataFrame:
    """First-job waits of the given (acct_year, owner_bucket) partitions, with a sentinel row
    per partition."""
    buckets = {}
    for year, bucket in parts:
        buckets.setdefault(year, []).append(bucket)
    cond = F.lit(False)
    for year, own in buckets.items():
        cond = cond | ((F.col("acct_year") == year) & F.col("owner_bucket").isin(*own))
    records = store.where(cond).select(*ACCT_COLUMNS)
    rows = extract.first_job_rows(ingest_accounting_records(records))
    waits = extract.label_waits(rows, queue_class_lookup(queue_info),
                                keep=(F.col("acct_year"), owner_bucket(F.col("owner")).alias("owner_bucket"),
                                      F.lit(False).alias("sentinel")))
    spark = store.sparkSession
    marks = spark.createDataFrame(parts, "acct_year int, owner_bucket int")
    sentinels = marks.select(*[F.lit(None).cast(waits.schema[c].dataType).alias(c) for c in WAITS_COLUMNS],
                             "acct_year", "owner_bucket", F.lit(True).alias("sentinel"))
    return waits.unionByName(sentinels)


def _replace_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Overwrite exactly the partitions that `rows` have. Rows are gathered per (acct_year, owner_bucket)
    first: otherwise every task would write a small file into each partition."""
    (rows.hint("rebalance", "acct_year", "owner_bucket").write.mode("overwrite").options(**_DYNAMIC)
     .partitionBy("acct_year", "owner_bucket", *columns).parquet(path))


def read_stream_waits(spark: SparkSession, waits_dir: str) -> DataFrame:
    """The current first-job waits maintained by the stream."""
    return spark.read.parquet(waits_dir).where(~F.col("sentinel")).select(*WAITS_COLUMNS)


def _years_report(waits: DataFrame, legacy_clean: DataFrame, seen_years: list[int],
                  years: list[int]) -> DataFrame:
    w = (waits.where(F.col("year").isin(*years))
         .unionByName(legacy_clean.where(F.col("year").isin(*years)
                                         & ~F.col("src_year").isin(*seen_years)).drop("src_year")))
    report = reports.monthly_class_report(w).withColumn("sentinel", F.lit(False))
    spark = waits.sparkSession
    marks = spark.createDataFrame([(y,) for y in years], "year int")
    sentinels = marks.select("year", *[F.lit(None).cast(report.schema[c].dataType).alias(c)
                                       for c in report.columns if c not in ("year", "sentinel")],
                             F.lit(True).alias("sentinel"))
    return report.unionByName(sentinels)


def read_stream_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The current monthly class report maintained by the stream."""
    return (spark.read.parquet(report_dir).where(~F.col("sentinel"))
            .select(*reports.MONTHLY_COLUMNS))


def start_first_job_waits(spark: SparkSession, source_dir: str, queue_info: DataFrame,
                          store_dir: str, waits_dir: str, checkpoint_dir: str,
                          legacy: DataFrame | None = None, report_dir: str | None = None,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the first-job stream; with `legacy` and `report_dir`, also keep the monthly
    class report current."""
    stream = accounting_stream(spark, source_dir, max_files_per_trigger)
    legacy_clean = (publish.clean_waits(publish.legacy_as_waits(legacy, keep_src_year=True))
                    if legacy is not None else None)

    def process(batch: DataFrame, batch_id: int) -> None:
        clean = ingest_accounting_records(batch)
        tagged = clean.withColumn("owner_bucket", owner_bucket(F.col("owner"))).withColumn(
            "batch", F.lit(batch_id).cast("long"))
        _replace_partitions(tagged, store_dir, "batch")
        parts = [(r["acct_year"], r["owner_bucket"]) for r in
                 tagged.select("acct_year", "owner_bucket").distinct().collect()]
        if not parts:
            return
        store = read_store(spark, store_dir)
        _replace_partitions(_recompute_waits(store, queue_info, parts), waits_dir)
        if legacy_clean is None or report_dir is None:
            return
        # Years to rebuild depend only on this batch, so a replayed batch rebuilds the same
        # ones: its accounting years, and the years of legacy rows those accounting years
        # replace; the first batch also builds every legacy year.
        seen = partition_values(spark, store_dir, "acct_year")
        batch_years = sorted({y for y, _ in parts})
        years = set(batch_years)
        years |= {r["year"] for r in legacy_clean.where(F.col("src_year").isin(*batch_years))
                  .select("year").distinct().collect()}
        if batch_id == 0 or not path_exists(spark, report_dir):
            years |= {r["year"] for r in legacy_clean.select("year").distinct().collect()}
        waits = read_stream_waits(spark, waits_dir)
        _years_report(waits, legacy_clean, seen, sorted(years)).hint("rebalance", "year").write.mode("overwrite").options(
            **_DYNAMIC).partitionBy("year").parquet(report_dir)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
