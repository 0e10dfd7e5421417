"""Streaming jobs reach the batch results when the log arrives in parts with a restart."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Window, functions as F

from waitlens.plans import extract, ingest
from waitlens.sources.readers import read_tables
from waitlens.streaming import first_jobs, hourly
from waitlens.streaming import ingest as stream_ingest


def _append_log(acct, landing, parts, first, last):
    """Write the records as `parts` files in logged_at order (the test's stand-in for the
    scheduler appending to its log)."""
    ranked = acct.withColumn("_slice", F.ntile(parts).over(
        Window.orderBy("logged_at", "job_number", "task_number")))
    for i in range(first, last):
        ranked.where(F.col("_slice") == i + 1).drop("_slice").coalesce(1).write.parquet(f"{landing}/part-{i:03d}")


def _both_halves(spark, acct, base, start):
    landing = f"{base}/landing"
    source = f"{landing}/*/*.parquet"
    _append_log(acct, landing, 4, 0, 2)
    for q in start(source):
        q.awaitTermination()
    _append_log(acct, landing, 4, 2, 4)
    for q in start(source):
        q.awaitTermination()


def test_stream_ingest_and_first_jobs_equal_batch(spark, small_dir, scratch_dir):
    t = read_tables(spark, small_dir)
    base = scratch_dir

    def start(source):
        return [*stream_ingest.start_accounting_ingest(spark, source, f"{base}/clean", f"{base}/quarantine",
                                                       f"{base}/ck-ingest", max_files_per_trigger=1),
                hourly.start_hourly_finished(spark, source, f"{base}/hourly", f"{base}/ck-hourly",
                                             max_files_per_trigger=1),
                first_jobs.start_first_job_waits(spark, source, t.queue_info, f"{base}/store", f"{base}/waits",
                                                 f"{base}/ck-first", legacy=t.legacy_waits,
                                                 report_dir=f"{base}/report", max_files_per_trigger=1)]

    _both_halves(spark, t.acct_records, base, start)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(stream_ingest.read_ingested(spark, f"{base}/clean")) == rows(ingest.ingest_accounting_records(t.acct_records))
    assert rows(first_jobs.read_stream_waits(spark, f"{base}/waits")) == rows(
        extract.extract_first_job_waits(t.acct_records, t.queue_info))
    assert rows(spark.read.parquet(f"{base}/hourly")) == rows(hourly.hourly_finished(t.acct_records))


def test_a_batch_writes_one_file_per_touched_partition(spark, small_dir, scratch_dir):
    t = read_tables(spark, small_dir)
    t.acct_records.repartition(6).write.parquet(f"{scratch_dir}/log")
    first_jobs.start_first_job_waits(spark, f"{scratch_dir}/log", t.queue_info, f"{scratch_dir}/store", f"{scratch_dir}/waits",
                                     f"{scratch_dir}/checkpoint").awaitTermination()
    for folder in ("store", "waits"):
        files = [str(path.parent) for path in Path(scratch_dir, folder).rglob("*.parquet")]
        assert files and len(files) == len(set(files))


def test_hourly_state_has_few_partitions_in_a_session_with_many(spark, small_dir, scratch_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    t = read_tables(session, small_dir)
    t.acct_records.write.parquet(f"{scratch_dir}/log")
    query = hourly.start_hourly_finished(session, f"{scratch_dir}/log", f"{scratch_dir}/hourly", f"{scratch_dir}/checkpoint")
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == hourly.STATE_PARTITIONS
    assert session.conf.get("spark.sql.shuffle.partitions") == "40"
    assert session.read.parquet(f"{scratch_dir}/hourly").exceptAll(hourly.hourly_finished(t.acct_records)).isEmpty()
