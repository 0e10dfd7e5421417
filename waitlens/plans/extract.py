"""Extraction of first-job waits from accounting records.

For every accounting year, each owner's *first jobs* per job class are the records submitted
after all of that owner's earlier-ending records of the class had finished; their wait is
start minus submit. The year's state starts empty, and records submitted in another year
than their accounting file are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from waitlens.functions import calendar, classify
from waitlens.operators.first_jobs import is_first_job, with_previous_end
from waitlens.plans.ingest import ingest_accounting_records, malformed_reason
from waitlens.plans.lookup import queue_class_lookup

GROUP = ["acct_year", "owner", "job_class"]
# Tie order after the end time: submit, start, job number, task number, then every other
# carried column so that the order is total over distinct rows.
TIES = ["ux_submission_time", "ux_start_time", "job_number", "task_number", "qname", "options",
        "slots", "granted_pe"]


def classified_records(clean: DataFrame) -> DataFrame:
    """Well-formed records without MPI sub-tasks, with their job class and submit date."""
    return (clean.where(~classify.is_mpi_subtask(F.col("granted_pe"), F.col("pe_taskid")))
            .withColumn("job_class", classify.job_class(F.col("options"), F.col("slots"),
                                                         F.col("granted_pe")))
            .withColumn("submit_date", calendar.utc_date(F.col("ux_submission_time"))))


def examined_records(clean: DataFrame) -> DataFrame:
    """The records the first-job test looks at: classified and submitted in their file's year."""
    return classified_records(clean).where(F.year("submit_date") == F.col("acct_year"))


def first_job_rows(clean: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Emitted first jobs (wait of 0 or more), one row per copy, keeping owner, times and
    `prev_end`, the largest end of the group's earlier rows (null when there are none).

    With `groups`, a table of (acct_year, owner, job_class), only theirs are looked for."""
    rows = examined_records(clean).select(*GROUP, "ux_end_time", *TIES)
    if groups is not None:
        rows = rows.join(groups, GROUP, "left_semi")
    return (with_previous_end(rows, GROUP, TIES).where(is_first_job())
            .withColumn("first_job_waiting_time",
                        F.col("ux_start_time") - F.col("ux_submission_time"))
            .where(F.col("first_job_waiting_time") >= 0))


def label_waits(first_rows: DataFrame, lookup: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """The twelve published columns of emitted first jobs, with the queue's classes, plus
    the column expressions in `keep`."""
    submit_date = calendar.utc_date(F.col("ux_submission_time"))
    enriched = first_rows.join(lookup.select("queuename", "class_user", "class_own"),
                               first_rows["qname"] == lookup["queuename"], "left")
    return enriched.select(
        classify.wait_label(F.col("job_class"), F.col("options"), F.col("qname")).alias("job_type"),
        F.col("class_user"), F.col("class_own"),
        F.col("first_job_waiting_time").cast("long").alias("first_job_waiting_time"),
        calendar.month_name(F.month(submit_date)).alias("month"),
        F.year(submit_date).cast("int").alias("year"),
        F.dayofmonth(submit_date).cast("int").alias("day"),
        F.col("job_number"), F.col("slots"), F.col("job_class"),
        classify.queue_text(F.col("qname")).alias("qname"),
        F.month(submit_date).cast("int").alias("month_num"),
        *keep,
    )


def extract_first_job_waits(raw: DataFrame, queue_info: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """First-job waits of every accounting year, in the published twelve-column layout, plus the
    columns of the records in `keep`."""
    clean = ingest_accounting_records(raw)
    return label_waits(first_job_rows(clean), queue_class_lookup(queue_info), keep)


def class_counts(raw: DataFrame) -> DataFrame:
    """Records per accounting year and job class after dropping MPI sub-tasks and before the
    submission-year filter, plus a 'total' row per year."""
    classified = classified_records(ingest_accounting_records(raw))
    counted = (classified.rollup("acct_year", "job_class")
               .agg(F.count(F.lit(1)).alias("records"), F.grouping_id().alias("_gid")))
    return (counted.where(F.col("_gid") < 3)
            .select("acct_year",
                    F.when(F.col("_gid") == 1, F.lit("total")).otherwise(F.col("job_class"))
                    .alias("job_class"),
                    "records"))


def write_waits(waits: DataFrame, root: str) -> None:
    """Write waits partitioned by year and job class, replacing the table."""
    waits.write.mode("overwrite").partitionBy("year", "job_class").parquet(root)


def _observed(raw: DataFrame, years: Sequence[int]) -> tuple[DataFrame, Observation]:
    """The columns that extraction reads, and counts that Spark takes while it reads them: per year,
    the records of each class without MPI sub-tasks, and those dropped for a missing time."""
    times = [F.col(c).isNull() for c in ("ux_submission_time", "ux_start_time", "ux_end_time")]
    whole = malformed_reason().isNull() & ~classify.is_mpi_subtask(F.col("granted_pe"), F.col("pe_taskid"))
    job_class = classify.job_class(F.col("options"), F.col("slots"), F.col("granted_pe"))
    kinds = {name: whole & (job_class == name) for name in classify.CLASSES} | {"null_time": times[0] | times[1] | times[2]}
    counts = Observation("extract")
    columns = dict.fromkeys(["acct_year", "owner", "ux_end_time", "pe_taskid", *TIES])
    return raw.select(*columns).observe(counts, *[
        F.count_if((F.col("acct_year") == year) & kind).alias(f"{year} {name}") for year in years for name, kind in kinds.items()]), counts


def run_extract(spark: SparkSession, acct_path: str, queue_path: str, out_root: str) -> dict:
    """The scheduled extract: read with the declared schema, write the waits, and return how many
    records each year and class had and how many were dropped for a missing time. The write itself
    counts them, so the log is not read again."""
    from waitlens.sources.readers import read_accounting, read_queue_info

    raw = read_accounting(spark, acct_path)
    years = sorted(x[0] for x in raw.where(F.col("acct_year").isNotNull()).select("acct_year").distinct().collect())
    records, counts = _observed(raw, years)
    waits = label_waits(first_job_rows(records.where(malformed_reason().isNull())), queue_class_lookup(read_queue_info(spark, queue_path)))
    write_waits(waits, out_root)
    found = [(*key.split(" ", 1), records) for key, records in counts.get.items() if records]
    return {"null_time_records": {int(year): n for year, kind, n in found if kind == "null_time"},
            "class_counts": [(int(year), kind, n) for year, kind, n in found if kind != "null_time"]}
