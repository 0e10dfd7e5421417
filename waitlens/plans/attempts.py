"""Waits of work that takes several records: array jobs and jobs submitted again after failing."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from waitlens.operators.first_jobs import BUCKET_SECONDS, over_earlier_rows, with_earlier_count
from waitlens.plans import extract
from waitlens.plans.ingest import ingest_accounting_records

SUBMIT, START, END = "ux_submission_time", "ux_start_time", "ux_end_time"
NEVER = 1 << 62
RETRY_WITHIN = 86_400


def array_job_waits(raw: DataFrame) -> DataFrame:
    """Per array job, how long until its first task, half of its tasks and all of them had started.

    A task is first reduced to its earliest start, so repeated records and reruns count once. Tasks
    that never started stand last, which makes the three waits order statistics over all tasks.
    """
    records = extract.classified_records(ingest_accounting_records(raw)).where(F.col("task_number") > 0)
    job = ["owner", "job_number", SUBMIT]
    start = F.coalesce(F.min(F.nullif(START, F.lit(0))), F.lit(NEVER))
    tasks = records.groupBy(*job, "task_number").agg(start.alias("start"), F.max(END).alias("end"))
    arrays = tasks.groupBy(*job).agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if(F.col("start") < NEVER).alias("started"), F.min("start").alias("first"),
        F.expr("percentile_disc(0.5) within group (order by start)").cast("long").alias("half"), F.max("start").alias("last"),
        F.max("end").alias("end")).where("tasks > 1")
    wait = lambda name: F.when(F.col(name) < NEVER, F.col(name) - F.col(SUBMIT)).alias(f"{name}_wait")
    return arrays.select("owner", "job_number", F.col(SUBMIT).alias("submit_time"), "tasks", "started", wait("first"), wait("half"),
                         wait("last"), (F.col("end") - F.col(SUBMIT)).alias("turnaround"))


def retry_wait_cost(raw: DataFrame) -> DataFrame:
    """Chains of a job and its retries, with the time that all attempts waited together.

    A retry has the owner and name of the record submitted just before it, which failed and ended at
    most a day earlier. A chain is named by how many records that are no retries come before it, so
    neither step holds all records of a busy owner.
    """
    failed = (F.coalesce("failed", F.lit(0)) != 0) | (F.coalesce("exit_status", F.lit(0)) != 0)
    records = extract.classified_records(ingest_accounting_records(raw)).where("task_number = 0").distinct()
    order = [SUBMIT, END, "job_number", "tie"]
    rows = records.select("owner", "job_name", *order[:3], F.xxhash64(*raw.columns).alias("tie"), failed.alias("failed"),
                          F.greatest(F.col(START) - F.col(SUBMIT), F.lit(0)).alias("wait"))
    work = ["owner", "job_name"]
    before = F.max(F.struct(*order, "failed"))
    found, in_bucket, carried = over_earlier_rows(rows, work, order, BUCKET_SECONDS, before, F.max)
    found = found.withColumn("before", F.coalesce(in_bucket, carried))
    gap = F.col(SUBMIT) - F.col(f"before.{END}")
    retry = F.coalesce(F.col("before.failed") & gap.between(0, RETRY_WITHIN), F.lit(False))
    found = found.select(*rows.columns, retry.alias("retry"))
    numbered = with_earlier_count(found, work, order[1:], ~F.col("retry"), "starts", end=SUBMIT)
    chain = F.col("starts") + F.when(F.col("retry"), 0).otherwise(1)
    place = F.struct(*order)
    chains = numbered.groupBy(*work, chain.alias("chain")).agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("attempts"), F.sum("wait").alias("total_wait"),
        (~F.max_by("failed", place)).alias("succeeded")).where("attempts > 1")
    return chains.select(*work, F.col("first.job_number").alias("first_job_number"), F.col(f"first.{SUBMIT}").alias("first_submit"),
                         "attempts", "total_wait", "succeeded")
