"""Data-quality reports on the raw accounting records and the legacy wait extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from waitlens.functions import calendar, classify
from waitlens.sources.schemas import ACCT_COLUMNS


def _issue_counts(rows: DataFrame, year_col: str, issues: list[tuple[str, Column]]) -> DataFrame:
    """Rows per (year, issue) over non-exclusive issue conditions, plus 'all'."""
    tags = F.array(F.lit("all"), *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                   for name, cond in issues])
    return (rows.select(year_col, F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("issue"))
            .groupBy(year_col, "issue").agg(F.count(F.lit(1)).alias("rows")))


def accounting_quality_counts(raw: DataFrame, queue_info: DataFrame) -> DataFrame:
    """Accounting records per year and data-quality issue (issues overlap), plus 'all'.

    'repeated' counts the copies beyond the first of rows equal in all columns; the copies
    are found by grouping on every column, which combines map side.
    """
    queues = queue_info.select(F.col("queuename").alias("_q")).distinct()
    flagged = raw.join(queues, raw["qname"] == queues["_q"], "left")
    submit, start = F.col("ux_submission_time"), F.col("ux_start_time")
    submit_year = F.year(calendar.utc_date(submit))
    issues = [
        ("null_submit", submit.isNull()),
        ("null_start", start.isNull()),
        ("null_end", F.col("ux_end_time").isNull()),
        ("null_owner", F.col("owner").isNull()),
        ("never_started", start == 0),
        ("start_before_submit", (start > 0) & (start < submit)),
        ("mpi_subtask", classify.is_mpi_subtask(F.col("granted_pe"), F.col("pe_taskid"))),
        ("unknown_queue", F.col("qname").isNull() | F.col("_q").isNull()),
        ("other_year", submit_year != F.col("acct_year")),
    ]
    counts = _issue_counts(flagged, "acct_year", issues)
    copies = raw.groupBy(*ACCT_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    repeated = (copies.where(F.col("_c") > 1).groupBy("acct_year")
                .agg(F.sum(F.col("_c") - 1).alias("rows"))
                .select("acct_year", F.lit("repeated").alias("issue"), "rows"))
    return counts.unionByName(repeated).where(F.col("rows") > 0)


def late_record_report(raw: DataFrame, late_seconds: int = 86400) -> DataFrame:
    """Records per file year and UTC end month: all, those logged more than `late_seconds`
    after they ended, and the largest delay in hours."""
    rows = raw.where(F.col("ux_end_time").isNotNull())
    delay = F.unix_micros(F.col("logged_at")) / F.lit(1e6) - F.col("ux_end_time")
    rows = rows.withColumn("_delay", delay).withColumn(
        "end_month", F.month(calendar.utc_date(F.col("ux_end_time"))).cast("int"))
    return rows.groupBy("acct_year", "end_month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_delay") > late_seconds, 1)).alias("late"),
        (F.max("_delay") / F.lit(3600.0)).alias("max_delay_hours"))


def duplicate_record_report(raw: DataFrame) -> DataFrame:
    """Per accounting year: records, distinct records, repeats, and job numbers with a repeat."""
    copies = raw.groupBy(*ACCT_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    per_year = copies.groupBy("acct_year").agg(
        F.sum("_c").alias("records"), F.count(F.lit(1)).alias("distinct_records"))
    jobs = (copies.where(F.col("_c") > 1).select("acct_year", "job_number").distinct()
            .groupBy("acct_year").agg(F.count(F.lit(1)).alias("repeated_jobs")))
    out = per_year.join(jobs, "acct_year", "left")
    return out.select("acct_year", F.col("records").cast("long").alias("records"),
                      F.col("distinct_records").cast("long").alias("distinct_records"),
                      (F.col("records") - F.col("distinct_records")).cast("long").alias("repeats"),
                      F.coalesce(F.col("repeated_jobs"), F.lit(0)).cast("long").alias("repeated_jobs"))


def legacy_quality_counts(legacy: DataFrame) -> DataFrame:
    """Problems in the earlier yearly wait extracts per file year (issues overlap), plus 'all'."""
    year = calendar.whole_number(F.col("year"))
    day = calendar.whole_number(F.col("day"))
    month = calendar.month_number(F.col("month"))
    valid_day = day.between(1, 31)
    issues = [
        ("null_wait", F.col("first_job_waiting_time").isNull()),
        ("negative_wait", F.col("first_job_waiting_time") < 0),
        ("bad_year", year.isNull()),
        ("year_mismatch", year.isNotNull() & (year != F.col("src_year"))),
        ("bad_month", month.isNull()),
        ("bad_day", ~F.coalesce(valid_day, F.lit(False))),
        ("impossible_date", year.isNotNull() & month.isNotNull() & F.coalesce(valid_day, F.lit(False))
         & calendar.real_date(year, month, day).isNull()),
        ("empty_label", F.col("job_type").isNull() | (F.col("job_type") == "")),
        ("unknown_queue", F.col("class_user").isNull() & F.col("class_own").isNull()),
    ]
    return _issue_counts(legacy, "src_year", issues)


def decode_wait_labels(legacy: DataFrame) -> DataFrame:
    """Class, GPU tier, queue, month number, day, year and submit date of each legacy row."""
    label = F.col("job_type")
    year = calendar.whole_number(F.col("year"))
    day = calendar.whole_number(F.col("day"))
    month = calendar.month_number(F.col("month"))
    return legacy.select(
        "job_number", "job_type", "month",
        classify.overview_class_from_label(label).alias("overview_class"),
        classify.gpu_tier(label).alias("gpu_tier"),
        classify.strip_class_words(label).alias("queue"),
        month.alias("month_num"), day.alias("day_int"), year.alias("year_int"),
        calendar.real_date(year, month, day).alias("submit_date"))
