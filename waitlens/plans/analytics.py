"""Wait-time analytics over first jobs and the published waits W."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from waitlens.functions import calendar
from waitlens.functions.runtime import requested_runtime_seconds, runtime_band
from waitlens.operators.first_jobs import BUCKET_SECONDS, over_earlier_rows
from waitlens.operators.quantiles import exact_percentile, times, twice
from waitlens.operators.range_min import range_minimum
from waitlens.operators.sweep import count_open_intervals
from waitlens.plans import extract
from waitlens.plans.ingest import ingest_accounting_records
from waitlens.session import stored

WAIT = "first_job_waiting_time"
MONTH_CLASS = ["year", "month_num", "job_class"]


def _median_and_count(rows: DataFrame, keys: list[str], value: str = WAIT) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum(times(rows)).alias("jobs"),
        (twice(exact_percentile(value, 0.5, times(rows))) / F.lit(2.0)).alias("median_wait"))


def emitted_first_jobs(raw: DataFrame) -> DataFrame:
    """Emitted first jobs with owner, times, options and calendar parts of submit (UTC)."""
    rows = extract.first_job_rows(ingest_accounting_records(raw))
    date = calendar.utc_date(F.col("ux_submission_time"))
    return (rows.withColumn("year", F.year(date).cast("int"))
            .withColumn("month_num", F.month(date).cast("int"))
            .withColumn("submit_date", date))


# ---------------------------------------------------------------- over W

def wait_percentiles_by_class_month(waits: DataFrame) -> DataFrame:
    """Exact 50th, 90th and 99th percentile waits per month and class."""
    rows = waits.where(F.col("month_num").isNotNull())
    stats = rows.groupBy(*MONTH_CLASS).agg(
        exact_percentile(WAIT, [0.5, 0.9, 0.99], times(rows)).alias("_p"), F.sum(times(rows)).alias("jobs"))
    return stats.select(*MONTH_CLASS, F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                        F.col("_p")[2].alias("p99"), "jobs")


def queue_month_median_matrix(waits: DataFrame) -> DataFrame:
    """Jobs, exact median and mean wait per month, class and queue."""
    keys = MONTH_CLASS + ["qname"]
    rows = waits.where(F.col("month_num").isNotNull())
    return rows.groupBy(*keys).agg(
        F.sum(times(rows)).alias("jobs"),
        (twice(exact_percentile(WAIT, 0.5, times(rows))) / F.lit(2.0)).alias("median_wait"),
        (F.sum(F.col(WAIT) * times(rows)) / F.sum(times(rows))).cast("double").alias("mean_wait"))


def queue_class_wait_gap(waits: DataFrame) -> DataFrame:
    """Per month and class, median waits in shared-owned, buy-in-owned and unknown queues."""
    own = (F.when(F.col("class_own") == "shared", F.lit("shared"))
           .when(F.col("class_own") == "buyin", F.lit("buyin")).otherwise(F.lit("unknown")))
    rows = waits.where(F.col("month_num").isNotNull()).withColumn("_own", own)
    per = _median_and_count(rows, MONTH_CLASS + ["_own"])
    cols = []
    for o in ["shared", "buyin", "unknown"]:
        cols.append(F.coalesce(F.sum(F.when(F.col("_own") == o, F.col("jobs"))), F.lit(0))
                    .cast("long").alias(f"{o}_jobs"))
        cols.append(F.max(F.when(F.col("_own") == o, F.col("median_wait"))).alias(f"{o}_median"))
    out = per.groupBy(*MONTH_CLASS).agg(*cols)
    gap = F.when(F.col("shared_median") > 0, F.col("buyin_median") / F.col("shared_median"))
    return out.withColumn("gap", gap)


def year_over_year_median_change(waits: DataFrame) -> DataFrame:
    """Monthly median per class against the same month a year earlier."""
    med = _median_and_count(waits.where(F.col("month_num").isNotNull()), MONTH_CLASS)
    prev = med.select((F.col("year") + 1).alias("year"), "month_num", "job_class",
                      F.col("median_wait").alias("prev_median_wait"))
    joined = med.join(prev, MONTH_CLASS)
    ratio = F.when(F.col("prev_median_wait") != 0, F.col("median_wait") / F.col("prev_median_wait"))
    return joined.select(*MONTH_CLASS, "median_wait", "prev_median_wait", ratio.alias("ratio"))


def _dated(waits: DataFrame) -> DataFrame:
    date = calendar.real_date(F.col("year"), F.col("month_num"), F.col("day"))
    return waits.withColumn("day_date", date).where(F.col("day_date").isNotNull())


def daily_first_job_counts(waits: DataFrame) -> DataFrame:
    """A daily series of first jobs and their exact median wait per class."""
    return _median_and_count(_dated(waits), ["day_date", "job_class"]).select(
        "day_date", "job_class", "jobs", "median_wait")


def slow_day_alerts(waits: DataFrame, lookback_days: int = 28, min_days: int = 7,
                    factor: float = 3.0) -> DataFrame:
    """Days whose class median exceeds `factor` times the median of that class's daily
    medians over the `lookback_days` before it (with at least `min_days` such days)."""
    daily = daily_first_job_counts(waits).withColumn("_d", F.unix_date("day_date"))
    frame = Window.partitionBy("job_class").orderBy("_d").rangeBetween(-lookback_days, -1)
    based = (daily.withColumn("base_median", F.percentile("median_wait", 0.5).over(frame))
             .withColumn("_days", F.count(F.lit(1)).over(frame)))
    alerts = based.where((F.col("_days") >= min_days)
                         & (F.col("median_wait") > F.lit(factor) * F.col("base_median")))
    return alerts.select("job_class", "day_date", F.col("median_wait").alias("daily_median"),
                         "base_median", "jobs")


def median_by_slots(waits: DataFrame) -> DataFrame:
    """Jobs and exact median wait per year, class and exact core count."""
    return _median_and_count(waits, ["year", "job_class", "slots"]).select(
        "year", "job_class", "slots", "jobs", "median_wait")


# Waiting-time thresholds in seconds for the share of jobs started within them.
SLA_THRESHOLDS = [("within_1m", 60), ("within_5m", 300), ("within_15m", 900), ("within_1h", 3600),
                  ("within_4h", 14400), ("within_24h", 86400)]


def wait_sla_shares(waits: DataFrame) -> DataFrame:
    """Per month and class, the share of first jobs started within each threshold."""
    rows = waits.where(F.col("month_num").isNotNull())
    jobs = F.sum(times(rows))
    aggs = [jobs.alias("jobs")]
    for name, limit in SLA_THRESHOLDS:
        aggs.append((F.sum(F.when(F.col(WAIT) <= limit, times(rows)).otherwise(0)) / jobs).alias(name))
    return rows.groupBy(*MONTH_CLASS).agg(*aggs)


# ---------------------------------------------------------------- over first jobs

def hourly_submission_profile(raw: DataFrame) -> DataFrame:
    """First jobs and exact median wait by ISO weekday and UTC hour of submission, per class."""
    rows = (emitted_first_jobs(raw)
            .withColumn("weekday", calendar.iso_weekday(F.col("submit_date")))
            .withColumn("hour", calendar.utc_hour(F.col("ux_submission_time"))))
    return _median_and_count(rows, ["job_class", "weekday", "hour"]).select(
        "job_class", "weekday", "hour", "jobs", "median_wait")


def owner_wait_profile(raw: DataFrame) -> DataFrame:
    """Per owner, class and year: first jobs, exact median and largest wait, and the records
    the first-job test examined."""
    keys = ["owner", "job_class", "year"]
    firsts = emitted_first_jobs(raw)
    profile = firsts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("first_jobs"),
        (twice(exact_percentile(WAIT, 0.5)) / F.lit(2.0)).alias("median_wait"),
        F.max(WAIT).cast("long").alias("max_wait"))
    examined = (extract.examined_records(ingest_accounting_records(raw))
                .groupBy("owner", "job_class", F.col("acct_year").alias("year"))
                .agg(F.count(F.lit(1)).alias("total_records")))
    return profile.join(examined, keys, "left").select(*keys, "first_jobs", "median_wait",
                                                       "max_wait", "total_records")


def top_owners_by_wait(raw: DataFrame, k: int = 20, min_first_jobs: int = 10) -> DataFrame:
    """Per class and year, the k owners (with at least `min_first_jobs`) whose first jobs
    waited longest at the median; ties go to the smaller owner name."""
    profile = owner_wait_profile(raw).where(F.col("first_jobs") >= min_first_jobs)
    order = Window.partitionBy("job_class", "year").orderBy(F.desc("median_wait"), "owner")
    ranked = profile.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("job_class", "year", "rank", "owner",
                                                   "first_jobs", "median_wait")


def first_job_share(raw: DataFrame) -> DataFrame:
    """Per submit month and class, examined records, emitted first jobs and their share."""
    examined = extract.examined_records(ingest_accounting_records(raw))
    ex = (examined.groupBy(F.year("submit_date").cast("int").alias("year"),
                           F.month("submit_date").cast("int").alias("month_num"), "job_class")
          .agg(F.count(F.lit(1)).alias("examined")))
    firsts = (emitted_first_jobs(raw).groupBy(*MONTH_CLASS)
              .agg(F.count(F.lit(1)).alias("first_jobs")))
    joined = ex.join(firsts, MONTH_CLASS, "left")
    first_jobs = F.coalesce(F.col("first_jobs"), F.lit(0)).cast("long")
    return joined.select(*MONTH_CLASS, "examined", first_jobs.alias("first_jobs"),
                         (first_jobs / F.col("examined")).alias("share"))


def first_vs_later_waits(raw: DataFrame) -> DataFrame:
    """Per submit month and class, counts and exact median waits of first jobs and of all others.

    First jobs are taken off the counts per wait of all examined records, so rows are never
    matched one by one.
    """
    wait = F.col("ux_start_time") - F.col("ux_submission_time")
    every = extract.examined_records(ingest_accounting_records(raw)).where(wait >= 0).select(
        F.year("submit_date").cast("int").alias("year"), F.month("submit_date").cast("int").alias("month_num"),
        "job_class", wait.cast("long").alias("wait"), F.lit(0).alias("first"))
    firsts = emitted_first_jobs(raw).select(*MONTH_CLASS, F.col("first_job_waiting_time").alias("wait"), F.lit(1).alias("first"))
    counts = every.union(firsts).groupBy(*MONTH_CLASS, "wait").agg(
        F.sum("first").alias("firsts"), F.sum(F.when(F.col("first") == 1, -1).otherwise(1)).alias("laters"))
    medians = counts.groupBy(*MONTH_CLASS).agg(
        F.sum("firsts").alias("first_jobs"), F.percentile("wait", 0.5, F.col("firsts")).alias("first_median"),
        F.sum("laters").alias("later_jobs"), F.percentile("wait", 0.5, F.col("laters")).alias("later_median"))
    ratio = F.when(F.col("first_median") > 0, F.col("later_median") / F.col("first_median"))
    return medians.select("*", ratio.alias("ratio"))


def wait_by_requested_runtime(raw: DataFrame) -> DataFrame:
    """Exact median wait per year, class and requested run-time band."""
    rows = emitted_first_jobs(raw).withColumn(
        "band", runtime_band(requested_runtime_seconds(F.col("options"))))
    return _median_and_count(rows, ["year", "job_class", "band"]).select(
        "year", "job_class", "band", "jobs", "median_wait")


def idle_gap_before_first_job(raw: DataFrame) -> DataFrame:
    """For each first job, how long its owner had had no job of the class running: submit
    minus the largest end of the group's earlier rows (null when there are none)."""
    rows = emitted_first_jobs(raw)
    return rows.select("job_number", "task_number", "owner", "job_class", "year",
                       F.col("ux_submission_time").alias("submit_time"), WAIT,
                       (F.col("ux_submission_time") - F.col("prev_end")).alias("idle_gap"))


def first_jobs_with_pending(raw: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Emitted first jobs with `pending`: the records of the same queue (after the sub-task
    drop, all years) already submitted and not yet started when the first job was submitted.

    Counted with a sweep over submit (+1) and start (-1) events per queue, never by pairing
    jobs. Records with start 0 never started and are left out; a record whose start is not
    after its submit is never waiting. A first job without a queue has pending 0.
    """
    clean = ingest_accounting_records(raw)
    subtasks_dropped = extract.classified_records(clean)
    intervals = (subtasks_dropped
                 .where(F.col("qname").isNotNull() & (F.col("ux_start_time") != 0)
                        & (F.col("ux_start_time") > F.col("ux_submission_time")))
                 .select("qname", F.col("ux_submission_time").alias("submit"),
                         F.col("ux_start_time").alias("start")))
    firsts = emitted_first_jobs(raw).withColumn("t", F.col("ux_submission_time"))
    probes = firsts.where(F.col("qname").isNotNull()).select("qname", "t")
    counts = count_open_intervals(intervals, probes, ["qname"], bucket_seconds)
    return (firsts.join(counts, ["qname", "t"], "left")
            .withColumn("pending", F.coalesce(F.col("open"), F.lit(0)).cast("long"))
            .drop("open", "t"))


def pending_jobs_at_submit(raw: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """For each first job, how many jobs were already waiting in its queue at submission."""
    return first_jobs_with_pending(raw, bucket_seconds).select(
        "job_number", "owner", "qname", "job_class",
        F.col("ux_submission_time").alias("submit_time"), WAIT, "pending")


def pending_wait_correlation(raw: DataFrame) -> DataFrame:
    """Per queue and submit month: Pearson correlation of pending jobs with the first job's
    wait (null below 3 jobs or without variance) and the exact median of pending."""
    rows = pending_jobs_at_submit(raw).where(F.col("qname").isNotNull())
    date = calendar.utc_date(F.col("submit_time"))
    rows = rows.withColumn("year", F.year(date).cast("int")).withColumn(
        "month_num", F.month(date).cast("int"))
    keys = ["qname", "year", "month_num"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.covar_pop(F.col("pending").cast("double"), F.col(WAIT).cast("double")).alias("_cov"),
        F.stddev_pop("pending").alias("_sp"), F.stddev_pop(WAIT).alias("_sw"),
        F.median("pending").alias("median_pending"))
    ok = (F.col("jobs") >= 3) & (F.col("_sp") > 0) & (F.col("_sw") > 0)
    r = F.try_divide(F.col("_cov"), F.col("_sp") * F.col("_sw"))
    return stats.select(*keys, "jobs", F.when(ok, r).alias("correlation"),
                        "median_pending")


def first_job_flag_revisions(raw: DataFrame) -> DataFrame:
    """Per accounting year and class: examined records, and how many of them a streaming job
    would have flagged as first jobs from the records logged so far but that are not first
    once every record is in.

    A record x is revised when some earlier record of its group ended at or after x's submit time, yet
    all such records were logged after x. Mostly the record that ended just before x settles this. Only
    where that one was logged later than x is the earliest log time of all of them needed, a range
    minimum over the end times in [submit, end). Of equal records, and of records with the same end and
    log time, the first settles the others, so an open record is known by these two times.
    """
    end, submit = "ux_end_time", "ux_submission_time"
    logged = F.unix_micros("logged_at").alias("logged")
    examined = extract.examined_records(ingest_accounting_records(raw))
    rows = examined.select(*extract.GROUP, end, *extract.TIES, logged)
    # The largest earlier end and, of the records with that end, the first log time.
    before = F.max(F.struct(F.col(end).alias("end"), (-F.col("logged")).alias("logged")))
    found, in_bucket, carried = over_earlier_rows(rows, extract.GROUP, [end, *extract.TIES, "logged"], BUCKET_SECONDS, before, F.max)
    found = found.select(*extract.GROUP, submit, end, "logged", F.coalesce(in_bucket, carried).alias("before")).where(
        (F.col(submit) > 0) & (F.col("before.end") >= F.col(submit)) & F.coalesce(-F.col("before.logged") > F.col("logged"), F.col("logged").isNotNull()))
    tied = F.when(F.col("before.end") == F.col(end), -F.col("before.logged"))
    probes = stored(found.select(*extract.GROUP, F.col(submit).alias("lo"), (F.col(end) - 1).alias("hi"), "logged", tied.alias("tied")), "open-first-jobs")

    points = examined.select(*extract.GROUP, end, logged.alias("other")).join(probes.select(*extract.GROUP).distinct(), extract.GROUP, "left_semi")
    minima = range_minimum(probes, points, extract.GROUP, probes.columns, "lo", "hi", end, "other")
    revised = minima.where(F.least("range_min", "tied") > F.col("logged")).select("acct_year", "job_class", F.lit(0).alias("examined"), F.lit(1).alias("revised"))
    counted = examined.select("acct_year", "job_class", F.lit(1).alias("examined"), F.lit(0).alias("revised")).unionByName(revised)
    return counted.groupBy("acct_year", "job_class").agg(F.sum("examined").alias("examined"), F.sum("revised").alias("revised"))
