"""How waits and load develop over the whole history: rolling medians per queue, hourly load,
streaks of first jobs, and how monthly figures change once late records are logged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from waitlens.functions import calendar
from waitlens.operators.first_jobs import is_first_job, with_earlier_count, with_previous_end
from waitlens.plans import extract
from waitlens.plans.ingest import ingest_accounting_records

WAIT = "first_job_waiting_time"
TREND_DAYS = 28
HOUR = 3600


def queue_wait_trend(waits: DataFrame) -> DataFrame:
    """Per queue, class and day with rows: the exact median wait of the 28 days up to it, that of
    the 28 days before, and their ratio.

    Rows are first counted per day and wait. Each count then joins the 28 windows it lies in, so
    a busy queue costs memory per distinct wait, not per row.
    """
    keys = ["qname", "job_class"]
    date = calendar.real_date(F.col("year"), F.col("month_num"), F.col("day"))
    daily = (waits.where(F.col("job_class").isNotNull()).withColumn("day_date", date)
             .where(F.col("day_date").isNotNull())
             .groupBy(*keys, "day_date", WAIT).agg(F.count(F.lit(1)).alias("_rows")))
    ends = F.explode(F.sequence("day_date", F.date_add("day_date", TREND_DAYS - 1)))
    windows = (daily.select(*keys, F.col("day_date").alias("_on"), WAIT, "_rows", ends.alias("day_date"))
               .groupBy(*keys, "day_date").agg(
                   F.percentile(F.col(WAIT), F.lit(0.5), F.col("_rows")).alias("median_wait"),
                   F.sum("_rows").alias("jobs"),
                   F.max(F.col("_on") == F.col("day_date")).alias("_has_rows")))
    # A window's predecessor ends exactly 28 days earlier: the same row, moved on by 28 days.
    moved = windows.select(*keys, F.date_add("day_date", TREND_DAYS).alias("day_date"),
                           F.lit(None).cast("double").alias("median_wait"), F.lit(None).cast("long").alias("jobs"),
                           F.lit(False).alias("_has_rows"), F.col("median_wait").alias("prior_median"))
    both = windows.withColumn("prior_median", F.lit(None).cast("double")).unionByName(moved)
    out = both.groupBy(*keys, "day_date").agg(*[F.max(c).alias(c) for c in ("median_wait", "jobs", "_has_rows", "prior_median")])
    return out.where("_has_rows").select(*keys, "day_date", "median_wait", "jobs", "prior_median",
                                         (F.col("median_wait") / F.nullif("prior_median", F.lit(0.0))).alias("drift"))


def _load_changes(running: bool, begin: Column, end: Column) -> list[Column]:
    """Entries of an interval: an hour's load is its `seconds` plus an hour for each open `change`."""
    end = F.greatest(begin, end)
    first, last = F.floor(begin / HOUR), F.floor(end / HOUR)
    none = F.lit(0).cast("long")
    return [F.struct(F.lit(running).alias("running"), hour.alias("hour"), seconds.alias("seconds"), F.lit(change).alias("change"))
            for hour, seconds, change in ((first, (first + 1) * HOUR - begin, 0), (first + 1, none, 1), (last, end - last * HOUR, -1))]


def queue_load_hourly(raw: DataFrame) -> DataFrame:
    """Core-hours running and waiting per queue and UTC clock hour in which a record runs or waits.

    Each interval adds to its first and last hour and changes the level between them, so a long
    job costs three entries, not one per hour. Equal records count once, missing slots as none.
    """
    records = extract.classified_records(ingest_accounting_records(raw)).distinct().where(
        F.col("qname").isNotNull() & (F.col("ux_start_time") != 0))
    submit, start, end = (F.col(c) for c in ("ux_submission_time", "ux_start_time", "ux_end_time"))
    entries = F.array(*_load_changes(False, submit, start), *_load_changes(True, start, end))
    changes = records.select("qname", F.coalesce("slots", F.lit(0)).cast("long").alias("slots"), F.inline(entries))
    # 'any' counts records whatever their slots: it tells which hours have a row.
    measures = {"run": F.when(F.col("running"), F.col("slots")).otherwise(0),
                "wait": F.when(F.col("running"), 0).otherwise(F.col("slots")), "any": F.lit(1)}
    hours = changes.groupBy("qname", "hour").agg(*[
        F.sum(weight * F.col(c)).alias(f"{m}_{c}") for m, weight in measures.items() for c in ("seconds", "change")])
    order = Window.partitionBy("qname").orderBy("hour")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = hours.select("qname", "hour", F.lead("hour").over(order).alias("_next"), *[f"{m}_seconds" for m in measures],
                         *[F.sum(f"{m}_change").over(running).alias(f"{m}_open") for m in measures])
    # Hours up to the next entry have the same level and no seconds of their own.
    until = F.when(F.col("any_open") > 0, F.col("_next") - 1).otherwise(F.col("hour"))
    filled = hours.withColumn("_at", F.explode(F.sequence("hour", until)))

    def load(measure: str) -> Column:
        own = F.when(F.col("_at") == F.col("hour"), F.col(f"{measure}_seconds")).otherwise(0)
        return own + F.col(f"{measure}_open") * HOUR

    return filled.where(load("any") > 0).select(
        "qname", F.timestamp_seconds(F.col("_at") * HOUR).alias("hour"),
        (load("run") / F.lit(float(HOUR))).alias("running_core_hours"),
        (load("wait") / F.lit(float(HOUR))).alias("waiting_core_hours"))


def owner_first_job_streaks(raw: DataFrame) -> DataFrame:
    """Runs of consecutive first jobs per owner, class and year, with their length and median wait.

    A streak is named by how many other records come before it. First jobs with a negative wait
    neither break a streak nor count; equal records count once.
    """
    end, group = "ux_end_time", extract.GROUP
    rows = extract.examined_records(ingest_accounting_records(raw)).distinct().select(*group, end, *extract.TIES)
    flagged = with_previous_end(rows, group, extract.TIES).withColumn("_first", is_first_job())
    wait = F.col("ux_start_time") - F.col("ux_submission_time")
    firsts = with_earlier_count(flagged, group, extract.TIES, ~F.col("_first"), "_after").where(F.col("_first") & (wait >= 0))
    streaks = firsts.groupBy(*group, "_after").agg(
        F.count(F.lit(1)).alias("jobs"), F.median(wait).alias("median_wait"),
        F.min("ux_submission_time").alias("first_submit"), F.max(end).alias("last_end"))
    number = F.row_number().over(Window.partitionBy(*group).orderBy("_after")).cast("long")
    return streaks.select("owner", "job_class", F.col("acct_year").alias("year"), number.alias("streak"),
                          "jobs", "median_wait", "first_submit", "last_end")


def _month_index(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def monthly_report_restatements(raw: DataFrame) -> DataFrame:
    """Per month and class: jobs and median wait as known when the month ended, as known now, and
    how far the median moved.

    The early figures of a month rest on the records logged by its end. Of those, only records that
    ended in the month or later can keep one of its jobs from being first. So a record enters the
    months from its log time to its end, mostly one, and the month it was submitted in.
    """
    examined = extract.examined_records(ingest_accounting_records(raw))
    submitted = _month_index(F.col("submit_date"))
    logged = _month_index(calendar.utc_date(F.unix_seconds("logged_at")))
    ended = _month_index(calendar.utc_date(F.col("ux_end_time")))
    year_end = F.col("acct_year") * 12 + 11
    first = F.greatest(logged, F.col("acct_year") * 12)
    last = F.least(ended, year_end)
    months = F.array_union(F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>")),
                           F.when(logged <= submitted, F.array(submitted)).otherwise(F.array().cast("array<int>")))
    versions = examined.where(F.col("logged_at").isNotNull()).select(
        *extract.GROUP, F.explode(months).alias("_version"), "ux_end_time", *extract.TIES)
    wait = (F.col("ux_start_time") - F.col("ux_submission_time")).alias(WAIT)
    month = _month_index(calendar.utc_date(F.col("ux_submission_time"))).alias("_month")
    early = with_previous_end(versions, [*extract.GROUP, "_version"], extract.TIES).where(is_first_job()).select(
        "job_class", month, wait, F.lit(True).alias("_early"), "_version").where("_month = _version").drop("_version")
    final = extract.first_job_rows(ingest_accounting_records(raw)).select("job_class", month, WAIT, F.lit(False).alias("_early"))
    both = early.where(F.col(WAIT) >= 0).unionByName(final)
    stats = both.groupBy("_month", "job_class").agg(*[
        f for name, own in (("early", F.col("_early")), ("final", ~F.col("_early"))) for f in (
            F.count(F.when(own, 1)).alias(f"{name}_jobs"),
            F.percentile(F.when(own, F.col(WAIT)), 0.5).alias(f"{name}_median"))])
    return stats.select(F.floor(F.col("_month") / 12).cast("int").alias("year"), (F.col("_month") % 12 + 1).cast("int").alias("month_num"),
                        "job_class", "early_jobs", "early_median", "final_jobs", "final_median",
                        (F.col("final_median") - F.col("early_median")).alias("change"))
