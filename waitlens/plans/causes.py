"""What lies behind waits: other queues, other owners, and shifts between queues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from waitlens.functions import calendar
from waitlens.functions.runtime import requested_runtime_seconds
from waitlens.operators.asof import asof
from waitlens.plans import extract
from waitlens.plans.ingest import ingest_accounting_records
from waitlens.plans.lookup import queue_class_lookup

WAIT, SUBMIT, START, END = "first_job_waiting_time", "ux_submission_time", "ux_start_time", "ux_end_time"
HOUR = 3600


def wait_change_causes(waits: DataFrame) -> DataFrame:
    """Per month and class with rows in the month before too: how much of the change in mean wait comes
    from jobs moving between queues and how much from queues getting slower or faster."""
    month = (F.col("year") * 12 + F.col("month_num") - 1).alias("month")
    queues = waits.where("month_num is not null and job_class is not null").groupBy(month, "job_class", "qname").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum(WAIT).alias("wait"))
    # Each queue's month counts for itself and as the one before the next.
    sides = F.array(*[F.struct((F.col("month") + later).alias("month"), *[
        F.when(F.lit(later == own), F.col(c)).otherwise(0).alias(f"{c}_{name}") for own, name in ((0, "now"), (1, "before"))
        for c in ("jobs", "wait")]) for later in (0, 1)])
    pairs = queues.select("job_class", "qname", F.inline(sides)).groupBy("month", "job_class", "qname").agg(
        *[F.sum(c).alias(c) for c in ("jobs_now", "wait_now", "jobs_before", "wait_before")])
    whole = Window.partitionBy("month", "job_class")
    share = {x: F.col(f"jobs_{x}") / F.nullif(F.sum(f"jobs_{x}").over(whole), F.lit(0)) for x in ("now", "before")}
    mean = {x: F.col(f"wait_{x}") / F.nullif(f"jobs_{x}", F.lit(0)) for x in ("now", "before")}
    pairs = pairs.select("month", "job_class", *[c for x in ("now", "before") for c in (share[x].alias(f"s_{x}"), mean[x].alias(f"own_{x}"))])
    now, before = F.coalesce("own_now", "own_before"), F.coalesce("own_before", "own_now")
    totals = pairs.groupBy("month", "job_class").agg(
        F.sum(F.col("s_before") * before).alias("mean_before"), F.sum(F.col("s_now") * now).alias("mean_now"),
        F.sum((F.col("s_now") - F.col("s_before")) * (now + before) / 2).alias("mix_effect"),
        F.sum((now - before) * (F.col("s_now") + F.col("s_before")) / 2).alias("wait_effect")).where(
            "mean_before is not null and mean_now is not null")
    return totals.select(F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).cast("int").alias("month_num"),
                         "job_class", "mean_before", "mean_now", (F.col("mean_now") - F.col("mean_before")).alias("change"),
                         "mix_effect", "wait_effect")


def queue_switch_gains(raw: DataFrame, queue_info: DataFrame) -> DataFrame:
    """How first jobs fared against the next job of their class in each other shared queue that would
    have taken them, submitted within an hour.

    The next job is looked up among those of the same clock hour, and else is the first of the hour
    after, so that no step holds all jobs of a queue.
    """
    rows = extract.first_job_rows(ingest_accounting_records(raw)).where(F.col("qname").isNotNull()).select(
        "job_class", "qname", F.col(SUBMIT).alias("at"), F.col(WAIT).alias("wait"), requested_runtime_seconds(F.col("options")).alias("runtime"))
    lines = queue_class_lookup(queue_info).where("class_user = 'shared'").select("queuename", "line_no")
    shared = lines.join(queue_info, ["queuename", "line_no"]).select("queuename", "max_wall_h").collect()
    if not shared:
        return rows.select("job_class", "qname", F.col("qname").alias("other_qname"), F.col("at").alias("compared"),
                           F.col("at").alias("sooner"), F.col("wait").cast("double").alias("median_saving")).limit(0)
    limits = F.array(*[F.struct(F.lit(x.queuename).alias("other"), F.lit(x.max_wall_h).cast("long").alias("hours")) for x in shared])
    pairs = rows.select("*", F.inline(limits)).where(
        (F.col("other") != F.col("qname")) & (F.col("hours").isNull() | F.col("runtime").isNull() | (F.col("runtime") <= F.col("hours") * HOUR)))

    hour = F.floor(F.col("at") / HOUR).alias("hour")
    jobs = rows.groupBy("job_class", F.col("qname").alias("other"), "at").agg(F.min("wait").alias("match_wait")).select("*", hour)
    probes = pairs.select("job_class", "other", "at", hour).distinct().withColumn("probe", F.struct("job_class", "other", "at"))
    same_hour = asof(jobs, probes, ["job_class", "other", "hour"], "at", "at", ["match_wait"], "probe", backward=False, inclusive=True)
    next_hour = jobs.groupBy("job_class", "other", (F.col("hour") - 1).alias("hour")).agg(F.min(F.struct("at", "match_wait")).alias("next"))
    found = same_hour.select("probe.*", "match_wait", F.floor(F.col("probe.at") / HOUR).alias("hour")).join(
        next_hour, ["job_class", "other", "hour"], "left")
    later = F.when(F.col("next.at") <= F.col("at") + HOUR, F.col("next.match_wait"))
    matches = found.select("job_class", "other", "at", F.coalesce("match_wait", later).alias("match_wait")).where("match_wait is not null")
    saving = F.col("wait") - F.col("match_wait")
    return pairs.join(matches, ["job_class", "other", "at"]).groupBy("job_class", "qname", F.col("other").alias("other_qname")).agg(
        F.count(F.lit(1)).alias("compared"), F.count_if(saving > 0).alias("sooner"), F.median(saving).alias("median_saving"))


def _month_pieces(begin: Column, end: Column, waiting: Column, running: Column) -> Column:
    """Events of an interval, cut at the starts of UTC months: (month, at, waiting, running)."""
    first, last = (F.trunc(calendar.utc_date(x), "month") for x in (begin, end - 1))
    seconds = lambda date: F.unix_date(date).cast("long") * 86_400
    months = F.when(end > begin, F.sequence(first, last, F.expr("interval 1 month")))
    return F.flatten(F.transform(F.coalesce(months, F.array().cast("array<date>")), lambda month: F.array(
        F.struct(month.alias("month"), F.greatest(begin, seconds(month)).alias("at"), waiting.alias("waiting"), running.alias("running")),
        F.struct(month.alias("month"), F.least(end, seconds(F.add_months(month, 1))).alias("at"), (-waiting).alias("waiting"),
                 (-running).alias("running")))))


def _record_events() -> Column:
    """Events of a record's wait and run; the end of the wait and the start of the run are one event."""
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    submit, start, end = F.col(SUBMIT), F.col(START), F.col(END)
    events = F.concat(_month_pieces(submit, start, one, none), _month_pieces(start, end, none, F.col("slots").cast("long")))
    new_month = start == F.unix_date(F.trunc(calendar.utc_date(start), "month")).cast("long") * 86_400
    joined = (submit < start) & (start < end) & ~new_month
    kept = F.filter(events, lambda e: ~(joined & (e["at"] == start) & (e["waiting"] < 0)))
    return F.transform(kept, lambda e: F.struct(
        e["month"].alias("month"), e["at"].alias("at"),
        F.when(joined & (e["at"] == start) & (e["running"] > 0), -one).otherwise(e["waiting"]).alias("waiting"), e["running"].alias("running")))


def queue_wait_attribution(raw: DataFrame) -> DataFrame:
    """Per queue, month and owner with running jobs: core-hours, and the hours that others and the owner
    itself waited there meanwhile, each second divided by the slots that every owner had running.

    Two running integrals per queue, of waiting jobs per running slot and of time per running slot,
    give every owner's part from the times at which its own jobs changed. Intervals are cut at month
    starts, so a window holds at most one row per second of a month.
    """
    columns = ["qname", "owner", SUBMIT, START, END, "slots"]
    clean = ingest_accounting_records(raw)
    # Columns that only tell records apart are carried as a hash; it skips nulls, so these are hashed as flags.
    rest = [F.col(c) for c in clean.columns if c not in columns]
    records = extract.classified_records(clean).where(
        F.col("qname").isNotNull() & (F.col(START) != 0) & (F.col("slots") >= 1)).select(
        *columns, F.xxhash64(*rest, *[c.isNull() for c in rest]).alias("rest")).distinct()
    events = records.select("qname", "owner", F.inline(_record_events()))

    by_time = Window.partitionBy("qname", "month").orderBy("at")
    so_far, before = (by_time.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    queues = events.groupBy("qname", "month", "at").agg(F.sum("waiting").alias("waiting"), F.sum("running").alias("running")).select(
        "qname", "month", "at", F.sum("waiting").over(so_far).alias("waiting"), F.sum("running").over(so_far).alias("running"),
        (F.lead("at").over(by_time) - F.col("at")).alias("seconds"))
    per_slot = F.coalesce(F.col("seconds") / F.nullif("running", F.lit(0)), F.lit(0.0))
    queues = queues.select("qname", "month", "at", *[F.coalesce(F.sum(x).over(before), F.lit(0.0)).alias(name)
                                                     for name, x in (("time", per_slot), ("waits", per_slot * F.col("waiting")))])

    by_owner = Window.partitionBy("qname", "month", "owner").orderBy("at")
    own_so_far = by_owner.rowsBetween(Window.unboundedPreceding, 0)
    until_next = lambda name: F.lead(name).over(by_owner) - F.col(name)
    owners = events.join(queues, ["qname", "month", "at"]).select(
        "qname", "month", "owner", F.sum("waiting").over(own_so_far).alias("waiting"), F.sum("running").over(own_so_far).alias("running"),
        *[until_next(name).alias(name) for name in ("at", "time", "waits")])
    own = F.col("running") * F.col("waiting") * F.col("time")
    hours = lambda x: F.sum(x) / float(HOUR)
    totals = owners.groupBy("qname", "month", "owner").agg(
        hours(F.col("running") * F.col("at")).alias("core_hours"), hours(F.col("running") * F.col("waits") - own).alias("others_wait_hours"),
        hours(own).alias("own_wait_hours")).where("core_hours > 0")
    return totals.select("qname", F.year("month").alias("year"), F.month("month").alias("month_num"), "owner", "core_hours",
                         F.greatest("others_wait_hours", F.lit(0.0)).alias("others_wait_hours"), "own_wait_hours")
