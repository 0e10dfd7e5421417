"""The published waits as they were after each month of the accounting log.

A record logged late can withdraw a first job that was published before. So every row has a lifetime:
it appears with the month in which its record was logged and goes with the first month that logged a
record which ended earlier, yet not before the row's submission. Both months come from one pass over
the log, and from the lifetimes all versions are written at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from waitlens.operators.first_jobs import BUCKET_SECONDS, over_earlier_rows
from waitlens.operators.range_min import range_minimum
from waitlens.plans import extract, publish
from waitlens.plans.ingest import ingest_accounting_records
from waitlens.plans.lookup import queue_class_lookup
from waitlens.session import stored
from waitlens.sources import versions
from waitlens.sources.paths import partition_values
from waitlens.sources.schemas import WAITS_COLUMNS

END, SUBMIT = "ux_end_time", "ux_submission_time"


def log_month(logged_at: str = "logged_at") -> Column:
    """The first day of the UTC month in which a record was logged."""
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(logged_at) / 86_400).cast("int")), "month")


def first_job_lifetimes(raw: DataFrame) -> DataFrame:
    """First jobs of any month of the log with the months `since` and `until` between which they are
    first; `until` is null for those that still are.

    Most rows are settled by the record that ended just before them. Only those whose predecessor was
    logged later than themselves need the earliest log month of all records that rule them out.
    """
    group, ties = extract.GROUP, extract.TIES
    columns = [*group, END, *ties]
    logged = ingest_accounting_records(raw.where(F.col("logged_at").isNotNull()))
    rows = extract.examined_records(logged).select(*columns, log_month().alias("since"))
    # The largest earlier end and, of the records with that end, the first month one was logged in. The
    # first of equal rows rules out the others.
    before = F.max(F.struct(F.col(END).alias("end"), (-F.unix_date("since")).alias("logged")))
    found, in_bucket, carried = over_earlier_rows(rows, group, [END, *ties, "since"], BUCKET_SECONDS, before, F.max)
    found = found.where((F.col(SUBMIT) > 0) & (F.col(SUBMIT) <= F.col(END))).select(
        *columns, "since", F.coalesce(in_bucket, carried).alias("before"))
    free = F.col("before").isNull() | (F.col("before.end") < F.col(SUBMIT))
    logged = F.date_from_unix_date(-F.col("before.logged"))
    found = stored(found.where(free | (logged > F.col("since"))).select(
        *columns, "since", free.alias("free"), F.when(F.col("before.end") == F.col(END), logged).alias("tied")), "first-job-candidates")

    open_ = found.where(~F.col("free")).select(*columns, "since", "tied", F.col(SUBMIT).alias("lo"), (F.col(END) - 1).alias("hi"))
    others = rows.select(*group, END, F.col("since").alias("other")).join(open_.select(*group).distinct(), group, "left_semi")
    ruled_out = range_minimum(open_, others, group, open_.columns, "lo", "hi", END, "other").select(
        *columns, "since", F.least("range_min", "tied").alias("until"))

    never = F.lit(None).cast("date").alias("until")
    # Records that ended before they were submitted are first whatever else was logged, each copy of them.
    odd = rows.where((F.col(SUBMIT) > 0) & (F.col(SUBMIT) > F.col(END))).select(*columns, "since", never)
    return found.where("free").select(*columns, "since", never).union(odd).union(ruled_out.where("until > since"))


def published_lifetimes(raw: DataFrame, queue_info: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every row that was ever published, with its owner and the months `since` and `until`."""
    wait = F.col("ux_start_time") - F.col(SUBMIT)
    firsts = first_job_lifetimes(raw).withColumn("first_job_waiting_time", wait).where(wait >= 0)
    waits = extract.label_waits(firsts, queue_class_lookup(queue_info), ["owner", "since", "until"])
    # An earlier yearly extract is replaced once the log has a record of its year.
    years = raw.where(F.col("logged_at").isNotNull()).groupBy(F.col("acct_year").alias("src_year")).agg(F.min(log_month()).alias("until"))
    first = years.agg(F.min("until").alias("since"))
    old = publish.legacy_as_waits(legacy, keep_src_year=True).join(F.broadcast(first)).join(years, "src_year", "left").where(
        F.col("until").isNull() | (F.col("until") > F.col("since"))).drop("src_year")
    return publish.clean_waits(waits.unionByName(old, allowMissingColumns=True)).select(*WAITS_COLUMNS, "owner", "since", "until")


def published_changes(lifetimes: DataFrame) -> DataFrame:
    """Per month of the log, the distinct rows that its version adds or withdraws, and how often."""
    events = F.array(F.struct(F.col("since").alias("version"), F.lit(1).alias("by")),
                     F.struct(F.col("until").alias("version"), F.lit(-1).alias("by")))
    moves = lifetimes.select(*WAITS_COLUMNS, F.inline(events)).where(F.col("version").isNotNull())
    changes = moves.groupBy("version", *WAITS_COLUMNS).agg(F.sum("by").alias("by")).where("by <> 0")
    return changes.select("version", F.when(F.col("by") > 0, "added").otherwise("removed").alias("change"),
                          F.abs("by").alias("copies"), *WAITS_COLUMNS)


def publish_log_versions(spark: SparkSession, raw: DataFrame, queue_info: DataFrame, legacy: DataFrame, root: str) -> DataFrame:
    """Publish one version of W at `root` for each month of the log, and return the rows that each
    version adds or withdraws.

    A version writes only the years that it changes and shares the others with the one before.
    """
    lifetimes = stored(published_lifetimes(raw, queue_info, legacy), "published-lifetimes")
    run = uuid.uuid4().hex[:12]
    moved = lifetimes.select("year", F.explode(F.array("since", "until")).alias("at")).where(F.col("at").isNotNull())
    touched = moved.groupBy("year").agg(F.sort_array(F.collect_set("at")).alias("at"))
    alive = F.filter("at", lambda month: (month >= F.col("since")) & (F.col("until").isNull() | (month < F.col("until"))))
    rows = lifetimes.join(touched, "year").withColumn("month_of_log", F.explode(alive)).withColumn(
        "version", F.concat(F.date_format("month_of_log", "yyyy-MM-"), F.lit(run)))
    (rows.select(*WAITS_COLUMNS, "owner", "version").hint("rebalance", "version", "year", "job_class")
     .sortWithinPartitions("version", "year", "job_class", "month_num")
     .write.mode("append").partitionBy("version", "year", "job_class").parquet(root))

    changed = {}
    for row in touched.collect():
        for month in row.at:
            changed.setdefault(month, set()).add(str(row.year))
    months = [x[0] for x in raw.where(F.col("logged_at").isNotNull()).select(log_month().alias("month")).distinct().collect()]
    version, folders = versions.read_version(spark, root), {}
    for month in sorted(months):
        folder = f"version={month:%Y-%m}-{run}"
        written = {str(year): f"{folder}/year={year}" for year in partition_values(spark, f"{root}/{folder}", "year")}
        folders = {year: x for year, x in folders.items() if year not in changed.get(month, ())} | written
        version = versions.add_version(spark, root, version, folders, {"log_month": f"{month:%Y-%m}"})
    return published_changes(lifetimes)
