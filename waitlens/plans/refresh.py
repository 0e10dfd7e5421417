"""Keeping the published waits table up to date: by whole years, or by what late records change.

Both publish a new version that shares all other years with the one before, so readers see a whole
table at any time, and a run that is stopped changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from waitlens.plans import counts, extract, publish
from waitlens.plans.ingest import ingest_accounting_records
from waitlens.plans.lookup import queue_class_lookup
from waitlens.session import stored
from waitlens.sources import versions


def refresh_year(spark: SparkSession, raw: DataFrame, queue_info: DataFrame, root: str,
                 year: int | None = None, export_root: str | None = None) -> DataFrame:
    """Replace the year-Y rows of the published W at `root` with the cleaned first-job waits
    of accounting year Y (default: the latest accounting year) and return the whole table.

    Classes that vanished from Y go with the old rows, and no other year is touched. With no
    accounting rows for Y the table is left as it is. Running it again gives the same table.
    """
    if year is None:
        year = raw.agg(F.max("acct_year")).first()[0]
    year_raw = raw.where(F.col("acct_year") == year)
    if year is not None and not year_raw.isEmpty():
        before = versions.read_version(spark, root) or versions.Version()
        fresh = publish.clean_waits(extract.extract_first_job_waits(year_raw, queue_info, keep=["owner"]))
        folders = {y: folder for y, folder in before.folders.items() if y != str(year)} | publish.write_years(fresh, root)
        versions.add_version(spark, root, before, folders, before.notes)
    table = publish.read_published(spark, root)
    if export_root:
        publish.write_exports(table, export_root)
    return table


def refresh_new_records(spark: SparkSession, raw: DataFrame, queue_info: DataFrame, legacy: DataFrame, root: str) -> DataFrame:
    """Bring the published W up to date with the records logged since the last time; return the table.

    A record can only change the first jobs of its own year, owner and class. Those groups are
    decided anew from all their records; the rows of all others are taken over as published. Only
    years with new records are written. The result equals a full publish, which is what happens when
    the table is new, a queue's class has changed or the first records of an accounting year arrive
    (they replace that year's earlier extract).
    """
    before = versions.read_version(spark, root)
    notes = before.notes if before else {}
    if notes.get("queue_classes") != publish.queue_classes_digest(queue_info) or notes.get("logged_until") is None:
        publish.publish_all(spark, raw, queue_info, legacy, root)
        return publish.read_published(spark, root)
    # Records may still arrive with the last time seen, so that moment is read again.
    until = F.timestamp_micros(F.lit(notes["logged_until"]))
    new = raw.where((F.col("logged_at") >= until) | F.col("logged_at").isNull())
    fresh_years = new.where(~F.col("acct_year").isin(notes["accounting_years"]))
    if not fresh_years.isEmpty():
        publish.publish_all(spark, raw, queue_info, legacy, root)
        return publish.read_published(spark, root)

    touched = stored(extract.examined_records(ingest_accounting_records(new)).groupBy(*extract.GROUP).agg(
        F.max(F.unix_micros("logged_at")).alias("until")), "touched-groups")
    summary = touched.agg(F.max("until").alias("until"), F.collect_set("acct_year").alias("years")).first()
    if summary.years:
        groups = touched.select(*extract.GROUP)
        own_years = ingest_accounting_records(raw.where(F.col("acct_year").isin(summary.years)))
        decided = publish.clean_waits(extract.label_waits(
            extract.first_job_rows(own_years, groups), queue_class_lookup(queue_info), ["owner"]))
        others = publish.read_stored(spark, root, before, summary.years).join(
            groups.withColumnRenamed("acct_year", "year"), ["year", "owner", "job_class"], "left_anti")
        written = publish.write_years(others.unionByName(decided), root)
        folders = {y: folder for y, folder in before.folders.items() if int(y) not in summary.years} | written
        versions.add_version(spark, root, before, folders, notes | {"logged_until": max(summary.until or 0, notes["logged_until"])})
    return publish.read_published(spark, root)


def scheduled_refresh(spark: SparkSession, raw: DataFrame, queue_info: DataFrame,
                      legacy: DataFrame, root: str, export_root: str | None = None,
                      year: int | None = None) -> DataFrame:
    """The scheduled job: publish W if it has never been published, then refresh the latest
    accounting year (or `year`), re-export the class files and count the waits of what changed."""
    if versions.read_version(spark, root) is None:
        publish.publish_all(spark, raw, queue_info, legacy, root)
    table = refresh_year(spark, raw, queue_info, root, year, export_root)
    counts.update_counts(spark, root)
    return table
