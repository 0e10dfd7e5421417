"""Runnable jobs: each takes a session and the folder holding the input tables
(`acct_records`, `queue_info`, `legacy_waits`, `report_requests` as Parquet) and returns the
job's result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitlens import cli
from waitlens.plans import (analytics, approx, attempts, causes, counts, crawls, distribution, extract, history, ingest, lookup, models,
                            publish, quality, replay, reports, requests)
from waitlens.session import stored, work_dir
from waitlens.sources.readers import read_tables


def _waits(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return publish.published_waits(t.acct_records, t.queue_info, t.legacy_waits)


def _counted_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of equal waits, computed and stored once for jobs that look at them many times."""
    return stored(counts.count_waits(_waits(spark, folder)), "wait-counts")


def wait_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.count_waits(_waits(spark, folder))


def ingest_accounting_records(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_accounting_records(read_tables(spark, folder).acct_records)


def extract_first_job_waits(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return extract.extract_first_job_waits(t.acct_records, t.queue_info)


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return extract.class_counts(read_tables(spark, folder).acct_records)


def queue_class_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.queue_class_lookup(read_tables(spark, folder).queue_info)


def publish_waits(spark: SparkSession, folder: str) -> DataFrame:
    return _waits(spark, folder)


def publish_waits_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish W anew for each month of the log; returns the rows each version adds or withdraws."""
    t = read_tables(spark, folder)
    return replay.publish_log_versions(spark, t.acct_records, t.queue_info, t.legacy_waits, work_dir(spark, "log-versions"))


def export_class_files(spark: SparkSession, folder: str) -> DataFrame:
    return publish.export_rows(_waits(spark, folder))


def monthly_class_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_class_report(_waits(spark, folder))


def monthly_class_report_text(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_class_report_text(_waits(spark, folder))


def cli_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The command line's table for the latest month, read from a newly published W."""
    root = work_dir(spark, "cli-published")
    publish.write_published(_waits(spark, folder), root)
    return cli.report_table(spark, root, *publish.latest_month(spark, root))


def wait_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.wait_summary(_waits(spark, folder))


def wait_summary_text(spark: SparkSession, folder: str) -> DataFrame:
    return reports.wait_summary_text(_waits(spark, folder))


def median_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return reports.median_by_class(_waits(spark, folder))


def median_by_queue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.median_by_queue(_waits(spark, folder))


def top_gpu_queues(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_gpu_queues(_waits(spark, folder))


def top_queues(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_queues(_waits(spark, folder))


def adaptive_report_unit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.adaptive_report_unit(_waits(spark, folder))


def daily_median(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_median(_waits(spark, folder))


def daily_median_gpu_tier(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_median_gpu_tier(_waits(spark, folder))


def median_by_core_group(spark: SparkSession, folder: str) -> DataFrame:
    return reports.median_by_core_group(_waits(spark, folder))


def core_groups_present(spark: SparkSession, folder: str) -> DataFrame:
    return reports.core_groups_present(_waits(spark, folder))


def wait_range_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return reports.wait_range_bounds(_waits(spark, folder))


def period_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_coverage(_waits(spark, folder))


def latest_period(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_period(_waits(spark, folder))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_options(_waits(spark, folder))


def detail_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.detail_minutes(_waits(spark, folder))


def equal_width_core_bins(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.equal_width_core_bins(_waits(spark, folder))


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.iqr_outliers(_waits(spark, folder))


def box_stats_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.box_stats_by_day(_waits(spark, folder))


def box_stats_by_core_bin(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.box_stats_by_core_bin(_waits(spark, folder))


def sample_capped(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.sample_capped(_waits(spark, folder))


def sample_keep_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.sample_keep_outliers(_waits(spark, folder))


def wait_histogram_log_bins(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.wait_histogram_log_bins(_waits(spark, folder))


def wait_percentiles_by_class_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.wait_percentiles_by_class_month(_waits(spark, folder))


def queue_month_median_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.queue_month_median_matrix(_waits(spark, folder))


def queue_class_wait_gap(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.queue_class_wait_gap(_waits(spark, folder))


def year_over_year_median_change(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.year_over_year_median_change(_waits(spark, folder))


def slow_day_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.slow_day_alerts(_waits(spark, folder))


def median_by_slots(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.median_by_slots(_waits(spark, folder))


def daily_first_job_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_first_job_counts(_waits(spark, folder))


def wait_sla_shares(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.wait_sla_shares(_waits(spark, folder))


def approx_wait_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_wait_quantiles(_waits(spark, folder))


def approx_queue_medians(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_queue_medians(_waits(spark, folder))


def cluster_queue_wait_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return models.cluster_queue_wait_profiles(_waits(spark, folder))


def forecast_daily_median_wait(spark: SparkSession, folder: str) -> DataFrame:
    return models.forecast_daily_median_wait(_waits(spark, folder))


def pending_jobs_at_submit(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.pending_jobs_at_submit(read_tables(spark, folder).acct_records)


def hourly_submission_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_submission_profile(read_tables(spark, folder).acct_records)


def owner_wait_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.owner_wait_profile(read_tables(spark, folder).acct_records)


def first_job_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.first_job_share(read_tables(spark, folder).acct_records)


def top_owners_by_wait(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_owners_by_wait(read_tables(spark, folder).acct_records)


def wait_by_requested_runtime(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.wait_by_requested_runtime(read_tables(spark, folder).acct_records)


def idle_gap_before_first_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.idle_gap_before_first_job(read_tables(spark, folder).acct_records)


def pending_wait_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.pending_wait_correlation(read_tables(spark, folder).acct_records)


def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_record_report(read_tables(spark, folder).acct_records)


def duplicate_record_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_record_report(read_tables(spark, folder).acct_records)


def approx_distinct_owners(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_owners(read_tables(spark, folder).acct_records)


def predict_first_job_wait(spark: SparkSession, folder: str) -> DataFrame:
    return models.predict_first_job_wait(read_tables(spark, folder).acct_records)


def accounting_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return quality.accounting_quality_counts(t.acct_records, t.queue_info)


def legacy_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.legacy_quality_counts(read_tables(spark, folder).legacy_waits)


def decode_wait_labels(spark: SparkSession, folder: str) -> DataFrame:
    return quality.decode_wait_labels(read_tables(spark, folder).legacy_waits)


def validate_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return requests.validate_report_requests(t.report_requests, _waits(spark, folder))


def answer_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return requests.answer_report_requests(t.report_requests, _counted_waits(spark, folder))


def request_top_queues(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return requests.request_top_queues(t.report_requests, _counted_waits(spark, folder))


def request_core_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return requests.request_core_group_counts(t.report_requests, _counted_waits(spark, folder))


def request_daily_medians(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return requests.request_daily_medians(t.report_requests, _counted_waits(spark, folder))


def request_overview_charts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return requests.request_overview_charts(t.report_requests, _counted_waits(spark, folder))


def first_job_flag_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.first_job_flag_revisions(read_tables(spark, folder).acct_records)


def daily_box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.daily_box_outliers(_waits(spark, folder))


def first_vs_later_waits(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.first_vs_later_waits(read_tables(spark, folder).acct_records)


def queue_wait_trend(spark: SparkSession, folder: str) -> DataFrame:
    return history.queue_wait_trend(_waits(spark, folder))


def queue_load_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return history.queue_load_hourly(read_tables(spark, folder).acct_records)


def owner_first_job_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return history.owner_first_job_streaks(read_tables(spark, folder).acct_records)


def monthly_report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return history.monthly_report_restatements(read_tables(spark, folder).acct_records)


def array_job_waits(spark: SparkSession, folder: str) -> DataFrame:
    return attempts.array_job_waits(read_tables(spark, folder).acct_records)


def retry_wait_cost(spark: SparkSession, folder: str) -> DataFrame:
    return attempts.retry_wait_cost(read_tables(spark, folder).acct_records)


def wait_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    return causes.wait_change_causes(_waits(spark, folder))


def queue_switch_gains(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return causes.queue_switch_gains(t.acct_records, t.queue_info)


def queue_wait_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return causes.queue_wait_attribution(read_tables(spark, folder).acct_records)


def url_verdicts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return crawls.url_verdicts_by_source(*[spark.read.parquet(f"{folder}/{name}.parquet") for name in ("crawl_pages", "url_rules")])
