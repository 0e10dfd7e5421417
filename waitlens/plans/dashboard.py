"""One scheduled run that precomputes every dashboard card, chart table and warning."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from waitlens.functions import calendar
from waitlens.plans import counts, distribution, publish, reports

# Tables the dashboard reads that need no single jobs: each comes from the stored counts of waits.
DASHBOARD_TABLES = {
    "wait_summary": reports.wait_summary,
    "wait_summary_text": reports.wait_summary_text,
    "median_by_class": reports.median_by_class,
    "median_by_queue": reports.median_by_queue,
    "top_gpu_queues": reports.top_gpu_queues,
    "top_queues": reports.top_queues,
    "adaptive_report_unit": reports.adaptive_report_unit,
    "daily_median": reports.daily_median,
    "daily_median_gpu_tier": reports.daily_median_gpu_tier,
    "median_by_core_group": reports.median_by_core_group,
    "core_groups_present": reports.core_groups_present,
    "equal_width_core_bins": distribution.equal_width_core_bins,
    "box_stats_by_day": distribution.box_stats_by_day,
    "box_stats_by_core_bin": distribution.box_stats_by_core_bin,
    "wait_range_bounds": reports.wait_range_bounds,
    "period_coverage": reports.period_coverage,
    "latest_period": reports.latest_period,
    "filter_options": reports.filter_options,
}
# Tables written at a time: most end in a few short tasks, which leave a cluster idle.
WRITERS = 4
# Tables of single jobs, from the published W.
JOB_TABLES = {
    "sample_capped": distribution.sample_capped,
    "sample_keep_outliers": distribution.sample_keep_outliers,
}


def page_warnings(waits: DataFrame) -> DataFrame:
    """A warning for every month and page whose selection (all queues) has no rows."""
    summary = reports.wait_summary(waits).where((F.col("queue_mode") == "all") & (F.col("jobs") == 0))
    text = F.format_string("No %s data for %s %d", F.col("page"),
                           calendar.month_name(F.col("month_num")), F.col("year"))
    return summary.select("year", "month_num", "page", text.alias("warning"))


def dashboard_precompute(spark: SparkSession, raw: DataFrame, queue_info: DataFrame,
                         legacy: DataFrame, out_root: str) -> DataFrame:
    """Publish W under `out_root`, write every dashboard table from it, and return a
    manifest of (table, rows) read back from what was written."""
    root = out_root.rstrip("/")
    publish.write_published(publish.published_waits(raw, queue_info, legacy), f"{root}/published")
    counts.update_counts(spark, f"{root}/published")
    waits = publish.read_published(spark, f"{root}/published")
    counted = counts.read_counts(spark, f"{root}/published")
    tables = {name: build(counted) for name, build in dict(DASHBOARD_TABLES, page_warnings=page_warnings).items()}
    tables |= {name: build(waits) for name, build in JOB_TABLES.items()}
    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(lambda name: tables[name].write.mode("overwrite").parquet(f"{root}/{name}"), tables))
    manifest = None
    written = {"published": waits} | {name: spark.read.parquet(f"{root}/{name}") for name in tables}
    for name, table in written.items():
        size = table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        manifest = size if manifest is None else manifest.unionByName(size)
    return manifest
