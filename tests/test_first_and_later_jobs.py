"""First jobs against all others, and the single outliers of the daily box plot."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.rows import acct_frame, acct_row
from waitlens import jobs
from waitlens.plans import analytics


def test_first_and_later_medians(spark):
    rows = [acct_row(1, "a", 100, 110, 200),  # first, waits 10 s
            acct_row(2, "a", 120, 160, 300),  # later, 40 s
            acct_row(3, "a", 130, 190, 310),  # later, 60 s
            acct_row(4, "a", 400, 430, 500)]  # first, 30 s
    (got,) = analytics.first_vs_later_waits(acct_frame(spark, rows)).collect()
    assert (got.year, got.month_num) == (2024, 1)
    assert tuple(got)[3:] == (2, 20.0, 2, 50.0, 2.5)


def test_first_jobs_agree_with_their_share(spark, small_dir):
    keys = ["year", "month_num", "job_class"]
    both = jobs.first_vs_later_waits(spark, small_dir).select(*keys, "first_jobs").join(
        jobs.first_job_share(spark, small_dir).select(*keys, F.col("first_jobs").alias("expected")), keys, "full")
    assert both.where("coalesce(first_jobs, 0) <> coalesce(expected, 0)").count() == 0


def test_as_many_outliers_as_the_box_plots_count(spark, mid_dir):
    days = ["year", "month_num", "day"]
    found = jobs.daily_box_outliers(spark, mid_dir).groupBy(*days).count()
    counted = jobs.box_stats_by_day(spark, mid_dir).where("outliers > 0").select(*days, "outliers")
    both = found.join(counted, days, "full").collect()
    assert both and all(r["count"] == r["outliers"] for r in both)
