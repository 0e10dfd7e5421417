"""Counts of equal waits: reports made from them, and what an update counts anew."""

from __future__ import annotations

import pytest
from waitlens.operators.boxplot import box_stats
from waitlens.plans import analytics, distribution, reports
from waitlens.plans.dashboard import page_warnings

MORE_REPORTS = [page_warnings, reports.monthly_class_report_text, analytics.wait_percentiles_by_class_month,
                analytics.queue_month_median_matrix, analytics.queue_class_wait_gap, analytics.daily_first_job_counts,
                analytics.median_by_slots, analytics.wait_sla_shares, distribution.wait_histogram_log_bins]


def rounded(frame):
    rows = [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in frame.collect()]
    return sorted(rows, key=repr)


def test_boxes_from_counts(spark):
    # Waits 1, 2, 2, 3, 3, 3, 4, 100: quartiles 2, 3 and 3.25, so values from 0.125 to 5.125 are inside.
    rows = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("a", 4, 1), ("a", 100, 1), ("b", 7, 5)], "g string, v long, counted long")
    got = {r.g: tuple(r)[1:] for r in box_stats(rows, ["g"], "v").collect()}
    assert got == {"a": (2.0, 3.0, 3.25, 1, 4, 100, 1, 8), "b": (7.0, 7.0, 7.0, 7, 7, 7, 0, 5)}
