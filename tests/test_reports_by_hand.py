"""Report tables worked out by hand from a few rows. All rows are made up for these tests."""

from __future__ import annotations

import datetime

from tests.rows import waits_frame
from waitlens.functions import classify
from waitlens.plans import distribution, quality, reports


def by_hand(frame, *columns, mode="all"):
    rows = frame.where(f"queue_mode = '{mode}'") if "queue_mode" in frame.columns else frame
    return sorted(tuple(r) for r in rows.select(*columns).collect())


def waits(spark, job_class, *rows, **same):
    """Rows of one class from (wait, further values)."""
    label = {"GPU": "GPU = 1 g", "MPI": "MPI job q", "OMP": "OMP q", "1-p": "1-p q"}[job_class]
    return waits_frame(spark, [{"job_class": job_class, "job_type": label, "first_job_waiting_time": wait} | same | more for wait, more in rows])


def test_medians_per_class_round_each_wait_first(spark):
    # 0.005 and 0.015 minutes are 0.3 and 0.9 s: whole seconds give 1 s = 0.02 and 2 s = 0.03 minutes.
    rows = waits(spark, "1-p", (1, {}), (2, {})).union(waits(spark, "GPU", (0, {}), (0, {}), (99, {}))).union(waits(spark, "OMP", (63, {})))
    assert by_hand(reports.median_by_class(rows), "job_class", "median_minutes", "median_text", "jobs") == [
        ("1-P", 0.025, "0.0", 2), ("GPU", 0.0, "0", 3), ("OMP", 1.05, "1.1", 1)]


def test_medians_per_queue_stand_in_order(spark):
    rows = waits(spark, "MPI", (60, {"qname": "b"}), (180, {"qname": "b"}), (120, {"qname": "a"}), (30, {"qname": "c"}), (600, {"qname": "z", "month_num": 2}))
    gpu = waits(spark, "GPU", (60, {"job_type": "GPU = 1 b"}), (30, {"job_type": "GPU > 1 b"}))
    assert by_hand(reports.median_by_queue(rows.union(gpu)), "page", "month_num", "position", "queue_key", "median_minutes", "jobs") == [
        ("gpu", 1, 1, "GPU > 1 b", 0.5, 1), ("gpu", 1, 2, "GPU = 1 b", 1.0, 1), ("mpi", 1, 1, "c", 0.5, 1), ("mpi", 1, 2, "a", 2.0, 1),
        ("mpi", 1, 3, "b", 2.0, 2), ("mpi", 2, 1, "z", 10.0, 1)]


def test_medians_per_day(spark):
    rows = waits(spark, "OMP", (60, {"day": 3}), (120, {"day": 3}), (600, {"day": 4}), (5, {"day": None}))
    assert by_hand(reports.daily_median(rows), "page", "day", "median_minutes", "jobs") == [("omp", 3, 1.5, 2), ("omp", 4, 10.0, 1)]
    gpu = waits(spark, "GPU", (60, {"job_type": "GPU = 1 x"}), (180, {"job_type": "GPU = 1 y"}), (30, {"job_type": "GPU > 1 x"}), (9, {"day": None}))
    assert by_hand(reports.daily_median_gpu_tier(gpu), "day", "gpu_tier", "median_minutes", "jobs") == [(10, "GPU = 1", 2.0, 2), (10, "GPU > 1", 0.5, 1)]


def test_core_groups_take_the_first_range_but_list_all(spark):
    rows = waits(spark, "OMP", (60, {"slots": 7}), (120, {"slots": 8}), (240, {"slots": 15}), (30, {"slots": 16}), (6, {"slots": 40}))
    assert by_hand(reports.median_by_core_group(rows), "group_order", "cpu_group", "median_minutes", "jobs") == [
        (2, "5-8", 1.5, 2), (3, "6-15", 4.0, 1), (4, "16", 0.5, 1)]  # the page leaves out 40 cores
    incomplete = waits(spark, "OMP", (60, {"slots": 28, "class_user": None})).union(waits(spark, "MPI", (60, {"slots": 32})))
    assert by_hand(reports.core_groups_present(rows.union(incomplete)), "group_order", "cpu_group") == [(2, "5-8"), (3, "6-15"), (4, "16")]


def test_periods_and_choices(spark):
    rows = waits(spark, "OMP", (1, {}), (2, {"slots": 8}), (3, {"month_num": None, "month": "Sept", "year": 2021})).union(waits(spark, "1-p", (4, {"year": 2023})))
    assert by_hand(reports.period_coverage(rows), "job_class", "year", "month_num", "jobs") == [("1-p", 2023, 1, 1), ("OMP", 2024, 1, 2)]
    assert by_hand(reports.filter_options(rows), "kind", "value") == [
        ("job_class", "1-P"), ("job_class", "OMP"), ("omp_label", "OMP q"), ("omp_slots", "16"), ("omp_slots", "8"),
        ("year", "2021"), ("year", "2023"), ("year", "2024")]


def test_waits_row_by_row(spark):
    rows = waits(spark, "OMP", (3, {"job_number": 5}), (3, {"job_number": 5})).union(waits(spark, "MPI", (90, {}))).union(waits(spark, "GPU", (90, {})))
    assert by_hand(reports.detail_minutes(rows), "page", "job_type", "wait_minutes", "day", "month", "year", "job_number", "slots") == [
        ("mpi", "MPI job q", 1.5, 10, "Jan", 2024, 1, 16)] + [("omp", "OMP q", 0.05, 10, "Jan", 2024, 5, 16)] * 2


def test_daily_boxes(spark):
    # Quartiles 60, 120, 180 s: the whiskers reach 360 s at most, so 3600 s is an outlier.
    rows = waits(spark, "MPI", *[(s, {"day": 5}) for s in (0, 60, 120, 180, 3600)], (60, {"day": 31, "month_num": 2, "month": "Feb"}))
    assert by_hand(distribution.box_stats_by_day(rows), "day", "unit", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers", "jobs") == [
        (5, "min", 1.0, 2.0, 3.0, 0.0, 3.0, 1, 5)]


def test_boxes_per_core_bin(spark):
    # 10 to 40 cores make ten bins of 3; the last one takes what is left.
    rows = waits(spark, "MPI", (3600, {"slots": 10}), (7200, {"slots": 12}), (1800, {"slots": 13}), (3600, {"slots": 40}), (7200, {"slots": 37}))
    assert by_hand(distribution.box_stats_by_core_bin(rows), "bin_index", "bin_label", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers", "jobs") == [
        (0, "10-12", 1.25, 1.5, 1.75, 1.0, 2.0, 0, 2), (1, "13-15", 0.5, 0.5, 0.5, 0.5, 0.5, 0, 1), (9, "37-40", 1.25, 1.5, 1.75, 1.0, 2.0, 0, 2)]


def test_labels_decode(spark):
    rows = [("GPU = 1 a", " 7 ", "2021.0", "Feb"), ("GPU > 1 b", "30", "2021", "Feb"), ("MPI job OMP x", "x", None, "Sept"), ("1-p n", "1", "2020", "Jan"),
            ("odd", None, "2020", "Jan"), ("", "1", "2020", "jan"), (None, "1", "2020", None)]
    legacy = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "job_number long, job_type string, day string, year string, month string")
    got = [tuple(r) for r in quality.decode_wait_labels(legacy).orderBy("job_number").select(
        "overview_class", "gpu_tier", "queue", "month_num", "day_int", "year_int", "submit_date").collect()]
    assert got == [("GPU", "GPU = 1", "GPU = 1 a", 2, 7, 2021, datetime.date(2021, 2, 7)), ("GPU", "GPU > 1", "GPU > 1 b", 2, 30, 2021, None),
                   ("MPI", "MPI job OMP x", "x", None, None, None, None), ("1-P", "1-p n", "n", 1, 1, 2020, datetime.date(2020, 1, 1)),
                   ("odd", "odd", "odd", 1, None, 2020, None), (None, "", "", None, 1, 2020, None), (None, None, None, None, 1, 2020, None)]
    assert classify.CLASSES == ["GPU", "MPI", "OMP", "1-p"]
