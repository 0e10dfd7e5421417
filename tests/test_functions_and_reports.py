"""Column functions and report rules on hand-written values."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.rows import waits_frame
from waitlens.functions import calendar
from waitlens.functions.core_groups import core_group_label, core_groups_of
from waitlens.functions.text import minutes_text, seconds_text
from waitlens.plans import distribution, reports


def test_seconds_and_minutes_texts(spark):
    df = spark.createDataFrame([(59,), (60,), (90,), (3600,), (3601,), (15,)], "s long")
    got = {r["s"]: (r["a"], r["b"]) for r in df.select(
        "s", seconds_text(F.col("s"), F.lit(1)).alias("a"), minutes_text(F.col("s"), F.lit(1)).alias("b")).collect()}
    assert got[59][0] == "59.00 sec" and got[60][0] == "1.00 min" and got[90][0] == "1.50 min"
    assert got[3600][0] == "1.00 hour"
    assert got[3600][1] == "60.0 min" and got[3601][1] == "1.0 hours" and got[15][1] == "0.3 min"


def test_summary_card_statistics(spark):
    w = waits_frame(spark, [{"first_job_waiting_time": s, "job_number": i} for i, s in enumerate([60, 120, 180, 600])])
    r = reports.wait_summary(w).where("page = 'mpi' and queue_mode = 'all'").first()
    assert (r["jobs"], r["min_minutes"], r["max_minutes"], r["mean_minutes"], r["median_minutes"]) == (4, 1, 10, 4, 2.5)
    empty = reports.wait_summary(w).where("page = 'gpu' and queue_mode = 'all'").first()
    assert empty["jobs"] == 0 and empty["median_minutes"] is None


def test_summary_card_texts(spark):
    w = waits_frame(spark, [{"first_job_waiting_time": s} for s in (-5, 15, 3603, 7200)])
    cards = reports.wait_summary_text(w)
    r = cards.where("page = 'mpi' and queue_mode = 'all'").first()
    assert (r["min_text"], r["max_text"], r["mean_text"], r["median_text"]) == ("0.0 min", "2.0 hours", "45.1 min", "30.2 min")
    assert cards.where("page = 'gpu' and queue_mode = 'all'").first()["max_text"] == "No data available"


def test_top_queue_others_is_a_median_of_rows(spark):
    rows = [{"qname": "x", "first_job_waiting_time": 6000}]
    rows += [{"qname": "y", "first_job_waiting_time": s * 60} for s in (1, 2, 3)]
    rows += [{"qname": "z", "first_job_waiting_time": 3000}]
    rows += [{"qname": f"e{i}", "first_job_waiting_time": 5000 + i} for i in range(5)]
    got = {r["queue_key"]: r["median_minutes"] for r in reports.top_queues(waits_frame(spark, rows))
           .where("page = 'mpi' and queue_mode = 'all'").collect()}
    assert "others" in got and got["others"] == 2.5
    assert len(got) == 7


def test_display_unit(spark):
    w = waits_frame(spark, [{"qname": "a", "first_job_waiting_time": 6000}])
    r = reports.adaptive_report_unit(w).where("page = 'mpi' and queue_mode = 'all'").first()
    assert (r["unit"], r["text"]) == ("min", "100.0 min")
    w = waits_frame(spark, [{"qname": "a", "first_job_waiting_time": 6120}])
    r = reports.adaptive_report_unit(w).where("page = 'mpi' and queue_mode = 'all'").first()
    assert (r["unit"], r["text"]) == ("hr", "1.7 hr")


def test_wait_range_bounds(spark):
    for mx, expected in [(59, (0, 60, "Seconds")), (60, (0, 2, "Minutes")), (3600, (0, 2, "Hours"))]:
        w = waits_frame(spark, [{"first_job_waiting_time": 0}, {"first_job_waiting_time": mx}])
        r = reports.wait_range_bounds(w).first()
        assert (r["range_lo"], r["range_hi"], r["unit"]) == expected


def test_equal_width_bins(spark):
    w = waits_frame(spark, [{"slots": s, "job_number": s} for s in (16, 100, 512)])
    bins = {r["bin_index"]: r["bin_label"] for r in distribution.equal_width_core_bins(w)
            .where("queue_mode = 'all'").collect()}
    assert bins[0] == "16-64" and bins[9] == "457-512"
    w = waits_frame(spark, [{"slots": 28}, {"slots": 28}])
    assert [r["bin_label"] for r in distribution.equal_width_core_bins(w).where("queue_mode = 'all'").collect()] == ["28-28"]


def test_iqr_outliers(spark):
    w = waits_frame(spark, [{"first_job_waiting_time": s * 3600, "job_number": s} for s in (1, 2, 3, 10)])
    out = distribution.iqr_outliers(w).where("queue_mode = 'all'").collect()
    assert [r["job_number"] for r in out] == [10]
    assert (out[0]["q1"], out[0]["q3"]) == (1.75, 4.75)


def test_box_unit_switch(spark):
    for mx, unit in [(5400, "min"), (5401, "hour")]:
        w = waits_frame(spark, [{"first_job_waiting_time": 60}, {"first_job_waiting_time": mx}])
        assert distribution.box_stats_by_day(w).first()["unit"] == unit


def test_core_groups(spark):
    df = spark.createDataFrame([(7,), (30,), (40,), (28,)], "slots int")
    got = {r["slots"]: (r["g"], r["kept"]) for r in df.select(
        "slots", core_group_label(F.col("slots")).alias("g"),
        F.array_contains(core_groups_of(F.col("slots")), "6-15").alias("kept")).collect()}
    assert got[7] == ("5-8", True) and got[30] == ("other", False) and got[28] == ("28", False)


def test_dates_days_and_years(spark):
    df = spark.createDataFrame([("7",), ("7.0",), ("x",), (None,), (" 2021 ",), ("2021.5",)], "t string")
    got = [r[0] for r in df.select(calendar.whole_number(F.col("t"))).collect()]
    assert got == [7, 7, None, None, 2021, None]
    d = spark.createDataFrame([(2024, 2, 30), (2024, 2, 29), (2023, 2, 29)], "y int, m int, d int")
    got = [r[0] for r in d.select(calendar.real_date(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got[0] is None and str(got[1]) == "2024-02-29" and got[2] is None


def test_month_filter_is_case_sensitive(spark):
    df = spark.createDataFrame([("Jan",), ("jan",), ("January",), (None,)], "m string")
    assert [r[0] for r in df.select(calendar.month_number(F.col("m"))).collect()] == [1, None, None, None]
