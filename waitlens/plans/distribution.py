"""Distributions of first-job waits: core bins, outliers, box plots, samples, histograms."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window, functions as F

from waitlens.functions import calendar
from waitlens.functions.rounding import floor_div
from waitlens.operators.boxplot import box_stats, in_unit, quartiles
from waitlens.operators.quantiles import times
from waitlens.operators.sampling import sample_per_group
from waitlens.plans import selection as S

WAIT = "first_job_waiting_time"
#: Daily box plots are in minutes up to this longest wait in seconds, in hours beyond it.
LONGEST_IN_MINUTES = 5400
MPI_SEL = ["year", "month_num", "queue_mode"]
SEED = 42


def _bin_columns() -> list:
    w = F.greatest(floor_div(F.col("_hi") - F.col("_lo"), F.lit(10)), F.lit(1))
    i = F.least(floor_div(F.col("slots") - F.col("_lo"), w), F.lit(9))
    bin_lo = F.col("_lo") + i * w
    bin_hi = F.when(i == 9, F.col("_hi")).otherwise(F.col("_lo") + (i + 1) * w - 1)
    return [i.cast("int").alias("bin_index"), bin_lo.cast("int").alias("bin_lo"),
            bin_hi.cast("int").alias("bin_hi")]


def mpi_rows_with_bins(waits: DataFrame) -> DataFrame:
    """MPI page selection rows with their equal-width core bin.

    Bounds come from a per-selection min and max of slots over a slots histogram, so the
    join back is against one small row per selection.
    """
    rows = S.tag_selections(waits, ["mpi"])
    bounds = rows.groupBy(*MPI_SEL).agg(F.min("slots").alias("_lo"), F.max("slots").alias("_hi"))
    binned = rows.join(bounds, MPI_SEL).select("*", *_bin_columns())
    label = F.concat_ws("-", F.col("bin_lo").cast("string"), F.col("bin_hi").cast("string"))
    return binned.withColumn("bin_label", label).drop("_lo", "_hi")


def equal_width_core_bins(waits: DataFrame) -> DataFrame:
    """Up to ten equal-width core bins per MPI selection and the first jobs in each."""
    rows = S.tag_selections(waits, ["mpi"])
    hist = rows.groupBy(*MPI_SEL, "slots").agg(F.sum(times(rows)).alias("_n"))
    bounds = hist.groupBy(*MPI_SEL).agg(F.min("slots").alias("_lo"), F.max("slots").alias("_hi"))
    binned = hist.join(bounds, MPI_SEL).select(*MPI_SEL, "_n", *_bin_columns())
    out = binned.groupBy(*MPI_SEL, "bin_index", "bin_lo", "bin_hi").agg(
        F.sum("_n").cast("long").alias("jobs"))
    label = F.concat_ws("-", F.col("bin_lo").cast("string"), F.col("bin_hi").cast("string"))
    return out.select(*MPI_SEL, "bin_index", "bin_lo", "bin_hi", label.alias("bin_label"), "jobs")


def _mpi_outlier_flags(rows: DataFrame) -> DataFrame:
    qs = quartiles(rows, MPI_SEL, WAIT)
    joined = rows.join(qs, MPI_SEL)
    outside = (F.col(WAIT) < F.col("_lo_fence")) | (F.col(WAIT) > F.col("_hi_fence"))
    return joined.withColumn("_outlier", outside)


def iqr_outliers(waits: DataFrame) -> DataFrame:
    """MPI first jobs whose wait lies beyond 1.5 IQR of their selection's quartiles."""
    flagged = _mpi_outlier_flags(S.tag_selections(waits, ["mpi"])).where(F.col("_outlier"))
    return flagged.select(*MPI_SEL, "job_number", "slots",
                          (F.col(WAIT) / F.lit(3600.0)).alias("wait_hours"),
                          (F.col("_q1") / F.lit(3600.0)).alias("q1"),
                          (F.col("_q3") / F.lit(3600.0)).alias("q3"))


DAY = ["year", "month_num", "day"]


def _daily_boxes(rows: DataFrame, figures: Callable[[DataFrame, list[str], str], DataFrame]) -> DataFrame:
    """Figures of each day in seconds, with their month's unit and its length: minutes when the month's
    longest wait is at most 5400 s, hours otherwise."""
    longest = F.max("longest").over(Window.partitionBy("year", "month_num"))
    minutes = longest <= LONGEST_IN_MINUTES
    return figures(rows, DAY, WAIT).withColumns({
        "unit": F.when(minutes, F.lit("min")).otherwise(F.lit("hour")),
        "_seconds": F.when(minutes, F.lit(60.0)).otherwise(F.lit(3600.0))})


def _real_days(waits: DataFrame) -> DataFrame:
    rows = S.tag_selections(waits, ["overview"], ["all"])
    return rows.where(calendar.real_date(F.col("year"), F.col("month_num"), F.col("day")).isNotNull())


def box_stats_by_day(waits: DataFrame) -> DataFrame:
    """Overview box-plot figures per real day, in the month's unit."""
    boxes = _daily_boxes(_real_days(waits), box_stats)
    return boxes.select(*DAY, "unit", *in_unit(F.col("_seconds")), "outliers", "jobs")


def daily_box_outliers(waits: DataFrame) -> DataFrame:
    """The single jobs beyond the whiskers of the overview's daily box plot, in the month's unit."""
    rows = _real_days(waits)
    fenced = rows.join(_daily_boxes(rows, quartiles), DAY)
    outside = (F.col(WAIT) < F.col("_lo_fence")) | (F.col(WAIT) > F.col("_hi_fence"))
    return fenced.where(outside).select(*DAY, "job_number", "unit", (F.col(WAIT) / F.col("_seconds")).alias("wait_display"))


def box_stats_by_core_bin(waits: DataFrame) -> DataFrame:
    """MPI box-plot figures in hours per equal-width core bin."""
    keys = [*MPI_SEL, "bin_index", "bin_label"]
    return box_stats(mpi_rows_with_bins(waits), keys, WAIT).select(*keys, *in_unit(F.lit(3600.0)), "outliers", "jobs")


SAMPLE_COLUMNS = ["job_type", WAIT, "day", "month", "job_number", "year", "slots"]


def sample_capped(waits: DataFrame, cap: int = 3500, seed: int = SEED) -> DataFrame:
    """A reproducible uniform sample of min(n, cap) overview rows per month."""
    rows = S.tag_selections(waits, ["overview"], ["all"]).select(*SAMPLE_COLUMNS, "month_num")
    picked = sample_per_group(rows, ["year", "month_num"], cap, seed)
    return picked.select(*SAMPLE_COLUMNS)


def sample_keep_outliers(waits: DataFrame, cap: int = 4000, seed: int = SEED) -> DataFrame:
    """Per MPI selection: every outlier, plus a sample of min(m, cap) of the other rows."""
    flagged = _mpi_outlier_flags(mpi_rows_with_bins(waits))
    cols = [*MPI_SEL, "job_number", "slots", "bin_label", WAIT, "job_type", "day"]
    outliers = flagged.where(F.col("_outlier")).select(*cols)
    ordinary = sample_per_group(flagged.where(~F.col("_outlier")).select(*cols), MPI_SEL, cap, seed)
    out = (outliers.withColumn("is_outlier", F.lit(True))
           .unionByName(ordinary.withColumn("is_outlier", F.lit(False))))
    return out.select(*MPI_SEL, "job_number", "slots", "bin_label",
                      (F.col(WAIT) / F.lit(3600.0)).alias("wait_hours"), "is_outlier")


# Decade bins of waits in seconds: (bin, label, lowest wait); bin 7 is open-ended.
LOG_BINS = [(0, "0", 0), (1, "1-9", 1), (2, "10-99", 10), (3, "100-999", 100),
            (4, "1000-9999", 1000), (5, "10000-99999", 10000), (6, "100000-999999", 100000),
            (7, "1000000+", 1000000)]


def wait_histogram_log_bins(waits: DataFrame) -> DataFrame:
    """Waits per year and class in decade-wide bins of seconds, with each bin's share."""
    s = F.col(WAIT)
    bin_expr = None
    label_expr = None
    for b, label, lo in reversed(LOG_BINS):
        cond = s >= lo
        bin_expr = F.when(cond, F.lit(b)) if bin_expr is None else bin_expr.when(cond, F.lit(b))
        label_expr = (F.when(cond, F.lit(label)) if label_expr is None
                      else label_expr.when(cond, F.lit(label)))
    counted = (waits.groupBy("year", "job_class", bin_expr.alias("bin"), label_expr.alias("bin_label"))
               .agg(F.sum(times(waits)).alias("jobs")))
    total = F.sum("jobs").over(Window.partitionBy("year", "job_class"))
    return counted.select("year", "job_class", F.col("bin").cast("int").alias("bin"), "bin_label",
                          "jobs", (F.col("jobs") / total).alias("share"))
