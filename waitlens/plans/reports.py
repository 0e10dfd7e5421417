"""Dashboard and CLI reports over the published waits W.

Medians are exact: each report first counts rows per (group, wait) and takes Spark's exact
`percentile` over that histogram, so partial aggregation happens before any shuffle and a hot
group costs memory per distinct wait, not per row. Display texts are rounded half up from
exact integer ratios (see `functions.rounding`).

All but the row by row list also take counts of equal waits (see `plans.counts`) in place of W.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from waitlens.functions import calendar, classify
from waitlens.functions.core_groups import (CORE_GROUPS, core_group_label, core_group_order)
from waitlens.functions.rounding import decimal_text, round_half_up, scaled_value
from waitlens.functions.text import minutes_text, seconds_text
from waitlens.operators.quantiles import exact_percentile, times, twice
from waitlens.plans import selection as S

WAIT = "first_job_waiting_time"


def _wait_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """jobs, min, max, sum and twice the median of the wait per key, in seconds."""
    return rows.groupBy(*keys).agg(
        F.sum(times(rows)).alias("jobs"),
        F.min(WAIT).alias("_min"),
        F.max(WAIT).alias("_max"),
        F.sum(F.col(WAIT) * times(rows)).alias("_sum"),
        twice(exact_percentile(WAIT, 0.5, times(rows))).alias("_median2"),
    )


def _median_minutes(keys: list[str], rows: DataFrame) -> DataFrame:
    """Exact median wait in minutes and row count per key."""
    stats = _wait_stats(rows, keys)
    return stats.select(*keys, (F.col("_median2") / F.lit(120.0)).alias("median_minutes"),
                        F.col("jobs").cast("long").alias("jobs"), "_median2")


# ---------------------------------------------------------------- monthly class report

def monthly_class_stats(waits: DataFrame) -> DataFrame:
    """Monthly report with the exact numerators kept for the text version."""
    # Months come from the aggregated statistics (all classes), so W is read only once.
    every = _wait_stats(waits.where(F.col("month_num").isNotNull()), ["year", "month_num", "job_class"])
    stats = every.where(F.col("job_class").isin(*classify.CLASSES))
    classes = F.array(*[F.lit(c) for c in classify.CLASSES])
    grid = (every.select("year", "month_num").distinct()
            .select("year", "month_num", F.explode(classes).alias("job_class")))
    joined = grid.join(stats, ["year", "month_num", "job_class"], "left")
    jobs = F.coalesce(F.col("jobs"), F.lit(0)).cast("long")
    return joined.select(
        "year", "month_num",
        calendar.month_name(F.col("month_num")).alias("month"),
        classify.report_class(F.col("job_class")).alias("job_class"),
        F.col("_min").cast("long").alias("min_wait"),
        F.col("_max").cast("long").alias("max_wait"),
        (F.col("_sum") / F.col("jobs")).cast("double").alias("mean_wait"),
        (F.col("_median2") / F.lit(2.0)).alias("median_wait"),
        jobs.alias("jobs"),
        F.col("_sum").cast("long").alias("_sum"), "_median2",
    )


MONTHLY_COLUMNS = ["year", "month", "job_class", "min_wait", "max_wait", "mean_wait",
                   "median_wait", "jobs"]


def monthly_class_report(waits: DataFrame) -> DataFrame:
    """For every month of W: min, max, mean and exact median first-job wait in seconds and the
    job count for GPU, MPI, OMP and OneP. An empty class still gets its row (nulls, jobs 0)."""
    return monthly_class_stats(waits).select(*MONTHLY_COLUMNS)


def monthly_class_report_text(waits: DataFrame) -> DataFrame:
    """The monthly report with each statistic written in sec, min or hour to two places."""
    stats = monthly_class_stats(waits)
    empty = F.col("jobs") == 0
    nothing = F.lit("No data found")
    one = F.lit(1)
    texts = {
        "min_text": seconds_text(F.col("min_wait"), one),
        "max_text": seconds_text(F.col("max_wait"), one),
        "mean_text": seconds_text(F.col("_sum"), F.col("jobs")),
        "median_text": seconds_text(F.col("_median2"), F.lit(2)),
    }
    return stats.select("year", "month", "job_class",
                        *[F.when(empty, nothing).otherwise(expr).alias(name)
                          for name, expr in texts.items()],
                        "jobs")


def monthly_class_report_for_period(spark: SparkSession, published_root: str, year: int,
                                    month_num: int) -> DataFrame:
    """The four class lines of one month, reading only that year's counts of waits."""
    from waitlens.plans.counts import read_counts

    waits = read_counts(spark, published_root).where(
        (F.col("year") == year) & (F.col("month_num") == month_num))
    return monthly_class_report(waits)


REPORT_TITLES = ["Job Type", "Min", "Max", "Mean", "Median", "First Waiting Jobs"]
REPORT_WIDTHS = [10, 15, 15, 15, 15, 10]
EMPTY_WIDTHS = [10, 70]


def _padded(fields: list[Column], widths: list[int]) -> Column:
    """Fields with one blank between them, each filled up to its width and never cut."""
    return F.concat_ws(" ", *[F.rpad(field, F.greatest(F.length(field), F.lit(width)), " ")
                              for field, width in zip(fields, widths)])


def monthly_report_lines(waits: DataFrame, year: int, month_num: int) -> DataFrame:
    """The monthly report of one month as a printed table: titles, a rule and a line per class.

    A class without first jobs reads 'No data found', also when the whole month has none; a
    month number outside 1 to 12 gives no lines.
    """
    month = monthly_class_report_text(waits.where((F.col("year") == year) & (F.col("month_num") == month_num)))
    names = F.array(*[F.lit(classify.REPORT_CLASS[c]) for c in classify.CLASSES])
    classes = waits.sparkSession.range(1).select(F.posexplode(names).alias("_at", "job_class"))
    texts = [F.col(c) for c in ("job_class", "min_text", "max_text", "mean_text", "median_text")]
    line = F.when(F.col("jobs") > 0, _padded([*texts, F.col("jobs").cast("string")], REPORT_WIDTHS)).otherwise(
        _padded([F.col("job_class"), F.lit("No data found")], EMPTY_WIDTHS))
    body = classes.join(month, "job_class", "left").select((F.col("_at") + 3).cast("int").alias("line_no"), line.alias("line"))
    head = waits.sparkSession.range(1).select(F.posexplode(F.array(
        _padded([F.lit(t) for t in REPORT_TITLES], REPORT_WIDTHS), F.lit("-" * 95))).alias("_at", "line"))
    lines = head.select((F.col("_at") + 1).cast("int").alias("line_no"), "line").unionByName(body)
    return lines.where(F.lit(1 <= month_num <= 12))


# ---------------------------------------------------------------- summary cards

def wait_summary_stats(waits: DataFrame) -> DataFrame:
    """Summary cards per (year, month_num, page, queue_mode) with exact numerators kept."""
    tagged = S.tag_selections(waits)
    stats = _wait_stats(tagged, S.REPORT)
    # Every row with a month is on the overview under 'all', so that selection's statistics
    # list every month of W.
    months = stats.where((F.col("page") == "overview") & (F.col("queue_mode") == "all"))
    joined = S.report_grid_of(months).join(stats, S.REPORT, "left")
    jobs = F.coalesce(F.col("jobs"), F.lit(0)).cast("long")
    floored_min = F.when(F.col("_min") < 0, F.lit(0)).otherwise(F.col("_min"))
    return joined.select(
        *S.REPORT, jobs.alias("jobs"),
        (floored_min / F.lit(60.0)).alias("min_minutes"),
        (F.col("_max") / F.lit(60.0)).alias("max_minutes"),
        (F.col("_sum") / F.col("jobs") / F.lit(60.0)).alias("mean_minutes"),
        (F.col("_median2") / F.lit(120.0)).alias("median_minutes"),
        floored_min.cast("long").alias("_min_s"), F.col("_max").cast("long").alias("_max_s"),
        F.col("_sum").cast("long").alias("_sum_s"), "_median2",
    )


SUMMARY_COLUMNS = S.REPORT + ["jobs", "min_minutes", "max_minutes", "mean_minutes",
                              "median_minutes"]


def wait_summary(waits: DataFrame) -> DataFrame:
    """Job count and min (floored at 0), max, mean and exact median wait in minutes for every
    month, page and queue mode; all null when a selection is empty."""
    return wait_summary_stats(waits).select(*SUMMARY_COLUMNS)


def wait_summary_text(waits: DataFrame) -> DataFrame:
    """The summary cards in minutes, or hours above 60 minutes, to one place."""
    stats = wait_summary_stats(waits)
    none = F.lit("No data available")
    one = F.lit(1)
    texts = {
        "min_text": minutes_text(F.col("_min_s"), one),
        "max_text": minutes_text(F.col("_max_s"), one),
        "mean_text": minutes_text(F.col("_sum_s"), F.col("jobs")),
        "median_text": minutes_text(F.col("_median2"), F.lit(2)),
    }
    return stats.select(*S.REPORT, "jobs",
                        *[F.when(F.col("jobs") == 0, none).otherwise(expr).alias(name)
                          for name, expr in texts.items()])


# ---------------------------------------------------------------- bar charts

def median_by_class(waits: DataFrame) -> DataFrame:
    """Overview bar chart: per month and overview class, the exact median of the waits in
    minutes, each first rounded half up to two places; plus its one-place text."""
    rows = (S.tag_selections(waits, ["overview"], ["all"])
            .where(F.col("job_class").isNotNull())
            .withColumn("_hundredths", round_half_up(F.col(WAIT), F.lit(60), 2))
            .withColumn("oclass", classify.overview_class(F.col("job_class"))))
    keys = ["year", "month_num", "oclass"]
    stats = rows.groupBy(*keys).agg(
        twice(exact_percentile("_hundredths", 0.5, times(rows))).alias("_m2"),
        F.sum(times(rows)).alias("jobs"))
    tenths = round_half_up(F.col("_m2"), F.lit(200), 1)
    return stats.select(
        "year", "month_num", F.col("oclass").alias("job_class"),
        (F.col("_m2") / F.lit(200.0)).alias("median_minutes"),
        F.when(F.col("_m2") == 0, F.lit("0")).otherwise(decimal_text(tenths, 1)).alias("median_text"),
        "jobs")


def _queue_rows(waits: DataFrame, pages: list[str]) -> DataFrame:
    tagged = S.tag_selections(waits, pages)
    key = F.when(F.col("page") == "gpu", F.col("job_type")).otherwise(F.col("qname"))
    return tagged.withColumn("queue_key", key)


def median_by_queue(waits: DataFrame) -> DataFrame:
    """Per class page, month and queue mode: exact median wait in minutes per queue (the full
    label on the GPU page), with its position by ascending median, ties by queue."""
    rows = _queue_rows(waits, S.CLASS_PAGES)
    stats = _median_minutes(S.REPORT + ["queue_key"], rows)
    order = Window.partitionBy(*S.REPORT).orderBy("_median2", "queue_key")
    return stats.select(*S.REPORT, "queue_key", "median_minutes", "jobs",
                        F.row_number().over(order).cast("int").alias("position"))


def top_queue_bars(rows: DataFrame, report_keys: list[str], k_by_page: dict[str, int]) -> DataFrame:
    """The k queues with the highest median plus an 'others' bar per report.

    `rows` are selection rows with `queue_key` and a `page` column; `others` is the exact
    median over the rows of the remaining queues (a median of rows, not of medians) and is
    present only when a report has more than k queues. A real queue of that name then shares
    the bar, whatever its rank. Output keeps `_median2` (twice the median in seconds) for exact display rounding.
    """
    stats = [twice(exact_percentile(WAIT, 0.5, times(rows))).alias("_median2"), F.sum(times(rows)).alias("jobs")]
    keys = report_keys + ["queue_key"]
    return fold_bars(rows.groupBy(*keys).agg(*stats), report_keys, k_by_page,
                     lambda folded: rows.join(folded, keys, "left_semi").groupBy(*report_keys).agg(*stats))


def fold_bars(groups: DataFrame, report_keys: list[str], k_by_page: dict[str, int],
              together: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The bars of `top_queue_bars` from each queue's `_median2` and `jobs`; `together` gives these
    figures per report for the rows of the queues it is handed."""
    keys = report_keys + ["queue_key"]
    k_expr = None
    for page, k in k_by_page.items():
        k_expr = (F.when(F.col("page") == page, F.lit(k)) if k_expr is None
                  else k_expr.when(F.col("page") == page, F.lit(k)))
    rank = Window.partitionBy(*report_keys).orderBy(F.desc("_median2"), "queue_key")
    ranked = (groups.withColumn("_rank", F.row_number().over(rank))
              .withColumn("_queues", F.count(F.lit(1)).over(Window.partitionBy(*report_keys)))
              .withColumn("_k", k_expr))
    folded = (F.col("_rank") > F.col("_k")) | (
        (F.col("queue_key") == "others") & (F.col("_queues") > F.col("_k")))
    top = ranked.where(~folded).select(*keys, "_median2", "jobs")
    rest_keys = ranked.where(folded).select(*keys)
    rest = (together(rest_keys)
            .withColumn("queue_key", F.lit("others"))
            .select(*keys, "_median2", "jobs"))
    bars = top.unionByName(rest)
    order = Window.partitionBy(*report_keys).orderBy("_median2", "queue_key")
    return bars.select(*keys, (F.col("_median2") / F.lit(120.0)).alias("median_minutes"),
                       "jobs", F.row_number().over(order).cast("int").alias("position"),
                       "_median2")


def _top_bars(waits: DataFrame, pages: list[str], k: int) -> DataFrame:
    rows = _queue_rows(waits, pages)
    return top_queue_bars(rows, S.REPORT, {p: k for p in pages})


def top_gpu_queues(waits: DataFrame) -> DataFrame:
    """The five GPU labels with the highest median wait plus 'others', per month and mode."""
    bars = _top_bars(waits, ["gpu"], 5)
    return bars.select("year", "month_num", "queue_mode", "queue_key", "median_minutes", "jobs",
                       "position")


def top_queues(waits: DataFrame) -> DataFrame:
    """The six queues with the highest median wait plus 'others', for the MPI, OMP and 1-p pages."""
    bars = _top_bars(waits, ["mpi", "omp", "onep"], 6)
    return bars.select(*S.REPORT, "queue_key", "median_minutes", "jobs", "position")


def with_display_unit(bars: DataFrame, report_keys: list[str]) -> DataFrame:
    """One unit per report: 'hr' when its largest median exceeds 100 minutes, else 'min';
    each bar's median in that unit, rounded half up to one place, and as text."""
    report = Window.partitionBy(*report_keys)
    hours = F.max("_median2").over(report) > F.lit(2 * 100 * 60)
    unit = F.when(hours, F.lit("hr")).otherwise(F.lit("min"))
    tenths = F.when(hours, round_half_up(F.col("_median2"), F.lit(7200), 1)).otherwise(
        round_half_up(F.col("_median2"), F.lit(120), 1))
    return (bars.withColumn("unit", unit).withColumn("_tenths", tenths)
            .withColumn("display", scaled_value(F.col("_tenths"), 1))
            .withColumn("text", F.concat(decimal_text(F.col("_tenths"), 1), F.lit(" "), F.col("unit"))))


def adaptive_report_unit(waits: DataFrame) -> DataFrame:
    """Display unit and text of every bar of the GPU and class-page top-queue reports."""
    rows = _queue_rows(waits, S.CLASS_PAGES)
    bars = top_queue_bars(rows, S.REPORT, {"gpu": 5, "mpi": 6, "omp": 6, "onep": 6})
    return with_display_unit(bars, S.REPORT).select(*S.REPORT, "queue_key", "unit", "display",
                                                    "text")


# ---------------------------------------------------------------- daily and core charts

def daily_median(waits: DataFrame) -> DataFrame:
    """Exact median wait in minutes per day of month for the MPI, OMP and 1-p pages."""
    rows = S.tag_selections(waits, ["mpi", "omp", "onep"]).where(F.col("day").isNotNull())
    stats = _median_minutes(S.REPORT + ["day"], rows)
    return stats.select(*S.REPORT, "day", "median_minutes", "jobs")


def daily_median_gpu_tier(waits: DataFrame) -> DataFrame:
    """Exact median GPU wait in minutes per day of month, single- versus multi-GPU."""
    rows = (S.tag_selections(waits, ["gpu"]).where(F.col("day").isNotNull())
            .withColumn("gpu_tier", F.when(F.col("job_type").startswith("GPU = 1"), F.lit("GPU = 1"))
                        .otherwise(F.lit("GPU > 1"))))
    keys = ["year", "month_num", "queue_mode", "day", "gpu_tier"]
    return _median_minutes(keys, rows).select(*keys, "median_minutes", "jobs")


def median_by_core_group(waits: DataFrame) -> DataFrame:
    """Exact median OMP wait in minutes per fixed core group (first matching group)."""
    rows = (S.tag_selections(waits, ["omp"])
            .withColumn("cpu_group", core_group_label(F.col("slots")))
            .withColumn("group_order", core_group_order(F.col("slots"))))
    keys = ["year", "month_num", "queue_mode", "cpu_group", "group_order"]
    return _median_minutes(keys, rows).select(*keys, "median_minutes", "jobs")


def core_groups_present(waits: DataFrame) -> DataFrame:
    """Core groups holding at least one core count of a complete OMP row (membership, so 7
    slots make both '5-8' and '6-15' present); 'other' is never listed."""
    slots = (waits.where((F.col("job_class") == classify.OMP) & S.no_nulls())
             .select("slots").distinct())
    members = F.array(*[F.when(F.col("slots").between(lo, hi),
                               F.struct(F.lit(label).alias("cpu_group"), F.lit(pos).alias("group_order")))
                        for pos, (label, lo, hi) in enumerate(CORE_GROUPS, start=1)])
    return (slots.select(F.explode(F.filter(members, lambda m: m.isNotNull())).alias("g"))
            .select("g.cpu_group", F.col("g.group_order").cast("int").alias("group_order"))
            .distinct())


# ---------------------------------------------------------------- period helpers

def wait_range_bounds(waits: DataFrame) -> DataFrame:
    """Per month of W (before any filter), the wait slider's unit and integer bounds."""
    stats = (waits.where(F.col("month_num").isNotNull()).groupBy("year", "month_num")
             .agg(F.min(WAIT).alias("mn"), F.max(WAIT).alias("mx")))
    k = (F.when(F.col("mx") >= 3600, F.lit(3600)).when(F.col("mx") >= 60, F.lit(60))
         .otherwise(F.lit(1)))
    unit = (F.when(F.col("mx") >= 3600, F.lit("Hours")).when(F.col("mx") >= 60, F.lit("Minutes"))
            .otherwise(F.lit("Seconds")))
    from waitlens.functions.rounding import floor_div

    return stats.select(
        "year", "month_num", unit.alias("unit"),
        floor_div(F.greatest(F.col("mn"), F.lit(0)), k).alias("range_lo"),
        (floor_div(F.col("mx"), k) + 1).cast("long").alias("range_hi"))


def period_coverage(waits: DataFrame) -> DataFrame:
    """Rows per (class, year, month) with data, ignoring queue and core filters."""
    return (waits.where(F.col("month_num").isNotNull() & F.col("job_class").isin(*classify.CLASSES))
            .groupBy("job_class", "year", "month_num")
            .agg(F.sum(times(waits)).alias("jobs")))


def latest_period(waits: DataFrame) -> DataFrame:
    """The latest year of W and the latest month with data within it."""
    latest = (waits.where(F.col("month_num").isNotNull())
              .agg(F.max(F.struct("year", "month_num")).alias("p")))
    return latest.select(F.col("p.year").alias("latest_year"),
                         F.col("p.month_num").alias("latest_month_num"),
                         calendar.month_name(F.col("p.month_num")).alias("latest_month"))


def filter_options(waits: DataFrame) -> DataFrame:
    """Distinct values of the dashboard's choosers: classes, OMP labels, OMP core counts, years."""
    kinds = F.array(
        F.struct(F.lit("job_class").alias("kind"),
                 classify.overview_class(F.col("job_class")).alias("value")),
        F.struct(F.lit("omp_label").alias("kind"),
                 F.when(F.col("job_type").contains("OMP"), F.col("job_type")).alias("value")),
        F.struct(F.lit("omp_slots").alias("kind"),
                 F.when(F.col("job_class") == classify.OMP, F.col("slots").cast("string")).alias("value")),
        F.struct(F.lit("year").alias("kind"), F.col("year").cast("string").alias("value")),
    )
    return (waits.select(F.explode(kinds).alias("o")).select("o.kind", "o.value")
            .where(F.col("value").isNotNull()).distinct())


def detail_minutes(waits: DataFrame) -> DataFrame:
    """The MPI and OMP page selections row by row, wait in minutes to two places."""
    rows = S.tag_selections(waits, ["mpi", "omp"], ["all"])
    return rows.select(
        "page", "job_type",
        scaled_value(round_half_up(F.col(WAIT), F.lit(60), 2), 2).alias("wait_minutes"),
        "day", "month", "year", "job_number", "slots")
