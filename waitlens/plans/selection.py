"""Page selections of the dashboard over the published waits W.

A selection S(page, mode, year, month_num) is the W rows of one month that a page shows
under one queue mode:

* page 'overview' shows every class; 'gpu', 'mpi', 'omp' and 'onep' show one class each;
  'omp' and 'onep' also drop rows with a null among the nine original columns, and 'omp'
  keeps only core counts inside the fixed core groups (2-28, 32 or 36);
* mode 'all' keeps everything, 'buyin' needs both class columns to be 'buyin', and 'shared'
  tests class_user on the overview and class_own on the class pages (exact match).

Rather than filtering W once per page and mode, `tag_selections` explodes each row into the
at most four (page, mode) pairs it belongs to, so every report over all selections is one
scan and one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from waitlens.functions import classify
from waitlens.functions.core_groups import in_any_group
from waitlens.sources.schemas import EXPORT_COLUMNS

PAGES = ["overview", "gpu", "mpi", "omp", "onep"]
CLASS_PAGES = ["gpu", "mpi", "omp", "onep"]
PAGE_CLASS = {"gpu": classify.GPU, "mpi": classify.MPI, "omp": classify.OMP,
              "onep": classify.ONE_P}
MODES = ["all", "shared", "buyin"]
PERIOD = ["year", "month_num"]
REPORT = PERIOD + ["page", "queue_mode"]


def no_nulls(columns: Sequence[str] = EXPORT_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def page_condition(page: str, omp_default_groups: bool = True) -> Column:
    """Rows of W a page shows, before the queue mode."""
    if page == "overview":
        return F.lit(True)
    cond = F.col("job_class") == PAGE_CLASS[page]
    if page in ("omp", "onep"):
        cond = cond & no_nulls()
    if page == "omp" and omp_default_groups:
        cond = cond & in_any_group(F.col("slots"))
    return cond


def mode_condition(page: str, mode: str) -> Column:
    """Rows a queue mode keeps on a page."""
    if mode == "all":
        return F.lit(True)
    if mode == "buyin":
        return F.coalesce((F.col("class_user") == "buyin") & (F.col("class_own") == "buyin"),
                          F.lit(False))
    shared_col = "class_user" if page == "overview" else "class_own"
    return F.coalesce(F.col(shared_col) == "shared", F.lit(False))


def tag_selections(waits: DataFrame, pages: Sequence[str] = PAGES,
                   modes: Sequence[str] = MODES) -> DataFrame:
    """W rows with a month number, one output row per (page, queue_mode) selection holding it."""
    entries = []
    for page in pages:
        for mode in modes:
            cond = F.coalesce(page_condition(page) & mode_condition(page, mode), F.lit(False))
            entries.append(F.when(cond, F.struct(F.lit(page).alias("page"),
                                                 F.lit(mode).alias("queue_mode"))))
    tags = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return (waits.where(F.col("month_num").isNotNull())
            .select("*", F.explode(tags).alias("_sel"))
            .select(*waits.columns, "_sel.page", "_sel.queue_mode"))


def periods(waits: DataFrame) -> DataFrame:
    """Distinct (year, month_num) of W with a month number."""
    return waits.where(F.col("month_num").isNotNull()).select(*PERIOD).distinct()


def report_grid_of(months: DataFrame, pages: Sequence[str] = PAGES,
                   modes: Sequence[str] = MODES) -> DataFrame:
    """Every distinct (year, month_num) of `months` times every page and mode."""
    combos = F.array(*[F.struct(F.lit(p).alias("page"), F.lit(m).alias("queue_mode"))
                       for p in pages for m in modes])
    return (months.select(*PERIOD).distinct().select(*PERIOD, F.explode(combos).alias("_c"))
            .select(*PERIOD, "_c.page", "_c.queue_mode"))


def filter_period(waits: DataFrame, year, month_text: str | None) -> DataFrame:
    """Rows of one year and month; the month name is matched without regard to case ('jAN' is
    January) and anything else, like 'January' or 0, selects no rows."""
    from waitlens.functions.calendar import MONTHS

    names = {m.lower(): i for i, m in enumerate(MONTHS, start=1)}
    month_num = names.get(month_text.lower()) if isinstance(month_text, str) else None
    try:
        year = int(year)
    except (TypeError, ValueError):
        year = None
    if month_num is None or year is None:
        return waits.limit(0)
    return waits.where((F.col("year") == year) & (F.col("month_num") == month_num))
