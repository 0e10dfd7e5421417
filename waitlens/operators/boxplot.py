"""Box-plot figures per group.

Quartiles interpolate linearly at p*(n-1); whiskers are the smallest and largest values
within [q1 - 1.5*iqr, q3 + 1.5*iqr]; outliers are the rows outside. Values are aggregated in
integer seconds and only divided by the unit at the end, so fence comparisons are exact.

A group's rows are read once: equal values are counted before the shuffle, and whiskers and
outliers come from the group's list of counts, which grows with its distinct values only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from waitlens.operators.quantiles import COUNTED, exact_percentile, times

QUARTILES = [0.25, 0.5, 0.75]


def _fences(quartiles: str) -> tuple[Column, Column]:
    q1, q3 = F.col(quartiles)[0], F.col(quartiles)[2]
    return q1 - F.lit(1.5) * (q3 - q1), q3 + F.lit(1.5) * (q3 - q1)


def quartiles(rows: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """The outer quartiles, the fences and the largest value per group."""
    qs = rows.groupBy(*group_cols).agg(exact_percentile(value, QUARTILES, times(rows)).alias("_q"), F.max(value).alias("longest"))
    lo, hi = _fences("_q")
    return qs.select(*group_cols, F.col("_q")[0].alias("_q1"), F.col("_q")[2].alias("_q3"),
                     lo.alias("_lo_fence"), hi.alias("_hi_fence"), "longest")


def box_stats(rows: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """q1, median, q3, whisker_lo, whisker_hi and longest (the largest value), outliers and jobs per group."""
    counts = rows.groupBy(*group_cols, value).agg(F.sum(times(rows)).alias(COUNTED))
    boxes = counts.groupBy(*group_cols).agg(
        exact_percentile(value, QUARTILES, F.col(COUNTED)).alias("_q"), F.sum(COUNTED).alias("jobs"),
        F.max(value).alias("longest"), F.collect_list(F.struct(value, COUNTED)).alias("_values"))
    lo, hi = _fences("_q")
    inside = F.filter("_values", lambda x: x[value].between(lo, hi))
    kept = F.aggregate("_inside", F.lit(0).cast("long"), lambda total, x: total + x[COUNTED])
    return boxes.withColumn("_inside", inside).select(
        *group_cols, *[F.col("_q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))],
        F.array_min("_inside")[value].alias("whisker_lo"), F.array_max("_inside")[value].alias("whisker_hi"),
        "longest", (F.col("jobs") - kept).alias("outliers"), "jobs")


def in_unit(length: Column) -> list[Column]:
    """The five figures of a box divided by a unit's length."""
    return [(F.col(name) / length).alias(name) for name in ("q1", "median", "q3", "whisker_lo", "whisker_hi")]
