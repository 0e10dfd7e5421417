"""Exact quantiles.

Spark's `percentile` is exact and interpolates linearly between order statistics at
position p*(n-1), as the reports need. Its aggregation buffer is a value-to-count map that
is combined map side, so a group holding a third of all rows costs memory in proportion to
its distinct values (whole seconds of wait), not to its rows, and only the partial maps are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Column that says for how many equal rows a row stands.
COUNTED = "counted"


def times(rows: DataFrame) -> Column:
    """For how many rows each one stands: one, unless the table holds counts of equal rows."""
    return F.col(COUNTED) if COUNTED in rows.columns else F.lit(1)


def exact_percentile(value: str, p, count: Column | None = None) -> Column:
    """Exact interpolated percentile(s) of a column, whose values may each stand for `count` rows."""
    return F.percentile(F.col(value), p) if count is None else F.percentile(F.col(value), p, count)


def twice(median: Column) -> Column:
    """Twice a median of integers, as an exact long (a median is a whole or half number)."""
    return F.round(median * 2).cast("long")
