"""First-job detection.

Within a group (accounting year, owner, job class), rows are taken in end-time order, ties
broken by submit, start, job number, task number and then the remaining carried columns. A
row is a *first job* when it was submitted strictly after every earlier row had ended; the
state starts at 0.

Because rows are in end order, the largest end among the rows before one is simply the end of the
row just before it. A group's time is cut into buckets. Windows only ever hold one bucket of a group;
what earlier buckets leave behind, their last end or their sum, is one row for each and is carried
forward to the next bucket. So a heavy owner is spread over as many tasks as it has busy days.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

BUCKET_SECONDS = 86_400


def over_earlier_rows(rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], bucket_seconds: int,
                       aggregate: Column, carry: Callable[[str], Column]) -> tuple[DataFrame, Column, Column]:
    """Rows with an aggregate of their group's earlier rows in two parts: those of the same bucket and
    those of the buckets before, whose values `carry` makes one. `order` starts with the time."""
    keys = [*group_cols, "_bucket"]
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_bucket", F.floor(F.col(order[0]) / bucket_seconds))
    buckets = rows.groupBy(*keys).agg(aggregate.alias("_left"))
    carried = carry("_left").over(earlier.partitionBy(*group_cols).orderBy("_bucket"))
    found = rows.withColumn("_own", aggregate.over(earlier.partitionBy(*keys).orderBy(*order)))
    return found.join(buckets.select(*keys, carried.alias("_carried")), keys), F.col("_own"), F.col("_carried")


def with_previous_end(rows: DataFrame, group_cols: Sequence[str], tie_cols: Sequence[str], end: str = "ux_end_time",
                      bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The rows with `prev_end`: the largest end of the group's earlier rows, null if there are none.

    Equal rows follow each other. Rows with a null in a group column are dropped.
    """
    found, own, carried = over_earlier_rows(rows, group_cols, [end, *tie_cols], bucket_seconds, F.max(end), F.max)
    return found.select(*rows.columns, F.coalesce(own, carried).alias("prev_end"))


def is_first_job(submit: str = "ux_submission_time") -> Column:
    """Whether a row with its `prev_end` is a first job."""
    return F.col(submit) > F.greatest(F.coalesce("prev_end", F.lit(0)), F.lit(0))


def with_earlier_count(rows: DataFrame, group_cols: Sequence[str], tie_cols: Sequence[str], counted: Column, name: str,
                       end: str = "ux_end_time", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The rows with one more column: how many of the group's earlier rows meet the condition."""
    found, own, carried = over_earlier_rows(rows, group_cols, [end, *tie_cols], bucket_seconds, F.sum(counted.cast("long")), F.sum)
    return found.select(*rows.columns, (F.coalesce(own, F.lit(0)) + F.coalesce(carried, F.lit(0))).alias(name))
