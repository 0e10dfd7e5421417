"""Running totals over sorted groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from waitlens.llm.frames import free_name
from waitlens.session import stored


def _add_up(groups: np.ndarray, amounts: np.ndarray, group: int | None, total: int) -> np.ndarray:
    """Per row, the sum of its group's earlier amounts; `total` has gathered for `group` before the first row."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    before = np.cumsum(amounts) - amounts
    before -= np.repeat(before[starts], np.diff(np.r_[starts, len(groups)]))
    if groups[0] == group:
        before[:starts[1] if len(starts) > 1 else None] += total
    return before


def with_running_total(rows: DataFrame, name: str, amount: str, order: list[Column], group: str | None = None) -> DataFrame:
    """The rows with one more column `name`: the sum of `amount` over the rows before each one.

    `amount` and `group` name long columns without nulls; without a group, all rows are one. The rows
    are sorted by range over all partitions, each partition adds up its own, and what lies before it
    comes from one small table, so that a group never has to fit in one task. Rows that are equal in
    `order` stand in any order.
    """
    part, own, start = (free_name(rows, x) for x in ("_part", "_group", "_start"))
    rows = rows.withColumn(own, F.col(group) if group else F.lit(0).cast("long"))
    schema = StructType(rows.schema.fields).add(name, LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, 0
        for batch in batches:
            if batch.num_rows:
                groups, amounts = (batch.column(x).to_numpy() for x in (own, amount))
                before = _add_up(groups, amounts, last, total)
                last, total = groups[-1], before[-1] + amounts[-1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before)], [*batch.schema.names, name])

    keys = [F.col(own), *order]
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
    ranges = stored(ranges.withColumn(part, F.spark_partition_id()), "running-totals")
    earlier = Window.partitionBy(own).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(own, part).agg(F.sum(amount).alias(start)).withColumn(
        start, F.coalesce(F.sum(start).over(earlier), F.lit(0)))
    return ranges.join(starts, [own, part]).withColumn(name, F.col(name) + F.col(start)).drop(own, part, start)
