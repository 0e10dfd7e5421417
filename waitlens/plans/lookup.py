"""The queue classification lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def queue_class_lookup(queue_info: DataFrame) -> DataFrame:
    """One current row per queue name: the line with the highest line number wins.

    Names are compared exactly (case and blanks count) and classes are copied as written,
    nulls included, so joining accounting rows to this table never multiplies them.
    """
    latest = F.max_by(F.struct("class_user", "class_own", "line_no"), F.col("line_no"))
    return (queue_info.where(F.col("queuename").isNotNull())
            .groupBy("queuename")
            .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("listed"))
            .select("queuename", "_latest.class_user", "_latest.class_own", "_latest.line_no",
                    "listed"))
