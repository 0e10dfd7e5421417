"""Counting open intervals at probe times with a sweep, without pairing rows.

For each probe at time t in a partition key, count the intervals (submit, start) of the same
key with submit < t < start. Each interval is a +1 event at submit, effective for t > submit,
and a -1 event at start, effective for t >= start; a probe's count is the running sum of the
events before it. Events and probes are unioned and ordered by (time, kind): starts, then
probes, then submits, which makes the two comparisons strict in the right places.

A running sum over a whole key would put a hot key on one task, so the sum is split: events
are bucketed by time, each (key, bucket) gets the total of all earlier buckets of its key
from a window over bucket totals (one row per bucket, bounded by the time range), and the
running sum within a (key, bucket) adds the local part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

START, PROBE, SUBMIT = 0, 1, 2


def count_open_intervals(intervals: DataFrame, probes: DataFrame, key_cols: Sequence[str],
                         bucket_seconds: int = 60) -> DataFrame:
    """(key columns, t, open) for every distinct probe (key, t).

    `intervals` has the key columns and long columns `submit`, `start` with submit < start;
    `probes` has the key columns and a long column `t`.
    """
    key_cols = list(key_cols)
    width = F.lit(bucket_seconds)
    events = (intervals.select(*key_cols, F.col("submit").alias("t"), F.lit(SUBMIT).alias("kind"),
                               F.lit(1).alias("delta"))
              .unionByName(intervals.select(*key_cols, F.col("start").alias("t"),
                                            F.lit(START).alias("kind"), F.lit(-1).alias("delta"))))
    marks = (probes.select(*key_cols, "t").distinct()
             .select(*key_cols, "t", F.lit(PROBE).alias("kind"), F.lit(0).alias("delta")))
    stream = events.unionByName(marks).withColumn("_bucket", F.floor(F.col("t") / width))

    # Totals over events and probes (which add 0), so every probe's bucket has a row.
    totals = stream.groupBy(*key_cols, "_bucket").agg(F.sum("delta").alias("_total"))
    earlier = Window.partitionBy(*key_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))

    local = Window.partitionBy(*key_cols, "_bucket").orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = (stream.withColumn("_local", F.sum("delta").over(local))
               .where(F.col("kind") == PROBE))
    joined = counted.join(offsets.select(*key_cols, "_bucket", "_offset"), key_cols + ["_bucket"])
    return joined.select(*key_cols, "t", (F.col("_offset") + F.col("_local")).cast("long").alias("open"))
