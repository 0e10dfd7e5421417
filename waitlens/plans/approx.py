"""Cheap approximate statistics for quick dashboards over the whole history.

Quantiles use Spark's mergeable quantile sketch (`percentile_approx`), whose rank error is
at most n / accuracy; distinct owners use a DataSketches HLL sketch, which keeps exact
coupons for small cardinalities and a fixed-size register array beyond them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

WAIT = "first_job_waiting_time"
QUANTILE_ACCURACY = 1000
HLL_LG_K = 14


def approx_wait_quantiles(waits: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile waits (values of the data) per month and class."""
    keys = ["year", "month_num", "job_class"]
    stats = (waits.where(F.col("month_num").isNotNull()).groupBy(*keys)
             .agg(F.percentile_approx(WAIT, [0.5, 0.9, 0.99], accuracy).alias("_p"),
                  F.count(F.lit(1)).alias("jobs")))
    return stats.select(*keys, *[F.col("_p")[i].cast("long").alias(name)
                                 for i, name in enumerate(["p50", "p90", "p99"])], "jobs")


def approx_distinct_owners(raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact records and an HLL estimate of distinct owners per accounting year and queue."""
    rows = raw.where(F.col("qname").isNotNull() & F.col("owner").isNotNull())
    return rows.groupBy("acct_year", "qname").agg(
        F.count(F.lit(1)).alias("records"),
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("owner", lg_k))).cast("long").alias("owners"))


def approx_queue_medians(waits: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """An approximate median wait (a value of the group) per month, class and queue."""
    keys = ["year", "month_num", "job_class", "qname"]
    return (waits.where(F.col("month_num").isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("jobs"),
                 F.percentile_approx(WAIT, 0.5, accuracy).cast("long").alias("median_wait_approx")))
