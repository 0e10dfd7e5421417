"""Sampling sizes and reproducibility; approximate statistics within their error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from waitlens import jobs
from waitlens.operators.sampling import sample_per_group
from waitlens.plans import approx, publish
from waitlens.sources.readers import read_tables


def test_exact_sample_sizes_and_partition_independence(spark):
    df = spark.range(0, 20000).select((F.col("id") % 3).alias("g"), (F.col("id") % 997).alias("v"),
                                      F.col("id").alias("i"))
    df = df.where("g > 0 or i < 500")  # group 0 is small: 167 rows
    a = sample_per_group(df, ["g"], 3500, 42)
    b = sample_per_group(df.repartition(13, "v"), ["g"], 3500, 42)
    counts = {r["g"]: r["count"] for r in a.groupBy("g").count().collect()}
    assert counts == {0: 167, 1: 3500, 2: 3500}
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.join(df, ["g", "v", "i"], "left_anti").count() == 0


def test_repeated_rows_are_drawn_one_by_one(spark):
    copies = spark.range(0, 5000).select(F.lit(1).alias("g"), (F.col("id") % 100).alias("v"))
    drawn = sample_per_group(copies, ["g"], 500, 42)
    assert drawn.count() == 500 and drawn.select("v").distinct().count() >= 95


def test_sample_capped_and_outliers(spark, mid_dir):
    t = read_tables(spark, mid_dir)
    w = publish.published_waits(t.acct_records, t.queue_info, t.legacy_waits)
    sample = jobs.sample_capped(spark, mid_dir)
    per_month = w.where("month_num is not null").groupBy("year", "month").count()
    got = sample.groupBy("year", "month").count()
    mismatch = per_month.join(got, ["year", "month"], "left").where(
        F.coalesce(got["count"], F.lit(0)) != F.least(per_month["count"], F.lit(3500)))
    assert mismatch.count() == 0
    kept = jobs.sample_keep_outliers(spark, mid_dir)
    outliers = jobs.iqr_outliers(spark, mid_dir)
    assert kept.where("is_outlier").count() == outliers.count()


def _ranks_ok(values, p, got):
    values = sorted(values)
    n = len(values)
    lo = values[max(1, math.floor((p - 0.01) * n)) - 1]
    hi = values[min(n, math.ceil((p + 0.01) * n)) - 1]
    return lo <= got <= hi


def test_approx_quantiles_within_rank_error(spark, mid_dir):
    t = read_tables(spark, mid_dir)
    w = publish.published_waits(t.acct_records, t.queue_info, t.legacy_waits).where("month_num is not null")
    groups = {}
    for r in w.select("year", "month_num", "job_class", "first_job_waiting_time").collect():
        groups.setdefault((r[0], r[1], r[2]), []).append(r[3])
    for r in approx.approx_wait_quantiles(w).collect():
        vals = groups[(r["year"], r["month_num"], r["job_class"])]
        assert r["jobs"] == len(vals)
        for p, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _ranks_ok(vals, p, r[col]), (r, p)


def test_approx_distinct_owners(spark, mid_dir):
    raw = read_tables(spark, mid_dir).acct_records
    exact = {(r[0], r[1]): r[2] for r in raw.where("qname is not null and owner is not null")
             .groupBy("acct_year", "qname").agg(F.countDistinct("owner")).collect()}
    for r in approx.approx_distinct_owners(raw).collect():
        e = exact[(r["acct_year"], r["qname"])]
        assert (r["owners"] == e) if e <= 100 else abs(r["owners"] - e) <= 0.05 * e
