"""Feather and CSV round trips, exports, the queue CSV reader, and the yearly refresh."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.rows import acct_frame, acct_row, queue_frame
from waitlens.cli import report_table
from waitlens.plans import publish, refresh
from waitlens.sources.feather import read_feather, write_feather
from waitlens.sources.readers import read_queue_info_csv, read_tables
from waitlens.sources.versions import read_version


def test_feather_round_trip(spark, scratch_dir):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 3).cast("string").alias("part"),
                                     F.concat(F.lit("v"), F.col("id").cast("string")).alias("text"))
    write_feather(df.repartition(4), f"{scratch_dir}/f", partition_col="part")
    back = read_feather(spark, f"{scratch_dir}/f")
    assert sorted(map(tuple, back.select("id", "part", "text").collect())) == sorted(map(tuple, df.collect()))


def test_exports_read_back(spark, small_dir, scratch_dir):
    t = read_tables(spark, small_dir)
    w = publish.published_waits(t.acct_records, t.queue_info, t.legacy_waits)
    counts = publish.write_exports(w, f"{scratch_dir}/exports")
    total = w.count()
    assert counts["ALL"]["rows"] == total
    assert sum(v["rows"] for k, v in counts.items() if k != "ALL") == total


def test_queue_csv_line_numbers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "queues.csv")
    with open(path, "w") as f:
        f.write("queuename,hosts,class_user,class_own\nq1,3,shared,shared\nq2,1,buyin,buyin\nq1,3,buyin,shared\n")
    rows = [tuple(r) for r in read_queue_info_csv(spark, path).collect()]
    assert rows == [(1, "q1", "shared", "shared"), (2, "q2", "buyin", "buyin"), (3, "q1", "buyin", "shared")]


def test_refresh_replaces_only_its_year(spark, scratch_dir):
    q = queue_frame(spark, [(1, "q", "shared", "shared")])
    old = [acct_row(1, "a", 100, 110, 200, acct_year=2024), acct_row(2, "b", 100, 130, 200, acct_year=2024,
                                                                      options="gpus=1")]
    legacy = spark.createDataFrame([(2019, "OMP q", None, None, 50, "Mar", "2019", "4", 7, 4)],
                                   "src_year int, job_type string, class_user string, class_own string, "
                                   "first_job_waiting_time long, month string, year string, day string, "
                                   "job_number long, slots int")
    root = f"{scratch_dir}/published"
    publish.write_published(publish.published_waits(acct_frame(spark, old), q, legacy), root)
    assert sorted(r["job_class"] for r in publish.read_published(spark, root).where("year = 2024").collect()) == ["GPU", "OMP"]
    new = [acct_row(3, "a", 500, 560, 900, acct_year=2024)]  # the GPU job vanished from 2024
    for _ in range(2):
        table = refresh.refresh_year(spark, acct_frame(spark, new), q, root, 2024)
        got = sorted((r["year"], r["job_number"], r["job_class"]) for r in table.collect())
        assert got == [(2019, 7, "OMP"), (2024, 3, "OMP")]
    unchanged = refresh.refresh_year(spark, acct_frame(spark, new), q, root, 2030)
    assert unchanged.count() == 2


def test_small_partitions_get_one_file_each(spark, small_dir, scratch_dir):
    t = read_tables(spark, small_dir)
    root = f"{scratch_dir}/pub"
    publish.write_published(publish.published_waits(t.acct_records, t.queue_info, t.legacy_waits), root)
    for dirpath, _, files in os.walk(root):
        if "job_class=" in dirpath:
            assert len([f for f in files if f.endswith(".parquet")]) == 1
    back = publish.read_published(spark, root)
    assert back.count() == publish.published_waits(t.acct_records, t.queue_info, t.legacy_waits).count()


def test_refreshing_twice_exports_into_the_same_folder(spark, small_dir, scratch_dir):
    t = read_tables(spark, small_dir)
    root, exports = f"file:{scratch_dir}/published", f"file:{scratch_dir}/exports"
    os.makedirs(f"{scratch_dir}/published/_temporary/0")  # what a first publish leaves when it is stopped
    whole = publish.published_waits(t.acct_records, t.queue_info, t.legacy_waits)
    expected = sorted(map(str, whole.collect()))
    assert whole.where("year = 2025").count() > 0
    for _ in range(2):
        table = refresh.scheduled_refresh(spark, t.acct_records, t.queue_info, t.legacy_waits, root, exports, year=2025)
        assert sorted(map(str, table.collect())) == expected
        assert read_feather(spark, f"{exports}/feather").where("export = 'ALL'").count() == len(expected)
    assert set(read_version(spark, root).folders) == {str(r.year) for r in whole.collect()}
    assert report_table(spark, root, 2025, 3).count() == 6


def test_missing_years_are_years_without_input(spark):
    raw = acct_frame(spark, [acct_row(1, "a", 100, 90, 200, acct_year=2016)])  # gives no wait
    legacy = spark.createDataFrame([(2014,)], "src_year int")
    assert sorted(r.year for r in publish.missing_years(raw, legacy).collect()) == [2013, 2015]
