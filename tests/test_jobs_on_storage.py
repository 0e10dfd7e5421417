"""Jobs that read and write storage: ingest, the one-month report and the CLI lines."""

from __future__ import annotations

from tests.rows import waits_frame
from waitlens.cli import report_table
from waitlens.plans import extract, ingest, publish, reports
from waitlens.plans.publish import latest_month
from waitlens.sources.readers import read_tables


def test_ingest_writes_clean_and_quarantine(spark, mid_dir, scratch_dir):
    counts = ingest.run_ingest(spark, f"{mid_dir}/acct_records.parquet", f"{scratch_dir}/clean",
                               f"{scratch_dir}/quarantine")
    raw = read_tables(spark, mid_dir).acct_records
    clean = spark.read.parquet(f"{scratch_dir}/clean")
    assert clean.count() + sum(r["records"] for r in counts.collect()) == raw.count()
    assert {r["reason"] for r in counts.collect()} <= {"null_submit", "null_start", "null_end", "null_owner"}


def test_month_report_reads_only_its_partitions(spark, small_dir, scratch_dir):
    t = read_tables(spark, small_dir)
    root = f"{scratch_dir}/pub"
    publish.write_published(publish.published_waits(t.acct_records, t.queue_info, t.legacy_waits), root)
    df = reports.monthly_class_report_for_period(spark, root, 2025, 3)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "= 2025)" in plan
    assert {r["job_class"] for r in df.collect()} == {"GPU", "MPI", "OMP", "OneP"}


def test_printed_month(spark, scratch_dir):
    waits = [{"job_class": "MPI", "first_job_waiting_time": s, "month_num": 3, "month": "Mar"} for s in (30, 90, 7200)]
    publish.write_published(waits_frame(spark, [*waits, {"job_class": "1-p", "year": 2023}]), f"{scratch_dir}/pub")
    lines = lambda year, month: [r["line"] for r in report_table(spark, f"{scratch_dir}/pub", year, month).orderBy("line_no").collect()]
    assert latest_month(spark, f"{scratch_dir}/pub") == (2024, 3)
    head = ["Job Type   Min             Max             Mean            Median          First Waiting Jobs", "-" * 95]
    nothing = {name: name.ljust(10) + " " + "No data found".ljust(70) for name in ("GPU", "MPI", "OMP", "OneP")}
    full = "MPI        30.00 sec       2.00 hour       40.67 min       1.50 min        3         "
    assert lines(2024, 3) == [*head, nothing["GPU"], full, nothing["OMP"], nothing["OneP"]]
    assert lines(2024, 5) == [*head, *nothing.values()]
    assert lines(2024, 13) == []


def test_extract_counts_while_it_writes(spark, mid_dir, scratch_dir):
    t = read_tables(spark, mid_dir)
    found = extract.run_extract(spark, f"{mid_dir}/acct_records.parquet", f"{mid_dir}/queue_info.parquet", f"{scratch_dir}/waits")
    classes = extract.class_counts(t.acct_records).where("job_class <> 'total'").collect()
    assert sorted(found["class_counts"]) == sorted(map(tuple, classes))
    no_time = t.acct_records.where("ux_submission_time is null or ux_start_time is null or ux_end_time is null")
    assert found["null_time_records"] == {r.acct_year: r["count"] for r in no_time.groupBy("acct_year").count().collect()}
    assert spark.read.parquet(f"{scratch_dir}/waits").count() == extract.extract_first_job_waits(t.acct_records, t.queue_info).count()
