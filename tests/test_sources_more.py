"""Yearly CSV extracts, Feather accounting files, and the period and class filters."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from waitlens.plans import publish, selection
from waitlens.sources.feather import write_feather
from waitlens.sources.readers import read_accounting_feather, read_tables, read_yearly_wait_csvs


def test_yearly_csvs_skip_missing_years(spark, small_dir, scratch_dir):
    t = read_tables(spark, small_dir)
    w = publish.published_waits(t.acct_records, t.queue_info, t.legacy_waits)
    for year in (2022, 2024):
        publish.write_waits_csv(w.where(F.col("year") == 2024).limit(50), f"{scratch_dir}/waits_{year}.csv")
    df, missing = read_yearly_wait_csvs(spark, lambda y: f"{scratch_dir}/waits_{y}.csv", 2022, 2024)
    assert missing == [2023]
    got = {r["src_year"]: r["count"] for r in df.groupBy("src_year").count().collect()}
    assert got == {2022: 50, 2024: 50}


def test_yearly_csvs_with_the_same_file_name(spark, small_dir, scratch_dir):
    t = read_tables(spark, small_dir)
    w = publish.published_waits(t.acct_records, t.queue_info, t.legacy_waits)
    for year, rows in ((2022, 20), (2023, 30)):
        publish.write_waits_csv(w.limit(rows), f"{scratch_dir}/{year}/waits.csv")
    df, _ = read_yearly_wait_csvs(spark, lambda y: f"file:{scratch_dir}/{y}/waits.csv", 2022, 2023)
    assert {r["src_year"]: r["count"] for r in df.groupBy("src_year").count().collect()} == {2022: 20, 2023: 30}


def test_accounting_from_feather(spark, small_dir, scratch_dir):
    raw = read_tables(spark, small_dir).acct_records
    write_feather(raw.drop("acct_year").where("acct_year = 2025"), f"{scratch_dir}/acct")
    back = read_accounting_feather(spark, f"{scratch_dir}/acct", year=2025)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in raw.schema]
    assert back.count() == raw.where("acct_year = 2025").count()


def test_feather_opens_only_what_a_query_needs(spark, small_dir, scratch_dir):
    raw = read_tables(spark, small_dir).acct_records
    write_feather(raw, f"{scratch_dir}/acct", partition_col="acct_year")
    run = next(Path(scratch_dir).glob("acct/run-*"))
    for file in run.glob("acct_year=2024/*.feather"):
        file.write_bytes(b"unreadable")  # made up: opening this year fails
    read = lambda **options: read_accounting_feather(spark, f"{scratch_dir}/acct", columns=["owner", "slots", "acct_year"], **options)
    expected = raw.where("acct_year = 2025").select("owner", "slots", "acct_year")
    year = read(years=[2025])
    assert sorted(map(tuple, year.collect())) == sorted(map(tuple, expected.collect()))
    assert year.groupBy().sum("slots").first() == expected.groupBy().sum("slots").first()
    assert year.where("slots > 4").count() == expected.where("slots > 4").count()
    assert year.count() == expected.count()  # an earlier query's filter does not stay
    assert read(years=[1999]).count() == 0
    with pytest.raises(Exception, match="ArrowInvalid"):
        read().count()


def test_period_and_class_filters(spark, small_dir):
    t = read_tables(spark, small_dir)
    w = publish.published_waits(t.acct_records, t.queue_info, t.legacy_waits)
    jan = selection.filter_period(w, 2025, "jAN").count()
    assert jan == w.where("year = 2025 and month_num = 1").count() and jan > 0
    assert selection.filter_period(w, 2025, "January").count() == 0
    assert selection.filter_period(w, "x", "Jan").count() == 0
    gpu = publish.filter_class_years(w, "GPU", [2024]).select("job_class", "year").distinct().collect()
    assert {(r[0], r[1]) for r in gpu} == {("GPU", 2024)}
