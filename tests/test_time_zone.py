"""Calendar parts are UTC whatever the session time zone says."""

from __future__ import annotations

from waitlens import jobs
from waitlens.sources.readers import read_tables
from waitlens.streaming.hourly import hourly_finished


def test_results_ignore_session_time_zone(spark, small_dir):
    def snapshot():
        waits = sorted(map(tuple, jobs.extract_first_job_waits(spark, small_dir).collect()), key=str)
        hours = sorted((r["end_hour"].timestamp(), r["job_class"], r["records"]) for r in
                       hourly_finished(read_tables(spark, small_dir).acct_records).collect())
        return waits, hours

    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
