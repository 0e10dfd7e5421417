"""Builders of small accounting tables for tests. All values are made up for the tests."""

from __future__ import annotations

import datetime

from waitlens.sources.schemas import ACCT_COLUMNS, ACCT_RECORDS, QUEUE_INFO, WAITS

BASE = 1704844800  # 2024-01-10 00:00:00 UTC


def acct_row(job_number, owner, submit, start, end, *, slots=4, options="h_rt=3600",
             granted_pe="omp", pe_taskid=None, qname="q", task_number=0, acct_year=2024,
             logged_at=None, base=BASE):
    values = {
        "job_number": job_number, "task_number": task_number, "owner": owner,
        "job_name": f"job{job_number}", "qname": qname, "hostname": "cn01",
        "granted_pe": granted_pe, "slots": slots, "options": options, "pe_taskid": pe_taskid,
        "ux_submission_time": None if submit is None else base + submit,
        "ux_start_time": None if start is None else base + start,
        "ux_end_time": None if end is None else base + end,
        "failed": 0, "exit_status": 0, "ru_wallclock": 1.0, "cpu": 1.0, "maxvmem": 1,
        "acct_year": acct_year,
        "logged_at": logged_at or datetime.datetime(2024, 2, 1, tzinfo=datetime.timezone.utc),
    }
    return tuple(values[c] for c in ACCT_COLUMNS)


def acct_frame(spark, rows):
    return spark.createDataFrame(rows, ACCT_RECORDS)


def queue_frame(spark, rows):
    """rows of (line_no, queuename, class_user, class_own)."""
    full = [(n, q, u, o, 1, None, 1, None) for n, q, u, o in rows]
    return spark.createDataFrame(full, QUEUE_INFO)


def waits_frame(spark, rows):
    """rows of dicts with any of the W columns; the rest take defaults (made-up values)."""
    default = {"job_type": "MPI job q", "class_user": "shared", "class_own": "shared",
               "first_job_waiting_time": 60, "month": "Jan", "year": 2024, "day": 10,
               "job_number": 1, "slots": 16, "job_class": "MPI", "qname": "q", "month_num": 1}
    return spark.createDataFrame([tuple({**default, **r}[f.name] for f in WAITS.fields) for r in rows], WAITS)
