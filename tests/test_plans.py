"""Plan checks: the main jobs stay on the JVM (no Python UDF nodes) and prune their scans."""

from __future__ import annotations

import pytest

from waitlens import jobs

JOBS = ["extract_first_job_waits", "monthly_class_report", "top_queues", "answer_report_requests",
        "pending_jobs_at_submit", "first_job_flag_revisions", "sample_capped"]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udfs_and_pruned_scan(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan
    # Accounting scans read only the columns a job needs, never all 20.
    for line in plan.splitlines():
        if "acct_records.parquet" in line and "ReadSchema" in line:
            schema = line.split("ReadSchema: ", 1)[1]
            assert "hostname" not in schema and "maxvmem" not in schema, name
