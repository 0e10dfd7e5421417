"""First-job detection: hand-written cases, ties, copies, and a brute-force comparison."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.rows import acct_frame, acct_row, queue_frame
from waitlens.operators.first_jobs import with_earlier_count, with_previous_end
from waitlens.plans import extract
from waitlens.plans.ingest import ingest_accounting_records


def _emitted(spark, rows, queue_rows=((1, "q", "shared", "shared"),)):
    raw = acct_frame(spark, rows)
    waits = extract.extract_first_job_waits(raw, queue_frame(spark, list(queue_rows)))
    return sorted((r["job_number"], r["first_job_waiting_time"]) for r in waits.collect())


def test_worked_cases(spark):
    rows = [
        acct_row(1, "a", 100, 110, 200),   # first for its key
        acct_row(2, "a", 150, 210, 300),   # submitted before job 1 ended
        acct_row(3, "a", 300, 310, 400),   # equals the previous end: strict test
        acct_row(4, "a", 401, 401, 500),   # zero wait kept
        acct_row(5, "b", 100, 120, 900),   # ends after job 6
        acct_row(6, "b", 200, 230, 300),   # ends first
        acct_row(7, "c", 100, 90, 500),    # first but negative wait: not emitted
        acct_row(8, "c", 400, 410, 600),   # job 7 still advanced the state
        acct_row(9, "d", 100, 140, 500),   # tied end, earlier submit wins
        acct_row(10, "d", 110, 160, 500),  # loses the tie
    ]
    assert _emitted(spark, rows) == [(1, 10), (4, 0), (6, 30), (9, 40)]


def test_other_year_submission_is_ignored(spark):
    # A job submitted in 2023 but filed in 2024 overlaps a 2024 job; it is ignored.
    rows = [acct_row(1, "a", -20 * 86400, -20 * 86400 + 5, 1000),
            acct_row(2, "a", 100, 130, 200)]
    assert _emitted(spark, rows) == [(2, 30)]


def test_copies_emit_once_and_late_submits_all(spark):
    same = acct_row(1, "a", 100, 110, 200)
    broken = acct_row(2, "b", 500, 510, 400)  # made-up record that ended before it was submitted
    assert _emitted(spark, [same, same, same]) == [(1, 10)]
    assert _emitted(spark, [broken, broken]) == [(2, 10), (2, 10)]


def test_null_times_and_owner_are_quarantined(spark):
    rows = [acct_row(1, "a", None, 110, 200), acct_row(2, "a", 100, None, 200),
            acct_row(3, "a", 100, 110, None), acct_row(4, None, 100, 110, 200),
            acct_row(5, "a", 100, 110, 200)]
    clean = ingest_accounting_records(acct_frame(spark, rows))
    assert [r["job_number"] for r in clean.collect()] == [5]


def _brute_force(rows):
    """Per (year, owner, class) in (end, ties) order: first when submit > every earlier end."""
    from waitlens.sources.schemas import ACCT_COLUMNS
    idx = {c: i for i, c in enumerate(ACCT_COLUMNS)}
    groups = {}
    for r in rows:
        groups.setdefault(r[idx["owner"]], []).append(r)
    out = []
    for members in groups.values():
        members.sort(key=lambda r: (r[idx["ux_end_time"]], r[idx["ux_submission_time"]],
                                    r[idx["ux_start_time"]], r[idx["job_number"]], r[idx["task_number"]]))
        state = 0
        for r in members:
            s, st, e = r[idx["ux_submission_time"]], r[idx["ux_start_time"]], r[idx["ux_end_time"]]
            if s > state and st - s >= 0:
                out.append((r[idx["job_number"]], st - s))
            state = max(state, e)
    return sorted(out)


def test_matches_brute_force_on_random_rows(spark):
    rng = random.Random(7)
    rows = []
    for j in range(400):
        submit = rng.randrange(0, 5000)
        start = submit + rng.choice([0, 5, 60, -3])
        end = start + rng.choice([0, 60, 600, 3000]) - (start % 60)
        rows.append(acct_row(j, rng.choice("abcde"), submit, start, end, slots=4, options=None))
    rows += rows[:30]  # made-up exact repeats
    assert _emitted(spark, rows) == _brute_force(rows)


def test_result_ignores_partitioning(spark):
    rng = random.Random(3)
    rows = [acct_row(j, rng.choice("ab"), rng.randrange(5000), 0, 0) for j in range(200)]
    rows = [acct_row(j, r[2], r[10] - 1704844800, r[10] - 1704844800 + 7,
                     r[10] - 1704844800 + rng.randrange(1, 900)) for j, r in enumerate(rows)]
    raw = acct_frame(spark, rows)
    q = queue_frame(spark, [(1, "q", "shared", "shared")])
    a = sorted(map(tuple, extract.extract_first_job_waits(raw, q).collect()))
    b = sorted(map(tuple, extract.extract_first_job_waits(raw.repartition(7, F.rand(1)), q).collect()))
    assert a == b


@pytest.mark.parametrize("bucket_seconds", [50, 1000, 10**9])
def test_buckets_carry_ends_and_counts_forward(spark, bucket_seconds):
    rng = random.Random(5)
    rows = sorted((rng.choice("aab"), rng.randrange(0, 3000, 7), i) for i in range(500))
    frame = spark.createDataFrame(rows, "owner string, ux_end_time long, n long").repartition(5)
    ends = with_previous_end(frame, ["owner"], ["n"], bucket_seconds=bucket_seconds)
    counts = with_earlier_count(frame, ["owner"], ["n"], F.col("n") % 3 == 0, "thirds", bucket_seconds=bucket_seconds)
    before, thirds, expected = {}, {"a": 0, "b": 0}, {}
    for owner, end, n in rows:
        expected[n] = before.get(owner), thirds[owner]
        before[owner], thirds[owner] = end, thirds[owner] + (n % 3 == 0)
    assert {r.n: r.prev_end for r in ends.collect()} == {n: x[0] for n, x in expected.items()}
    assert {r.n: r.thirds for r in counts.collect()} == {n: x[1] for n, x in expected.items()}


def test_windows_over_records_hold_one_bucket_of_a_group(spark, small_dir):
    from waitlens import jobs

    plan = jobs.extract_first_job_waits(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert any("_bucket" in line.rsplit("], [", 2)[1] for line in windows)
    assert all("_bucket" in line.rsplit("], [", 2)[1] or "max(_left" in line for line in windows)
