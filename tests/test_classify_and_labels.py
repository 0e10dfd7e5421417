"""Sub-task drop, classification and labels, from hand-written records."""

from __future__ import annotations

from tests.rows import acct_frame, acct_row, queue_frame
from waitlens.plans import extract


CASES = [
    # options, slots, granted_pe, pe_taskid, expected label (None: dropped)
    ("gpus=1", 1, None, None, "GPU = 1 q"),
    ("gpus=10", 4, "omp", None, "GPU = 1 q"),
    ("gpus=0.5", 4, "omp", None, "GPU > 1 q"),
    ("gpus=2", 56, "mpi_28", "None", "GPU > 1 q"),
    (None, 1, "mpi_28", None, "1-p q"),
    (None, 128, "mpi128", None, "MPI job q"),
    (None, 56, "mpi_28", "1.node", None),
    (None, 32, "x_tasks_per_node", "1.node", "MPI job q"),
    (None, 8, "mpi", "None", "OMP q"),
    (None, 8, None, "1.node", "OMP q"),
    ("GPUS=1", 4, "omp", None, "OMP q"),
]


def test_labels(spark):
    rows = [acct_row(i, f"u{i}", 100, 110, 200, options=o, slots=s, granted_pe=pe, pe_taskid=t)
            for i, (o, s, pe, t, _) in enumerate(CASES)]
    waits = extract.extract_first_job_waits(acct_frame(spark, rows), queue_frame(spark, [(1, "q", "shared", "buyin")]))
    got = {r["job_number"]: r["job_type"] for r in waits.collect()}
    expected = {i: label for i, (*_, label) in enumerate(CASES) if label is not None}
    assert got == expected


def test_null_queue_is_written_none_and_unknown(spark):
    rows = [acct_row(1, "a", 100, 110, 200, qname=None)]
    r = extract.extract_first_job_waits(acct_frame(spark, rows), queue_frame(spark, [(1, "q", "shared", "buyin")])).first()
    assert r["job_type"] == "OMP None" and r["qname"] == "None" and r["class_user"] is None


def test_last_queue_line_wins_and_rows_are_not_multiplied(spark):
    q = queue_frame(spark, [(1, "q", "shared", "shared"), (2, "q", "buyin", "buyin")])
    rows = [acct_row(1, "a", 100, 110, 200)]
    got = extract.extract_first_job_waits(acct_frame(spark, rows), q).collect()
    assert len(got) == 1 and got[0]["class_user"] == "buyin"


def test_class_counts_has_totals(spark):
    rows = [acct_row(1, "a", 100, 110, 200, slots=1), acct_row(2, "a", 100, 110, 200, options="gpus=1"),
            acct_row(3, "a", 100, 110, 200, granted_pe="mpi_x", pe_taskid="1.n")]
    got = {(r["job_class"], r["records"]) for r in extract.class_counts(acct_frame(spark, rows)).collect()}
    assert got == {("1-p", 1), ("GPU", 1), ("total", 2)}
