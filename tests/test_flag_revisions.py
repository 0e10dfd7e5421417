"""Revised first-job flags against a comparison of all pairs. All rows are made up."""

from __future__ import annotations

import datetime
import random

from tests.rows import BASE, acct_frame, acct_row
from waitlens.plans.analytics import first_job_flag_revisions


def test_revised_flags_match_all_pairs(spark):
    rng = random.Random(5)
    records = []
    for job in range(400):
        submit = rng.randrange(0, 400_000)
        end = submit + rng.choice([0, 60, 5_000, 90_000])
        records.append((rng.choice("abc"), end, submit, job, end + rng.choice([1, 1, 7_000, 200_000])))
    records += records[:20]
    utc = lambda second: datetime.datetime.fromtimestamp(BASE + second, datetime.timezone.utc)
    rows = [acct_row(job, owner, submit, submit, end, logged_at=utc(logged)) for owner, end, submit, job, logged in records]
    revised = 0
    for x in set(records):
        earlier = [y for y in records if y[0] == x[0] and y < x and y[1] >= x[2]]
        revised += bool(earlier) and min(y[4] for y in earlier) > x[4]
    got = first_job_flag_revisions(acct_frame(spark, rows)).collect()
    assert revised > 5 and [tuple(r) for r in got] == [(2024, "OMP", 420, revised)]
