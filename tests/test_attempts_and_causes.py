"""Array jobs, retries, queue comparisons and wait causes against plain versions. All rows are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import median

import pytest

from tests.rows import BASE, acct_frame, acct_row, queue_frame, waits_frame
from waitlens.plans import attempts, causes, crawls
from waitlens.sources.schemas import ACCT_COLUMNS

AT = {name: i for i, name in enumerate(ACCT_COLUMNS)}


def changed(row, **values):
    return tuple(values.get(name, value) for name, value in zip(ACCT_COLUMNS, row))


def test_array_jobs(spark):
    task = lambda number, start, end, **more: acct_row(1, "a", 100, start, end, task_number=number, **more)
    never = -BASE  # a start time of 0
    rows = [task(1, 110, 500), task(2, 90, 200), task(3, 400, 900), task(3, 300, 310), task(3, 300, 310), task(4, never, 950),
            acct_row(2, "a", 0, 5, 9, task_number=1), acct_row(2, "a", 50, 70, 90, task_number=1), acct_row(2, "a", 50, 60, 80, task_number=9),
            acct_row(3, "a", 0, 5, 9), acct_row(3, "a", 0, 6, 9, task_number=2, granted_pe="mpi_4", pe_taskid="1.cn")]
    got = {(r.job_number, r.submit_time - BASE): tuple(r)[3:] for r in attempts.array_job_waits(acct_frame(spark, rows)).collect()}
    assert got == {(1, 100): (4, 3, -10, 10, None, 850), (2, 50): (2, 2, 10, 10, 20, 40)}


def test_retries_form_chains(spark):
    def job(number, submit, end, failed=0, exit_status=0, name="x", owner="a", start=None):
        return changed(acct_row(number, owner, submit, submit + 5 if start is None else start, end), failed=failed, exit_status=exit_status, job_name=name)

    day = 86_400
    rows = [job(1, 0, 10, failed=1), job(2, 10, 50, exit_status=2), job(3, 50 + day, 60 + day), job(4, 70 + day, 90 + day),  # 4 follows a success
            job(5, 80 + day, 99 + day, failed=None, exit_status=1), job(6, 99 + 2 * day + 1, 99 + 3 * day),  # too late by a second
            job(7, 0, 10, failed=1, name=""), job(7, 0, 10, failed=1, name=""), job(8, 20, 30, failed=1, name="", start=10),
            job(9, 25, 40, name="")]  # 9 was submitted before 8 ended
    got = sorted(tuple(r) for r in attempts.retry_wait_cost(acct_frame(spark, rows)).collect())
    assert got == [("a", "", 7, BASE, 2, 5, False), ("a", "x", 1, BASE, 3, 15, True)]


def test_change_splits_into_mix_and_waits(spark):
    rng = random.Random(3)
    rows = [{"year": y, "month_num": m, "qname": rng.choice(["p", "q", "r"] if m != 2 else ["q", "s"]), "first_job_waiting_time": rng.randint(0, 900)}
            for y, m in [(2023, 12), (2024, 1), (2024, 2), (2024, 4)] for _ in range(12)] + [{"month_num": None}]
    found = {(r.year, r.month_num): r for r in causes.wait_change_causes(waits_frame(spark, rows)).collect()}
    assert set(found) == {(2024, 1), (2024, 2)}
    waits = defaultdict(lambda: defaultdict(list))
    for r in rows[:-1]:
        waits[r["year"], r["month_num"]][r["qname"]].append(r["first_job_waiting_time"])
    for now, before in (((2024, 1), (2023, 12)), ((2024, 2), (2024, 1))):
        share = lambda month, q: len(waits[month].get(q, [])) / 12
        mean = lambda month, q: sum(waits[month][q]) / len(waits[month][q]) if q in waits[month] else None
        mix = slower = 0
        for q in {*waits[now], *waits[before]}:
            m_now, m_before = mean(now, q), mean(before, q)
            m_now, m_before = m_before if m_now is None else m_now, m_now if m_before is None else m_before
            mix += (share(now, q) - share(before, q)) * (m_now + m_before) / 2
            slower += (m_now - m_before) * (share(now, q) + share(before, q)) / 2
        row = found[now]
        assert (row.mix_effect, row.wait_effect) == (pytest.approx(mix), pytest.approx(slower))
        assert row.change == pytest.approx(mix + slower) == pytest.approx(row.mean_now - row.mean_before)


def test_other_queues_are_judged_by_their_next_job(spark):
    rng = random.Random(6)
    rows = []
    for i in range(150):
        submit = rng.randrange(0, 40_000)
        start = submit + rng.randrange(0, 900)
        rows.append(acct_row(i, f"user{i}", submit, start, start + 10, qname=rng.choice(["p", "q", "r", "buyin", None]),
                             options=rng.choice(["h_rt=3600", "h_rt=3:00:00", None])))
    queues = queue_frame(spark, [(1, "p", "shared", None), (2, "q", "shared", None), (3, "r", "shared", None), (4, "buyin", "buyin", None)])
    hours = {"p": 1, "q": None, "r": 5}
    queues = queues.selectExpr("* except (max_wall_h)", "case queuename when 'p' then 1 when 'r' then 5 end as max_wall_h").select(queues.columns)
    get = lambda row, name: row[AT[name]]
    jobs = [(get(r, "qname"), get(r, "ux_submission_time"), get(r, "ux_start_time") - get(r, "ux_submission_time"),
             {"h_rt=3600": 1, "h_rt=3:00:00": 3, None: 0}[get(r, "options")]) for r in rows if get(r, "qname")]
    savings = defaultdict(list)
    for queue, at, wait, wanted in jobs:
        for other, limit in hours.items():
            near = [(t, w) for q, t, w, _ in jobs if q == other and at <= t <= at + 3600]
            if other != queue and near and (limit is None or wanted <= limit):
                savings[queue, other].append(wait - min(near)[1])
    got = {(r.qname, r.other_qname): (r.compared, r.sooner, r.median_saving) for r in causes.queue_switch_gains(acct_frame(spark, rows), queues).collect()}
    assert got == {k: (len(v), sum(x > 0 for x in v), median(v)) for k, v in savings.items()}


def test_waiting_time_falls_to_running_owners(spark):
    rng = random.Random(9)
    start_of_february = 22 * 86_400 - 300  # the rows lie around the turn of the month
    rows = []
    for i in range(60):
        submit = start_of_february + rng.randrange(0, 500)
        start = submit + rng.randrange(0, 200)
        rows.append(acct_row(i, rng.choice("abc"), submit, start, start + rng.randrange(0, 150), slots=rng.choice([0, 1, 4]), qname=rng.choice("pq")))
    cores, others, own = defaultdict(float), defaultdict(float), defaultdict(float)
    records = [(r[AT["qname"]], r[AT["owner"]], r[AT["slots"]], *(r[AT[x]] - BASE for x in ("ux_submission_time", "ux_start_time", "ux_end_time")))
               for r in rows if r[AT["slots"]]]
    for second in range(start_of_february, start_of_february + 1000):
        month = 1 if second < 22 * 86_400 else 2
        for queue in "pq":
            running = defaultdict(int)
            for q, owner, slots, _, start, end in records:
                if q == queue and start <= second < end:
                    running[owner] += slots
            waiting = [owner for q, owner, _, submit, start, _ in records if q == queue and submit <= second < start]
            for owner, slots in running.items():
                cores[queue, month, owner] += slots / 3600
                for waiter in waiting:
                    (own if waiter == owner else others)[queue, month, owner] += slots / sum(running.values()) / 3600
    got = {(r.qname, r.month_num, r.owner): (r.core_hours, r.others_wait_hours, r.own_wait_hours)
           for r in causes.queue_wait_attribution(acct_frame(spark, rows + rows[:3])).collect()}
    assert set(got) == set(cores)
    for key, values in got.items():
        assert values == pytest.approx((cores[key], others[key], own[key]), abs=1e-9)


def test_attribution_counts_equal_records_once_and_shuffles_no_texts(spark, capsys):
    row = acct_row(1, "a", 0, 3600, 7200, slots=1)
    rows = [row, row, changed(row, job_name="x", hostname=None), changed(row, job_name=None, hostname="x")]
    found = causes.queue_wait_attribution(acct_frame(spark, rows))
    assert [r.core_hours for r in found.collect()] == [3.0]
    found.explain()
    assert not any("Exchange" in line and "job_name" in line for line in capsys.readouterr().out.splitlines())


def test_blocked_pages_by_crawl_and_host(spark):
    urls = ["http://www.Bad.example/x", " HTTP://u:p@bad.example.:80/?a ", "http://notbad.example/", "http://ok.example/Free-Bets?x", "ok.example/free-bets",
            "http://ok.example/", "http://", None, "", "http://ok.example?u=http://bad.example/", "http://a.b/ab"]
    pages = spark.createDataFrame([(i, "s" if i else None, u) for i, u in enumerate(urls)] + [(99, "s", urls[5])], "page_id long, source string, url string")
    rules = spark.createDataFrame([(1, "domain", " BAD.example"), (2, "word", "free-bets"), (3, "word", "bets"), (4, "word", " "), (5, "domain", None),
                                   (6, "note", "ok"), (7, "word", "/ab"), (8, None, "ok")], "rule_id long, kind string, value string")
    got = {(r.source, r.host): (r.pages, r.blocked, r.blocked_share) for r in crawls.url_verdicts_by_source(pages, rules).collect()}
    assert got == {(None, "www.bad.example"): (1, 1, 1.0), ("s", "bad.example"): (1, 1, 1.0), ("s", "notbad.example"): (1, 0, 0.0),
                   ("s", "ok.example"): (4, 1, 0.25), ("s", None): (4, 1, 0.25), ("s", "a.b"): (1, 1, 1.0)}
    assert crawls.url_verdicts_by_source(pages, rules.limit(0)).where("blocked > 0").count() == 0
