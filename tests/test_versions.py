"""Versions of the published table: what readers see during and after a refresh, and late records."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest

from tests.rows import acct_frame, acct_row, queue_frame, waits_frame
from waitlens.plans import publish, refresh, replay
from waitlens.sources import versions

NO_LEGACY = ("src_year int, job_type string, class_user string, class_own string, first_job_waiting_time long, "
             "month string, year string, day string, job_number long, slots int")


def numbers(frame):
    return sorted((r.year, r.job_number) for r in frame.collect())


def test_readers_see_whole_versions_only(spark, scratch_dir):
    root = f"{scratch_dir}/w"
    with pytest.raises(FileNotFoundError):
        publish.read_published(spark, root)
    publish.write_published(waits_frame(spark, [{"job_number": 1}, {"job_number": 2, "year": 2023}]), root)
    open_table = publish.read_published(spark, root)
    stopped = publish.write_years(waits_frame(spark, [{"job_number": 9}]), root)  # written, never made a version
    assert numbers(publish.read_published(spark, root)) == [(2023, 2), (2024, 1)]
    publish.write_published(waits_frame(spark, [{"job_number": 3}]), root)
    assert numbers(publish.read_published(spark, root)) == [(2024, 3)]
    assert numbers(open_table) == numbers(publish.read_published(spark, root, 1)) == [(2023, 2), (2024, 1)]
    assert versions.unused_folders(spark, root) == [stopped["2024"].split("/")[0]]


def test_a_writer_that_comes_second_changes_nothing(spark, scratch_dir):
    first = versions.add_version(spark, scratch_dir, None, {"a": "x"}, {"seen": 3})
    versions.add_version(spark, scratch_dir, first, {"a": "y"})
    with pytest.raises(versions.ConcurrentPublish):
        versions.add_version(spark, scratch_dir, first, {"a": "z"})
    assert versions.version_numbers(spark, scratch_dir) == [1, 2]
    assert versions.read_version(spark, scratch_dir).folders == {"a": "y"}
    assert versions.read_version(spark, scratch_dir, 1) == first


def test_a_failed_publish_leaves_the_old_table(spark, scratch_dir):
    root = f"{scratch_dir}/w"
    publish.write_published(waits_frame(spark, [{"job_number": 1}]), root)
    with pytest.raises(Exception, match="stopped here"):
        publish.write_published(waits_frame(spark, [{"job_number": 2}]).selectExpr(
            "* except (slots)", "if(job_number = 2, raise_error('stopped here'), 1) as slots"), root)
    assert numbers(publish.read_published(spark, root)) == [(2024, 1)]


def test_late_records_change_only_their_groups(spark, scratch_dir):
    rng = random.Random(4)
    day = lambda n: datetime.datetime(2025, 6, n, tzinfo=datetime.timezone.utc)
    rows = []
    for i in range(300):
        submit = rng.randrange(0, 90_000)
        start = submit + rng.randrange(0, 4000)
        rows.append(acct_row(i, rng.choice("aaabcd"), submit, start, start + rng.randrange(60, 9000) // 60 * 60,
                             options=rng.choice(["gpus=1", "h_rt=60"]), acct_year=2024, logged_at=day(rng.randint(1, 9))))
    rows += [acct_row(900, "z", 10, 20, 30, acct_year=2023, base=1675000000, logged_at=day(1))]
    late = [acct_row(901, "c", 50, 60, 70_000, acct_year=2024, logged_at=day(9))]
    queues = queue_frame(spark, [(1, "q", "shared", "shared")])
    legacy = spark.createDataFrame([(2019, "OMP q", None, None, 50, "Mar", "2019", "4", 7, 4),
                                    (2022, "OMP q", None, None, 50, "Mar", "2024", "4", 8, 4)], NO_LEGACY)
    root = f"{scratch_dir}/w"
    full = lambda records, q=queues: sorted(map(str, publish.published_waits(acct_frame(spark, records), q, legacy).collect()))
    logged_by = lambda n: [r for r in rows if r[-1] <= day(n)]
    steps = [(logged_by(4), queues), (logged_by(7), queues), (rows, queues), (rows + late, queues), (rows + late, queues),
             (rows + late, queue_frame(spark, [(1, "q", "buyin", "shared")])),
             (rows + late + [acct_row(902, "a", 5, 6, 7, acct_year=2019, base=1550000000, logged_at=day(9))], queues)]
    for records, own_queues in steps:
        table = refresh.refresh_new_records(spark, acct_frame(spark, records), own_queues, legacy, root)
        assert sorted(map(str, table.collect())) == full(records, own_queues)
    second, fourth = (versions.read_version(spark, root, n).folders for n in (2, 4))
    assert second["2023"] == fourth["2023"] and second["2024"] != fourth["2024"]


def test_every_month_of_the_log_is_a_version(spark, scratch_dir):
    rng = random.Random(8)
    log = lambda month: datetime.datetime(2024, month, 9, tzinfo=datetime.timezone.utc)
    rows = []
    for i in range(260):
        submit = rng.randrange(0, 60_000)
        start = submit + rng.choice([-5, 0, 40, 2000])
        end = (start + rng.randrange(-100, 5000)) // 300 * 300
        rows.append(acct_row(i % 250, rng.choice("aab"), submit, start, end, options=None, acct_year=2024, logged_at=log(rng.choice([2, 2, 2, 3, 4, 7]))))
    rows += rows[:20] + [r[:-1] + (log(5),) for r in rows[20:60]]  # made-up copies, some logged again later
    rows.append(acct_row(999, "b", 50, 60, 70, acct_year=2019, base=1550000000, logged_at=log(4)))
    legacy = spark.createDataFrame([(2019, "OMP q", None, None, 50, "Mar", "2019", "4", 7, 4), (2020, "x", None, None, 5, None, "2020", None, 8, 4)], NO_LEGACY)
    queues = queue_frame(spark, [(1, "q", "shared", "shared")])
    changes = replay.publish_log_versions(spark, acct_frame(spark, rows), queues, legacy, f"{scratch_dir}/w").collect()
    assert {r.change for r in changes} == {"added", "removed"} and min(r.copies for r in changes) == 1
    months, table = [2, 3, 4, 5, 7], Counter()
    assert versions.version_numbers(spark, f"{scratch_dir}/w") == list(range(1, len(months) + 1))
    for number, month in enumerate(months, 1):
        known = acct_frame(spark, [r for r in rows if r[-1] <= log(month)])
        expected = Counter(map(tuple, publish.published_waits(known, queues, legacy).collect()))
        assert Counter(map(tuple, publish.read_published(spark, f"{scratch_dir}/w", number).collect())) == expected
        for r in changes:
            if r.version == datetime.date(2024, month, 1):
                table[tuple(r)[3:]] += r.copies if r.change == "added" else -r.copies
        assert +table == expected and min(table.values()) >= 0


def test_lifetimes_sort_the_log_once(spark, capsys):
    replay.first_job_lifetimes(acct_frame(spark, [acct_row(1, "a", 0, 10, 20), acct_row(2, "a", 5, 10, 20)])).explain()
    assert "Window" not in capsys.readouterr().out  # only the stored candidates needed one
