"""Source mixes and target-like draws against plain versions. All rows are made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from waitlens.llm import resampling
from waitlens.llm.mixing import choose_long, mix_sources, mixed_documents
from waitlens.llm.queries import documents_like_benchmark, source_mix
from waitlens.llm.resampling import draw_like_target, key_at, rank_by_target
from waitlens.llm.running_totals import with_running_total


def made_up_documents(seed, count):
    rng = random.Random(seed)
    words = ["Wait", "queue,", "ünit", "node7", "re-run", "GPU", "and", "x"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 3, 25, 40, 90]))) for _ in range(count)]
    return texts + [None, "", " \n\t", "long " * 30_000, texts[4], texts[4]]


def test_running_totals_span_partitions_and_groups(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([5, 5, 5, -3, 8]), rng.randint(0, 9)) for i in range(3000)]
    frame = spark.createDataFrame(rows, "at long, kind long, words long").repartition(7).withColumn("_part", F.lit("own"))
    expected, sums = {}, Counter()
    for at, kind, words in rows:
        expected[at] = sums[kind]
        sums[kind] += words
    found = with_running_total(frame, "before", "words", [F.col("at")], "kind")
    assert found.columns == [*frame.columns, "before"]
    assert {r.at: r.before for r in found.collect()} == expected
    assert with_running_total(frame.limit(0), "before", "words", [F.col("at")]).count() == 0


def test_any_place_is_found_without_sorting(spark):
    rng = np.random.default_rng(2)
    rows = [(int(x), i) for i, x in enumerate(np.r_[rng.integers(-50, 50, 700), np.full(400, 7)])]
    keys = spark.createDataFrame(rows, "score long, row long").repartition(5)
    for place in (1, 2, 555, 1099, 1100):
        assert key_at(keys, place) == sorted(rows)[place - 1]


@pytest.mark.parametrize("run", [1, 3])
def test_draws_equal_a_plain_version(spark, run, monkeypatch):
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", 50)  # texts come in several stretches
    texts, target = made_up_documents(3, 150), ["GPU queue and node7", None, "ünit GPU GPU"]
    ids = [*range(len(texts) - 1), 4]  # the last text comes under an id that another has

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, run + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(x.encode()) % 100 for x in runs]

    own, sought = (Counter(b for text in part for b in features(text)[1]) for part in (texts, target))
    size, target_size = sum(own.values()) + 100, sum(sought.values()) + 100
    gain = [math.floor(1000 * math.log((sought[b] + 1) * size / ((own[b] + 1) * target_size))) for b in range(100)]
    expected = []
    for doc, text in zip(ids, texts):
        words, found = features(text)
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        expected.append([doc, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    enough = sorted((x for x in expected if x[1] >= 20), key=lambda x: (-x[4], x[0], x[2]))
    for place, row in enumerate(enough[:30 * len(enough) // 100], 1):
        row[5] = place

    documents = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").withColumn("resampling", F.lit("own"))
    benchmark = spark.createDataFrame([(x,) for x in target], "text string")
    options = {"percent": 30, "longest_run": run, "buckets": 100}
    rows, name = rank_by_target(documents, benchmark, **options)
    assert rows.columns == ["doc_id", "resampling", name]
    got = [[r.doc_id, *r[name]] for r in rows.collect()]
    in_order = lambda table: sorted(table, key=lambda x: [-1 if v is None else v for v in x])
    assert in_order(got) == in_order(expected)
    drawn = draw_like_target(documents, benchmark, **options)
    assert drawn.columns == documents.columns
    assert sorted(r.doc_id for r in drawn.collect()) == sorted(x[0] for x in expected if x[5])
    assert rank_by_target(documents.limit(0), benchmark)[0].count() == 0


def plain_targets(sizes, most):
    """Each source's target: shares by weight 1, 2, 3 in turn, with what is above `most` sizes dealt out again."""
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {x: i % 3 + 1 for i, x in enumerate(names)}
    full, target = set(), {}
    while True:
        left = sum(sizes.values()) - sum(most * sizes[x] for x in full)
        target = {x: most * sizes[x] if x in full else left * weight[x] / sum(weight[y] for y in names if y not in full) for x in names}
        above = {x for x in names if target[x] > most * sizes[x] * (1 + 1e-12)}
        if not above:
            return target
        full |= above


def made_up_sources(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("w" * rng.choice([1, 2, 30, 31, 200, 5000 if i % 50 == 0 else 60])), rng.choice(["b", "b", "b", "B", "ä", None]))
            for i in range(900)]
    rows += [(1000, None, "b"), (1001, "", "small"), (1002, "one two", "small"), (1003, "three", "tiny")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("mixing", F.lit(1))


def test_sources_come_near_their_targets(spark):
    rows, documents = made_up_sources(spark)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    mixed, name = mix_sources(documents)
    assert mixed.columns == ["doc_id", "source", "mixing", name]
    got = mixed.collect()
    assert sorted(r.doc_id for r in got) == sorted(x[0] for x in rows)
    targets, taken = plain_targets(sizes, 3), Counter()
    for r in got:
        mix = r[name]
        assert mix.size == len((dict((x[0], x[1]) for x in rows)[r.doc_id] or "").split())
        assert mix.source_size == sizes[r.source] and mix.target == pytest.approx(targets[r.source])
        assert 0 <= mix.copies <= 3
        taken[r.source] += mix.copies * mix.size
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(2, 0.002 * sizes[source]), source
    again = {r.doc_id: r[name] for r in mix_sources(documents.repartition(3))[0].collect()}
    assert again == {r.doc_id: r[name] for r in got}
    copies = Counter(r.doc_id for r in mixed_documents(documents).collect())
    assert copies == Counter({r.doc_id: r[name].copies for r in got if r[name].copies})


def test_preferred_documents_are_taken_more_often(spark):
    _, documents = made_up_sources(spark)
    rows, name = mix_sources(documents, preference=F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0))
    copies = rows.where("source = 'b'").groupBy(F.col("doc_id") % 2).agg(F.avg(F.col(name)["copies"])).collect()
    odd, even = (x[1] for x in sorted(copies, reverse=True))
    assert even > 2 * odd
    assert rows.agg(F.max(F.col(name)["copies"])).first()[0] <= 3
    assert mix_sources(documents.limit(0))[0].count() == 0


def test_long_documents_leave_what_shorter_ones_can_fill():
    # A giant beside 10 000 short words: 25 000 words can't do without it, 10 000 can't hold it.
    giant, length = np.array([20_000]), np.array([15])
    assert choose_long(giant, np.array([5 / 6]), length, 10_000, 10_000 * 5 / 6) == {15: 20_000}
    assert choose_long(giant, np.array([1 / 3]), length, 10_000, 10_000 / 3) == {15: 0}


def test_queries_return_every_document_once(spark, small_dir):
    ids = sorted(r.doc_id for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id").collect())
    mix = source_mix(spark, small_dir)
    assert mix.dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("source_size", "bigint"), ("target", "double"), ("taken", "bigint")]
    assert sorted(r.doc_id for r in mix.collect()) == ids
    drawn = documents_like_benchmark(spark, small_dir)
    assert drawn.dtypes == [(x, "bigint") for x in ("doc_id", "n_features", "weight", "score", "rank")]
    rows = drawn.collect()
    assert sorted(r.doc_id for r in rows) == ids
    ranks = sorted(r["rank"] for r in rows if r["rank"])
    assert ranks == list(range(1, sum(r.n_features >= 20 for r in rows) // 10 + 1))
