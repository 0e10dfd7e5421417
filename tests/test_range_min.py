"""Dyadic range minima against a direct scan, on random made-up points and intervals."""

from __future__ import annotations

import random

from waitlens.operators.range_min import block_minima, range_minimum


def test_range_minimum_matches_scan(spark):
    rng = random.Random(11)
    points = [(rng.choice("ab"), rng.randrange(0, 3_000_000), rng.randrange(1000)) for _ in range(600)]
    probes = []
    for i in range(300):
        a = rng.randrange(0, 3_000_000)
        b = a + rng.choice([0, 1, 59, 3600, 86400, 2_000_000])
        probes.append((i, rng.choice("ab"), a, b))
    pdf = spark.createDataFrame(points, "k string, t long, v long")
    qdf = spark.createDataFrame(probes, "id long, k string, lo long, hi long")
    got = {r["id"]: r["range_min"] for r in range_minimum(qdf, pdf, ["k"], ["id", "k"], "lo", "hi", "t", "v").collect()}
    for i, k, a, b in probes:
        inside = [v for kk, t, v in points if kk == k and a <= t <= b]
        assert got[i] == (min(inside) if inside else None), (i, a, b)


def test_points_enter_few_blocks(spark):
    points = spark.createDataFrame([("a", 1_700_000_000, 1)], "k string, t long, v long")
    assert block_minima(points, ["k"], "t", "v").count() <= 5
