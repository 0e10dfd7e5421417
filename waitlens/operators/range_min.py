"""Range minima over a time axis, without pairing rows.

For probes asking "the minimum of `value` over the points of my key whose time lies in
[a, b]", time is cut into blocks of 1, 64, 64^2, ... seconds, each block lying in one of the next
size. Only at its two ends does an interval cover a larger block in part, so per size it needs some
of the at most 64 blocks in two larger ones; the blocks between come from the next size. Points are
aggregated once per (key, size, block) with partial aggregation, and each probe joins at most two
groups of blocks per size. Work grows linearly with points and probes, and a key holding a third of
all points is spread over its blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

BITS = 6
# Blocks of the largest size, half a year, are one group per key.
LEVELS = range(0, 4 * BITS + 1, BITS)


def _group(block: Column, level: int) -> Column:
    """The larger block that a block of this level lies in."""
    return F.lit(0).cast("long") if level == LEVELS[-1] else F.shiftright(block, BITS)


def cover_groups(a: Column, b: Column) -> Column:
    """Array of (level, group, first, last): in these groups, the blocks from `first` to `last` have
    exactly the times [a, b] as their union (a, b >= 0). Blocks may overlap."""
    def at(level: int) -> Column:
        first, last = F.shiftright(a + F.lit((1 << level) - 1), level), F.shiftright(b + F.lit(1), level) - 1
        groups = F.when(first <= last, F.array_distinct(F.array(_group(first, level), _group(last, level))))
        return F.transform(F.coalesce(groups, F.array().cast("array<long>")), lambda group: F.struct(
            F.lit(level).alias("level"), group.alias("group"), first.alias("first"), last.alias("last")))

    return F.concat(*map(at, LEVELS))


def block_minima(points: DataFrame, key_cols: Sequence[str], time: str, value: str) -> DataFrame:
    """Minimum of `value` per (key, level, group, block) over all levels."""
    blocks = F.array(*[F.struct(F.lit(level).alias("level"), _group(F.shiftright(F.col(time), level), level).alias("group"),
                                F.shiftright(F.col(time), level).alias("block")) for level in LEVELS])
    return (points.select(*key_cols, value, F.inline(blocks))
            .groupBy(*key_cols, "level", "group", "block").agg(F.min(value).alias("_min")))


def range_minimum(probes: DataFrame, points: DataFrame, key_cols: Sequence[str], probe_key: Sequence[str],
                  lo: str, hi: str, time: str, value: str) -> DataFrame:
    """(probe_key columns, range_min) for every probe; range_min is null when no point of the key
    lies in [lo, hi]. The probes are read twice."""
    key_cols = list(key_cols)
    probe_key = list(probe_key)
    minima = block_minima(points, key_cols, time, value)
    asked = F.struct(*probe_key).alias("_probe")
    wanted = probes.where(F.col(lo) <= F.col(hi)).select(asked, *key_cols, F.inline(cover_groups(F.col(lo), F.col(hi))))
    found = wanted.join(minima, key_cols + ["level", "group"]).where(F.col("block").between(F.col("first"), F.col("last")))
    every = probes.select(asked, F.lit(None).cast(points.schema[value].dataType).alias("_min"))
    return found.select("_probe", "_min").unionByName(every).groupBy("_probe").agg(F.min("_min").alias("range_min")).select("_probe.*", "range_min")
