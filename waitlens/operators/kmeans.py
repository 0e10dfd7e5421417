"""Lloyd's k-means over a small feature table, with given initial centres.

The feature table has one row per entity (here, per queue), so it is bounded by the number
of entities, not by the fact table. Each iteration is one Spark aggregation; only the k
centres (a few numbers) travel to the driver between iterations, as in MLlib's k-means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _nearest(centres: list[tuple[float, float]], x: Column, y: Column) -> Column:
    """Index of the nearest centre (Euclidean), ties going to the earlier centre."""
    best = F.lit(0)
    best_d = (x - F.lit(centres[0][0])) ** 2 + (y - F.lit(centres[0][1])) ** 2
    for i, (cx, cy) in enumerate(centres[1:], start=1):
        d = (x - F.lit(cx)) ** 2 + (y - F.lit(cy)) ** 2
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(d, best_d)
    return best


def lloyd(features: DataFrame, key: str, x: str, y: str, centres: list[tuple[float, float]]) -> tuple[DataFrame, list[tuple[float, float]]]:
    """Iterate assignment and mean updates until no assignment changes.

    The features are read once per iteration, so they should come from a stored table.

    Returns the features with an `_assign` column and the final centres; a centre without
    members stays where it is.
    """
    assigned = features.withColumn("_assign", _nearest(centres, F.col(x), F.col(y)))
    while True:
        means = {r["_assign"]: (r["mx"], r["my"]) for r in
                 assigned.groupBy("_assign").agg(F.avg(x).alias("mx"), F.avg(y).alias("my")).collect()}
        centres = [means.get(i, c) for i, c in enumerate(centres)]
        current = features.withColumn("_assign", _nearest(centres, F.col(x), F.col(y)))
        changed = (assigned.select(key, F.col("_assign").alias("_old")).join(current, key)
                   .where(F.col("_old") != F.col("_assign")).limit(1).count())
        assigned = current
        if changed == 0:
            return assigned, centres
