"""Exact-size reproducible samples per group, without collecting any group.

Equal rows are numbered, and each row gets a 64-bit hash of the seed, its content and its number; a group's sample is its k rows
with the smallest hashes (all rows when it has fewer). Hashes are uniform, so this draws
uniformly without replacement, and it depends only on the data and the seed, never on
partitioning. To find the k smallest per group without sorting whole groups, rows are first
counted per (group, hash bucket) using the top bits of the hash (partial aggregation); a
running sum over a group's at most 2^16 bucket counts tells which buckets are taken whole
and which single bucket is cut, and only that bucket's rows are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

BUCKET_BITS = 16


def sample_per_group(rows: DataFrame, group_cols: Sequence[str], k, seed: int,
                     hash_cols: Sequence[str] | None = None) -> DataFrame:
    """Exactly min(n, k) rows of each group of n rows; `k` is an int or a column expression."""
    group_cols = list(group_cols)
    hash_cols = list(hash_cols or rows.columns)
    k_col = F.lit(k) if isinstance(k, int) else k
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies")
    hashed = numbered.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in hash_cols], F.col("_copy")))
    hashed = hashed.withColumn("_b", F.shiftright(F.col("_h"), 64 - BUCKET_BITS))
    hashed = hashed.withColumn("_k", k_col)
    counts = hashed.groupBy(*group_cols, "_b", "_k").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_cum", F.sum("_c").over(running))
    counts = counts.withColumn("_before", F.col("_cum") - F.col("_c"))
    needed = (counts.where(F.col("_before") < F.col("_k"))
              .select(*group_cols, "_b",
                      F.when(F.col("_cum") <= F.col("_k"), F.lit(None).cast("long"))
                      .otherwise(F.col("_k") - F.col("_before")).alias("_take")))
    picked = hashed.join(needed, group_cols + ["_b"], "inner")
    whole = picked.where(F.col("_take").isNull())
    cut = picked.where(F.col("_take").isNotNull())
    order = Window.partitionBy(*group_cols, "_b").orderBy("_h", *hash_cols, "_copy")
    cut = cut.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= F.col("_take"))
    out_cols = rows.columns
    return whole.select(*out_cols).unionByName(cut.select(*out_cols))
