"""Drawing the documents that look most like a target collection.

A document's features are its runs of consecutive words, hashed into buckets. Each bucket has a gain,
the logarithm of how much more common it is in the target than in the documents; a document's weight
sums the gains of its features. A seeded Gumbel value per document turns the highest scores into a
sample without replacement whose odds follow the weights.

The lowest drawn score is found by weighted medians of medians: each partition gives the median of
what is left in it, their median weighted by the rows left splits the table, and the side that can't
hold the cut goes. No table is sorted but that of the drawn documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlens.llm.frames import as_bytes, free_name, with_arrow_column
from waitlens.llm.running_totals import with_running_total
from waitlens.session import stored

#: A word in UTF-8: digits, lower-case letters and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WORDS_AT_ONCE = 200_000
#: What is left is written anew once it has shrunk by this factor.
SHRINK = 8


def feature_buckets(text: bytes, longest_run: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(words, buckets of the features that end in them) for each stretch of a text; A-Z count as a-z."""
    found = WORD.finditer(text.lower())
    words: list[bytes] = []
    while fresh := [m[0] for m in islice(found, WORDS_AT_ONCE)]:
        words = words[len(words) - min(len(words), longest_run - 1):]
        carried = len(words)
        words += fresh
        hashes = [zlib.crc32(word) for word in fresh]
        for run in range(2, longest_run + 1):
            ends = range(max(carried, run - 1) + 1, len(words) + 1)
            hashes += [zlib.crc32(b" ".join(words[end - run:end])) for end in ends]
        yield len(fresh), np.array(hashes, dtype=np.int64) % buckets


def bucket_counts(documents: DataFrame, text_column: str, longest_run: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                for _, found in feature_buckets(text, longest_run, buckets):
                    counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "features"])

    totals = np.zeros(buckets, dtype=np.int64)
    parts = documents.select(text_column).mapInArrow(count, "bucket long, features long")
    for row in parts.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        totals[row.bucket] = row.features
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's smoothed share of the target over that of the source, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def _medians(keys: DataFrame, cut: Column | None) -> list[tuple[bool, tuple, int]]:
    """Per partition and side of the cut, whether the side is the earlier one, a median key and the rows.

    The median is that of the medians of the partition's batches, weighted by their rows.
    """
    names = keys.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bool, list[dict]] = {}
        for batch in batches:
            for side in (True, False):
                rows = batch.filter(pc.equal(batch.column("early"), side))
                if rows.num_rows:
                    order = pc.sort_indices(rows, sort_keys=[(x, "ascending") for x in names])
                    middle = rows.take(order[(rows.num_rows - 1) // 2:][:1]).to_pylist()[0]
                    found.setdefault(side, []).append(middle | {"rows": rows.num_rows})
        for medians in found.values():
            key, rows = weighted_median([(tuple(x[n] for n in names), x["rows"]) for x in medians])
            yield pa.RecordBatch.from_pylist([dict(zip(names, key)) | {"early": medians[0]["early"], "rows": rows}], schema)

    sided = keys.withColumn("early", F.lit(True) if cut is None else cut)
    schema = pa.schema([*((n, pa.int64()) for n in names), ("early", pa.bool_()), ("rows", pa.int64())])
    kind = ", ".join(f"{n} long" for n in names) + ", early boolean, rows long"
    return [(x.early, tuple(x[n] for n in names), x.rows) for x in sided.mapInArrow(run, kind).collect()]


def weighted_median(keys: list[tuple[tuple, int]]) -> tuple[tuple, int]:
    """The key that half of all rows reach, and their number."""
    total, reached = sum(rows for _, rows in keys), 0
    for key, rows in sorted(keys):
        reached += rows
        if 2 * reached >= total:
            break
    return key, total


def key_at(keys: DataFrame, wanted: int) -> tuple:
    """The key that stands at place `wanted` (from 1) among all rows in ascending order.

    All columns are longs without nulls, and no two rows are equal. Every turn splits what is left at
    the weighted median of the partitions' medians, so that at least an eighth of it goes.
    """
    medians = _medians(keys, None)
    written = left = sum(rows for *_, rows in medians)
    while left > 1:
        cut, _ = weighted_median([(key, rows) for _, key, rows in medians])
        early = F.struct(*keys.columns) <= key_struct(keys.columns, cut)
        sides = _medians(keys, early)
        before = sum(rows for side, _, rows in sides if side)
        in_early = wanted <= before
        wanted -= 0 if in_early else before
        keys = keys.where(early if in_early else ~early)
        medians = [x for x in sides if x[0] == in_early]
        left = sum(rows for *_, rows in medians)
        if left * SHRINK < written:
            keys, written = stored(keys, "selection"), left
    return medians[0][1]


def key_struct(names: list[str], key: tuple) -> Column:
    """The key's values as a struct that compares with a struct of the columns."""
    return F.struct(*[F.lit(value).cast("long").alias(name) for name, value in zip(names, key)])


def rank_by_target(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest_run: int = 1,
                   buckets: int = 10_000, seed: int = 2024, id_column: str = "doc_id", text_column: str = "text",
                   with_text: bool = False) -> tuple[DataFrame, str]:
    """Score every document and draw `percent` of those with at least `least_words` words.

    Returns the rows and the name of their new struct column with n_words, n_features, weight, score
    and rank (1 for the highest score, null if not drawn). The text column is left out unless wanted,
    all others stay. Ids are whole numbers; equal scores go to the smaller id, and a null id comes
    first. Null and empty texts have no features and weigh 0. Repeated rows count apart.
    """
    gains = bucket_gains(bucket_counts(documents, text_column, longest_run, buckets),
                         bucket_counts(target, text_column, longest_run, buckets))

    def weigh(batch: pa.RecordBatch) -> pa.Array:
        found = []
        for text in as_bytes(batch.column(text_column)):
            parts = [(words, len(x), int(gains[x].sum())) for words, x in feature_buckets(text, longest_run, buckets)]
            found.append([sum(x) for x in zip(*parts)] or [0, 0, 0])
        return pa.StructArray.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in range(3)],
                                          ["n_words", "n_features", "weight"])

    name = free_name(documents, "resampling")
    rows = with_arrow_column(documents, name, "struct<n_words:long,n_features:long,weight:long>", weigh)
    if not with_text:
        rows = rows.drop(text_column)
    own = F.col(name)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = own["weight"] + F.floor(-1000 * F.log(-F.log(uniform)))
    key, negative = free_name(rows, "_key"), -score
    rows = stored(rows.withColumn(name, own.withField("score", score)).withColumn(key, F.struct(
        negative.alias("score"), F.coalesce(F.col(id_column).cast("long"), F.lit(-1 << 63)).alias("id"), own["n_features"].alias("features"),
        F.monotonically_increasing_id().alias("row"))), "scored-documents")

    long_enough = own["n_words"] >= least_words
    keys = rows.where(long_enough).select(f"{key}.*")
    wanted = keys.count() * percent // 100
    drawn = long_enough & (F.col(key) <= key_struct(keys.columns, key_at(keys, wanted))) if wanted else F.lit(False)
    place, one = free_name(rows, "_place"), free_name(rows, "_one")
    ranked = with_running_total(rows.where(drawn).withColumn(one, F.lit(1).cast("long")), place, one, [F.col(key)])
    ranked = ranked.withColumn(name, own.withField("rank", F.col(place) + 1))
    others = rows.where(~drawn).withColumn(name, own.withField("rank", F.lit(None).cast("long")))
    return ranked.select(rows.columns).union(others).drop(key), name


def draw_like_target(documents: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents with all their columns; options are those of `rank_by_target`."""
    rows, name = rank_by_target(documents, target, with_text=True, **options)
    return rows.where(F.col(name)["rank"].isNotNull()).select(documents.columns)
