"""Mixing sources to target weights with whole copies of documents.

Every source gets a target in words, and every document an expected number of copies that adds up to
it. The whole part is taken for certain. What remains is an inclusion probability, and Pareto order
sampling decides it: documents are ranked by random odds divided by inclusion odds, and the first ones
are taken until the source's words are reached.

A few very long documents could miss that mark widely. Each source's long ones, whose number is
bounded, are therefore decided first, from the longest down, and what they take too much or leave
open changes how many of the shorter ones follow.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlens.llm.frames import as_bytes, free_name, with_arrow_column
from waitlens.llm.hashing import SPACES
from waitlens.llm.running_totals import with_running_total
from waitlens.session import stored

#: Documents above this share of their source's words are long. No source has more than its inverse of them.
LONG_SHARE = 0.001


def _count_words(batch: pa.RecordBatch, column: str) -> pa.Array:
    def count(text: bytes) -> int:
        inside = ~SPACES[np.frombuffer(text, np.uint8)]
        return int(inside[:1].sum() + np.count_nonzero(inside[1:] & ~inside[:-1]))
    return pa.array([count(text) for text in as_bytes(batch.column(column))], pa.int64())


def fill_levels(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Per group, the level at which the sum of least(most, level * share) over its rows is its total.

    `rows` have group, share and most; `totals` have group and total. What rows above their most leave
    over goes to the others by share, until none is above. Groups without any share get level 0.
    """
    levels = totals.withColumn("level", F.lit(0.0))
    while True:
        full = F.col("level") * F.col("share") >= F.col("most")
        sums = rows.join(levels, "group").groupBy("group").agg(
            F.first("total").alias("total"), F.first("level").alias("before"),
            F.sum(F.when(full, F.col("most")).otherwise(0.0)).alias("full"), F.sum(F.when(~full, F.col("share")).otherwise(0.0)).alias("open"))
        level = F.when(F.col("open") > 0, (F.col("total") - F.col("full")) / F.col("open")).otherwise(F.col("before"))
        sums = stored(sums.withColumn("level", F.greatest("before", level)), "fill-levels")
        levels = sums.select("group", "total", "level")
        if sums.where(F.col("level") > F.col("before") * (1 + 1e-12)).isEmpty():
            return levels.select("group", "level")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """Number and target of each source, given (source, source_size).

    Sources in code point order, null last, weigh `weights` in turn and share all words by weight.
    """
    one = sizes.withColumn("one", F.lit(1).cast("long"))
    numbered = with_running_total(one, "source_no", "one", [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int"))
    numbered = stored(numbered.select("source", "source_no", "source_size", weight.alias("share"), F.lit(0).alias("group"),
                                      (F.col("source_size") * float(most_copies)).alias("most")), "sources")
    level = fill_levels(numbered, numbered.groupBy("group").agg(F.sum("source_size").cast("double").alias("total")))
    return numbered.join(level, "group").withColumn("target", F.least("most", F.col("level") * F.col("share"))).select(
        "source", "source_no", "source_size", "target")


def choose_long(sizes: np.ndarray, chances: np.ndarray, lengths: np.ndarray, shorter_words: float, shorter_expected: float) -> dict[int, int]:
    """How many words to take of each length class of one source's long documents.

    Documents come with falling length class and in rank order within it. Each class takes the number
    of documents that brings the words taken so far nearest to those expected, as long as the shorter
    ones can still make up for the rest.
    """
    taken, expected = {}, sizes * chances
    left = expected.sum() + shorter_expected
    for length in sorted(set(lengths.tolist()), reverse=True):
        below = lengths < length
        after = left - np.r_[0, np.cumsum(sizes[lengths == length])]
        outside = np.maximum(-after, 0) + np.maximum(after - sizes[below].sum() - shorter_words, 0)
        distance = np.abs(after - expected[below].sum() - shorter_expected)
        best = np.lexsort([distance, np.round(outside)])[0]
        taken[length], left = round(left - after[best]), after[best]
    return taken


def mix_sources(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3, preference: Column | None = None,
                seed: int = 2024, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                with_text: bool = False) -> tuple[DataFrame, str]:
    """Decide how many copies of each document a mix takes.

    Returns the rows and the name of their new struct column with size (words), source_size, target
    and copies. No source's target and no document exceeds `most_copies` times its size.
    `preference`, a positive number per document, makes its copies more or less likely than others of
    the source; all count the same unless given. The text column is left out unless wanted, all others
    stay. Null texts have no words; a null source is a source of its own. Draws depend on the seed and
    the id alone, so repeated ids are drawn alike.
    """
    size = free_name(documents, "_size")
    rows = with_arrow_column(documents, size, "long", lambda batch: _count_words(batch, text_column))
    kept = [x for x in documents.columns if with_text or x != text_column]
    rows = stored(rows.select(F.struct(*kept).alias("row"), F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                              F.col(size).alias("size"), (F.lit(1.0) if preference is None else preference.cast("double")).alias("preference")),
                  "mixing-rows")
    sources = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies), "source-targets")
    rows = rows.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("source", "of")

    shares = rows.select(F.col("source_no").alias("group"), (F.col("size") * F.col("preference")).alias("share"),
                         (F.col("size") * float(most_copies)).alias("most"))
    levels = fill_levels(shares, sources.select(F.col("source_no").alias("group"), F.col("target").alias("total")))
    rows = rows.join(levels.withColumnRenamed("group", "source_no"), "source_no")
    expected = F.least(F.lit(float(most_copies)), F.col("level") * F.col("preference"))
    rows = rows.withColumn("whole", F.floor(expected + 1e-9)).withColumn("chance", F.greatest(F.lit(0.0), expected - F.col("whole")))

    uniform = (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = uniform / (1 - uniform) * (1 - F.col("chance")) / F.col("chance")
    is_long = F.col("size") > LONG_SHARE * F.col("source_size")
    length = F.when(is_long, F.floor(F.log2("size")) + 1).otherwise(0)
    open_ = rows.where("chance > 0").withColumn("odds", odds).withColumn("class", F.col("source_no") * 64 + length)
    ranked = stored(with_running_total(open_, "before", "size", [F.col("odds"), F.col("id"), F.col("size")], "class"), "ranked-documents")
    cuts = _class_cuts(ranked)
    # The document that crosses the mark is taken if most of it lies before.
    chosen = ranked.join(cuts, "class").withColumn("extra", (F.col("before") + F.col("size") / 2 <= F.col("words")).cast("int"))
    fields = ["row", "size", "source_size", "target"]
    all_rows = chosen.select(*fields, (F.col("whole") + F.col("extra")).alias("copies")).union(
        rows.where("chance = 0").select(*fields, F.col("whole").alias("copies")))
    name = free_name(documents, "mixing")
    return all_rows.select("row.*", F.struct("size", "source_size", "target", "copies").alias(name)), name


def _class_cuts(ranked: DataFrame) -> DataFrame:
    """(class, words): how many words of each length class to take, from its first document on."""
    short = F.col("class") % 64 == 0
    expected = F.col("size") * F.col("chance")
    source = F.floor(F.col("class") / 64).alias("source_no")
    sums = ranked.groupBy(source).agg(F.sum(expected).alias("expected"), F.sum(F.when(short, F.col("size")).otherwise(0)).alias("short_words"),
                                      F.sum(F.when(short, expected).otherwise(0.0)).alias("short_expected"))

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["class", "before"])
        taken = choose_long(group["size"].to_numpy(), group["chance"].to_numpy(), group["class"].to_numpy(),
                            group["short_words"].iloc[0], group["short_expected"].iloc[0])
        return pd.DataFrame({"class": taken.keys(), "words": [float(x) for x in taken.values()]})

    long_ones = ranked.where(~short).select(source, "class", "size", "chance", "before").join(sums, "source_no")
    long_cuts = stored(long_ones.groupBy("source_no").applyInPandas(choose, "class long, words double"), "long-documents")
    taken = long_cuts.groupBy(source).agg(F.sum("words").alias("taken"))
    short_cuts = sums.join(taken, "source_no", "left").select(
        (F.col("source_no") * 64).alias("class"), (F.col("expected") - F.coalesce("taken", F.lit(0.0))).alias("words"))
    return long_cuts.union(short_cuts)


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken; options are those of `mix_sources`."""
    rows, name = mix_sources(documents, with_text=True, **options)
    return rows.withColumn(name, F.explode(F.array_repeat(F.lit(0), F.col(name)["copies"].cast("int")))).select(documents.columns)
