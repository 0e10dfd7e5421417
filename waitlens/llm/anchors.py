"""Candidate search for long repeated stretches of text, shared by the exact deduplicators.

A window is `window` consecutive symbols (bytes or words). Its anchor is the least hash among the
shorter grams inside it, so equal windows have equal anchors wherever they stand. Consecutive
windows with one anchor form a block. Only blocks whose anchor occurs more than once can hold a
repeated window; all other text is settled after one count. Equal blocks (same anchor, same full
content) repeat as a whole. What is left are differing blocks under one anchor: where a copy
begins, ends or was edited. Each caller compares those window by window in its own way. Anchors with
too many differing blocks for one task have their windows grouped by hash in Spark instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens.llm import hashing
from waitlens.llm.frames import as_bytes, free_name
from waitlens.session import stored

#: Differing blocks under one anchor that one task compares; windows of larger groups are dealt by their hash.
GROUP_SHARE = 20_000
SPANS = "array<struct<start:int,end:int>>"
BLOCKS = "doc long, tag long, start int, windows int, anchor long, content long, again boolean"
CONTEXTS = "anchor long, content long, doc long, copies long, windows int, symbols binary"
WINDOWS = "anchor long, content long, doc long, copies long, at int, hash long"


@dataclass(frozen=True)
class Unit:
    """How a text becomes symbols: `codes` gives one array item per symbol, `spread` 64-bit hashes."""

    codes: Callable[[np.ndarray], np.ndarray]
    spread: Callable[[np.ndarray], np.ndarray]
    dtype: type


def _words(text: np.ndarray) -> np.ndarray:
    return hashing.word_codes(text, *hashing.word_bounds(text))


BYTES = Unit(lambda text: text, lambda codes: hashing.BYTE_CODES[codes], np.uint8)
WORDS = Unit(_words, lambda codes: codes, np.uint64)


@dataclass(frozen=True)
class Contexts:
    """Differing blocks of whole anchor groups; windows[i] windows start in block i."""

    symbols: np.ndarray
    offsets: np.ndarray
    windows: np.ndarray
    docs: np.ndarray
    copies: np.ndarray
    groups: np.ndarray

    def window_starts(self) -> tuple[np.ndarray, np.ndarray]:
        """For every window, the position of its first symbol and its block's index."""
        block = np.repeat(np.arange(len(self.windows)), self.windows)
        first = np.cumsum(self.windows) - self.windows
        return np.arange(len(block)) - first[block] + self.offsets[:-1][block], block


def find_blocks(symbols: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor and content hash of each block of one text.

    The last item tells whether windows of a block hold its anchor at different places: only
    then can a window repeat inside its own block.
    """
    sums = hashing.running_sums(symbols)
    grams = hashing.mix(hashing.fixed_hashes(sums, gram))
    anchors = hashing.sliding_minimum(grams, window - gram + 1)
    changes = anchors[1:] != anchors[:-1]
    starts = np.flatnonzero(np.concatenate([[True], changes]))
    passed = np.concatenate([[False], ~changes & (grams[:len(anchors) - 1] == anchors[1:])])
    counts = np.diff(np.append(starts, len(anchors)))
    content = hashing.stretch_hashes(sums, starts, starts + counts + window - 1)
    return starts, counts, anchors[starts], hashing.mix(content + counts.astype(np.uint64)), \
        np.logical_or.reduceat(passed, starts)


def _scan(unit: Unit, window: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, tag, text in zip(batch["doc"].to_pylist(), batch["tag"].to_pylist(),
                                      as_bytes(batch["text"])):
                codes = unit.codes(np.frombuffer(text, dtype=np.uint8))
                if len(codes) >= window:
                    starts, counts, anchors, content, again = find_blocks(unit.spread(codes), window, gram)
                    parts.append((np.full(len(starts), doc), np.full(len(starts), tag), starts.astype(np.int32),
                                  counts.astype(np.int32), anchors.view(np.int64), content.view(np.int64),
                                  again))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)],
                                                 ["doc", "tag", "start", "windows", "anchor", "content", "again"])
    return run


def _cut_contexts(unit: Unit, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, doc, wanted in zip(as_bytes(batch["text"]), batch["doc"].to_pylist(), batch["wanted"].to_pylist()):
                codes = unit.codes(np.frombuffer(text, dtype=np.uint8))
                for block in wanted:
                    start, windows = block.pop("start"), block["windows"]
                    symbols = codes[start:start + windows + window - 1].tobytes()
                    rows.append(block | {"doc": doc, "symbols": symbols})
                if len(rows) >= 5000:
                    yield pa.RecordBatch.from_pylist(rows, _context_schema())
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _context_schema())
    return run


def _hash_windows(unit: Unit, window: int):
    """One row per window of the wanted blocks: its place in the block and its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, doc, wanted in zip(as_bytes(batch["text"]), batch["doc"].to_pylist(), batch["wanted"].to_pylist()):
                sums = hashing.running_sums(unit.spread(unit.codes(np.frombuffer(text, dtype=np.uint8))))
                counts = np.array([x["windows"] for x in wanted])
                at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = at + np.repeat([x["start"] for x in wanted], counts)
                hashes = hashing.mix(hashing.stretch_hashes(sums, starts, starts + window))
                anchor, content, copies = (np.repeat([x[name] for x in wanted], counts) for name in ("anchor", "content", "copies"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchor, content, np.full(len(at), doc), copies, at.astype(np.int32), hashes.view(np.int64))],
                    ["anchor", "content", "doc", "copies", "at", "hash"])
    return run


def _repeated_by_hash(windows: DataFrame, repeated: Callable[[Column, Column, Column, Column], Column]) -> DataFrame:
    """Runs of repeated windows per block; no task gathers the windows of an anchor."""
    seen = windows.groupBy("anchor", "hash").agg(F.count("*").alias("seen"), F.min("doc").alias("first_doc")).where("seen > 1")
    found = windows.join(seen, ["anchor", "hash"]).where(repeated(*map(F.col, ("seen", "copies", "first_doc", "doc"))))
    place = F.row_number().over(Window.partitionBy("anchor", "content").orderBy("at"))
    return found.withColumn("run", F.col("at") - place).groupBy("anchor", "content", "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last")).drop("run")


def _context_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in CONTEXTS.split(", "))])


def _compare(unit: Unit, window: int, repeated: Callable[[Contexts, int, np.ndarray, np.ndarray], np.ndarray]):
    """Run `repeated` over whole anchor groups of a sorted partition."""
    def settle(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = {name: batch[name].to_numpy(zero_copy_only=False) for name in
                  ("anchor", "content", "doc", "copies", "windows")}
        codes = [np.frombuffer(x, dtype=unit.dtype) for x in batch["symbols"].to_pylist()]
        changes = np.diff(column["anchor"]) != 0
        contexts = Contexts(unit.spread(np.concatenate(codes)), np.concatenate([[0], np.cumsum([len(x) for x in codes])]),
                            column["windows"].astype(np.int64), column["doc"], column["copies"],
                            np.concatenate([[0], np.cumsum(changes)]))
        starts, block = contexts.window_starts()
        found = repeated(contexts, window, starts, block)
        block, at = block[found], starts[found] - contexts.offsets[block[found]]
        fresh = np.concatenate([[True], (np.diff(block) != 0) | (np.diff(at) != 1)])[:len(at)]
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(at))[:len(first)] - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(column["anchor"][block[first]]), pa.array(column["content"][block[first]]),
             pa.array(at[first].astype(np.int32)), pa.array(at[last].astype(np.int32))],
            ["anchor", "content", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch["anchor"].to_numpy()
            cut = int(np.argmax(anchors == anchors[-1]))
            if held and not cut and held[-1]["anchor"][-1] == batch["anchor"][0]:
                held.append(batch)
                continue
            whole = pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks().to_batches()
            held = [batch.slice(cut)]
            yield from (settle(x) for x in whole if x.num_rows)
        yield from (settle(x) for x in (pa.Table.from_batches(held).combine_chunks().to_batches() if held else []))
    return run


def repeated_spans(documents: DataFrame, id_column: str, text_column: str, unit: Unit, window: int, gram: int,
                   whole: Callable[[Column, Column, Column], Column], own: Callable[[Column, Column], Column],
                   repeated: Callable[[Contexts, int, np.ndarray, np.ndarray], np.ndarray],
                   repeated_window: Callable[[Column, Column, Column, Column], Column],
                   group_share: int = GROUP_SHARE) -> DataFrame:
    """Per text with repeated windows: doc, tag (hash of the text) and the spans they cover.

    `whole(copies, first_doc, doc)` says whether a block repeats as a whole, given how often its
    content occurs and the smallest id that has it. `repeated` picks the repeated windows of
    differing blocks; they hold for the occurrences that `own(first_doc, doc)` accepts. For anchors
    with more than `group_share` such blocks, `repeated_window(seen, copies, first_doc, doc)` decides
    the same from how often a window occurs, its block's copies, and the smallest id that has it.
    """
    texts = documents.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc"), F.xxhash64(text_column).alias("tag"), F.col(text_column).alias("text"))
    blocks = stored(texts.mapInArrow(_scan(unit, window, gram), BLOCKS), "blocks")
    shared = blocks.groupBy("anchor").agg(
        F.count("*").alias("seen"), F.bool_or("again").alias("again")).where("seen > 1 or again")
    candidates = stored(blocks.join(shared, "anchor", "left_semi"), "shared-blocks")
    classes = candidates.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.bool_or("again").alias("again"), F.min(F.struct("doc", "tag", "start", "windows")).alias("least"))
    classes = stored(classes, "block-classes")
    groups = stored(classes.groupBy("anchor").agg(
        F.count("*").alias("kinds"), F.bool_or("again").alias("again")).where("kinds > 1 or again").drop("again"), "anchor-groups")
    large = F.col("kinds") > group_share

    def texts_with(anchors: DataFrame) -> DataFrame:
        block = F.struct("anchor", "content", "copies", "least.start", "least.windows")
        wanted = classes.join(anchors.select("anchor"), "anchor").groupBy("least.doc", "least.tag").agg(F.collect_list(block).alias("wanted"))
        return texts.join(wanted, ["doc", "tag"])

    contexts = texts_with(groups.where(~large)).mapInArrow(_cut_contexts(unit, window), CONTEXTS)
    parts = (contexts.repartition("anchor").sortWithinPartitions("anchor", "doc")
             .mapInArrow(_compare(unit, window, repeated), "anchor long, content long, first int, last int"))
    if not groups.where(large).isEmpty():
        windows = stored(texts_with(groups.where(large)).mapInArrow(_hash_windows(unit, window), WINDOWS), "windows")
        parts = parts.unionByName(_repeated_by_hash(windows, repeated_window))
    partial = parts.groupBy("anchor", "content").agg(F.collect_list(F.struct("first", "last")).alias("parts"))
    verdicts = classes.join(partial, ["anchor", "content"], "left").select(
        "anchor", "content", "copies", F.col("least.doc").alias("first_doc"), "parts").where("copies > 1 or parts is not null")
    every = F.array(F.struct(F.lit(0).alias("first"), (F.col("windows") - 1).alias("last")))
    ranges = F.when(whole(F.col("copies"), F.col("first_doc"), F.col("doc")), every).when(
        own(F.col("first_doc"), F.col("doc")), F.col("parts"))
    spans = F.transform("ranges", lambda x: F.struct((F.col("start") + x["first"]).alias("start"),
                                                     (F.col("start") + x["last"] + window).alias("end")))
    return (candidates.join(verdicts, ["anchor", "content"]).withColumn("ranges", ranges).where("ranges is not null")
            .groupBy("doc", "tag").agg(F.flatten(F.collect_list(spans)).alias("spans")))


def attach_spans(documents: DataFrame, id_column: str, text_column: str, spans: DataFrame) -> tuple[DataFrame, str]:
    """Every row of the documents with its text's spans (null: none) in a column of a free name."""
    name, doc, tag = (free_name(documents, x) for x in ("_spans", "_doc", "_tag"))
    found = spans.select(F.col("doc").alias(doc), F.col("tag").alias(tag), F.col("spans").alias(name))
    keys = documents.withColumns({doc: F.col(id_column).cast("long"), tag: F.xxhash64(text_column)})
    return keys.join(found, [doc, tag], "left").drop(doc, tag), name


def covered(length: int, spans: list[dict] | None) -> np.ndarray:
    """Which of `length` symbols lie in any of the spans."""
    steps = np.zeros(length + 1, dtype=np.int64)
    for span in spans or ():
        steps[span["start"]] += 1
        steps[span["end"]] -= 1
    return np.cumsum(steps[:-1]) > 0
