"""Finding and removing text of evaluation benchmarks in training documents.

Words are runs of digits, letters a-z (after lower-casing A-Z) and characters beyond ASCII. Every
ten consecutive words of a benchmark item are a window; a shorter item is one window. The windows
travel to the tasks as a hash set of bounded size, and each hit is verified word by word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm import hashing
from waitlens.llm.anchors import covered
from waitlens.llm.frames import as_bytes, free_name, with_arrow_column
from waitlens.session import stored

WINDOW_WORDS = 10
#: Benchmark text whose windows are sent to the tasks at once; more text takes more passes.
PART_BYTES = 8 << 20
LEAKS = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<start:int,end:int>>>"
LEAKS_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                         ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
WORD_TABLE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
ONLY_SPACE = np.arange(256) == 32


@dataclass
class Windows:
    """Benchmark windows by their words, with a bit filter over their hashes for each length."""

    items: dict[bytes, set[str]] = field(default_factory=lambda: defaultdict(set))
    filters: dict[int, np.ndarray] = field(default_factory=dict)

    def spans(self, text: bytes) -> tuple[int, list[dict], set[str]]:
        """The number of words, and the windows that occur with their items."""
        raw = np.frombuffer(text, dtype=np.uint8)
        starts, ends = hashing.word_bounds(raw, ONLY_SPACE)
        found, items = [], set()
        if self.filters and len(starts) >= min(self.filters):
            sums = hashing.running_sums(hashing.word_codes(raw, starts, ends))
            for length, bits in self.filters.items():
                hashes = hashing.mix(hashing.fixed_hashes(sums, length))
                for at in np.flatnonzero(bits[hashes & np.uint64(len(bits) - 1)]).tolist():
                    window = b" ".join(text[starts[at]:ends[at + length - 1]].split())
                    if window in self.items:
                        found.append({"start": at, "end": at + length})
                        items |= self.items[window]
        return len(starts), found, items


def build_windows(items: list[tuple[str | None, bytes]], window: int) -> Windows:
    """The windows of the given (item id, text) pairs."""
    result, lengths = Windows(), defaultdict(set)
    for item, text in items:
        words = text.translate(WORD_TABLE).split()
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            key = b" ".join(words[at:at + length])
            lengths[length].add(key)
            result.items[key] |= {item} if item is not None else set()
    for length, keys in lengths.items():
        bits = np.zeros(1 << max(20, math.ceil(math.log2(16 * len(keys)))), dtype=bool)
        for key in keys:
            raw = np.frombuffer(key, dtype=np.uint8)
            sums = hashing.running_sums(hashing.word_codes(raw, *hashing.word_bounds(raw, ONLY_SPACE)))
            bits[hashing.mix(hashing.fixed_hashes(sums, length)) & np.uint64(len(bits) - 1)] = True
        result.filters[length] = bits
    result.items = dict(result.items)
    return result


def find_leaks(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text", window: int = WINDOW_WORDS,
               part_bytes: int = PART_BYTES) -> tuple[DataFrame, str]:
    """Every row with a struct (n_words, n_hit, items, spans) in a new column, whose name is returned too.

    A word is hit if it lies in any occurrence of a window. `items` are the ids of the items with
    occurring windows, as strings; an item without an id hits words but is not listed. `spans` are
    word positions. Null and empty texts have no words, items without words no windows. Repeated
    rows are judged alike. A benchmark above `part_bytes` is searched in as many passes.
    """
    items = benchmark.where(F.col(item_text_column).isNotNull()).select(
        F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / part_bytes))
    rows, previous = documents, None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        windows = documents.sparkSession.sparkContext.broadcast(build_windows([(x.item, bytes(x.text)) for x in own], window))

        def search(batch: pa.RecordBatch, windows=windows, previous=previous) -> pa.Array:
            out = []
            before = batch[previous].to_pylist() if previous else [None] * batch.num_rows
            for text, old in zip(as_bytes(batch[text_column]), before):
                words, spans, found = windows.value.spans(text.translate(WORD_TABLE))
                spans += old["spans"] if old else []
                out.append({"n_words": words, "n_hit": int(covered(words, spans).sum()) if spans else 0,
                            "items": sorted(found | set(old["items"] if old else ())), "spans": spans})
            return pa.array(out, LEAKS_ARROW)

        name = free_name(rows, "_leaks")
        rows = with_arrow_column(rows, name, LEAKS, search)
        rows = rows.drop(previous) if previous else rows
        rows = stored(rows, "leaks") if part < parts - 1 else rows
        previous = name
    return rows, previous


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                        **options) -> DataFrame:
    """The documents without those in which any benchmark window occurs; columns stay as they are."""
    rows, leaks = find_leaks(documents, benchmark, text_column, **options)
    return rows.where(F.col(leaks)["n_hit"] == 0).select(documents.columns)
