"""Removal of long passages that earlier documents already have, by hashes of word windows.

Texts are cut into blocks by content. A block found whole in an earlier document is repeated as a
whole. Where blocks differ, at the ends of a copy, their windows of `window` words are looked up one
by one among the blocks of the same anchor. Words covered by a repeated window are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm import hashing
from waitlens.llm.anchors import WORDS, Contexts, attach_spans, covered, repeated_spans
from waitlens.llm.frames import as_bytes, free_name, with_arrow_column

WINDOW_WORDS = 50
ANCHOR_WORDS = 8
FACTORED = "struct<n_words:long,n_removed:long,kept:string>"


def _in_earlier_block(contexts: Contexts, window: int, starts: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Windows that start in a reference block of a smaller document of the same anchor group."""
    sums = hashing.running_sums(contexts.symbols)
    keys = hashing.mix(hashing.stretch_hashes(sums, starts, starts + window)) + contexts.groups[block].astype(np.uint64)
    _, inverse = np.unique(keys, return_inverse=True)
    earliest = np.full(inverse.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, inverse, contexts.docs[block])
    return np.flatnonzero(earliest[inverse] < contexts.docs[block])


def factor_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     window: int = WINDOW_WORDS) -> tuple[DataFrame, str]:
    """Every row with a struct (n_words, n_removed, kept) in a new column, whose name is returned too.

    A word is removed if a window of `window` words that covers it also starts in a document with
    a smaller id. Windows are judged on the input. `kept` joins the other words by one space. A
    null or empty text has no words. Rows with the same id do not remove each other's words; rows
    without an id are left whole and remove nothing. Other columns pass through unchanged.
    """
    spans = repeated_spans(documents, id_column, text_column, WORDS, window, min(ANCHOR_WORDS, window),
                           lambda copies, first, doc: first < doc, lambda first, doc: first == doc,
                           _in_earlier_block, lambda seen, copies, first, doc: first < doc)
    rows, name = attach_spans(documents, id_column, text_column, spans)

    def cut(batch: pa.RecordBatch) -> pa.Array:
        out = []
        for text, found in zip(as_bytes(batch[text_column]), batch[name].to_pylist()):
            words = text.split()
            if found:
                starts, ends = hashing.word_bounds(np.frombuffer(text, dtype=np.uint8))
                keep = np.flatnonzero(~covered(len(starts), found))
                kept = [text[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist())]
            else:
                kept = words
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    result = free_name(rows, "_factored")
    return with_arrow_column(rows, result, FACTORED, cut).drop(name), result


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """The documents without passages that an earlier document has; texts without any stay as they are."""
    rows, found = factor_documents(documents, id_column, text_column, window)
    text = F.when(F.col(found)["n_removed"] > 0, F.col(found)["kept"]).otherwise(F.col(text_column))
    return rows.withColumn(text_column, text).select(documents.columns)
