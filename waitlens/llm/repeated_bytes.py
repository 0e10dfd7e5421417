"""Removal of long byte strings that occur more than once, by distributed prefix doubling.

Positions are ranked by the text that starts there. Spark groups them by a first, short rank and
drops what is unique; the strings that are left are reranked by pairs of ranks at growing offsets
until they are unique or as long as the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waitlens.llm import hashing
from waitlens.llm.anchors import BYTES, Contexts, attach_spans, covered, repeated_spans
from waitlens.llm.frames import as_bytes, free_name, with_arrow_column

WINDOW_BYTES = 200
ANCHOR_BYTES = 32
CUT = "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>"


def _pair_ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dense ranks of pairs of ranks; pairs with a unique part (-1) and pairs seen once get -1."""
    ranks = np.full(len(first), -1)
    open_ = np.flatnonzero((first >= 0) & (second >= 0))
    _, inverse, counts = np.unique(first[open_] * (second.max(initial=0) + 1) + second[open_],
                                   return_inverse=True, return_counts=True)
    ranks[open_] = np.where(counts[inverse] > 1, inverse, -1)
    return ranks


def _repeated_by_doubling(contexts: Contexts, window: int, starts: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Windows that occur more than once in their anchor group, by doubling the compared length."""
    length = max(1, window // 4)
    hashes = hashing.mix(hashing.fixed_hashes(hashing.running_sums(contexts.symbols), length))
    owner = np.repeat(contexts.groups, np.diff(contexts.offsets))[:len(hashes)].astype(np.uint64)
    _, inverse, counts = np.unique(hashes + owner, return_inverse=True, return_counts=True)
    ranks = np.where(counts[inverse] > 1, inverse, -1)
    while 2 * length < window:
        ranks = _pair_ranks(ranks[:-length], ranks[length:])
        length *= 2
    # The last pairs are taken only where a window starts: other strings may cross two blocks.
    ranks = _pair_ranks(ranks[starts], ranks[starts + window - length])
    # Blocks that stand for several equal ones repeat as a whole already and need no mark here.
    return np.flatnonzero((ranks >= 0) & (contexts.copies[block] == 1))


def cut_repeated_bytes(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       window: int = WINDOW_BYTES) -> tuple[DataFrame, str]:
    """Every row with a struct (n_bytes, n_removed, n_spans, kept) in a new column, whose name is returned too.

    A byte of the UTF-8 text is removed if a string of `window` bytes that covers it also starts
    anywhere else, in the same text or another. Strings are judged on the input and never cross
    texts. `kept` joins the other bytes; a cut may fall inside a character, hence the binary type.
    A null text is empty. Equal rows count as two places. Rows without an id are left whole and
    not compared. Other columns pass through unchanged.
    """
    spans = repeated_spans(documents, id_column, text_column, BYTES, window, min(ANCHOR_BYTES, window),
                           lambda copies, first, doc: copies > 1, lambda first, doc: first == doc,
                           _repeated_by_doubling, lambda seen, copies, first, doc: (seen > 1) & (copies == 1))
    rows, name = attach_spans(documents, id_column, text_column, spans)

    def cut(batch: pa.RecordBatch) -> pa.Array:
        out = []
        for text, found in zip(as_bytes(batch[text_column]), batch[name].to_pylist()):
            gone = covered(len(text), found) if found else np.zeros(0, dtype=bool)
            kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes() if found else text
            runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            out.append({"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": runs, "kept": kept})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                        ("kept", pa.binary())]))

    result = free_name(rows, "_cut")
    return with_arrow_column(rows, result, CUT, cut).drop(name), result
