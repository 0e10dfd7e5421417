"""Exact deduplicators against brute force on small texts made up for these tests."""

import random

import pytest

from waitlens.llm import anchors, passages, repeated_bytes
from waitlens.llm.passages import factor_documents, remove_repeated_passages
from waitlens.llm.repeated_bytes import cut_repeated_bytes

SCHEMA = "doc_id long, text string, n_removed int"


def made_up_rows(seed: int, joiner: str):
    """Texts over few symbols with shared stretches, copies, odd and empty rows."""
    rng = random.Random(seed)
    shared = [joiner.join(rng.choice("abcdé") for _ in range(rng.randint(5, 30))) for _ in range(6)]
    rows = []
    for doc in range(60):
        parts = []
        for _ in range(rng.randint(0, 6)):
            parts.append(rng.choice(shared) if rng.random() < 0.4
                         else joiner.join(rng.choice("abcdefghé") for _ in range(rng.randint(1, 20))))
        rows.append((doc * 3, joiner.join(parts), doc))
    rows += [(500, rows[5][1], 1), (501, rows[5][1], 1), (502, None, None), (503, "", 0), (504, joiner.join("a" * 90), 0),
             (505, joiner.join("ab" * 40), 0), (506, " \t\n", 0)]
    rng.shuffle(rows)
    return rows


def brute_force_words(rows, window):
    words = {doc: (text or "").encode().split() for doc, text, _ in rows}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][i:i + window]), doc)
    out = {}
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i:i + window])] < doc:
                gone.update(range(i, i + window))
        out[doc] = (len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode())
    return out


def brute_force_bytes(rows, window):
    texts = {doc: (text or "").encode() for doc, text, _ in rows}
    seen = {}
    for text in texts.values():
        for i in range(len(text) - window + 1):
            seen[text[i:i + window]] = seen.get(text[i:i + window], 0) + 1
    out = {}
    for doc, text in texts.items():
        gone = [False] * len(text)
        for i in range(len(text) - window + 1):
            if seen[text[i:i + window]] > 1:
                gone[i:i + window] = [True] * window
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g))
    return out


@pytest.mark.parametrize("seed,window", [(1, 12), (2, 9), (3, 20)])
def test_repeated_passages_equal_brute_force(spark, seed, window):
    rows = made_up_rows(seed, " ")
    frame, name = factor_documents(spark.createDataFrame(rows, SCHEMA), window=window)
    got = {r.doc_id: tuple(r[name]) for r in frame.collect()}
    assert got == brute_force_words(rows, window)


@pytest.mark.parametrize("seed,window", [(1, 12), (2, 40), (3, 17)])
def test_repeated_bytes_equal_brute_force(spark, seed, window):
    rows = made_up_rows(seed, "")
    frame, name = cut_repeated_bytes(spark.createDataFrame(rows, SCHEMA), window=window)
    got = {r.doc_id: tuple(map(lambda x: bytes(x) if isinstance(x, bytearray) else x, r[name])) for r in frame.collect()}
    assert got == brute_force_bytes(rows, window)


def test_large_anchor_groups_are_split_without_changing_the_result(spark, monkeypatch):
    rows = made_up_rows(4, "")
    monkeypatch.setattr(anchors.repeated_spans, "__defaults__", (2,))
    frame, name = cut_repeated_bytes(spark.createDataFrame(rows, SCHEMA), window=16)
    got = {r.doc_id: r[name].n_removed for r in frame.collect()}
    assert got == {doc: x[1] for doc, x in brute_force_bytes(rows, 16).items()}


def in_small_groups(compare, most):
    """`compare`, failing when one task is given more than `most` blocks of an anchor."""
    def checked(contexts, window, starts, block):
        sizes = {}
        for group in contexts.groups.tolist():
            sizes[group] = sizes.get(group, 0) + 1
        if max(sizes.values()) > most:
            raise ValueError("one task holds a whole large group")
        return compare(contexts, window, starts, block)
    return checked


def test_no_task_holds_all_blocks_of_a_large_anchor_group(spark, monkeypatch):
    monkeypatch.setattr(anchors.repeated_spans, "__defaults__", (2,))
    monkeypatch.setattr(repeated_bytes, "_repeated_by_doubling", in_small_groups(repeated_bytes._repeated_by_doubling, 2))
    monkeypatch.setattr(passages, "_in_earlier_block", in_small_groups(passages._in_earlier_block, 2))
    rows = made_up_rows(5, "")
    frame, name = cut_repeated_bytes(spark.createDataFrame(rows, SCHEMA), window=16)
    assert {r.doc_id: r[name].n_removed for r in frame.collect()} == {doc: x[1] for doc, x in brute_force_bytes(rows, 16).items()}
    rows = made_up_rows(6, " ")
    frame, name = factor_documents(spark.createDataFrame(rows, SCHEMA), window=12)
    assert {r.doc_id: tuple(r[name]) for r in frame.collect()} == brute_force_words(rows, 12)


def test_unrepeated_texts_and_other_columns_stay_as_they_are(spark):
    rows = [(1, "one  two\nthree", 7), (1, "one  two\nthree", 7), (None, "no id", 8), (2, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    kept = remove_repeated_passages(frame, window=3)
    assert kept.columns == frame.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, frame.collect()))
    assert remove_repeated_passages(frame.limit(0)).count() == 0
    assert cut_repeated_bytes(frame.limit(0))[0].count() == 0
