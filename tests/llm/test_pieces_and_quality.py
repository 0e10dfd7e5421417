"""Piece encoding, sampling without replacement and the quality classifier, on rows made up here."""

import random
from collections import Counter

import numpy as np
import sentencepiece

import corpus_pipeline
from waitlens.llm.pieces import Lattice, Vocabulary, decode_pieces, distinct_words, encode_pieces, encode_texts, piece_model
from waitlens.llm.quality import fit_quality_model, score_quality

ODD = ["", None, " ", "  two  blanks ", "tab\tline\n\n", "é漢字 🙂", "a" * 5000, "x " * 2000]


def test_encoding_equals_the_model_and_decodes_to_the_text(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(["the ", "in", "g ", " ", "ß", "\n", "Q"]) for _ in range(60)) for _ in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = piece_model()
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = encode_pieces(frame, model, samples=3).selectExpr("doc_id", "text", "pieces.ids ids", "pieces.samples samples")
    for r in decode_pieces(rows, model, "ids").collect():
        assert r.ids == tokenizer.encode(r.text or "")
        assert r.decoded == (r.text or "")
        assert len({tuple(x.ids) for x in r.samples}) == len(r.samples) <= 3
        assert all(0 < x.inclusion <= 1 and tokenizer.decode(x.ids) == r.text for x in r.samples)
    again = encode_pieces(frame.repartition(5), model, samples=3).selectExpr("doc_id", "text", "pieces.ids ids", "pieces.samples samples")
    assert sorted(map(str, again.collect())) == sorted(map(str, rows.collect()))
    assert encode_pieces(frame.limit(0), model).count() == 0


def test_samples_are_drawn_without_replacement_by_probability():
    vocabulary, count = Vocabulary(piece_model()), 4000
    rows = encode_texts([b"an a"] * count, list(range(count)), vocabulary, 2)
    chance = {tuple(x["ids"].tolist()): float(np.exp(x["log_probability"])) for row in rows for x in row["samples"]}
    assert abs(sum(chance.values()) - 1) < 0.01
    first, second = (Counter(tuple(row["samples"][i]["ids"].tolist()) for row in rows) for i in (0, 1))
    for path, p in chance.items():
        after = sum(q * p / (1 - q) for other, q in chance.items() if other != path)
        assert abs(first[path] / count - p) < 0.03 and abs(second[path] / count - after) < 0.03


def test_words_that_end_alike_share_their_arcs():
    vocabulary = Vocabulary(piece_model())
    texts = [b"nation station", b"", b"  station nation ration ", b"nation"]
    data, ends, words, bounds = distinct_words(texts)
    distinct = [data.tobytes()[a:b] for a, b in zip([0, *ends], ends)]
    assert [[distinct[i] for i in words[a:b]] for a, b in zip(bounds, bounds[1:])] == [
        [b" nation", b" station"], [], [b"   station", b" nation", b" ration", b" "], [b" nation"]]
    endings = {word[i:] for word in distinct for i in range(len(word))}
    lattice = Lattice.over(data, ends, vocabulary)
    assert len(lattice.place) == len(endings) < len(data) / 1.5
    pieces = set(vocabulary.pieces)
    assert len(lattice.start) == sum(ending[:i + 1] in pieces for ending in endings for i in range(len(ending)))


def test_quality_of_held_out_rows(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    rows = []
    for doc in range(600):
        words = [word() for _ in range(rng.randint(20, 80))]
        rows.append((doc, " ".join(words) if doc % 3 else " ".join(x.upper() + "!!" for x in words), int(doc % 3 > 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit_quality_model(frame, frame, frame.doc_id < 400, label_column="label")
    odd = spark.createDataFrame([(1000 + i, x, None) for i, x in enumerate(ODD)], "doc_id long, text string, label int")
    scored = score_quality(frame.union(odd), model).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 600 + len(ODD)
    held_out = [r for r in scored if 400 <= r.doc_id < 600]
    assert sum((r.score >= 0.5) == bool(r.label) for r in held_out) >= 0.97 * len(held_out)
    none = fit_quality_model(frame.limit(0), frame.limit(0), label_column="label")
    assert len({round(r.score, 3) for r in score_quality(odd, none).collect()}) >= 1


def test_pipeline_stages_keep_the_columns_of_documents(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == [*documents.columns, "pieces"]
    assert 0 < result.count() < documents.count()
    assert max(len(r.samples) for r in result.select("pieces.samples").collect()) == 2
