"""One function per query over the text tables; each takes (spark, folder) with the tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.decontaminate import find_leaks
from waitlens.llm.embedding_links import link_embeddings
from waitlens.llm.kd_shards import assign_shards
from waitlens.llm.mixing import mix_sources
from waitlens.llm.passages import factor_documents
from waitlens.llm.pieces import decode_pieces, encode_pieces, piece_model
from waitlens.llm.quality import GOOD_SCORE, fit_quality_model, score_quality
from waitlens.llm.repeated_bytes import cut_repeated_bytes
from waitlens.llm.resampling import rank_by_target
from waitlens.llm.simhash import near_duplicates
from waitlens.llm.url_rules import judge_urls
from waitlens.llm.whitening import fit_whitening, whiten

BLOCKED_URLS = ["net/", "example.com/de/"]
ALLOWED_URLS = ["example.net/en/", "org/fr/"]
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold text of benchmark items, how much of it and of which items."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    rows, name = find_leaks(documents, _table(spark, folder, "benchmark"))
    leaks = F.col(name)
    return rows.select("doc_id", leaks["n_words"].alias("n_words"), leaks["n_hit"].alias("n_hit"),
                       F.size(leaks["items"]).cast("long").alias("n_items"),
                       F.sha2(F.array_join(leaks["items"], ","), 256).alias("items_sha256"),
                       (leaks["n_hit"] > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near duplicates."""
    groups = near_duplicates(_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """How many near duplicates each embedding has, its group, and whether it stays as the group's first."""
    links = link_embeddings(_table(spark, folder, "embeddings"))
    return links.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages that earlier documents have, and what is left."""
    rows, name = factor_documents(_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", F.col(name)["n_words"].alias("n_words"), F.col(name)["n_removed"].alias("n_removed"),
                       F.sha2(F.col(name)["kept"], 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page's URL."""
    rows, name = judge_urls(_table(spark, folder, "pages").select("page_id", "url"), BLOCKED_URLS, ALLOWED_URLS)
    return rows.select("page_id", f"{name}.*")


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document lie in long strings that occur elsewhere too, and what is left."""
    rows, name = cut_repeated_bytes(_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", *[F.col(name)[x].alias(x) for x in ("n_bytes", "n_removed", "n_spans")],
                       F.sha2(F.col(name)["kept"], 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a fifth of all ids is never learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality_model(documents, _table(spark, folder, "labels"), ~held_out)
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score",
                                                  (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its piece ids, whether they decode to the text again, and two sampled segmentations."""
    model = piece_model()
    encoded = encode_pieces(_table(spark, folder, "documents").select("doc_id", "text"), model).select("doc_id", "text", "pieces.*")
    return decode_pieces(encoded, model, "ids").select(
        "doc_id", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"), "samples")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of near-equal bytes and a slot in it for every document."""
    dimensions = {"length": F.log1p(F.octet_length("text")), "language": F.crc32("lang"), "source": F.crc32("source")}
    shards = assign_shards(_table(spark, folder, "documents"), dimensions, SHARDS)
    return shards.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources are weighted 1, 2 and 3 in turn."""
    rows, name = mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    mix = F.col(name)
    return rows.select("doc_id", mix["size"].alias("size"), mix["source_size"].alias("source_size"), mix["target"].alias("target"),
                       (mix["size"] * mix["copies"]).alias("taken"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents drawn for being most like the benchmark's texts, with every document's score."""
    rows, name = rank_by_target(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return rows.select("doc_id", *[F.col(name)[x].alias(x) for x in ("n_features", "weight", "score", "rank")])


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in its 16 largest principal components, scaled to unit variance."""
    embeddings = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    fitted = fit_whitening(embeddings)
    rows, name = whiten(embeddings, fitted)
    explained = F.element_at(F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>"), F.col("component"))
    return rows.select("vec_id", F.col(name)["deviation"].cast("long").alias("deviation"), F.posexplode(F.col(name)["whitened"])).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation",
        F.col("col").alias("whitened")).withColumns({"explained": explained, "identity_error": F.lit(fitted.identity_error)})
