"""From raw documents to encoded training text in five stages.

Bad text goes first, then near duplicates, repeated passages and documents that hold benchmark
text; what is left is encoded. Each stage reads all that the one before kept, written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.decontaminate import remove_contaminated
from waitlens.llm.frames import free_name
from waitlens.llm.passages import remove_repeated_passages
from waitlens.llm.pieces import encode_pieces, piece_model
from waitlens.llm.quality import GOOD_SCORE, fit_quality_model, score_quality
from waitlens.llm.simhash import drop_near_duplicates
from waitlens.session import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    model = fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = free_name(docs, "_score")
    return score_quality(docs, model, name=score).where(F.col(score) >= GOOD_SCORE).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with near-equal SimHash fingerprints, keep the one with the smallest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of 50 words or more that an earlier document has out of the later ones."""
    return remove_repeated_passages(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which ten consecutive words of a benchmark item occur."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text, with two sampled other segmentations for training on varied input."""
    name = free_name(docs, "pieces")
    return encode_pieces(docs, piece_model(), name=name)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_text", drop_benchmark_text),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
