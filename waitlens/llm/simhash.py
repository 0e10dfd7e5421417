"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint bit is set if it is set in more than half of the hashes of the text's word shingles.
Two fingerprints within `max_bits` of each other have a segment in which they differ by at most
`max_bits // segments` bits. So each fingerprint looks up the Hamming ball of that radius around
each of its segments in a table of segments, and every match is verified over all bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.components import connected_components
from waitlens.llm.frames import as_bytes, free_name, with_arrow_column
from waitlens.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 2
HASH_SEED = 42
LOWER = bytes(range(256)).lower()


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; 0 if it has no words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())],
                      dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (a, b) of the column `id` whose fingerprints differ by at most `max_bits` bits.

    `prints` has one row (id, print) per distinct fingerprint.
    """
    width = 64 // segments
    radius = max_bits // segments
    cuts = [(i * width, width if i < segments - 1 else 64 - i * width) for i in range(segments)]

    def part(shift: int, bits: int):
        return F.shiftrightunsigned("print", shift).bitwiseAND(F.lit((1 << bits) - 1 if bits < 64 else -1))

    table = prints.select("id", "print", F.posexplode(F.array(*[part(*cut) for cut in cuts])).alias("segment", "value"))
    balls = F.array(*[F.array(*[F.lit(sum(1 << bit for bit in flips)) for size in range(radius + 1)
                                for flips in combinations(range(bits), size)]) for _, bits in cuts])
    probes = table.select(F.col("id").alias("a"), F.col("print").alias("print_a"), "segment", "value",
                          F.explode(F.element_at(balls, F.col("segment") + 1)).alias("flip")) \
        .withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip")
    # Sizes estimated from files miss that each row becomes many probes, so a broadcast is ruled out by hint.
    matches = probes.join(table.hint("merge"), ["segment", "value"]).where(
        (F.col("a") < F.col("id")) & (F.bit_count(F.col("print_a").bitwiseXOR(F.col("print"))) <= max_bits))
    return matches.select("a", F.col("id").alias("b")).distinct()


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: id, fingerprint (signed 64-bit) and component, the smallest id it is linked to by any path.

    Equal fingerprints are always linked, so all texts without words (null, empty, blank) are one
    group. Repeated rows give repeated results. A row without an id takes the component of its
    fingerprint, null if no other row has one. Other columns are not read.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def compute(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(np.array([fingerprint(x, shingle) for x in as_bytes(batch["text"])], dtype=np.uint64).view(np.int64))

    rows = stored(with_arrow_column(texts, "print", "long", compute).drop("text"), "fingerprints")
    prints = stored(rows.where("id is not null").groupBy("print").agg(F.min("id").alias("id")), "distinct-fingerprints")
    components = connected_components(link_fingerprints(prints, max_bits))
    members = prints.join(components, F.col("id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "id").alias("component"))
    return rows.join(members, "print", "left").select("id", F.col("print").alias("fingerprint"), "component")


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Of repeated rows with that id one stays. Rows without an id are not judged and stay.
    """
    keep = free_name(documents, "_keep")
    groups = near_duplicates(documents, id_column, text_column, shingle, max_bits)
    first = groups.where("id = component").select(F.col("id").alias(keep)).distinct()
    kept = documents.join(first, F.col(id_column).cast("long") == F.col(keep)).dropDuplicates([keep]).drop(keep)
    return kept.unionByName(documents.where(F.col(id_column).isNull()))
