"""Shards of near-equal size from a k-d tree over document metadata.

Copies of one text stay together. Groups of copies that fill a good part of a shard are few, so they
are placed first, the largest ones into the emptiest shards. The tree then deals out all other
documents by what room each shard has left: each split runs along the cell's widest metadata dimension
at the weighted median of bytes (or at the fraction that its shards have room for), until every leaf is
one shard. Medians come from distributed histograms that are refined digit by digit, so no cell is ever
sorted or gathered whole. Cuts are kept in a small table with a row per cell.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens.session import stored

#: Bits of a coordinate: 20 of the metadata value's rank in its range, 40 of the text's hash to part ties.
VALUE_BITS, TIE_BITS, DIGIT_BITS = 20, 40, 12
#: Groups of copies above this share of a shard are placed before the tree; at most its inverse per shard.
LARGE_SHARE = 0.02
#: Rows that one task numbers within a shard.
SLOT_ROWS = 50_000


def _points(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """One row per group of equal texts: its bytes and one coordinate per dimension."""
    groups = rows.groupBy("point").agg(F.sum("size").alias("size"), *[F.min(x).alias(x) for x in dimensions])
    low_high = groups.agg(*[f(x).alias(f"{n}_{x}") for x in dimensions for n, f in (("low", F.min), ("high", F.max))]).first()
    tie = F.pmod(F.xxhash64("point"), F.lit(1 << TIE_BITS))
    scaled = {}
    for x in dimensions:
        low, high = low_high[f"low_{x}"] or 0.0, low_high[f"high_{x}"] or 0.0
        value = (F.coalesce(F.col(x), F.lit(low)) - low) / ((high - low) or 1.0) * ((1 << VALUE_BITS) - 1)
        scaled[x] = F.shiftleft(F.floor(value), TIE_BITS) + tie
    return groups.select("point", "size", *[c.alias(x) for x, c in scaled.items()])


def _place_large(points: DataFrame, shards: int, target: float) -> tuple[dict[int, int], list[float]]:
    """A shard for each large group of copies, and the room that every shard has for the rest.

    There are at most `shards / LARGE_SHARE` large groups, however many documents there are.
    """
    large = points.where(F.col("size") > LARGE_SHARE * target).select("size", "point").collect()
    filled, placed = [(0, shard) for shard in range(shards)], {}
    for size, point in sorted(large, reverse=True):
        held, shard = heapq.heappop(filled)
        placed[point] = shard
        heapq.heappush(filled, (held + size, shard))
    held = [size for size, _ in sorted(filled, key=lambda x: x[1])]
    # The rest fills the shards up to one level; those that are above it already get nothing.
    rest, open_ = target * shards, shards
    for size in sorted(held, reverse=True):
        if size * open_ <= rest:
            break
        rest, open_ = rest - size, open_ - 1
    level = rest / max(1, open_)
    return placed, [max(0.0, level - size) for size in held]


def _medians(points: DataFrame, axis: Column, cells: dict[int, tuple[int, float]]) -> dict[int, int]:
    """For each cell, the least coordinate along its axis up to which its wanted number of bytes lies."""
    spark = points.sparkSession
    axes = spark.createDataFrame([(cell, number) for cell, (number, _) in cells.items()], "cell int, axis int")
    rows = points.join(F.broadcast(axes), "cell").select("cell", "size", axis.alias("at"))
    found = [(cell, 0, float(wanted)) for cell, (_, wanted) in cells.items()]
    up_to = F.sum("size").over(Window.partitionBy("cell").orderBy("digit"))
    for shift in range(VALUE_BITS + TIE_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        known = spark.createDataFrame(found, "cell int, prefix long, wanted double")
        digit = F.shiftright("at", shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).alias("digit")
        bins = rows.join(F.broadcast(known), "cell").where(F.shiftright("at", shift + DIGIT_BITS) == F.col("prefix")).groupBy(
            "cell", "prefix", "wanted", digit).agg(F.sum("size").alias("size")).withColumn("up_to", up_to)
        # The digit in which the wanted bytes are reached, or else the last one.
        place = F.struct("digit", (F.col("wanted") - F.col("up_to") + F.col("size")).alias("left"))
        reached = F.coalesce(F.min(F.when(F.col("up_to") > F.col("wanted"), place)), F.max(place))
        rows_found = bins.groupBy("cell", "prefix").agg(reached.alias("place")).collect()
        found = [(x.cell, (x.prefix << DIGIT_BITS) | x.place.digit, x.place.left) for x in rows_found]
    return {cell: prefix for cell, prefix, _ in found}


def assign_shards(documents: DataFrame, dimensions: dict[str, Column], shards: int | None = None,
                  target_bytes: int | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, size, text_crc32, shard (from 0) and slot (from 0 without gaps in each shard).

    Give the number of shards or the bytes that each should hold. A document's size is its UTF-8
    bytes plus 8. `dimensions` are numeric columns by name; null counts as the least value. Equal
    texts share a shard; only those that exceed a whole shard are dealt out by id. A null text has
    size 8 and the checksum of an empty one. Repeated rows count apart.
    """
    dimensions = {f"axis_{i}": value for i, value in enumerate(dimensions.values())}
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = stored(documents.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        *[value.cast("double").alias(name) for name, value in dimensions.items()]), "document-metadata")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, round(total / target_bytes))
    target = max(1.0, total / shards)
    too_large = rows.groupBy("text_hash").agg(F.sum("size").alias("copies")).where(F.col("copies") > target).select(
        "text_hash", F.ceil(F.col("copies") / (LARGE_SHARE * target)).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    rows = stored(rows.join(too_large, "text_hash", "left").withColumn("point", F.xxhash64("text_hash", part))
                  .drop("parts", "text_hash"), "sharding-rows")
    points = stored(_points(rows, list(dimensions)), "sharding-points")

    placed, room = _place_large(points, shards, target)
    large = points.sparkSession.createDataFrame(list(placed.items()), "point long, shard int")
    points = points.join(F.broadcast(large), "point", "left_anti").withColumn("cell", F.lit(0))  # a cell is named by its first shard
    axis = F.element_at(F.array(*dimensions), F.col("axis"))
    open_cells = {0: shards} if shards > 1 else {}
    while open_cells:
        cells = points.sparkSession.createDataFrame([(cell,) for cell in open_cells], "cell int")
        spread = points.join(F.broadcast(cells), "cell").groupBy("cell").agg(
            F.sum("size").alias("size"), *[(F.max(x) - F.min(x)).alias(x) for x in dimensions]).collect()
        wanted, below = {}, {}
        for x in spread:
            lower = open_cells[x.cell] // 2
            lower_room, all_room = sum(room[x.cell:x.cell + lower]), sum(room[x.cell:x.cell + open_cells[x.cell]])
            widest = max(range(len(dimensions)), key=lambda i: x[list(dimensions)[i]])
            wanted[x.cell] = widest + 1, x["size"] * lower_room / (all_room or 1.0)
            below |= {x.cell: lower, x.cell + lower: open_cells[x.cell] - lower}
        if not wanted:
            break
        cuts = [(cell, wanted[cell][0], cut, cell + below[cell]) for cell, cut in _medians(points, axis, wanted).items()]
        table = points.sparkSession.createDataFrame(cuts, "cell int, axis int, cut long, upper int")
        side = F.when(axis >= F.col("cut"), F.col("upper")).otherwise(F.col("cell"))
        points = stored(points.join(F.broadcast(table), "cell", "left").select("point", "size", *dimensions, side.alias("cell")), "sharding-points")
        open_cells = {cell: n for cell, n in below.items() if n > 1}
    shard_of = points.select("point", F.col("cell").alias("shard")).union(large)
    return _number_slots(rows.join(shard_of, "point")).select("id", "size", "text_crc32", "shard", "slot")


def _number_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, in buckets that each fit one task."""
    buckets = max(1, rows.count() // SLOT_ROWS)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    counts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "bucket").orderBy("id", "text_crc32")
    return rows.withColumn("within", F.row_number().over(within) - 1).join(starts, ["shard", "bucket"]).withColumn(
        "slot", (F.col("start") + F.col("within")).cast("long"))
