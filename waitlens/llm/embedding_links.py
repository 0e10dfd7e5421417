"""Near-duplicate embeddings by NN-descent.

Every vector keeps a list of its most similar vectors of the same label. A first graph comes from
vectors that stand next to each other when sorted by random hyperplane codes, taken around the mean
of their label. Then neighbours of a common neighbour are compared with each other, and better ones
replace worse ones, until few lists change. Lists that hold only links are saturated; they are
enlarged to their whole component, of which only what angles leave open is compared. Another turn with
longer lists follows unless planted near copies are found again and a brute force audit of sampled
vectors, in which every group weighs about the same, agrees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.llm.components import connected_components
from waitlens.session import stored

THRESHOLD = 0.98
NEIGHBOURS = 6
#: Sort orders tried for each first graph, and how far vectors are compared along them.
ORDERS, REACH = 6, 24
#: Neighbours meet again until no more than this share of the listed ones is new.
SETTLED = 0.01
#: Vectors of one component that are compared at once, and rings that the widest linked angle is cut into.
BLOCK_ROWS, RINGS = 1000, 32
#: Near copies that are planted to measure how many links are found.
PLANTED = 1000
#: Vectors that the audit draws first, those with links that it needs, and where it stops drawing.
AUDIT_ROWS, AUDIT_LINKED, AUDIT_MOST = 1000, 200, 15_000
AUDIT_BLOCK, AUDIT_RECALL = 500, 0.98
#: Cosines this close to the threshold may fall on either side of it, depending on the order of sums.
ROUNDING = 1e-12
EDGES = "a long, b long, cosine double"


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of length one in double precision, from the float64 bytes of vectors of equal length."""
    rows = np.frombuffer(b"".join(vectors.to_pylist()), dtype=np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _unit_rows(vectors: pa.Array) -> list[np.ndarray]:
    rows = [np.frombuffer(x, dtype=np.float64) for x in vectors.to_pylist()]
    return [x / np.linalg.norm(x) for x in rows]


def _edges(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(cosine)], ["a", "b", "cosine"])


def _prepare(embeddings: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """Usable vectors: id, cell (one per label and length) and the components as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array([np.nan if y is None else y for y in x], dtype=np.float64)
                       for x in batch["vector"].to_pylist()]
            with np.errstate(over="ignore"):
                usable = [bool(np.isfinite(x).all() and x.any() and np.isfinite(np.linalg.norm(x))) for x in vectors]
            rows = pa.RecordBatch.from_arrays(
                [batch["id"], batch["cell"], pa.array([(x + 0.0).tobytes() for x in vectors], pa.binary())],
                ["id", "cell", "vector"])
            yield rows.filter(pa.array(usable))

    rows = embeddings.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.col(vector_column).isNotNull())
    return rows.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(label_column, F.size(vector_column)).alias("cell"),
                       F.col(vector_column).alias("vector")).mapInArrow(run, "id long, cell long, vector binary")


def _with_means(vectors: DataFrame) -> DataFrame:
    """Each vector with the mean of its cell's vectors at length one, as bytes.

    Without it, vectors that share a direction would lie on the same side of most hyperplanes.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cell"].to_numpy()
            order = np.argsort(cells, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1) if len(order) else ():
                total = _unit(batch["vector"].take(pa.array(at))).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(cells[at[:1]]), pa.array([total.tobytes()], pa.binary()), pa.array([len(at)])],
                                                 ["cell", "total", "rows"])

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, dtype=np.float64) for x in table["total"].to_pylist())
        mean = total / table["rows"].to_numpy().sum()
        return pa.table({"cell": table["cell"].slice(0, 1), "mean": pa.array([mean.tobytes()], pa.binary())})

    sums = vectors.select("cell", "vector").mapInArrow(add, "cell long, total binary, rows long")
    means = stored(sums.groupBy("cell").applyInArrow(merge, "cell long, mean binary"), "cell-means")
    return vectors.join(means, "cell")


def _neighbours_in_order(vectors: DataFrame, order: int, bits: int, keep: int) -> DataFrame:
    """The best neighbours among vectors that stand close in one hyperplane order."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for row, mean in zip(_unit_rows(batch["vector"]), batch["mean"].to_pylist()):
                planes = np.random.default_rng((order, len(row))).standard_normal((bits, len(row))) if not codes or planes.shape[1] != len(row) else planes
                codes.append(int(np.packbits(np.pad(planes @ (row - np.frombuffer(mean)) > 0, (1, 63 - bits)))[:8].view(">i8")[0]))
            yield pa.RecordBatch.from_arrays([*[batch[x] for x in ("id", "cell", "vector")], pa.array(codes, pa.int64())],
                                             ["id", "cell", "vector", "code"])

    keep = min(keep, 2 * REACH)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            table = pa.Table.from_batches([tail, batch] if tail is not None else [batch]).combine_chunks()
            ids, cells = table["id"].to_numpy(), table["cell"].to_numpy()
            for start, end in zip(cuts := [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist()], [*cuts[1:], len(cells)]):
                rows, own = _unit(table["vector"].slice(start, end - start).combine_chunks()), ids[start:end]
                count = len(own)
                cosine = np.full((count, 2 * REACH), -2.0)
                other = np.zeros((count, 2 * REACH), dtype=np.int64)
                for step in range(1, min(REACH, count - 1) + 1):
                    value = np.einsum("ij,ij->i", rows[:-step], rows[step:])
                    cosine[:-step, step - 1], other[:-step, step - 1] = value, own[step:]
                    cosine[step:, REACH + step - 1], other[step:, REACH + step - 1] = value, own[:-step]
                best = np.argpartition(-cosine, keep - 1, axis=1)[:, :keep]
                a, b, c = np.repeat(own, keep), np.take_along_axis(other, best, 1).ravel(), np.take_along_axis(cosine, best, 1).ravel()
                yield _edges(a[c > -2], b[c > -2], c[c > -2])
            tail = table.slice(max(0, len(table) - REACH)).combine_chunks().to_batches()[0] if len(table) else None

    ordered = vectors.mapInArrow(code, "id long, cell long, vector binary, code long")
    return ordered.repartitionByRange("cell", "code", "id").sortWithinPartitions("cell", "code", "id").mapInArrow(compare, EDGES)


def _best(edges: DataFrame, keep: int) -> DataFrame:
    """The `keep` most similar neighbours of each vector."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return (edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep).drop("rank"))


def _descend(graph: DataFrame, vectors: DataFrame, keep: int) -> DataFrame:
    """The neighbours of each vector, and those it is a neighbour of, meet each other once."""
    both = graph.select(F.col("a").alias("centre"), F.col("b").alias("id"), "cosine").union(
        graph.select(F.col("b"), F.col("a"), "cosine")).select("centre", "id", "cosine")
    order = Window.partitionBy("centre").orderBy(F.desc("cosine"), "id")
    around = both.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 2 * keep)
    worst = graph.groupBy(F.col("a").alias("id")).agg(F.when(F.count("*") >= keep, F.min("cosine")).otherwise(-2.0).alias("worst"))
    rows = around.select("centre", "id").join(vectors.join(worst, "id", "left"), "id").select(
        "centre", "id", F.coalesce("worst", F.lit(-2.0)).alias("worst"), "vector")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centres, ids, worst_ = (batch[x].to_numpy() for x in ("centre", "id", "worst"))
            found = []
            for start, end in zip(cuts := [0, *(np.flatnonzero(np.diff(centres)) + 1).tolist()], [*cuts[1:], len(ids)]):
                rows_ = _unit(batch["vector"].slice(start, end - start))
                cosine = rows_ @ rows_.T
                a, b = np.nonzero(cosine > worst_[start:end, None])
                found.append((ids[start:end][a], ids[start:end][b], cosine[a, b]))
            if found:
                a, b, cosine = (np.concatenate(x) for x in zip(*found))
                yield _edges(a[a != b], b[a != b], cosine[a != b])

    met = rows.repartition("centre").sortWithinPartitions("centre").mapInArrow(meet, EDGES)
    return _best(graph.union(met), keep)


def _settle(graph: DataFrame, vectors: DataFrame, keep: int) -> DataFrame:
    """The graph after as many meetings as still change more than a few of its edges."""
    while True:
        better = stored(_descend(graph, vectors, keep), "neighbours")
        fresh = better.join(graph, ["a", "b"], "left_anti").count()
        graph = better
        if fresh <= SETTLED * graph.count():
            return graph


def _in_rings(members: DataFrame, threshold: float) -> DataFrame:
    """Members of components with their ring: the angle to the component's mean, in parts of the widest linked angle.

    Components of one block need no rings; all their members are in the one that is compared with itself.
    """
    width = math.acos(threshold) / RINGS

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rings = []
            for row, mean in zip(_unit_rows(batch["vector"]), batch["mean"].to_pylist()):
                mean = np.frombuffer(mean)
                length = np.linalg.norm(mean)
                rings.append(int(math.acos(min(1.0, max(-1.0, row @ mean / length))) / width) if length > 1e-6 else RINGS)
            yield pa.RecordBatch.from_arrays([*[batch[x] for x in ("cell", "id", "copies", "vector")], pa.array(rings, pa.int64())],
                                             ["component", "id", "copies", "vector", "ring"])

    large = members.groupBy("component").count().where(F.col("count") > BLOCK_ROWS).select("component")
    ringed = _with_means(members.join(large, "component").withColumnRenamed("component", "cell")).mapInArrow(
        find, "component long, id long, copies long, vector binary, ring long")
    small = members.join(large, "component", "left_anti").select("component", "id", "copies", "vector", F.lit(RINGS).cast("long").alias("ring"))
    return stored(ringed.union(small), "rings")


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """How many vectors each member of a component links to.

    Two vectors are no further apart than both angles to a third together, and no closer than the
    difference. So most rings of a large component are all linked or not at all, and sums of copies
    do for them; blocks of the other rings are compared, each pair of blocks once. One ring of slack
    covers rounding.
    """
    ringed = _in_rings(members, threshold)
    rings = stored(ringed.groupBy("component", "ring").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), F.sum("copies").alias("total")), "ring-sizes")
    pairs = rings.select("component", "ring").join(
        rings.select("component", F.col("ring").alias("other"), F.col("blocks").alias("other_blocks"), "total"), "component")
    linked = F.col("ring") + F.col("other") + 2 < RINGS
    sums = pairs.where(linked).groupBy("component", "ring").agg(F.sum("total").alias("total"))
    proven = ringed.join(sums, ["component", "ring"]).select(
        "id", (F.col("total") - F.when(2 * F.col("ring") + 2 < RINGS, F.col("copies")).otherwise(0)).alias("others"))

    open_pairs = pairs.where(~linked & (F.abs(F.col("ring") - F.col("other")) <= RINGS + 1))
    place = lambda ring, block: F.shiftleft(ring, 32) + block
    own = ringed.join(rings.select("component", "ring", "blocks"), ["component", "ring"]).withColumn(
        "place", place(F.col("ring"), F.pmod(F.xxhash64("id"), F.col("blocks"))))
    met = own.join(open_pairs.select("component", "ring", "other", "other_blocks"), ["component", "ring"]).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_blocks") - 1))).withColumn(
        "other_place", place(F.col("other"), F.col("block"))).select(
        "component", F.least("place", "other_place").alias("first"), F.greatest("place", "other_place").alias("second"),
        "place", "id", "copies", "vector")

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, place = (table[x].to_numpy() for x in ("id", "copies", "place"))
        rows = _unit(table["vector"].combine_chunks())
        left = np.flatnonzero(place == table["first"][0].as_py())
        right = np.flatnonzero(place == table["second"][0].as_py())
        links = rows[left] @ rows[right].T >= threshold
        links &= ids[left][:, None] != ids[right][None, :]
        found = [(ids[left], links @ copies[right])]
        if table["first"][0] != table["second"][0]:
            found.append((ids[right], links.T @ copies[left]))
        return pa.table({"id": np.concatenate([x[0] for x in found]), "others": np.concatenate([x[1] for x in found])})

    compared = met.groupBy("component", "first", "second").applyInArrow(count, "id long, others long")
    return proven.union(compared).groupBy("id").agg(F.sum("others").alias("others"))


def _planted(vectors: DataFrame, threshold: float) -> DataFrame:
    """Sampled vectors turned to a cosine just above the threshold, with unused ids and their `origin`.

    The search must find the way back from each of them, so its recall is known also where links are rare.
    """
    cosine = threshold + (1 - threshold) / 10

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = []
            for row, origin in zip(_unit_rows(batch["vector"]), batch["origin"].to_pylist()):
                aside = np.random.default_rng(abs(origin)).standard_normal(len(row))
                aside -= (aside @ row) * row
                length = np.linalg.norm(aside)
                turned.append((cosine * row + math.sqrt(1 - cosine ** 2) * aside / length if length > 1e-6 else row).tobytes())
            yield pa.RecordBatch.from_arrays([batch["cell"], pa.array(turned, pa.binary()), batch["id"], batch["origin"]],
                                             ["cell", "vector", "id", "origin"])

    ids = vectors.agg(F.min("id").alias("least"), F.max("id").alias("most")).first()
    most = ids.most or 0
    first = most + 1 if most < (1 << 63) - 1 - PLANTED else ids.least - PLANTED
    drawn = vectors.select("cell", "vector", F.col("id").alias("origin")).orderBy(F.xxhash64("id", F.lit(2)), "id").limit(PLANTED)
    numbered = drawn.withColumn("id", F.lit(first - 1).cast("long") + F.row_number().over(Window.orderBy("origin")))
    return stored(numbered.mapInArrow(turn, "cell long, vector binary, id long, origin long"), "planted")


def _planted_recall(graph: DataFrame, planted: DataFrame, threshold: float, keep: int) -> float:
    """The share of planted vectors that list their origin, or nothing but links (such lists are enlarged later)."""
    own = graph.join(F.broadcast(planted.select(F.col("id").alias("a"), "origin")), "a").groupBy("a").agg(
        (F.max(F.col("b") == F.col("origin")) | (F.count(F.when(F.col("cosine") >= threshold, 1)) >= keep)).alias("found"))
    count = planted.count()
    return own.where("found").count() / count if count else 1.0


def _audit(vectors: DataFrame, links: DataFrame, components: DataFrame, threshold: float) -> float:
    """Mean share of its true links that the result counts for a vector, over sampled ones with any.

    At most two vectors of each found component are asked, so a large group weighs as much as a pair.
    More are drawn until enough of them have links, up to a fixed number: links may be rare or absent,
    and then the planted copies alone tell how many are found.
    """
    place = F.xxhash64("node")
    ends = components.groupBy("component").agg(F.array_distinct(F.array(F.min_by("node", place), F.max_by("node", place))).alias("ends"))
    single = vectors.join(components, F.col("id") == F.col("node"), "left_anti").select("id")
    pool = stored(single.union(ends.select(F.explode("ends"))).select("id", F.xxhash64("id", F.lit(1)).alias("draw")), "audit-pool")
    linked, share, drawn, size = 0, 0.0, 0, AUDIT_ROWS
    while linked < AUDIT_LINKED and drawn < AUDIT_MOST:
        ids = [x.id for x in pool.orderBy("draw", "id").offset(drawn).limit(size).collect()]
        if not ids:
            break
        wanted = vectors.sparkSession.createDataFrame([(x,) for x in ids], "id long")
        true = _true_links(vectors, vectors.join(F.broadcast(wanted), "id").select("id", "cell", "vector").collect(), threshold)
        found = F.least("true", F.coalesce("others", F.lit(0))) / F.col("true")
        sums = true.where(F.col("true") > 0).join(links, "id", "left").agg(F.count("*").alias("linked"), F.sum(found).alias("share")).first()
        linked, share = linked + sums["linked"], share + (sums["share"] or 0.0)
        drawn, size = drawn + size, 2 * size
    return share / linked if linked else 1.0


def _true_links(vectors: DataFrame, asked: list, threshold: float) -> DataFrame:
    """How many vectors each asked one links to, by comparing it with all of its cell."""
    cells: dict[int, list] = {}
    for x in asked:
        cells.setdefault(x.cell, []).append((x.id, bytes(x.vector)))
    shared = vectors.sparkSession.sparkContext.broadcast(cells)
    least = threshold + ROUNDING

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, ids, copies = (batch[x].to_numpy() for x in ("cell", "id", "copies"))
            for cell in [x for x in np.unique(cells).tolist() if x in shared.value]:
                at = np.flatnonzero(cells == cell)
                rows, own = _unit(batch["vector"].take(pa.array(at))), shared.value[cell]
                for start in range(0, len(own), AUDIT_BLOCK):
                    part = own[start:start + AUDIT_BLOCK]
                    asked_ids = np.array([x[0] for x in part])
                    true = (_unit(pa.array([x[1] for x in part])) @ rows.T >= least) & (asked_ids[:, None] != ids[at][None, :])
                    yield pa.RecordBatch.from_arrays([pa.array(asked_ids), pa.array(true @ copies[at])], ["id", "true"])

    return vectors.mapInArrow(compare, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))


def link_embeddings(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """Per row: id, n_links (other vectors linked directly) and component (smallest id reachable).

    Two vectors are linked if their labels and lengths are equal and their cosine, in double
    precision, is at least `threshold`. Vectors that are null, zero or hold null or non-finite
    components, and rows without a label, link with nothing; a row without an id has a null
    component. Equal vectors are compared once and counted apart. Other columns are not read.
    """
    usable = stored(_prepare(embeddings, id_column, vector_column, label_column), "vectors")
    vectors = stored(usable.groupBy("cell", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    count, keep, order = vectors.count(), NEIGHBOURS, 0
    bits = min(60, max(1, math.ceil(math.log2(max(2, count / REACH)))))
    planted = _planted(vectors, threshold)
    searched = stored(vectors.select("id", "cell", "vector").union(planted.select("id", "cell", "vector")), "searched-vectors")
    slim, graph = _with_means(searched), None
    own = F.broadcast(planted.select(F.col("id").alias("a")))
    while True:
        for order in range(order, order + ORDERS):
            near = _neighbours_in_order(slim, order, bits, keep)
            graph = graph.union(near) if graph is not None else near
        order += 1
        graph = stored(_best(graph, keep), "neighbours")
        graph = _settle(graph, searched.select("id", "vector"), keep)
        near = stored(graph.where(F.col("cosine") >= threshold).join(own, "a", "left_anti").join(
            own.withColumnRenamed("a", "b"), "b", "left_anti").select("a", "b", "cosine"), "near-vectors")
        components = stored(connected_components(near.select("a", "b")), "vector-components")
        full = near.groupBy("a").count().where(F.col("count") >= keep).join(components, F.col("a") == F.col("node")).select("component").distinct()
        enlarged = _count_links(components.join(full, "component").join(vectors, F.col("node") == F.col("id"))
                                    .select("component", "id", "copies", "vector"), threshold)
        listed = near.select("a", "b").union(near.select("b", "a")).distinct().join(
            components.join(full, "component", "left_anti").select("node"), F.col("a") == F.col("node")).join(
            vectors.select(F.col("id").alias("b"), "copies"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others"))
        links = stored(enlarged.union(listed), "vector-links")
        if _planted_recall(graph, planted, threshold, keep) >= AUDIT_RECALL and _audit(vectors, links, components, threshold) >= AUDIT_RECALL:
            break
        keep *= 2
    members = vectors.join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left").select(
        "cell", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    found = usable.join(members, ["cell", "vector"]).select(F.col("id").alias("found"), "n_links", "component")
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"))
    return rows.join(found.dropDuplicates(["found"]), F.col("id") == F.col("found"), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))
