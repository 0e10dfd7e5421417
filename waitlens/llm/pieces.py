"""SentencePiece encoding, decoding and sampling of distinct segmentations without replacement.

A text's lattice has an arc for every vocabulary piece that fits at a position. Its best-known
path is the tokenizer's own encoding. Other paths are drawn by a perturbed A* search: the lattice
is cut into regions of paths that leave a known path at one arc, each region has a Gumbel-perturbed
bound below that of the region it came from, and the region with the highest bound gives the next
path. No path comes twice, and the first bound not taken yields each path's inclusion score.

No piece holds a blank after another character, so the lattice falls into words, and equal words
share theirs. All random numbers derive from the row's key, whatever task reads the row.
"""

from __future__ import annotations

import heapq
import math
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from waitlens.llm import hashing
from waitlens.llm.frames import as_bytes, with_arrow_column

BATCH_BYTES = 1 << 20
#: Regions below e**-60 of all paths vanish in the rounding of the sums they belong to.
NEGLIGIBLE = 60.0
#: Words that the tokenizer gets as one text.
WORDS_AT_ONCE = 64
ENCODED = "struct<ids:array<int>,samples:array<struct<ids:array<int>,log_probability:double,inclusion:double>>>"


def piece_model(folder: str | None = None, file: str = "piece_bpe_32k.model") -> bytes:
    """The content of a model file; the folder is TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as model:
        return model.read()


class Vocabulary:
    """The pieces of a model as bytes, findable by hash. A piece's probability follows its rank (Zipf)."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        self.first_byte = self.model.piece_to_id("<0x00>")
        self.blank = self.model.piece_to_id("▁")
        self.pieces = [bytes([i - self.first_byte]) if self.model.is_byte(i) else b"" if self.model.is_control(i) or self.model.is_unknown(i)
                       else self.model.id_to_piece(i).replace("▁", " ").encode() for i in range(size)]
        self.sizes = np.array([len(x) for x in self.pieces])
        own = [i for i in range(size) if self.pieces[i] and not self.model.is_byte(i)]
        self.floor = -math.log(size)
        self.by_length = {}
        for length in sorted({len(self.pieces[i]) for i in own}):
            ids = np.array([i for i in own if len(self.pieces[i]) == length])
            raw = np.frombuffer(b"".join(self.pieces[i] for i in ids), dtype=np.uint8)
            sums = hashing.running_sums(hashing.BYTE_CODES[raw])
            starts = np.arange(len(ids)) * length
            hashes = hashing.stretch_hashes(sums, starts, starts + length)
            order = np.argsort(hashes)
            known = np.append(hashes[order], np.uint64(2**64 - 1))
            slots = np.full(1 << 16, -1, dtype=np.int32)  # the first piece whose hash begins with these 16 bits
            slots[(known[:-1] >> np.uint64(48))[::-1]] = np.arange(len(ids), dtype=np.int32)[::-1]
            self.by_length[length] = (known, ids[order], slots)
        self.log_rank = -np.log(np.maximum(np.arange(size) - self.first_byte - 255, 1) + 1.0)

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokenizer's ids of all words in order, and where each word's ids end.

        Words go to the tokenizer in runs. One of blanks only ends its run, or the next word's blanks would join it.
        """
        last = np.arange(1, len(ends) + 1) % WORDS_AT_ONCE == 0
        last |= data[ends - 1] == 32
        last[-1] = True
        cuts, raw = [0, *ends[last].tolist()], data.tobytes()
        runs = self.model.encode([raw[a + 1:b].decode() for a, b in zip(cuts, cuts[1:])])
        ids = np.concatenate([np.array(run if b - a > 1 else [self.blank], dtype=np.int32) for run, a, b in zip(runs, cuts, cuts[1:])])
        return ids, np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="right")


def distinct_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of all texts as (bytes, ends), the number of each text's words, and where each text's words begin.

    A word is a run of blanks and what follows up to the next blank; a text that is not empty gets a blank in front.
    """
    raw = b"".join([b" " + text for text in texts if text])
    data = np.frombuffer(raw, dtype=np.uint8)
    sizes = np.array([len(text) + 1 if text else 0 for text in texts])
    heads = data == 32
    after = np.append(False, heads[:-1])
    after[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
    starts = np.flatnonzero(heads & ~after)
    offsets = np.append(starts, len(data)).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw)]).dictionary_encode()
    _, ends, known = found.dictionary.buffers()
    ends = np.frombuffer(ends, dtype=np.int32)[1:len(found.dictionary) + 1].astype(np.int64)
    return (np.frombuffer(known, dtype=np.uint8)[:ends[-1]], ends, found.indices.to_numpy().astype(np.int64),
            np.searchsorted(starts, np.append(0, np.cumsum(sizes))))


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _first_equal(hashes: np.ndarray) -> np.ndarray:
    """For each hash the index of one that equals it, the same for all equal ones."""
    index = np.arange(len(hashes), dtype=np.int32)
    slots = (hashes >> np.uint64(44)).astype(np.int32)
    table = np.empty(1 << 20, dtype=np.int32)
    table[slots] = index
    same = table[slots]
    lost = np.flatnonzero(hashes[same] != hashes)  # another hash has their slot
    codes = pa.array(hashes[lost]).dictionary_encode().indices.to_numpy()
    table = np.empty(len(lost), dtype=np.int32)
    table[codes] = lost
    same[lost] = table[codes]
    return same


@dataclass
class Lattice:
    """Arcs between the distinct endings of words; words that end alike share the arcs there.

    Endings are numbered from the shortest on, and arcs are ordered by the ending that they start.
    `weight` is the log of an arc's share at its start, `onward` the ending after it, -1 at the word's end.
    """

    data: np.ndarray
    words: np.ndarray
    place: np.ndarray
    start: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    onward: np.ndarray
    weight: np.ndarray
    first: np.ndarray
    cumulated: np.ndarray

    @classmethod
    def over(cls, data: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> Lattice:
        starts = np.append(0, ends[:-1])
        sums = hashing.running_sums(hashing.BYTE_CODES[data])
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        end = np.repeat(ends, ends - starts)[heads]
        same = _first_equal(hashing.stretch_hashes(sums, heads, end))
        new = np.flatnonzero(same == np.arange(len(same)))
        left = end[new] - heads[new]
        order = np.argsort(left.astype(np.uint16) if left.max() < 1 << 16 else left, kind="stable")
        left, place, size = left[order], heads[new][order], np.diff(heads, append=len(data))[new][order]
        rank = np.empty(len(heads), dtype=np.int32)
        rank[new[order]] = np.arange(len(order), dtype=np.int32)
        ending = np.full(len(data) + 1, -1, dtype=np.int32)
        ending[heads] = rank[same]
        before, scale = sums[place], hashing.powers(hashing.INVERSE, len(sums))[place]  # as in stretch_hashes, read once for all lengths
        arcs, single = [], np.zeros(len(place), dtype=bool)
        for length, (known, ids, slots) in vocabulary.by_length.items():
            shorter = int(np.searchsorted(left, length))
            hashes = (sums[place[shorter:] + length] - before[shorter:]) * scale[shorter:]
            found = slots[hashes >> np.uint64(48)]
            maybe = np.flatnonzero(found >= 0)
            found, hashes = found[maybe], hashes[maybe]
            behind = np.flatnonzero(known[found] < hashes)
            while len(behind):
                found[behind] += 1
                behind = behind[known[found[behind]] < hashes[behind]]
            hit = np.flatnonzero((known[found] == hashes) & (found < len(ids)))
            at, piece = maybe[hit] + shorter, ids[found[hit]]
            single[at[size[at] == length]] = True
            arcs.append((at.astype(np.int32), np.full(len(at), length, dtype=np.int32), piece.astype(np.int32), vocabulary.log_rank[piece]))
        rest = np.flatnonzero(~single)  # characters without a piece are spelt in bytes
        arcs.append((rest.astype(np.int32), size[rest].astype(np.int32), np.full(len(rest), -1, dtype=np.int32), size[rest] * vocabulary.floor))
        start, length, piece, weight = (np.concatenate(x) for x in zip(*arcs))
        arcs.clear()
        order = np.argsort(start, kind="stable")
        start, length, piece, weight = start[order], length[order], piece[order], weight[order]
        counts = np.bincount(start, minlength=len(place))
        first = np.append(0, np.cumsum(counts))
        onward = np.where(length == left[start], -1, ending[place[start] + length])
        total = np.zeros(len(place) + 1)  # log of the summed weights of all ways to the word's end; the last entry is the end
        levels = np.flatnonzero(np.diff(left, prepend=-1)).tolist()
        for a, b in zip(levels, [*levels[1:], len(place)]):  # from the words' ends to their starts
            own = slice(first[a], first[b])
            value = weight[own] + total[onward[own]]
            groups = first[a:b] - first[a]
            top = np.maximum.reduceat(value, groups)
            total[a:b] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, counts[a:b])), groups))
            weight[own] = value - np.repeat(total[a:b], counts[a:b])
        sums_ = np.append(0.0, np.cumsum(np.exp(weight)))
        cumulated = sums_[1:] - np.repeat(sums_[first[:-1]], counts)
        cumulated[first[1:] - 1] = 2.0  # an ending's last arc takes all that is left
        return cls(data, ending[starts], place, start, length, piece, onward, weight, first, cumulated)

    def walk(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path through each word: all arcs in order, and where each word's arcs begin."""
        at, open_ = self.words[words], np.arange(len(words))
        counts, steps = np.zeros(len(words) + 1, dtype=np.int64), []
        while len(open_):
            drawn = (hashing.mix(seeds + np.uint64(len(steps))) >> np.uint64(11)) * 2.0**-53
            arcs = self.first[at]
            behind = np.flatnonzero(self.cumulated[arcs] <= drawn)
            while len(behind):
                further = arcs[behind] + 1
                arcs[behind] = further
                behind = behind[self.cumulated[further] <= drawn[behind]]
            steps.append((open_, arcs))
            counts[open_ + 1] += 1
            at = self.onward[arcs]
            more = np.flatnonzero(at >= 0)
            open_, at, seeds = open_[more], at[more], seeds[more]
        offsets = np.cumsum(counts)
        path = np.zeros(offsets[-1], dtype=np.int64)
        for step, (own, arcs) in enumerate(steps):
            path[offsets[own] + step] = arcs
        return path, offsets

    def ids(self, paths: list[np.ndarray], first_byte: int) -> list[np.ndarray]:
        """The piece ids along each path, with bytes for characters that have no piece."""
        if not paths:
            return []
        path = np.concatenate(paths)
        ids = self.piece[path]
        spelt = np.flatnonzero(ids < 0)
        count = np.ones(len(path), dtype=np.int64)
        count[spelt] = self.length[path[spelt]]
        ends = np.cumsum(count)
        ids = np.repeat(ids, count)
        count = count[spelt]
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        ids[np.repeat(ends[spelt] - count, count) + inner] = self.data[np.repeat(self.place[self.start[path[spelt]]], count) + inner].astype(np.int32) + first_byte
        return np.split(ids, ends[np.cumsum([len(x) for x in paths[:-1]], dtype=np.int64) - 1]) if len(paths) > 1 else [ids]


def _below(bound: float, location: float, rng: np.random.Generator) -> float:
    """The largest Gumbel value of a region of this log mass, given that it is below `bound`."""
    return -float(np.logaddexp(-bound, -(location + rng.gumbel())))


def _draw(chances: np.ndarray, rng: np.random.Generator) -> int:
    """A random index, by chances that need not sum to 1."""
    sums = np.cumsum(chances)
    return int(np.searchsorted(sums / sums[-1], rng.random(), side="right"))


def _leave(lattice: Lattice, paths: list[np.ndarray], since: np.ndarray, taken: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """For each path the log masses of the paths that leave it at each arc from `since` on, and their log sum.

    `taken` holds the chances used before at `since`.
    """
    out, open_, width = [None] * len(paths), np.arange(len(paths)), 64
    sizes = np.array([len(path) for path in paths])
    while len(open_):
        column = np.arange(width)
        weights = np.zeros((len(open_), width))
        weights[column < sizes[open_, None]] = lattice.weight[np.concatenate([paths[i][:width] for i in open_])]
        after = np.cumsum(weights, axis=1)
        done = ((after[:, -1] < -NEGLIGIBLE - 1.0) | (sizes[open_] <= width)) & (since[open_] < width)
        ready, weights, before = open_[done], weights[done], (after - weights)[done]
        start = since[ready, None]
        others = -np.expm1(weights)  # 0 where there is one arc only
        others[np.arange(len(ready)), since[ready]] -= taken[ready]
        others[(column < start) | ((before <= -NEGLIGIBLE) & (column > start))] = 0.0
        mass = np.full(others.shape, -math.inf)
        np.log(others, out=mass, where=others > 1e-12)
        mass += before
        for i, own, total in zip(ready.tolist(), mass, np.logaddexp.reduce(mass, axis=1).tolist()):
            out[i] = own, total
        open_, width = open_[~done], 2 * width
    return out


@dataclass
class Search:
    """The paths found for one text, and the regions that hold all others, by falling bound."""

    rng: np.random.Generator
    found: list
    regions: list
    serial: int = 0

    def add(self, bound: float, total: float, *region) -> None:
        if total > -math.inf:
            self.serial += 1
            heapq.heappush(self.regions, (-_below(bound, total, self.rng), self.serial, *region))


def distinct_paths(lattice: Lattice, walks: list[list[tuple[np.ndarray, np.ndarray]]], keys: list[int]) -> list[tuple[list, float]]:
    """For each text one path per walk, or fewer if it has no more: (arcs, log probability), and the last bound.

    `walks` holds one list of all texts' walks, (arcs, offsets of words), for each path. A path that leaves
    another inside a word takes its later words from the next unused walk, so they are fresh draws.
    """
    searches = [Search(np.random.default_rng(key % (1 << 64)), [(path, float(lattice.weight[path].sum()))], [])
                for key, (path, _) in zip(keys, walks[0])]
    bounds = [float(search.rng.gumbel()) for search in searches]
    none = np.zeros(len(searches), dtype=np.int64)
    for search, bound, (path, offsets), (mass, total) in zip(searches, bounds, walks[0], _leave(lattice, [x for x, _ in walks[0]], none, none)):
        search.add(bound, total, path, offsets, mass, 0, frozenset())
    for walk in walks[1:]:
        turns = []
        for search, (fresh, fresh_offsets) in zip(searches, walk):
            if not search.regions:
                continue
            bound, _, path, offsets, mass, since, used = heapq.heappop(search.regions)
            at = _draw(np.exp(mass - mass.max()), search.rng)
            used_here = (used if at == since else frozenset()) | {int(path[at])}
            node = lattice.start[path[at]]
            arcs = [x for x in range(lattice.first[node], lattice.first[node + 1]) if x not in used_here]
            turn = [arcs[_draw(np.exp(lattice.weight[arcs]), search.rng)]]
            while (node := lattice.onward[turn[-1]]) >= 0:
                arc, drawn = int(lattice.first[node]), search.rng.random()
                while lattice.cumulated[arc] <= drawn:
                    arc += 1
                turn.append(arc)
            word = int(np.searchsorted(offsets, at, side="right")) - 1
            new = np.concatenate([path[:at], turn, fresh[fresh_offsets[word + 1]:]])
            new_offsets = np.concatenate([offsets[:word + 1], fresh_offsets[word + 1:] - fresh_offsets[word + 1] + at + len(turn)])
            search.found.append((new, float(lattice.weight[new].sum())))
            mass[at] = -math.inf
            search.add(-bound, float(np.logaddexp.reduce(mass)), path, offsets, mass, since, used)
            turns.append((search, -bound, new, new_offsets, at, used_here))
        taken = np.array([sum(math.exp(lattice.weight[x]) for x in turn[-1]) for turn in turns])
        for (search, bound, new, offsets, at, used), (mass, total) in zip(
                turns, _leave(lattice, [turn[2] for turn in turns], np.array([turn[4] for turn in turns], dtype=np.int64), taken)):
            search.add(bound, total, new, offsets, mass, at, used)
    return [(search.found, -search.regions[0][0] if search.regions else -math.inf) for search in searches]


def encode_texts(texts: list[bytes], keys: list[int], vocabulary: Vocabulary, samples: int) -> list[dict]:
    """The ids of each text and up to `samples` other segmentations of it."""
    if not any(texts):
        return [{"ids": [], "samples": []} for _ in texts]
    data, word_ends, every, bounds = distinct_words(texts)
    own, own_ends = vocabulary.encode(data, word_ends)
    sizes = np.diff(own_ends, prepend=0)
    count = sizes[every]
    ends = np.cumsum(count)
    ids = own[np.repeat((own_ends - sizes)[every] - ends + count, count) + np.arange(ends[-1])]
    out = [{"ids": x, "samples": []} for x in np.split(ids, np.append(0, ends)[bounds[1:-1]])]
    if not samples:
        return out
    lattice = Lattice.over(data, word_ends, vocabulary)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    seeds = hashing.mix(np.array(keys, dtype=np.int64).view(np.uint64))[row] + (
        np.arange(len(every)) - bounds[row]).astype(np.uint64) * np.uint64(hashing.BASE)
    walks = [lattice.walk(every, hashing.mix(seeds + np.uint64(i << 32))) for i in range(samples)]
    filled = np.flatnonzero(np.diff(bounds)).tolist()
    parts = [(i, bounds[i], bounds[i + 1]) for i in filled]
    walks = [[(path[at[a]:at[b]], at[a:b + 1] - at[a]) for _, a, b in parts] for path, at in walks]
    drawn = []
    for i, (found, last) in zip(filled, distinct_paths(lattice, walks, [keys[i] for i in filled])):
        out[i]["samples"] = [{"ids": path, "log_probability": p, "inclusion": -math.expm1(-math.exp(min(p - last, 50.0)))} for path, p in found]
        drawn += out[i]["samples"]
    for sample, spelt in zip(drawn, lattice.ids([x["ids"] for x in drawn], vocabulary.first_byte)):
        sample["ids"] = spelt
    return out


def _lists(parts: list) -> pa.ListArray:
    """One Arrow list per array of ids."""
    flat = np.concatenate([np.zeros(0, dtype=np.int32), *parts]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.array(flat))


def encode_pieces(documents: DataFrame, model: bytes, key_column: str = "doc_id", text_column: str = "text",
                  samples: int = 2, name: str = "pieces") -> DataFrame:
    """Every row with a struct (ids, samples) in a new column.

    `model` is the content of a SentencePiece model file with byte fallback. `ids` is the model's
    encoding; `samples` holds up to `samples` distinct segmentations (ids, log probability and
    inclusion score), fewer if the text has no more. Null and empty texts have no ids and no
    samples. Rows with equal keys and texts get equal samples; a null key counts as 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batch: pa.RecordBatch) -> pa.Array:
        keys = [x or 0 for x in batch[key_column].to_pylist()]
        rows = encode_texts(as_bytes(batch[text_column]), keys, _vocabulary(shared.value), samples)
        drawn = [x for row in rows for x in row["samples"]]
        each = pa.StructArray.from_arrays([_lists([x["ids"] for x in drawn]), *[pa.array([x[n] for x in drawn], pa.float64()) for n in (
            "log_probability", "inclusion")]], ["ids", "log_probability", "inclusion"])
        ends = np.cumsum([0, *[len(row["samples"]) for row in rows]])
        return pa.StructArray.from_arrays([_lists([row["ids"] for row in rows]),
                                           pa.ListArray.from_arrays(pa.array(ends, pa.int32()), each)], ["ids", "samples"])

    return with_arrow_column(documents, name, ENCODED, encode, BATCH_BYTES)


def decode_pieces(encoded: DataFrame, model: bytes, ids: str, name: str = "decoded") -> DataFrame:
    """Every row with the text that its piece ids spell in a new column; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def spell(lists: pa.ListArray) -> pa.Array:
        pieces = pa.array(_vocabulary(shared.value).pieces, pa.binary()).take(lists.flatten())
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
        spelt = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces), b"").to_pylist()
        return pa.array([text[1:].decode(errors="replace") if valid else None for text, valid in zip(spelt, lists.is_valid().to_pylist())], pa.string())

    @F.arrow_udf("string")  # sends only the ids to Python, not the other columns
    def decode(lists: pa.Array) -> pa.Array:
        step = max(1, int(len(lists) * min(1, BATCH_BYTES / max(1, lists.nbytes))))
        return pa.concat_arrays([spell(lists.slice(i, step)) for i in range(0, max(1, len(lists)), step)])

    return encoded.select("*", decode(ids).alias(name))
