"""Token counts that follow edits without encoding a text again.

A text is split into pre-tokens, which a byte-pair encoder never joins. Runs of pre-tokens are the
leaves of a segment tree that sums characters and tokens. An edit finds its leaves by their
character sums, splits and encodes only these and the boundary context, until the new boundaries
meet the old ones, and updates the sums on the way to the root.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.frames import with_arrow_column

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_WORDS, LEAF_PIECES = 24, 32
#: Distinct pre-tokens whose counts a task remembers.
REMEMBERED = 500_000
TREE = "struct<chars:array<int>,tokens:array<int>>"
EDIT = "struct<start:int,removed:int,inserted:string>"
SPLIT = regex.compile(PATTERN)
INNER = regex.compile(r"\S(.*\S)?", regex.DOTALL)


class Counter:
    """Tokens of pre-tokens under one rank file."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                          mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
        self.known: dict[str, int] = {}
        self.words: dict[str, int | None] = {}

    def count(self, pieces: list[str]) -> int:
        known = self.known
        try:
            return sum([known[x] for x in pieces])
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            for x in pieces:
                if x not in known:
                    known[x] = len(self.encoding.encode_ordinary(x))
            return sum([known[x] for x in pieces])

    def count_words(self, words: list[str]) -> list[int | None]:
        """Tokens of each word with a blank before it; None where white space could join the neighbours."""
        known = self.words
        try:
            return [known[x] for x in words]
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            for x in words:
                if x not in known:
                    known[x] = len(self.encoding.encode_ordinary(" " + x)) if INNER.fullmatch(x) else None
            return [known[x] for x in words]


@lru_cache(maxsize=2)
def _counter(ranks: bytes) -> Counter:
    return Counter(ranks)


class Tree:
    """A segment tree over leaves of pre-tokens; node i has the children 2i and 2i + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> Tree:
        size = 1 << max(0, len(leaves) - 1).bit_length()
        sums = []
        for column in (0, 1):
            nodes = [0] * size + [x[column] for x in leaves] + [0] * (size - len(leaves))
            for node in range(size - 1, 0, -1):
                nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
            sums.append(nodes)
        return cls(*sums)

    @classmethod
    def of(cls, text: str, counter: Counter) -> Tree:
        first, *words = text.split(" ")
        tokens = counter.count_words(words)
        if INNER.fullmatch(first) and None not in tokens:  # every blank then begins a pre-token
            tokens.insert(0, counter.count(SPLIT.findall(first)))
            sizes = [len(first), *[len(x) + 1 for x in words]]
            return cls.over([(sum(sizes[i:i + LEAF_WORDS]), sum(tokens[i:i + LEAF_WORDS]))
                             for i in range(0, len(sizes), LEAF_WORDS)])
        pieces = SPLIT.findall(text)
        runs = [pieces[i:i + LEAF_PIECES] for i in range(0, len(pieces), LEAF_PIECES)]
        return cls.over([(sum(map(len, run)), counter.count(run)) for run in runs])

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        node, before = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if char - before >= self.chars[node] and self.chars[node + 1]:
                before += self.chars[node]
                node += 1
        return node, before

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Set a leaf and update the sums above it."""
        more = (chars - self.chars[leaf], tokens - self.tokens[leaf])
        while leaf:
            self.chars[leaf] += more[0]
            self.tokens[leaf] += more[1]
            leaf //= 2

    def edit(self, text: str, start: int, removed: int, inserted: str, counter: Counter) -> tuple[Tree, str, int]:
        """The tree and the text after one edit, and how many characters were encoded for it."""
        start = min(max(start, 0), len(text))
        removed = min(max(removed, 0), len(text) - start)
        edited = text[:start] + inserted + text[start + removed:]
        # White space before the edit is split by what follows it, so its whole run is split again.
        first, begin = self.leaf_at(max(0, min(start - 1, len(text[:start].rstrip()))))
        last, before = self.leaf_at(min(start + removed, max(0, len(text) - 1)))
        shift = len(edited) - len(text)
        end, pieces, at = before + self.chars[last], [], begin
        while at < len(edited):
            piece = SPLIT.match(edited, at)[0]
            pieces.append(piece)
            at += len(piece)
            while end + shift < at and last + 1 < len(self.chars):
                last += 1
                end += self.chars[last]
            if end + shift == at and at >= start + len(inserted):
                break
        leaves = last - first + 1
        share = -(-len(pieces) // leaves)
        if share > 4 * LEAF_PIECES:
            return Tree.of(edited, counter), edited, len(edited)
        for i in range(leaves):
            own = pieces[i * share:(i + 1) * share]
            self.put(first + i, sum(map(len, own)), counter.count(own))
        return self, edited, at - begin


def count_tokens(documents: DataFrame, ranks: bytes, text_column: str = "text", name: str = "token_tree") -> DataFrame:
    """Every row with the segment tree of its text in a new column; node 1 of `tokens` is the count.

    `ranks` is the content of a byte-level rank file (one base64 token and its rank a line). A null
    or empty text has a tree of one empty leaf.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def build(batch: pa.RecordBatch) -> pa.Array:
        counter = _counter(shared.value)
        trees = [Tree.of(text or "", counter) for text in batch[text_column].to_pylist()]
        return pa.array([{"chars": x.chars, "tokens": x.tokens} for x in trees],
                        pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]))

    return with_arrow_column(documents, name, TREE, build)


def apply_edits(counted: DataFrame, ranks: bytes, text_column: str = "text", tree: str = "token_tree",
                edits: str = "edits", name: str = "edited") -> DataFrame:
    """Every row with a struct (text, chars, tokens, encoded) in a new column: its state after its edits.

    `edits` is an array of (start, removed, inserted), applied in order, each to the text that the
    one before left; positions are characters, and beyond the text's end mean its end. `encoded`
    sums the characters that were encoded again. No edits (null or empty) leave the row as it is.
    """
    shared = counted.sparkSession.sparkContext.broadcast(ranks)

    def update(batch: pa.RecordBatch) -> pa.Array:
        counter, out = _counter(shared.value), []
        for text, old, changes in zip(*(batch[x].to_pylist() for x in (text_column, tree, edits))):
            state, encoded = Tree(old["chars"], old["tokens"]), 0
            for x in changes or ():
                state, text, again = state.edit(text or "", x["start"] or 0, x["removed"] or 0, x["inserted"] or "", counter)
                encoded += again
            out.append({"text": text, "chars": state.chars, "tokens": state.tokens, "encoded": encoded})
        return pa.array(out, pa.struct([("text", pa.string()), ("chars", pa.list_(pa.int32())),
                                        ("tokens", pa.list_(pa.int32())), ("encoded", pa.int64())]))

    return with_arrow_column(counted, name, "struct<text:string,chars:array<int>,tokens:array<int>,encoded:long>", update)
