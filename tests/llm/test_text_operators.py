"""Decontamination, SimHash groups, URL rules, shards and token counts against plain versions.

All rows are made up for these tests.
"""

import os
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from waitlens.llm.components import connected_components
from waitlens.llm.decontaminate import find_leaks, remove_contaminated
from waitlens.llm.kd_shards import assign_shards
from waitlens.llm.simhash import drop_near_duplicates, link_fingerprints, near_duplicates
from waitlens.llm.token_counts import Tree, _counter, apply_edits, count_tokens
from waitlens.llm.url_rules import build_trie, judge_urls, longest_match

ODD_TEXTS = [None, "", " \n", "a", "é é é", "x " * 3000]


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def made_up_texts(seed, count=80):
    rng = random.Random(seed)
    words = ["Ab", "cd,", "éf", "g1", "h-i", "J", "kl", "mn"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 40))) for _ in range(count)]
    return texts + [texts[3], texts[3] + " ", texts[5]] + ODD_TEXTS


@pytest.mark.parametrize("part_bytes", [1 << 20, 200])
def test_leaks_equal_brute_force(spark, part_bytes):
    texts = made_up_texts(1)
    items = [(1, "ab cd éf g1 h"), (2, "J, kl"), (10, texts[0]), (3, None), (4, "..."), (None, "mn mn mn mn"), (2, "J, kl"), (11, texts[7])]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    expected = {}
    for doc, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            sought = words(item_text)
            size = min(4, len(sought))
            for window in (sought[i:i + size] for i in range(len(sought) - size + 1) if size):
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == window:
                        hit.update(range(at, at + size))
                        found |= {str(item)} if item is not None else set()
        expected[doc] = (len(own), len(hit), sorted(found))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("_leaks", F.lit(1))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows, name = find_leaks(documents, benchmark, window=4, part_bytes=part_bytes)
    assert {r.doc_id: (r[name].n_words, r[name].n_hit, r[name]["items"]) for r in rows.collect()} == expected
    kept = remove_contaminated(documents, benchmark, window=4)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {doc for doc, x in expected.items() if not x[1]}
    assert find_leaks(documents.limit(0), benchmark.limit(0))[0].count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    component = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return component


def test_near_duplicates_equal_brute_force(spark):
    texts = made_up_texts(2) + ["one two three four five six seven eight nine ten " * 20 + x for x in ("", "eleven", "twelve", "THREE")]
    prints = {doc * 2: plain_fingerprint(text) for doc, text in enumerate(texts)}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = smallest_reachable(prints, linked)
    documents = spark.createDataFrame([(doc * 2, text) for doc, text in enumerate(texts)], "doc_id long, text string")
    got = near_duplicates(documents).collect()
    assert {r.id: (r.fingerprint % (1 << 64), r.component) for r in got} == {d: (prints[d], expected[d]) for d in prints}
    kept = drop_near_duplicates(documents.union(documents.limit(3)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


@pytest.mark.parametrize("max_bits,segments", [(3, 2), (3, 4), (5, 3)])
def test_hamming_links_are_complete(spark, max_bits, segments):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(10)]
    prints = list({x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for x in base for _ in range(12)})
    rows = [(i, x - (1 << 64) if x >> 63 else x) for i, x in enumerate(prints)]
    got = link_fingerprints(spark.createDataFrame(rows, "id long, print long"), max_bits, segments)
    expected = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if (prints[i] ^ prints[j]).bit_count() <= max_bits}
    assert {tuple(r) for r in got.collect()} == expected


def test_hamming_probes_are_not_broadcast(spark, scratch_dir, capsys):
    # A stored table of fingerprints is small as a file, and its probes are 66 times as many rows.
    spark.range(100).selectExpr("id", "xxhash64(id) AS print").write.parquet(f"{scratch_dir}/prints")
    link_fingerprints(spark.read.parquet(f"{scratch_dir}/prints")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 40)] + [(50, 50), (60, 61), (61, 62), (62, 60), (62, 5)]
    expected = smallest_reachable({x for link in links for x in link if link[0] != link[1]}, [x for x in links if x[0] != x[1]])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(expected) and {r.node: r.component for r in got} == expected


def test_url_rules_match_hosts_and_paths(spark):
    block, allow = ["net/", "example.com/de/", "a.b/x", "c.d"], ["example.net/en/", "org/fr/", "z.a.b/", "c.d"]
    expected = {
        "http://foo.NET/x": ("foo.net", "/x", "net/", "block"),
        "http://foo.net": ("foo.net", "", None, "allow"),
        "https://m.example.net/en/1?q=/de/": ("m.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/en?": ("example.net", "/en", "net/", "block"),
        "https://www.example.com/de/": ("www.example.com", "/de/", "example.com/de/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://a.org/fr/?": ("a.org", "/fr/", "org/fr/", "allow"),
        "x://q.a.b/xyz": ("q.a.b", "/xyz", "a.b/x", "block"),
        "x://z.a.b/xyz#:// ": ("z.a.b", "/xyz", "z.a.b/", "allow"),
        "x://c.d?://other/": ("c.d", "", "c.d", "block"),
        "no scheme.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "http://\nx.net/a\nb": ("\nx.net", "/a\nb", "net/", "block"),
    }
    pages = spark.createDataFrame([(x,) for x in expected], "url string").withColumn("_host", F.lit(1))
    rows, name = judge_urls(pages, block, allow)
    assert {r.url: tuple(r[name]) for r in rows.collect()} == expected
    assert longest_match(build_trie([], []), "a", "/") is None


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(3)
    texts = ["x" * rng.randint(0, 400) + str(i) for i in range(1500)] + ["copy " * 20] * 700 + ["two"] * 2 + [None, ""]
    documents = spark.createDataFrame([(i, x, "l%d" % (i % 3)) for i, x in enumerate(texts)], "doc_id long, text string, size string")
    dimensions = {"length": F.octet_length("text"), "kind": F.crc32("size")}
    got = assign_shards(documents, dimensions, 7).collect()
    assert len(got) == len(texts) and {r.id for r in got} == set(range(len(texts)))
    sizes, slots = {}, {}
    for r in got:
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(sizes) == list(range(7))
    assert max(sizes.values()) - min(sizes.values()) < 0.06 * sum(sizes.values()) / 7
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert len({r.shard for r in got if texts[r.id] == "two"}) == 1
    assert assign_shards(documents.limit(0), dimensions, 7).count() == 0
    assert {r.shard for r in assign_shards(documents.limit(5), dimensions, target_bytes=10**9).collect()} == {0}


def test_copies_that_fit_in_a_shard_stay_together(spark):
    rng = random.Random(4)
    texts = [f"{i} " + "x" * rng.randint(0, 300) for i in range(3000)]
    for i, copies in enumerate([2, 3, 5, 9, 40, 120, 150]):
        texts += [f"made-up copy {i} " * 12] * copies
    texts += ["more than a shard " * 10] * 900
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for shards, apart in ((20, 0.03), (1000, 2.0)):
        sizes, places = [0] * shards, {}
        for r in assign_shards(documents, {"length": F.octet_length("text"), "id": F.col("doc_id")}, shards).collect():
            sizes[r.shard] += r["size"]
            places.setdefault(texts[r.id], set()).add(r.shard)
        target = sum(sizes) / shards
        weight = {text: texts.count(text) * (len(text) + 8) for text in places if len(places[text]) > 1}
        assert weight and min(weight.values()) > target
        assert max(sizes) - min(sizes) < apart * target


def test_edited_counts_equal_a_full_count(spark):
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read()
    rng = random.Random(4)
    alphabet = ["a", "the", " ", "  ", "\n", "'s", "1", "é", ", ", " word"]
    text = lambda most: "".join(rng.choice(alphabet) for _ in range(rng.randint(0, most)))
    edits = lambda: [(rng.randint(0, 900), rng.randint(0, 40), text(9)) for _ in range(rng.randint(0, 4))]
    rows = [(i, text(900), edits()) for i in range(150)] + [(900, None, [(0, 0, "new text")]), (901, "", None), (902, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,removed:int,inserted:string>>")
    done = apply_edits(count_tokens(frame, ranks), ranks)
    again = count_tokens(done.select("doc_id", "edited", F.col("edited.text").alias("text")), ranks, name="full")
    texts = {doc: (text, changes) for doc, text, changes in rows}
    for r in again.collect():
        expected, changes = texts[r.doc_id]
        for start, removed, inserted in changes or ():
            expected = (expected or "")[:start] + inserted + (expected or "")[start:][removed:]
        assert r.text == expected
        assert (r.edited.tokens[1], r.edited.chars[1]) == (r.full.tokens[1], len(expected or ""))


def test_an_edit_after_white_space_splits_its_whole_run_again():
    counter = _counter(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read())
    for before in [first + "  x" * count for first in ("", "1") for count in range(40)]:
        text = before + "a\n\nb"
        tree, edited, _ = Tree.of(text, counter).edit(text, len(text) - 1, 1, " c", counter)
        assert tree.tokens[1] == Tree.of(edited, counter).tokens[1]
