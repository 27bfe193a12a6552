"""Similarity hashes and their links against brute force on small made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ecglake.llm import sim_hashes


def brute_print(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, distance=4):
    """Smallest index reachable from each fingerprint, by comparing all pairs."""
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def made_up_texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeXYZß漢#'9") for _ in range(rng.randint(1, 7)))
    base = [word() for _ in range(400)]
    texts = [None, "", " \n\t ", "one", "ONE", "one two three", "one\x0btwo  three", "a b c d", "a\x85b c　d e", "x " * 40_000]
    for k in range(60):
        copy = list(base)
        for _ in range(k % 5):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    return texts + [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(60)]


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, bits int").repartition(3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in sim_hashes.link(docs).collect()}
    prints = [brute_print(t) for t in texts]
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, brute_groups(prints), strict=True))}


def test_long_text_is_read_in_parts(monkeypatch):
    runs = sim_hashes.tx.word_runs
    monkeypatch.setattr(sim_hashes.tx, "word_runs", lambda text: runs(text, 10))
    for text in ("one two three four five six seven", "averyveryverylongword b", "a b c", ""):
        assert sim_hashes.fingerprint_of(text.encode()) == brute_print(text)


@pytest.mark.parametrize("part", [40, 1 << 15])
def test_links_connect_what_is_near(spark, monkeypatch, part):
    """Made-up fingerprints: a crowd around one of them, chains, opposite bits and lone ones; small parts split the crowd."""
    monkeypatch.setattr(sim_hashes, "PART", part)
    rng = random.Random(7)
    center = rng.getrandbits(64)
    flipped = lambda value, n: value ^ sum(1 << b for b in rng.sample(range(64), n))
    prints = {0, 2**64 - 1, 15, 31} | {flipped(center, rng.randint(1, 5)) for _ in range(300)} | {rng.getrandbits(64) for _ in range(100)}
    chain = rng.getrandbits(64)
    for _ in range(10):
        chain = flipped(chain, 4)
        prints.add(chain)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    found = sim_hashes.components(sim_hashes.links(spark.createDataFrame([(s,) for s in signed], "bits long")))
    component = {r.node: r.component for r in found.collect()}
    groups = {}
    for s, root in zip(signed, brute_groups(prints), strict=True):
        groups.setdefault(root, []).append(s)
    assert {s: min(g) for g in groups.values() for s in g} == {s: component.get(s, s) for s in signed}


@pytest.mark.parametrize("n", [0, 1 << 20, 1 << 25, 1 << 40])
def test_near_fingerprints_agree_on_a_mask(n):
    rng = random.Random(n)
    masks = sim_hashes.agreeing_blocks(n)
    for _ in range(200):
        bits = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not bits & m for m in masks)


def test_empty_table_and_missing_keys(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sim_hashes.link(docs).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (None, "c d e")], "doc_id long, text string")
    got = sim_hashes.link(docs).select("doc_id", "component_id").where(F.col("doc_id").isNotNull() | F.col("component_id").isNull()).collect()
    assert sorted(got, key=str) == sorted([(7, 7), (None, None)], key=str)
