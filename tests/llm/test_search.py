"""Ranked search against a plain computation of every score."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ecglake.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, queries, top):
    counted = [(key, Counter(terms(text))) for key, text in docs]
    n_docs = sum(1 for _, c in counted if c)
    n_terms = sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for key, text in set(queries):
        scores = []
        for doc, counts in counted:
            m = 100 - 25 + 25 * counts.total() * n_docs // max(1, n_terms)
            score = sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if t in counts)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(key, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def made_up_tables():
    """Random words, null, blank and long texts, equal rows, and queries that repeat terms and share whole parts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcXYß漢9é") for _ in range(rng.randint(1, 4))) for _ in range(80)]
    line = lambda n: rng.choice([" ", "-", "\n", "_"]).join(rng.choices(words, k=n))
    docs = [(i, line(rng.randint(1, 60))) for i in range(150)] + [(200, None), (201, ""), (202, "?!"), (203, line(20_000)), (None, line(9))]
    docs += [(i + 300, docs[i][1]) for i in range(30)] + [docs[4]]
    shared = line(8)
    queries = [(i, shared + " " + line(rng.randint(0, 12))) for i in range(12)] + [(12, None), (13, "..."), (14, "nowhere"), (None, shared), (0, "a b"), (15, "a a a b")]
    return docs, queries + queries[:2]


@pytest.mark.parametrize("block, sums", [(500, 4_000_000), (7, 2_000)])
def test_ranks_equal_brute_force(spark, monkeypatch, block, sums):
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "_SUMS", sums)
    docs, queries = made_up_tables()
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = search.search(table, asked, top=5)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, queries, 5)


def test_shared_sums_add_up():
    rng = random.Random(2)
    common = [rng.sample(range(60), 10) for _ in range(4)]
    queries = [Counter(rng.choice(common) + rng.choices(range(60), k=rng.randint(0, 9))) for _ in range(40)] + [Counter()]
    plan = search.SharedSums(queries)
    scores = np.random.default_rng(1).integers(0, 1000, (60, 7))
    expected = [sum(n * scores[t] for t, n in q.items()) for q in queries if q]
    assert plan.answered == list(range(40)) and (plan.add_up(scores) == expected).all()
    plain = sum(len(q) for q in queries)
    assert sum(len(a) for a, _ in plan.levels) + len(plan.rest) < plain / 2


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(nothing, items).count() == 0
    assert search.search(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.limit(0)).count() == 0
