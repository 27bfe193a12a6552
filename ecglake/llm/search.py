"""Ranked lexical search of many queries at once, with the sums that queries share computed once.

A document's score for a query is the sum of its terms' scores. Queries share
terms, and sets of terms. Pairs of sums that several queries need are therefore
merged, again and again, into a graph of shared sums. Each document walks the
graph once: its terms' scores fill the leaves, every shared sum is added up
once, and each query adds what is left of it.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecglake.llm import files
from ecglake.llm import text as tx
from ecglake.session import ship_package

TOP = 20

# Queries answered in one pass over the documents.
BLOCK = 500

# Sums held at once inside a task.
_SUMS = 4_000_000

# For bytes.translate: ASCII letters and digits and all bytes beyond ASCII are in terms; A to Z in lower case.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """Lower-cased terms of a text, some at a time."""
    return tx.word_runs(text.translate(_TERM_BYTES))


def term_counts(docs: DataFrame, vocabulary: list[bytes], text: str = "text") -> DataFrame:
    """Replace the text column by n_terms, and the numbers and counts of the vocabulary's terms in the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast({term: k for k, term in enumerate(vocabulary)})

    def compute(texts: pa.Array) -> list:
        known, sizes, found = shared.value, [], []
        for value in texts.cast(pa.large_binary()).to_pylist():
            size, counts = 0, Counter()
            for run in terms_of(value):
                size += len(run)
                counts.update(filter(known.__contains__, run))
            sizes.append(size)
            found.append(counts)
        bounds = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        terms = pa.array([known[t] for counts in found for t in counts], pa.int32())
        times = pa.array([n for counts in found for n in counts.values()], pa.int64())
        return [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(bounds, terms), pa.ListArray.from_arrays(bounds, times)]

    return tx.map_text(docs, text, "n_terms long, terms array<int>, counts array<long>", compute, drop_text=True)


def shared_pairs(queries: list[set[int]], n: int) -> tuple[list[tuple[int, int]], list[set[int]]]:
    """Merge the pair of sums that most queries need until no two queries need the same pair.

    `queries` are sets of leaves, numbered below `n`. Returns the pairs, the
    first of which is sum number `n`, and what each query adds up in the end.
    """
    left = [set(q) for q in queries]
    holders: dict[int, set[int]] = {}
    for k, query in enumerate(left):
        for leaf in query:
            holders.setdefault(leaf, set()).add(k)
    uses = Counter(pair for query in left for pair in combinations(sorted(query), 2))
    heap = [(-times, pair) for pair, times in uses.items() if times > 1]
    heapq.heapify(heap)
    pairs = []
    while heap:
        times, pair = heapq.heappop(heap)
        if uses[pair] != -times:
            if uses[pair] > 1:
                heapq.heappush(heap, (-uses[pair], pair))
            continue
        new, both = n + len(pairs), holders[pair[0]] & holders[pair[1]]
        pairs.append(pair)
        for k in both:
            left[k] -= set(pair)
            for old in pair:
                holders[old].discard(k)
                uses.subtract((min(old, other), max(old, other)) for other in left[k])
            uses.update((other, new) for other in left[k])
            left[k].add(new)
        uses[pair] = 0
        holders[new] = set(both)
        for other in {other for k in both for other in left[k]} - {new}:
            if uses[other, new] > 1:
                heapq.heappush(heap, (-uses[other, new], (other, new)))
    return pairs, left


class SharedSums:
    """The graph of sums for a block of queries, laid out so that each level is added up at once."""

    def __init__(self, queries: list[Counter]):
        """`queries` count term numbers. A term that a query repeats is a leaf of its own, weighed by its count."""
        leaves = sorted({leaf for query in queries for leaf in query.items()})
        number = {leaf: k for k, leaf in enumerate(leaves)}
        self.terms, self.repeats = np.array(leaves, np.int64).reshape(-1, 2).T
        pairs, left = shared_pairs([{number[leaf] for leaf in query.items()} for query in queries], len(leaves))
        depth = np.zeros(len(leaves) + len(pairs), np.int64)
        for k, pair in enumerate(pairs, len(leaves)):
            depth[k] = 1 + max(depth[list(pair)])
        place = np.argsort(np.argsort(depth, kind="stable"))
        self.size = len(depth)
        sides = np.array(pairs, np.int64).reshape(-1, 2)[np.argsort(depth[len(leaves) :], kind="stable")]
        cuts = np.flatnonzero(np.diff(np.sort(depth[len(leaves) :]))) + 1
        self.levels = [place[level].T for level in np.split(sides, cuts) if len(level)]
        self.answered = [k for k, query in enumerate(left) if query]
        self.rest = place[np.array([node for query in left for node in sorted(query)], np.int64)]
        self.starts = np.cumsum([0, *(len(left[k]) for k in self.answered)])[:-1]

    def add_up(self, by_term: np.ndarray) -> np.ndarray:
        """Sums of the answered queries (rows) for documents (columns), from scores of terms for documents."""
        sums = np.empty((self.size, by_term.shape[1]), np.int64)
        at = len(self.terms)
        np.multiply(by_term[self.terms], self.repeats[:, None], out=sums[:at])
        for a, b in self.levels:
            np.add(sums[a], sums[b], out=sums[at : at + len(a)])
            at += len(a)
        return np.add.reduceat(sums[self.rest], self.starts, axis=0)


class _Best:
    """The highest scores seen for each query; equal scores go to the smaller key."""

    def __init__(self, n: int, top: int):
        self.top, self.floor = top, np.ones(n, np.int64)
        self.rows = np.zeros((3, 0), np.int64)  # query, score, key
        self.limit = 4 * n * top

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        query, doc = np.nonzero(scores >= self.floor[:, None])
        self.rows = np.concatenate([self.rows, np.stack([query, scores[query, doc], keys[doc]])], axis=1)
        if self.rows.shape[1] > self.limit:
            self.prune()

    def prune(self) -> np.ndarray:
        query, score, key = self.rows
        self.rows = self.rows[:, np.lexsort([key, -score, query])]
        place = np.arange(len(query)) - np.searchsorted(self.rows[0], self.rows[0])
        last = self.rows[:, place == self.top - 1]
        self.floor[last[0]] = last[1]
        self.rows = self.rows[:, place < self.top]
        return self.rows


def _search_block(docs: DataFrame, queries: list[Counter], top: int) -> DataFrame:
    """Best documents of each query of a block: query (its place in the block), rank, key, score."""
    vocabulary = sorted({term for query in queries for term in query})
    number = {term: k for k, term in enumerate(vocabulary)}
    counted = files.written(term_counts(docs, vocabulary), "term-counts")
    n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weight = np.zeros(len(vocabulary), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    plan = SharedSums([Counter({number[t]: n for t, n in query.items()}) for query in queries])
    shared = docs.sparkSession.sparkContext.broadcast((plan, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weight = shared.value
        best = _Best(len(plan.answered), top)
        step = max(1, _SUMS // plan.size)
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                sizes = part.column("n_terms").to_numpy()
                terms, counts = (part.column(c).flatten().to_numpy() for c in ("terms", "counts"))
                doc = np.repeat(np.arange(len(part)), np.diff(part.column("terms").offsets.to_numpy()))
                length = 75 + 25 * sizes * n_docs // n_terms
                by_term = np.zeros((len(weight), len(part)), np.int64)
                by_term[terms, doc] = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length[doc]))
                best.add(plan.add_up(by_term), part.column("key").to_numpy())
        query, score, key = best.prune()
        yield pa.RecordBatch.from_arrays([pa.array(np.array(plan.answered, np.int32)[query]), pa.array(key), pa.array(score)], ["query", "key", "score"])

    if not plan.size:
        return docs.sparkSession.createDataFrame([], "query int, rank int, key long, score long")
    found = counted.where("key is not null and size(terms) > 0").mapInArrow(run, "query int, key long, score long")
    # Every task returns a query's best documents; they are ranked in salted groups first, so that no group grows with the tasks.
    order = [F.desc("score"), F.asc("key")]
    salted = F.row_number().over(Window.partitionBy("query", F.pmod(F.xxhash64("key"), F.lit(64))).orderBy(*order))
    ranked = found.withColumn("rank", salted).where(F.col("rank") <= top)
    return ranked.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= top).select("query", "rank", "key", "score")


def search(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "item_id",
           query_text: str = "text", top: int = TOP) -> DataFrame:
    """The `top` documents with the highest scores above 0 for each query: query_key, rank, key, score.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII; only A to Z are lower-cased. A term counts more if few documents hold
    it and if it is frequent in a short document; all but the logarithm is
    computed in whole numbers, so that ties are real. They go to the smaller
    key. Texts without terms, null ones included, neither count nor match.
    Equal rows of `queries` are one query; rows that share only the key are
    ranked apart. Rows of `docs` without key count but aren't returned. Keys
    are whole numbers.

    Queries are answered in blocks, each with one pass over the documents.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    asked = files.written(queries.select(F.col(query_key).alias("id"), F.col(query_text).alias("text")).distinct().orderBy("id", "text"), "queries")
    results, block = [], []

    def answer():
        found = _search_block(rows, [Counter(t for run in terms_of((q.text or "").encode()) for t in run) for q in block], top)
        names = docs.sparkSession.createDataFrame([(k, q.id) for k, q in enumerate(block)], f"query int, id {asked.schema['id'].dataType.simpleString()}")
        results.append(files.written(found.join(F.broadcast(names), "query").select(F.col("id").alias(query_key), "rank", F.col("key").alias(key), "score"), "ranked"))
        block.clear()

    for query in asked.toLocalIterator():
        block.append(query)
        if len(block) == BLOCK:
            answer()
    if block or not results:
        answer()
    return reduce(DataFrame.unionByName, results)


def rank_documents(spark, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
