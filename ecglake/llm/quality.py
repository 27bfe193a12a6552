"""Text quality by logistic regression over hashed word n-grams.

Weights are learned one document at a time with follow-the-regularised-leader
updates and applied as sparse dot products over whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecglake.llm import text as tx
from ecglake.llm.language import is_held_out
from ecglake.session import ship_package

# Kinds of bytes; a token is a run of one kind, so "end###" is a word and a symbol run.
_KIND = np.full(256, 4, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[48:58] = 1
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 2

# Stands for "the same word again" in any pair of equal neighbours, whatever the word.
_AGAIN = np.uint64(0xB5297A4D3F84D5B5)


class NgramRegression:
    """Logistic regression on the shares of hashed n-grams in a text."""

    def __init__(self, bits: int = 18, ngrams: int = 2, rate: float = 0.5, l1: float = 1e-4, l2: float = 1e-3):
        self.bits, self.ngrams, self.rate, self.l1, self.l2 = bits, ngrams, rate, l1, l2
        self.weights = np.zeros((1 << bits) + 1)

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashed n-grams of each text: all indices, and each text's bounds among them."""
        data, offsets = tx.buffer_of(texts)
        parts, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for a, b in tx.runs(offsets):
            bounds = offsets[a : b + 1] - offsets[a]
            inner = data[offsets[a] : offsets[b]]
            starts, ends, first = _tokens(inner, bounds)
            words = tx.span_hashes(inner, starts, ends)
            groups = [tx.windows(words, first, n) for n in range(1, self.ngrams + 1)]
            again = np.setdiff1d(np.flatnonzero(words[1:] == words[:-1]) + 1, first)
            groups.append((np.full(len(again), _AGAIN), np.searchsorted(first, again, side="right") - 1))
            hashes, owner = (np.concatenate(x) for x in zip(*groups, strict=True))
            order = np.argsort(owner, kind="stable")
            parts.append((hashes[order] >> np.uint64(64 - self.bits)).astype(np.int64))
            sizes.append(np.bincount(owner, minlength=b - a))
        return np.concatenate(parts), np.cumsum(np.concatenate(sizes))

    def fit(self, texts: pa.Array, labels: np.ndarray, passes: int = 3) -> None:
        """Learn from whole texts, in an order drawn anew for each pass from a fixed seed."""
        places, values, sizes = [], [], [0]
        for start in range(0, len(texts), 200):  # a few texts at a time keep the driver's memory low
            index, bounds = self.features(texts.slice(start, 200))
            rows = [np.unique(index[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            places.append(np.concatenate([np.append(found, 1 << self.bits) for found, _ in rows]).astype(np.int32))
            values.append(np.concatenate([np.append(self.scale(n, n.sum()), 1.0) for _, n in rows]).astype(np.float32))
            sizes.extend(len(found) + 1 for found, _ in rows)
        all_places, all_values, bounds = np.concatenate(places), np.concatenate(values), np.cumsum(sizes)
        del places, values
        leader, squares = np.zeros_like(self.weights), np.zeros_like(self.weights)
        order = np.random.default_rng(0)
        for _ in range(passes):
            for k in order.permutation(len(texts)):
                own = slice(bounds[k], bounds[k + 1])
                places, values = all_places[own], all_values[own]
                z, n = leader[places], squares[places]
                w = self._weights(z, n)
                gradient = (_sigmoid(w @ values) - labels[k]) * values
                grown = n + gradient**2
                leader[places] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / self.rate * w
                squares[places] = grown
        self.weights = self._weights(leader, squares)

    @staticmethod
    def scale(counts, total):
        """An n-gram's value: its share among the text's, times a constant that suits the step size."""
        return counts * (16.0 / np.maximum(total, 1))

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= self.l1, 0.0, -(z - np.sign(z) * self.l1) / ((1 + np.sqrt(n)) / self.rate + self.l2))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each whole text; an empty text's follows from the bias alone."""
        index, bounds = self.features(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[index])])
        sizes = np.diff(bounds)
        return _sigmoid(self.scale(sums[bounds[1:]] - sums[bounds[:-1]], sizes) + self.weights[-1])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes of one kind other than white space, and per text the index of its first run."""
    kind = _KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    solid = kind[cuts[:-1]] > 0
    starts, ends = cuts[:-1][solid], cuts[1:][solid]
    return starts, ends, np.searchsorted(starts, bounds)


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
          sample_rows: int = 8000) -> NgramRegression:
    """Fit on about `sample_rows` labelled documents, drawn by a hash of their key.

    A key labelled more than once counts as 1 only if all its labels are 1.
    Rows without text or label are left out. The sample goes to the driver.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.min(label).alias("_label"))
    share = min(1.0, sample_rows / max(1, known.count()))
    draw = F.pmod(F.xxhash64(key, F.lit("quality sample")), F.lit(1_000_000)) / 1_000_000
    chosen = known.where(draw < share)
    rows = docs.select(key, text).where(F.col(text).isNotNull()).join(F.broadcast(chosen), key).select(text, "_label").toArrow()
    model = NgramRegression()
    if len(rows):
        model.fit(tx.texts_of(rows[text].combine_chunks()), rows["_label"].to_numpy())
    return model


def rate(docs: DataFrame, model: NgramRegression, text: str = "text", threshold: float = 0.3, drop_text: bool = False) -> DataFrame:
    """Append score (0 to 1) and predicted (1 from the threshold on) for each whole text; null counts as empty."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        score = shared.value.score(texts)
        return [pa.array(score), pa.array((score >= threshold).astype(np.int32))]

    return tx.map_text(docs, text, "score double, predicted int", compute, drop_text)


def score_documents(spark, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled rows that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out())
    rows = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return rate(rows, train(docs, labels), drop_text=True)
