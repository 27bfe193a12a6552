"""Language identification with piece unigrams summed over all segmentations.

Each language has a probability for every piece of one fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by a
forward pass over its bytes; a text's is the product over its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecglake.llm import text as tx
from ecglake.session import ship_package

UNKNOWN = "und"

# Longest words, in bytes, that the model learns from. It scores words of any length.
_LEARNED = 32

# Words scored at once, and the bytes after which their probabilities are rescaled to stay within a double.
_WORDS = 8_000
_RESCALED = 8


def vocabulary(path: str) -> list[bytes]:
    """Pieces of a SentencePiece model with a space as word start, and all single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    real = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    pieces = {model.id_to_piece(i).replace("▁", " ").encode() for i in real}
    return sorted(pieces | {bytes([b]) for b in range(256)})


class PieceUnigrams:
    """Piece probabilities per language and the forward pass that scores words with them."""

    def __init__(self, pieces: list[bytes]):
        data, offsets = tx.buffer_of(pa.array(pieces, pa.large_binary()))
        hashes = tx.span_hashes(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.longest = max(map(len, pieces))
        self.languages: list[str] = []
        self.weights = np.zeros((len(pieces) + 1, 0))

    def fit(self, words: dict[str, tuple[pa.Array, np.ndarray]], passes: int = 2, shared: float = 0.1) -> None:
        """Estimate every language's pieces from its distinct words and their counts.

        Expectation-maximisation over all segmentations of words of up to 32 bytes. A share of every
        probability comes from the mean over languages and from the single
        bytes, alike for all, so that unseen pieces favour no language.
        """
        self.languages = sorted(words)
        found = np.zeros((len(self.hashes), len(self.languages)))
        for k, language in enumerate(self.languages):
            short = pc.less_equal(pc.binary_length(words[language][0]), _LEARNED)
            learned, counts = words[language][0].filter(short), words[language][1][short.to_numpy(zero_copy_only=False)].astype(float)
            weights = np.full((len(self.hashes), 1), 1 / len(self.hashes))
            weights[-1] = 0
            for _ in range(passes + 1):
                got = np.zeros(len(self.hashes))
                for rows, forward, index in self._by_length(learned, weights):
                    _expect(got, counts[rows], weights, forward, index)
                weights = ((got + 1e-3) / (got + 1e-3).sum())[:, None]
                weights[-1] = 0
            found[:, k] = weights[:, 0]
        common = found.mean(axis=1, keepdims=True) + 1e-7
        self.weights = (1 - shared) * found + shared * common
        self.weights[-1] = 0

    def _pieces(self, sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Numbers of the pieces that fill the spans from `first` to `last`; a span that is none gets the last number, of weight 0."""
        hashes = tx.mixed((sums[last] - sums[first]) * tx.powers("down", len(sums))[first])
        place = np.searchsorted(self.hashes, hashes)
        place[self.hashes[np.minimum(place, len(self.hashes) - 1)] != hashes] = len(self.hashes) - 1
        return place

    def _by_length(self, words: pa.Array, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, dict]]:
        """Words of one length at a time: their rows, the forward probabilities at each byte, and the pieces of each span."""
        data, offsets = tx.buffer_of(words)
        sums, sizes = _hash_sums(data), np.diff(offsets)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            forward = np.zeros((size + 1, len(rows)))
            forward[0] = 1
            index = {}
            for end in range(1, size + 1):
                for begin in range(max(0, end - self.longest), end):
                    index[begin, end] = self._pieces(sums, offsets[rows] + begin, offsets[rows] + end)
                    forward[end] += forward[begin] * weights[index[begin, end], 0]
            yield rows, forward, index

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Log-probability of each whole word, its leading space included, in each language: the sum over all segmentations.

        Words are scored together, the longest first, so that those still going on at a byte stand in front.
        """
        data, offsets = tx.buffer_of(words)
        sums, sizes = _hash_sums(data), np.diff(offsets)
        logs = np.zeros((len(words), len(self.languages)))
        order = np.argsort(-sizes, kind="stable")
        for at in range(0, len(order), _WORDS):
            rows = order[at : at + _WORDS]
            before = np.zeros((self.longest, len(rows), len(self.languages)))  # probabilities up to the last bytes, by their place modulo `longest`
            before[0] = 1
            for end in range(1, int(sizes[rows[0]]) + 1):
                rows = rows[: np.searchsorted(-sizes[rows], -end, side="right")]
                begin = np.arange(max(0, end - self.longest), end)
                first = offsets[rows] + begin[:, None]
                place = self._pieces(sums, first, np.broadcast_to(offsets[rows] + end, first.shape))
                now = np.einsum("bwl,bwl->wl", before[begin % self.longest, : len(rows)], self.weights[place])
                before[end % self.longest, : len(rows)] = now
                if end % _RESCALED == 0:
                    before[:, : len(rows)] /= now
                    logs[rows] += np.log(now)
                elif sizes[rows[-1]] == end:
                    done = np.searchsorted(-sizes[rows], -end)
                    logs[rows[done:]] += np.log(now[done:])
        return logs

    def score(self, texts: pa.Array) -> np.ndarray:
        """Log-probability of each lower-cased text in each language."""
        words = pc.ascii_split_whitespace(texts)
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        per_word = self.word_scores(_marked(coded.dictionary))
        per_word[pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) == 0] = 0
        picked = per_word[coded.indices.to_numpy(zero_copy_only=False)]
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        return np.stack([np.bincount(owner, picked[:, k], len(texts)) for k in range(picked.shape[1])], axis=1)


def _hash_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any span of data follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(tx.byte_terms(data), out=sums[1:])
    return sums


def _marked(words: pa.Array) -> pa.Array:
    """Words with the leading space that marks a word's start in the vocabulary."""
    return pc.binary_join_element_wise(pa.scalar("", pa.large_string()), words.cast(pa.large_string()), pa.scalar(" ", pa.large_string()))


def _expect(found: np.ndarray, counts: np.ndarray, weights: np.ndarray, forward: np.ndarray, index: dict) -> None:
    """Add the expected uses of each piece over all segmentations of some words of one length."""
    backward = np.zeros(forward.shape)
    backward[-1] = 1
    scale = counts / forward[-1]
    for begin, end in sorted(index, reverse=True):
        place = index[begin, end]
        used = weights[place, 0] * backward[end]
        backward[begin] += used
        found += np.bincount(place, forward[begin] * used * scale, len(found))


def train(docs: DataFrame, pieces: str, text: str = "text", language: str = "lang", key: str = "doc_id",
          sample_docs: int = 100, max_languages: int = 200) -> PieceUnigrams:
    """Fit the model on about `sample_docs` documents of each language, drawn by a hash of their key.

    Rows without text or language are left out, as are languages beyond the
    `max_languages` most frequent ones. Only the sample's distinct
    words and their counts reach the driver.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    frequent = known.groupBy(language).count().orderBy(F.desc("count"), language).limit(max_languages)
    per_language = {r[0]: r[1] for r in frequent.collect()}
    model = PieceUnigrams(vocabulary(pieces))
    if not per_language:
        return model
    share = F.create_map(*(F.lit(x) for k, n in per_language.items() for x in (k, min(1.0, sample_docs / n))))
    draw = F.pmod(F.xxhash64(key, F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    words = (
        known.where(draw < share[F.col(language)])
        .select(F.col(language).alias("language"), F.explode(tx.words_of(F.lower(text))).alias("word"))
        .groupBy("language", "word").count().toArrow().combine_chunks()
    )
    groups = {}
    for name in pc.unique(words["language"]).to_pylist():
        rows = words.filter(pc.equal(words["language"], name)).combine_chunks()
        groups[name] = (_marked(rows["word"].combine_chunks()), rows["count"].to_numpy())
    model.fit(groups)
    return model


def identify(docs: DataFrame, model: PieceUnigrams, text: str = "text", drop_text: bool = False) -> DataFrame:
    """Append lang_pred and score (its posterior share among the learned languages) for each whole text.

    Texts that are null or have no letter get `und` with score 0, as does every
    text when no language was learned. Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        known = shared.value
        lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        if not known.languages:
            return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))]
        logs = known.score(pc.utf8_lower(texts))
        best = logs.argmax(axis=1)
        posterior = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.where(lettered, np.array(known.languages, object)[best], UNKNOWN)
        return [pa.array(names, pa.string()), pa.array(np.where(lettered, posterior, 0.0))]

    return tx.map_text(docs, text, "lang_pred string, score double", compute, drop_text)


def is_held_out(key: str = "doc_id") -> F.Column:
    """Whether a row is kept from training: one in five, by a checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def predict_languages(spark, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language of every document, learned from the rows that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = train(docs.where(~is_held_out()), pieces)
    rows = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify(rows, model, drop_text=True)
