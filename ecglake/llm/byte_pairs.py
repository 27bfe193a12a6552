"""Byte-level byte-pair encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens by a split pattern. A minimal perfect hash answers
pre-tokens that are whole vocabulary entries; every other pre-token is merged
from its bytes with a heap of adjacent pairs over a linked list. Equal
pre-tokens of an Arrow batch are encoded once.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecglake.llm import text as tx
from ecglake.session import ship_package

# Split pattern that belongs to the 50k byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# First bytes of characters that may be white space outside ASCII.
_MAYBE_SPACE = (0xC2, 0xE1, 0xE2, 0xE3)


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PerfectHash:
    """Minimal perfect hash over fixed byte strings: n keys fill n slots.

    Keys are dealt to small buckets. Buckets of several keys, largest first,
    search a displacement that sends all of them to free slots; single keys
    take the slots that are left. A full 64-bit hash per slot tells keys from
    strangers.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        data, offsets = tx.buffer_of(pa.array(keys, pa.large_binary()))
        hashes = tx.span_hashes(data, offsets[:-1], offsets[1:])
        self.n_buckets = n // 3 + 1
        self.shift = np.zeros(self.n_buckets, np.int64)
        self.key_of = np.full(n, -1, np.int64)
        bucket = (hashes % np.uint64(self.n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(self.n_buckets + 1))
        sizes = np.diff(bounds)
        taken = np.zeros(n, bool)
        tries = np.arange(1, 257, dtype=np.uint64)
        for b in np.argsort(-sizes, kind="stable"):
            if sizes[b] < 2:
                break
            members = order[bounds[b] : bounds[b + 1]]
            base = np.uint64(0)
            while True:
                slots = self._slots(hashes[members][None, :], (tries + base)[:, None], n)
                ordered = np.sort(slots, axis=1)
                good = ~taken[slots].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if good.any():
                    k = int(np.argmax(good))
                    break
                base += np.uint64(len(tries))
            self.shift[b] = int(tries[k] + base)
            taken[slots[k]] = True
            self.key_of[slots[k]] = members
        singles = np.flatnonzero(sizes == 1)
        free = np.flatnonzero(~taken)
        self.shift[singles] = -free - 1
        self.key_of[free] = order[bounds[singles]]
        self.hash_of = hashes[self.key_of]

    @staticmethod
    def _slots(hashes: np.ndarray, shift: np.ndarray, n: int) -> np.ndarray:
        return (tx.mixed(hashes + shift * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)).astype(np.int64)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Index of each string among the keys, or -1."""
        hashes = tx.span_hashes(data, offsets[:-1], offsets[1:])
        shift = self.shift[(hashes % np.uint64(self.n_buckets)).astype(np.int64)]
        slots = self._slots(hashes, np.maximum(shift, 0).astype(np.uint64), len(self.key_of))
        slots = np.where(shift < 0, -shift - 1, slots)
        return np.where(self.hash_of[slots] == hashes, self.key_of[slots], -1)


class BytePairs:
    """Encoder and decoder for one vocabulary of byte strings and merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        keys = list(ranks)
        self.whole = PerfectHash(keys)
        self.ids = np.fromiter(ranks.values(), np.uint32, len(keys))
        by_id = sorted(ranks.items(), key=lambda item: item[1])
        self.id_order = np.array([i for _, i in by_id], np.uint32)
        self.token_bytes = np.frombuffer(b"".join(k for k, _ in by_id), np.uint8)
        self.token_offsets = np.cumsum([0, *(len(k) for k, _ in by_id)])

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: always merge the leftmost adjacent pair of lowest rank."""
        rank, n = self.ranks.get, len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair = [rank(piece[i : i + 2]) for i in range(n - 1)]
        pair.append(None)
        heap = [(r, i) for i, r in enumerate(pair) if r is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if pair[i] != r:
                continue  # one of its sides has been merged since
            gone = after[i]
            end = after[i] = after[gone]
            pair[gone] = None
            if end < n:
                before[end] = i
                pair[i] = rank(piece[i : after[end]])
                if pair[i] is not None:
                    heapq.heappush(heap, (pair[i], i))
            else:
                pair[i] = None
            left = before[i]
            if left >= 0:
                pair[left] = rank(piece[left:end])
                if pair[left] is not None:
                    heapq.heappush(heap, (pair[left], left))
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and each text's bounds among them."""
        data, bounds = tx.buffer_of(texts)
        cuts = chunk_cuts(data, bounds)
        chunks = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), texts.buffers()[2]])
        chunks = chunks.dictionary_encode()
        split = regex.compile(self.pattern).findall
        pieces, counts = [], []
        for chunk in chunks.dictionary.to_pylist():
            found = split(chunk)
            pieces.extend(found)
            counts.append(len(found))
        pieces = pa.array(pieces, pa.large_string()).dictionary_encode()
        ids, piece_bounds = self._pieces(pieces.dictionary)
        ids, at = tx.take_ragged(ids, piece_bounds, pieces.indices.to_numpy(zero_copy_only=False))
        chunk_bounds = at[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        codes = chunks.indices.to_numpy(zero_copy_only=False)
        first = np.searchsorted(cuts, bounds)
        first[-1] = len(codes)
        parts, sizes = [], [np.zeros(1, np.int64)]
        for a, b in tx.runs(bounds):
            got, inner = tx.take_ragged(ids, chunk_bounds, codes[first[a] : first[b]])
            parts.append(got)
            sizes.append(np.diff(inner[first[a : b + 1] - first[a]]))
        return np.concatenate([np.zeros(0, np.uint32), *parts]), np.cumsum(np.concatenate(sizes))

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = tx.buffer_of(pieces)
        found = self.whole.find(data, offsets)
        sizes = np.ones(len(found), np.int64)
        missing = np.flatnonzero(found < 0)
        merged = [self.merge(piece.encode()) for piece in pieces.take(pa.array(missing)).to_pylist()]
        sizes[missing] = [len(m) for m in merged]
        out = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.empty(out[-1], np.uint32)
        ids[out[:-1][found >= 0]] = self.ids[found[found >= 0]]
        slots = np.repeat(out[:-1][missing], sizes[missing])
        inner = np.cumsum(sizes[missing]) - sizes[missing]
        ids[slots + np.arange(len(slots)) - np.repeat(inner, sizes[missing])] = [i for m in merged for i in m]
        return ids, out

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids and each id's bounds among them."""
        return tx.take_ragged(self.token_bytes, self.token_offsets, np.searchsorted(self.id_order, ids))


def chunk_cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places where a pre-token surely starts: texts' bounds, and spaces before a character that isn't white space."""
    solid = np.ones(256, bool)
    solid[[*range(0x09, 0x0E), *range(0x1C, 0x21), *_MAYBE_SPACE]] = False
    inner = data[bounds[0] : bounds[-1]]
    cuts = np.flatnonzero((inner[:-1] == 0x20) & solid[inner[1:]]) + bounds[0]
    return np.unique(np.concatenate([cuts, bounds]))


def _broadcast(df: DataFrame, ranks: str, pattern: str = PATTERN):
    """The coder of a rank file, built on the driver; a vocabulary is a few megabytes."""
    ship_package(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(BytePairs(read_ranks(ranks), pattern))


def encode(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids", pattern: str = PATTERN,
           drop_text: bool = False) -> DataFrame:
    """Append each whole text's ids, packed as little-endian unsigned 32-bit integers in a binary column.

    A null or empty text gives an empty value. `ranks` is the rank file's path,
    read on the driver. No special token is recognised in texts. A column named like `ids` is replaced.
    """
    shared = _broadcast(docs, ranks, pattern)

    def compute(texts: pa.Array) -> list:
        return [tx.binaries(*shared.value.encode(texts))]

    return tx.map_text(docs, text, f"`{ids}` binary", compute, drop_text)


def decode(encoded: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Append the bytes that packed ids stand for; null ids give empty bytes, an unknown id an error."""
    shared = _broadcast(encoded, ranks)
    schema = tx.with_fields(encoded, f"`{decoded}` binary")

    def run(batches):
        for batch in batches:
            coder = shared.value
            packed = pc.fill_null(batch.column(ids).cast(pa.large_binary()), b"")
            data, bounds = tx.buffer_of(packed)
            for a, b in tx.runs(bounds):
                part = data[bounds[a] : bounds[b]].view(np.uint32)
                if len(part) and (part > coder.id_order[-1]).any():
                    raise ValueError("an id is outside the vocabulary")
                values, at = coder.decode(part)
                column = tx.binaries(values, at[(bounds[a : b + 1] - bounds[a]) // 4])
                rows = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*(rows.column(f.name) for f in schema[:-1]), column], [f.name for f in schema])

    return encoded.mapInArrow(run, schema)


def encode_documents(spark, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both per document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, path, drop_text=True), path)
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
