"""Token ids as Arrow files of equal-length sequences, for random access in training.

Documents follow each other in ascending id. Their tokens fill sequences of a
fixed length; a record batch holds a fixed number of sequences, so sequence i
is row `i % rows` of batch `i // rows` and can be read from a memory map
without copying. A mask of the same length tells tokens from the padding at a
file's end, and two small list columns say which documents end where.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ecglake.llm import files
from ecglake.llm import text as tx
from ecglake.session import cut_lineage, new_work_dir, ship_package

# Words encoded in one call; the library keeps about a kilobyte per word meanwhile.
_WORDS_AT_ONCE = 20_000

# Bytes of text whose distinct words are encoded once: the more, the fewer words are met again.
_TEXT_AT_ONCE = 16 << 20

_LOADED: dict[bytes, object] = {}


def _tokenizer(definition: bytes):
    """The tokenizer of a JSON definition, loaded once per Python worker."""
    if definition not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _LOADED.clear()
        _LOADED[definition] = Tokenizer.from_buffer(definition)
        _LOADED[definition].encode_special_tokens = True
    return _LOADED[definition]


def encode_words(texts: pa.Array, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Ids of whole texts for a tokenizer that splits at white space and drops it.

    The tokenizer must also split punctuation from the letters before it, so that
    "word", "word." and "word," share one encoding. Each distinct word is encoded
    once, many in one string, and their ids are told apart by their places in it.
    Strings of special tokens in a text are ordinary text. Returns all ids and
    each text's bounds among them.
    """
    # ascii_lower misplaces texts that don't start at their buffer's beginning, as slices don't; the copy does.
    apart = pc.replace_substring_regex(pc.ascii_lower(pa.concat_arrays([texts])), r"(\p{Ll})([.,!?;:])", r"\1 \2")
    words = pc.ascii_split_whitespace(apart)
    bounds = words.offsets.to_numpy()
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary
    ids, counts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
    for at in range(0, len(distinct), _WORDS_AT_ONCE):
        part = distinct.slice(at, _WORDS_AT_ONCE)
        got = tokenizer.encode(" ".join(part.to_pylist()), add_special_tokens=False)
        ends = np.cumsum(pc.utf8_length(part).to_numpy() + 1)
        begins = np.array([begin for begin, _ in got.offsets], np.int64)
        ids.append(np.array(got.ids, np.uint32))
        counts.append(np.bincount(np.searchsorted(ends, begins, side="right"), minlength=len(part)))
    word_bounds = np.cumsum(np.concatenate(counts))
    ids, inner = tx.take_ragged(np.concatenate(ids), word_bounds, coded.indices.to_numpy(zero_copy_only=False))
    return ids, inner[bounds - bounds[0]]


class SequenceWriter:
    """Packs documents' ids into sequences of one length and writes them batch by batch."""

    def __init__(self, sink, length: int, rows: int, id_type: pa.DataType):
        self.length, self.rows, self.id_type = length, rows, id_type
        self.schema = pa.schema([
            ("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length)),
            ("documents", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())),
        ])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.parts, self.waiting, self.written = [], 0, 0
        self.documents, self.ends = [], []

    def add(self, documents: list, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Append documents; document i has ids[bounds[i]:bounds[i + 1]], never none."""
        self.documents.extend(documents)
        self.ends.append(bounds[1:] - bounds[0] + self.written + self.waiting)
        self.parts.append(ids.astype(self.id_type.to_pandas_dtype()))
        self.waiting += len(ids)
        if self.waiting >= self.length * self.rows:
            self._flush(False)

    def _flush(self, last: bool) -> None:
        step = self.length * self.rows
        ids, ends = np.concatenate(self.parts), np.concatenate(self.ends)
        at = 0
        while len(ids) - at >= step or last and at < len(ids):
            real = min(step, len(ids) - at)
            n = -(-real // self.length)
            flat = np.zeros(n * self.length, ids.dtype)
            flat[:real] = ids[at : at + real]
            done = int(np.searchsorted(ends, self.written + real, side="right"))
            places = ends[:done] - self.written - 1
            row = np.searchsorted(places // self.length, np.arange(n + 1)).astype(np.int32)
            self.file.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(flat), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(flat)) < real), self.length),
                pa.ListArray.from_arrays(pa.array(row), pa.array(self.documents[:done], pa.int64())),
                pa.ListArray.from_arrays(pa.array(row), pa.array((places % self.length).astype(np.int32))),
            ], schema=self.schema))
            self.documents, ends = self.documents[done:], ends[done:]
            self.written += real
            at += real
        self.parts, self.waiting, self.ends = [ids[at:]], len(ids) - at, [ends]

    def close(self) -> int:
        """Write what is left, padded to whole sequences; returns the number of tokens."""
        if self.parts:
            self._flush(True)
        self.file.close()
        return self.written


def write_sequences(docs: DataFrame, tokenizer: str, folder: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                    length: int = 2048, rows: int = 64) -> DataFrame:
    """Encode whole texts, end each document with `end_id`, and write Arrow files in ascending document id.

    `tokenizer` is a JSON definition whose words white space separates. Null
    texts count as empty and give the end id alone; rows without id come
    first; rows with equal ids are ordered by text. Returns one row per file: part
    (ascending with the ids), path, n_documents, n_tokens. The returned table
    is materialised, so it names exactly the files of tasks that succeeded.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, "rb") as source:
        definition = source.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    id_type = pa.uint16() if _tokenizer(definition).get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else pa.uint32()
    ordered = docs.select(doc_id, text).repartitionByRange(doc_id).sortWithinPartitions(doc_id, text)

    def run(batches):
        part, writer, n = TaskContext.get().partitionId(), None, 0
        first = next(batches, None)
        if first is None:
            return
        with files.new_file(folder, f"tokens-{part:06d}", ".arrow") as (sink, path):
            writer = SequenceWriter(sink, length, rows, id_type)
            for batch in _chain(first, batches):
                for piece in tx.slices(batch, text, _TEXT_AT_ONCE):
                    ids, bounds = encode_words(tx.texts_of(piece.column(text)), _tokenizer(shared.value))
                    ids = np.insert(ids, bounds[1:], end_id)
                    writer.add(piece.column(doc_id).cast(pa.int64()).to_pylist(), ids, bounds + np.arange(len(bounds)))
                    n += len(piece)
            tokens = writer.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_documents": [n], "n_tokens": [tokens]})

    return cut_lineage(ordered.mapInArrow(run, "part long, path string, n_documents long, n_tokens long"))


def _chain(first, rest):
    yield first
    yield from rest


def read_documents(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back, one row per document, one task per file.

    Columns: doc_id, start (tokens of all documents before it), n_tokens, and
    ids_crc32 over its ids as little-endian unsigned 32-bit integers. The
    driver only sees the manifest, one row per file.
    """
    ship_package(manifest.sparkSession)
    listing = sorted((r.part, r.n_tokens) for r in manifest.select("part", "n_tokens").collect())
    starts, total = {}, 0
    for part, n in listing:
        starts[part] = total
        total += n
    shared = manifest.sparkSession.sparkContext.broadcast(starts)

    def run(batches):
        for batch in batches:
            for part, path in zip(batch["part"].to_pylist(), batch["path"].to_pylist(), strict=True):
                yield from documents_in(path, shared.value[part])

    return manifest.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_in(path: str, start: int = 0):
    """Record batches of the documents in one file; a document may span sequences and batches."""
    system, name = files.locate(path)
    with system.open_input_file(name) as source:
        reader = pa.ipc.open_file(source)
        size, crc = 0, 0
        for k in range(reader.num_record_batches):
            batch = reader.get_batch(k)
            length = batch.schema.field("ids").type.list_size
            ids = batch["ids"].flatten().to_numpy().astype("<u4")[: pc.sum(batch["mask"].flatten()).as_py()]
            row = np.repeat(np.arange(len(batch)), np.diff(batch["ends"].offsets.to_numpy()))
            ends = row * length + batch["ends"].flatten().to_numpy() + 1
            out, at = [], 0
            for end in ends.tolist():
                crc = zlib.crc32(ids[at:end], crc)
                size += end - at
                out.append((start, size, crc))
                start, size, crc, at = start + size, 0, 0, end
            crc, size = zlib.crc32(ids[at:], crc), size + len(ids) - at
            if out:
                columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["documents"].flatten(), *columns], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_sequence(path: str, index: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a file; on a local disk only its pages are touched."""
    system, name = files.locate(path)
    source = pa.memory_map(name) if system.type_name == "local" else system.open_input_file(name)
    reader = pa.ipc.open_file(source)
    batch = reader.get_batch(0)
    rows = max(1, len(batch))
    batch = reader.get_batch(index // rows)
    row = index % rows
    return batch["ids"][row].values.to_numpy(), batch["mask"][row].values.to_numpy(zero_copy_only=False)


def tokenize_documents(spark, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's tokens to sequence files, read them back, and return each document's place and checksum."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_documents(write_sequences(docs, path, new_work_dir(spark, "token-files"), end_id=2))
