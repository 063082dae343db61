"""Token ids of a corpus in Arrow files of equal-length sequences.

Documents are laid end to end in ascending order of their ids. Each file holds record
batches with a fixed-size list of ids and a fixed-size mask a row, so sequence ``i``
lies at a place that follows from ``i`` alone and is read from a memory map without
copying. A second file beside it says where in the first each document lies.

A file's name is new for each attempt of a task. Spark commits the list of the files
of those attempts that succeeded, so repeated, killed or speculative tasks leave
nothing in the result.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repurchase.llm.texts import checkpointed, id_and_text, read_table
from repurchase.session import run_dir

BATCH_ROWS = 64

#: Parts of a text that a byte-level tokenizer splits anyway: white space with the
#: characters after it, and Latin letters before a space or punctuation. Python also
#: counts the characters 1C to 1F as white space; tokenizers don't.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
CHUNK = re.compile(rf"{_SPACE}*(?:[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[\s.,;:!?|]|\Z)|{_OTHER}+)|{_SPACE}+")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts with a byte-level tokenizer, words that come back from memory.

    Words are kept in two generations of up to ``max_bytes`` each, counting letters and ids. When the
    younger one is full it becomes the older, whose words stay if they are met again.
    """

    def __init__(self, path: str, max_bytes: int = 5_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words, self.older, self.held, self.max_bytes = {}, {}, 0, max_bytes

    def encode(self, texts: list[str], end_id: int) -> list[bytes]:
        """Ids of each text and ``end_id``, as little-endian integers of ``dtype``."""
        chunked = [CHUNK.findall(text) for text in texts]
        new = set().union(*chunked).difference(self.words)
        known = {word: self.older[word] for word in new & self.older.keys()}
        new = list(new.difference(known))
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        known.update((word, np.array(x.ids, self.dtype).tobytes()) for word, x in zip(new, found))
        self.words.update(known)
        end = np.array([end_id], self.dtype).tobytes()
        encoded = [b"".join(map(self.words.__getitem__, chunks)) + end for chunks in chunked]
        self.held += sum(map(len, known)) + sum(map(len, known.values()))
        if self.held > self.max_bytes:
            self.words, self.older, self.held = {}, self.words, 0
        return encoded


@cache
def text_encoder(path: str) -> TextEncoder:
    """The encoder of the tokenizer at ``path``, kept by each worker process."""
    return TextEncoder(path)


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


class SequenceWriter:
    """Packs ids into rows of ``length`` and writes them in batches of BATCH_ROWS rows."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.dtype, self.length, self.held, self.size, self.total = dtype, length, [], 0, 0
        kinds = pa.list_(pa.from_numpy_dtype(dtype), length), pa.list_(pa.bool_(), length)
        self.schema = pa.schema(list(zip(("ids", "mask"), kinds)))
        self.file = ipc.new_file(sink, self.schema)

    def add(self, ids: bytes) -> None:
        self.held.append(ids)
        self.size += len(ids) // self.dtype.itemsize
        self.total += len(ids) // self.dtype.itemsize
        if self.size >= self.length * BATCH_ROWS:
            self._write(self.size // (self.length * BATCH_ROWS) * self.length * BATCH_ROWS)

    def _write(self, count: int) -> None:
        ids = np.frombuffer(b"".join(self.held), self.dtype)
        self.held, self.size = [ids[count:].tobytes()], max(0, len(ids) - count)
        ids = ids[:count]
        rows = -(-len(ids) // self.length)
        padded = np.zeros(rows * self.length, self.dtype)
        padded[: len(ids)] = ids
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, np.arange(len(padded)) < len(ids))]
        self.file.write_table(pa.Table.from_arrays(lists, schema=self.schema), max_chunksize=BATCH_ROWS)

    def close(self) -> None:
        if self.size:
            self._write(self.size)
        self.file.close()


class SequenceFile:
    """Random access to the sequences of one file and to runs of ids across them."""

    def __init__(self, source):
        self.file = ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size
        self.at, self.ids = -1, np.zeros(0)

    def sequence(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one row; the ids are a view of the file."""
        batch = self.file.get_batch(row // BATCH_ROWS).slice(row % BATCH_ROWS, 1)
        return batch["ids"].flatten().to_numpy(), batch["mask"].flatten().to_numpy(zero_copy_only=False)

    def ids_between(self, start: int, end: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` to before ``end``, in views of one batch each."""
        size = self.length * BATCH_ROWS
        while start < end:
            if self.at != start // size:
                self.at = start // size
                self.ids = self.file.get_batch(self.at)["ids"].flatten().to_numpy()
            first = start % size
            last = min(size, first + end - start)
            yield self.ids[first:last]
            start += last - first


_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Write the ids of all texts to ``folder`` and return the files: ``part``, ``file``, ``n_tokens``, ``start``.

    ``start`` counts the ids in all files before. Documents lie in ascending order of
    ``doc_id`` (nulls first, rows with one id by text), each followed by ``end_id``. A null
    or empty text gives ``end_id`` alone; an empty table gives no files. Texts are encoded
    whole, without added special tokens. ``folder`` must be shared by all executors.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, writer, name = text_encoder(tokenizer_file), None, uuid.uuid4().hex
        system, path = _file_system(folder)
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                system.create_dir(path)
                tokens, about = (system.open_output_stream(f"{path}/{name}.{x}.arrow") for x in ("tokens", "documents"))
                writer, documents = SequenceWriter(tokens, encoder.dtype, length), ipc.new_file(about, _DOCUMENTS)
            encoded = encoder.encode(batch.column("text").to_pylist(), end_id)
            sizes = np.array([len(x) // encoder.dtype.itemsize for x in encoded], np.int64)
            starts = writer.total + np.cumsum(sizes) - sizes
            for ids in encoded:
                writer.add(ids)
            documents.write(pa.record_batch([batch.column("doc_id").cast(pa.int64()), starts, sizes], schema=_DOCUMENTS))
        if writer is not None:
            for file in (writer, documents, tokens, about):
                file.close()
            row = {"part": TaskContext.get().partitionId(), "file": name, "n_tokens": writer.total}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int64()), ("file", pa.string()), ("n_tokens", pa.int64())]))

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = checkpointed(ordered.mapInArrow(write, "part long, file string, n_tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts all ids before the document, ``ids_crc32`` is the checksum of its ids
    as little-endian unsigned 32-bit integers, for comparing copies of a corpus.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            sequences = SequenceFile(system.open_input_file(f"{path}/{row['file']}.tokens.arrow"))
            documents = ipc.open_file(system.open_input_file(f"{path}/{row['file']}.documents.arrow"))
            for batch in map(documents.get_batch, range(documents.num_record_batches)):
                sums = []
                for start, size in zip(batch["start"].to_pylist(), batch["n_tokens"].to_pylist()):
                    crc = 0
                    for ids in sequences.ids_between(start, start + size):
                        crc = zlib.crc32(ids.astype("<u4"), crc)
                    sums.append(crc)
                starts = pa.array(batch["start"].to_numpy() + row["start"])
                yield pa.record_batch(
                    [batch["doc_id"], starts, batch["n_tokens"], pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids as training sequences and list the documents found in the files."""
    folder = run_dir(spark, "token_files")
    files = write_token_files(read_table(spark, data_dir, "documents"), tokenizer_path(), folder)
    return read_token_files(files, folder)
