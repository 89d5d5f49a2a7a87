"""Token ids in binary files: blocks of ids as byte planes, each compressed, with an index.

A file holds the documents of one id range. Its ids are cut into blocks of
``BLOCK``; a block is transposed into four planes, one for each byte of the
32-bit little-endian ids, since bytes of one rank resemble each other. Layout::

    planes of block 0, planes of block 1, ...     zstandard frames
    document ids, tokens of each document         zstandard frames of 64-bit integers
    size of every frame                           64-bit integers, four for each block, then two
    number of blocks, number of tokens            two 64-bit integers
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderflow.llm.common import stored

BLOCK = 1 << 16
CACHE = 500_000


class Encoder:
    """Encodes texts word by word and remembers the ids of words.

    For a tokenizer that drops white space and never joins across it, this gives
    the ids of the whole text. Words are looked up as they stand: capitals and
    the marks around a word can decide its ids, as in ``<|endoftext|>`` or ``”.``.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def learn(self, tokens: set[bytes]) -> None:
        new = [t for t in tokens if t not in self.known]
        if len(self.known) + len(new) > CACHE:
            self.known, new = {}, list(tokens)
        for token, found in zip(new, self.tokenizer.encode_batch_fast([t.decode() for t in new], add_special_tokens=False)):
            self.known[token] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        for i in range(0, len(texts), 256):
            split = [t.encode().split() if t else [] for t in texts[i : i + 256]]
            self.learn(set().union(*split))
            for own in split:
                yield b"".join(map(self.known.__getitem__, own))


ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """One encoder for each Python worker, kept over its tasks."""
    if path not in ENCODERS:
        ENCODERS[path] = Encoder(path)
    return ENCODERS[path]


class Writer:
    """Writes one file; ``add`` takes documents in order."""

    def __init__(self, out):
        self.out, self.rest, self.frames, self.docs, self.sizes = out, bytearray(), [], [], []
        self.pack = zstandard.ZstdCompressor(level=3).compress

    def _put(self, data: bytes) -> None:
        frame = self.pack(data)
        self.out.write(frame)
        self.frames.append(len(frame))

    def _blocks(self, least: int) -> None:
        at = 0
        while len(self.rest) - at >= least:
            block = np.frombuffer(bytes(self.rest[at : at + 4 * BLOCK]), np.uint8).reshape(-1, 4)
            for plane in range(4):
                self._put(block[:, plane].tobytes())
            at += 4 * BLOCK
        del self.rest[:at]

    def add(self, doc: int | None, ids: bytes) -> None:
        self.docs.append(-(2**63) if doc is None else doc)
        self.sizes.append(len(ids) // 4)
        self.rest += ids
        self._blocks(4 * BLOCK)

    def close(self) -> None:
        self._blocks(1)
        blocks = len(self.frames) // 4
        for column in (self.docs, self.sizes):
            self._put(np.array(column, "<i8").tobytes())
        self.out.write(np.array([*self.frames, blocks, sum(self.sizes)], "<i8").tobytes())


def read_file(file, start: int = 0) -> Iterator[tuple[int | None, int, int, int]]:
    """Each document of an open file: id, tokens before it, its tokens, and the CRC-32 of its ids.

    Reads one block at a time, however long a document is.
    """
    unpack, end = zstandard.ZstdDecompressor().decompress, file.size()
    blocks = int(np.frombuffer(file.read_at(16, end - 16), "<i8")[0])
    frames = np.frombuffer(file.read_at(8 * (4 * blocks + 2), end - 16 - 8 * (4 * blocks + 2)), "<i8")
    begins = np.cumsum(frames) - frames
    read = lambda i: unpack(file.read_at(int(frames[i]), int(begins[i])))
    docs, sizes = (np.frombuffer(read(4 * blocks + i), "<i8").tolist() for i in (0, 1))
    data, at, block = b"", 0, 0
    for doc, size in zip(docs, sizes):
        crc, left = 0, 4 * size
        while left:
            if at == len(data):
                planes = [np.frombuffer(read(4 * block + i), np.uint8) for i in range(4)]
                data, at, block = np.stack(planes, axis=1).tobytes(), 0, block + 1
            part = data[at : at + left]
            crc, at, left = zlib.crc32(part, crc), at + len(part), left - len(part)
        yield None if doc == -(2**63) else doc, start, size, crc
        start += size


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode all texts and write them in order of ``doc_id``, nulls first.

    ``folder`` must be one that every executor can write, ``tokenizer`` a file
    that each can read. Each text is followed by ``end_id``; null and empty texts
    are that id alone. Returns the list of files: ``part`` (their order),
    ``file``, ``n_tokens``, and ``start``, the ids in the files before. A task
    that is run again writes another file, and only files of finished tasks are
    listed, so a lost executor leaves no gap and no double.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, out = TaskContext.get().partitionId(), None, None
        name = f"{folder}/{part:06d}-{uuid.uuid4().hex}.ids"
        for batch in batches:
            if batch.num_rows and not writer:
                system, path = FileSystem.from_uri(name)
                system.create_dir(path.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(path)
                writer = Writer(out)
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder(tokenizer).encode(batch["text"].to_pylist())):
                writer.add(doc, ids + end)
        if writer:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "n_tokens": sum(writer.sizes)}])

    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    files = stored(rows.mapInArrow(run, "part long, file string, n_tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_tokens(files: DataFrame) -> DataFrame:
    """Read the listed files back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document."""
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                system, path = FileSystem.from_uri(name)
                with system.open_input_file(path) as file:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*read_file(file, start)), schema.types)], schema=schema)

    return files.select("file", "start").repartition(max(1, files.count()), "file").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
