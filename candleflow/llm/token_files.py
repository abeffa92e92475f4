"""Token ids of a corpus in compact binary files.

File layout: blocks, then an index (JSON), then the index's length (8 bytes, little-endian) and MAGIC.
A block holds up to BLOCK_IDS ids. Its ids are cut into four byte planes (all lowest bytes, all second
bytes, ...), because bytes of one plane resemble each other, and each plane is compressed on its own
with zstandard. The index lists, for each block, its first id's place, its number of ids and where
each plane lies; and, in planes of their own, every document's id and number of ids.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.encoding import word_encoder
from candleflow.session import new_work_dir
from candleflow.sources.tables import read_table

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 18
END_ID = 2


def _planes(values: np.ndarray) -> list[bytes]:
    """The compressed byte planes of an integer array."""
    pack = zstandard.ZstdCompressor(level=3)
    return [pack.compress(p.tobytes()) for p in values.view(np.uint8).reshape(len(values), values.itemsize).T]


def _joined(planes: list[bytes], n: int, dtype: str) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor()
    rows = [np.frombuffer(unpack.decompress(p, max_output_size=max(n, 1)), np.uint8) for p in planes]
    return np.ascontiguousarray(np.array(rows).T).view(dtype).ravel()


class TokenFileWriter:
    """Writes documents' ids one after the other, holding one block in memory."""

    def __init__(self, sink):
        self.sink, self.at, self.ids = sink, 0, 0
        self.blocks, self.names, self.sizes = [], [], []
        self.waiting, self.held = [], 0

    def _put(self, planes: list[bytes]) -> list[list[int]]:
        places = []
        for plane in planes:
            self.sink.write(plane)
            places.append([self.at, len(plane)])
            self.at += len(plane)
        return places

    def _flush(self, last: bool = False) -> None:
        data = b"".join(self.waiting)
        size = 4 * BLOCK_IDS
        end = len(data) if last else len(data) // size * size
        for k in range(0, end, size):
            ids = np.frombuffer(data[k : min(k + size, end)], "<u4")
            self.blocks.append([self.ids, len(ids), self._put(_planes(ids))])
            self.ids += len(ids)
        self.waiting, self.held = [data[end:]], len(data) - end

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.names.append(doc_id)
        self.sizes.append(len(ids) // 4)
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= 4 * BLOCK_IDS:
            self._flush()

    def close(self) -> None:
        self._flush(last=True)
        known = np.array([x is not None for x in self.names], np.uint8)
        names = np.array([x or 0 for x in self.names], "<i8")
        index = {"blocks": self.blocks, "documents": len(names), "known": self._put(_planes(known)),
                 "names": self._put(_planes(names)), "sizes": self._put(_planes(np.array(self.sizes, "<i8")))}
        packed = json.dumps(index).encode()
        self.sink.write(packed + len(packed).to_bytes(8, "little") + MAGIC)


def read_token_file(source, size: int) -> Iterator[tuple[int | None, int, bytes]]:
    """Each document's id, its first id's place in the file, and its ids, in the order written."""
    def read(at: int, n: int) -> bytes:
        source.seek(at)
        return source.read(n)

    tail = read(size - 16, 16)
    if tail[8:] != MAGIC:
        raise ValueError("not a token file, or one that was cut off")
    n = int.from_bytes(tail[:8], "little")
    index = json.loads(read(size - 16 - n, n))
    column = lambda name, dtype: _joined([read(*p) for p in index[name]], index["documents"], dtype)
    blocks, held, start = iter(index["blocks"]), memoryview(b""), 0
    if not index["documents"]:
        return
    for known, name, ids in zip(column("known", "u1"), column("names", "<i8"), column("sizes", "<i8").tolist()):
        parts, have = [held], len(held)
        while have < 4 * ids:
            _, count, planes = next(blocks)
            parts.append(_joined([read(*p) for p in planes], count, "<u4").tobytes())
            have += len(parts[-1])
        data = memoryview(b"".join(parts)) if len(parts) > 1 else held
        yield (int(name) if known else None), start, data[: 4 * ids]
        held, start = data[4 * ids :], start + ids


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> list[tuple[str, int]]:
    """Write every document's ids, each ended by `end_id`, to files in `folder` in ascending doc_id order.

    Returns each file's path and number of ids, in that order. A NULL text is empty (its end id alone);
    a NULL doc_id comes first; rows that share a doc_id are ordered by text. A task writes under a
    name of its own and renames the whole file at its end, so a task that runs again leaves no torn file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{os.path.abspath(folder)}")
        part = TaskContext.get().partitionId()
        path, own = f"{root}/part-{part:06d}.ids", f"{root}/.part-{part:06d}-{uuid.uuid4().hex}"
        encoder, end, total = word_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes(), 0
        store.create_dir(root, recursive=True)
        with store.open_output_stream(own) as sink:
            writer = TokenFileWriter(sink)
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    writer.add(doc_id.as_py(), ids := encoder.encode(text.as_py()) + end)
                    total += len(ids) // 4
            writer.close()
        store.move(own, path)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "ids": [total]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "part long, path string, ids long").collect()
    return [(r["path"], r["ids"]) for r in sorted(files, key=lambda r: r["part"])]


def read_documents(spark: SparkSession, folder: str, files: list[tuple[str, int]]) -> DataFrame:
    """One row per document of `files`: doc_id, start (ids before it in all files), n_tokens, ids_crc32."""
    firsts = np.cumsum([0, *(n for _, n in files)]).tolist()
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{os.path.abspath(folder)}")
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["first"].to_pylist()):
                with store.open_input_file(path) as source:
                    rows = [(d, first + at, len(ids) // 4, zlib.crc32(ids)) for d, at, ids in read_token_file(source, source.size())]
                if rows:
                    columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    if not files:
        return spark.createDataFrame([], schema)
    listing = spark.createDataFrame([(p, f) for (p, _), f in zip(files, firsts)], "path string, first long")
    return listing.repartition(len(files), "path").mapInArrow(read, schema)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files for training, read them back, and list every document's place and checksum."""
    folder = new_work_dir(spark, "token-files")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_documents(spark, folder, write_token_files(read_table(spark, tables_dir, "documents"), folder, path))
