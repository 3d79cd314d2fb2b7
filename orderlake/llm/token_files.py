"""Token ids in seekable binary files, written and read on the executors.

A file is a series of independent zstandard frames, each with ids of one document, followed
by two skippable frames: an index of the documents, and the seek table of the public
zstandard seekable format, with each frame's sizes and checksum. Any zstandard tool can
unpack the ids; a reader of single documents decompresses only their frames.

Documents lie in ascending order of doc_id, over the files in order and inside each. A task
writes under a name of its own, and only files named in the manifest count, so files of lost
or repeated tasks are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.config import new_work_dir
from orderlake.llm.tokens import encoder, read_vocabulary

SKIPPABLE, INDEX_MAGIC, SEEKABLE = 0x184D2A5E, 0x184D2A51, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("frames", "<u4")])
MAX_FRAME_BYTES = 1 << 24
MANIFEST = "part int, file string, n_tokens bigint"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or an address."""
    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Writes documents' ids, one after the other, then the index and the seek table."""

    def __init__(self, sink):
        self._sink, self._pack = sink, zstandard.ZstdCompressor(level=3)
        self._frames: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, int, int]] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, blocks: Iterator[bytes]) -> None:
        count = len(self._frames)
        for block in blocks:
            for at in range(0, len(block), MAX_FRAME_BYTES):
                ids = block[at:at + MAX_FRAME_BYTES]
                packed = self._pack.compress(ids)
                self._sink.write(packed)
                self._frames.append((len(packed), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
                self.n_tokens += len(ids) // 4
        self._documents.append((doc_id or 0, doc_id is not None, len(self._frames) - count))

    def finish(self) -> None:
        index = np.array(self._documents, DOCUMENT).tobytes()
        self._sink.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        table = np.array(self._frames, FRAME).tobytes()
        footer = struct.pack("<IBI", len(self._frames), HAS_CHECKSUMS, SEEKABLE)
        self._sink.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)


class TokenFileReader:
    """Reads the index of a file, then the ids of the documents asked for."""

    def __init__(self, source):
        self._source, self._unpack = source, zstandard.ZstdDecompressor()
        end = source.size()
        count, flags, magic = struct.unpack("<IBI", source.read_at(9, end - 9))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file")
        table_at = end - 9 - count * FRAME.itemsize
        self._frames = np.frombuffer(source.read_at(end - 9 - table_at, table_at), FRAME)
        self._starts = np.concatenate([[0], np.cumsum(self._frames["packed"], dtype="i8")])
        index_at = int(self._starts[-1])
        magic, size = struct.unpack("<II", source.read_at(8, index_at))
        if magic != INDEX_MAGIC:
            raise ValueError("the token file has no document index")
        documents = np.frombuffer(source.read_at(size, index_at + 8), DOCUMENT)
        self.doc_ids = [int(d["doc_id"]) if d["has_id"] else None for d in documents]
        self._first = np.concatenate([[0], np.cumsum(documents["frames"], dtype="i8")])

    def blocks(self, document: int) -> Iterator[bytes]:
        """The ids of the document at this place in ``doc_ids``, frame by frame."""
        for k in range(self._first[document], self._first[document + 1]):
            frame = self._frames[k]
            packed = self._source.read_at(int(frame["packed"]), int(self._starts[k]))
            ids = self._unpack.decompress(packed, max_output_size=int(frame["size"]))
            if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != frame["checksum"]:
                raise ValueError(f"frame {k} is damaged")
            yield ids


def _writer(definition, folder: str, end_id: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    end = np.array([end_id], "<u4").tobytes()

    def ended(blocks: Iterator[bytes]) -> Iterator[bytes]:
        last = b""
        for block in blocks:
            if last:
                yield last
            last = block
        yield last + end

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(definition.value).blocks
        part = TaskContext.get().partitionId()
        store, root = open_store(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tokens.zst"
        writer = sink = None
        for batch in batches:
            if sink is None:
                sink = store.open_output_stream(f"{root}/{name}", compression=None)
                writer = TokenFileWriter(sink)
            for doc_id, missing, text in zip(batch["doc_id"], batch["missing"], batch["text"]):
                writer.add(None if missing else int(doc_id), ended(encode(text)))
        if sink is not None:
            writer.finish()
            sink.close()
            yield pd.DataFrame({"part": [part], "file": [name], "n_tokens": [writer.n_tokens]})
    return write


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str | None = None) -> tuple[str, DataFrame]:
    """Encode every text, end it with ``end_id`` and write the ids; return the folder and its
    manifest (part, file, n_tokens).

    A null text is empty and has only the end id. Null ids come first; documents of one id lie
    next to each other. An empty table gives a manifest without rows.
    """
    spark = docs.sparkSession
    folder = folder or new_work_dir(spark, "token-files")
    store, root = open_store(folder)
    store.create_dir(f"{root}/files", recursive=True)
    definition = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
                       F.col("doc_id").isNull().alias("missing"), "text"))
    written = ordered.mapInPandas(_writer(definition, f"{folder}/files", end_id), MANIFEST)
    written.write.parquet(f"{folder}/manifest")
    return folder, spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _reader(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        for file, start in (row for batch in batches for row in zip(batch["file"], batch["start"])):
            with store.open_input_file(f"{root}/{file}") as source:
                reader, rows = TokenFileReader(source), []
                for k, doc_id in enumerate(reader.doc_ids):
                    size = crc = 0
                    for ids in reader.blocks(k):
                        size, crc = size + len(ids) // 4, zlib.crc32(ids, crc)
                    rows.append((doc_id, start, size, crc))
                    start += size
            table = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
            yield table.astype({"doc_id": "Int64"})
    return read


def read_token_files(folder: str, manifest: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it in the whole series), n_tokens
    and ids_crc32, read back from the files, one file a task."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return files.repartition(max(1, manifest.count())).mapInPandas(
        _reader(f"{folder}/files"), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
