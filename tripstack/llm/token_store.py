"""Token ids in binary files that give any single token without decoding its neighbours.

Ids are stored as directly addressable codes. Every id gives its lowest 8 bits to level 0; a bitmap says
which ids go on, and those give their next 8 bits to level 1, and so on. A rank directory counts the set
bits before every 512th bit, so that the place of an id on the next level takes one short bitmap read.

A corpus is a folder of shards in ascending doc_id order plus a manifest. All numbers are little-endian.
A shard holds ``MAGIC``; documents, ids and levels (uint64 each); the doc_ids (int64), one byte per
document that is 0 for a null doc_id, and the bounds of the documents' ids (int64, one more than
documents). Then follow for each level its length (uint64), chunks, bitmap and rank directory (uint64).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstack.llm.tokens import crc32, encoded_documents
from tripstack.session import new_workspace
from tripstack.sources.tables import read_table

MAGIC = b"DACIDS01"
BLOCK = 512
SHARD_IDS = 16_000_000
END_ID = 2


def pack_ids(ids: np.ndarray) -> list[bytes]:
    """The levels of some ids; each is its length, chunks, bitmap and rank directory."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint64) if len(more) else np.zeros(0, np.uint64)
        ranks = np.concatenate([[0], np.cumsum(blocks)]).astype("<u8")
        levels.append(
            np.array([len(rest)], "<u8").tobytes() + (rest & 255).astype(np.uint8).tobytes() + bitmap.tobytes() + ranks.tobytes()
        )
        rest = rest[more] >> 8
        if not len(rest):
            return levels


class ShardReader:
    """Reads one shard through any file system that its URI names."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self._file = system.open_input_file(path)
        head = self._read(0, 32)
        if head[:8] != MAGIC:
            raise ValueError(f"not a token shard: {uri}")
        self.n_docs, self.n_ids, n_levels = np.frombuffer(head[8:], "<u8").tolist()
        at = 32
        self._docs_at, at = at, at + 9 * self.n_docs + 8 * (self.n_docs + 1)
        self._levels = []
        for _ in range(n_levels):
            n = int(np.frombuffer(self._read(at, 8), "<u8")[0])
            chunks, bitmap = at + 8, at + 8 + n
            ranks = bitmap + (n + 7) // 8
            self._levels.append((n, chunks, bitmap, ranks))
            at = ranks + 8 * ((n + BLOCK - 1) // BLOCK + 1)

    def _read(self, at: int, size: int) -> bytes:
        return self._file.read_at(size, at)

    def documents(self) -> tuple[list[int | None], np.ndarray]:
        """The doc_ids and the bounds of their ids within the shard."""
        raw = self._read(self._docs_at, 9 * self.n_docs + 8 * (self.n_docs + 1))
        doc_ids = np.frombuffer(raw, "<i8", self.n_docs).tolist()
        known = raw[8 * self.n_docs : 9 * self.n_docs]
        return [d if k else None for d, k in zip(doc_ids, known, strict=True)], np.frombuffer(raw, "<i8", offset=9 * self.n_docs)

    def token(self, i: int) -> int:
        """Id number ``i`` of the shard, by a few short reads."""
        if not 0 <= i < self.n_ids:
            raise IndexError(i)
        value = 0
        for level, (_, chunks, bitmap, ranks) in enumerate(self._levels):
            value |= self._read(chunks + i, 1)[0] << (8 * level)
            block = i // BLOCK
            bits = int.from_bytes(self._read(bitmap + block * BLOCK // 8, i // 8 - block * BLOCK // 8 + 1), "little")
            inside = i - block * BLOCK
            if not bits >> inside & 1:
                break
            i = int(np.frombuffer(self._read(ranks + 8 * block, 8), "<u8")[0]) + (bits & ((1 << inside) - 1)).bit_count()
        return value

    def all_ids(self) -> np.ndarray:
        """Every id of the shard, level by level."""
        values = np.zeros(self.n_ids, dtype=np.uint32)
        places = np.arange(self.n_ids)
        for level, (n, chunks, bitmap, _) in enumerate(self._levels):
            values[places] |= np.frombuffer(self._read(chunks, n), np.uint8).astype(np.uint32) << np.uint32(8 * level)
            more = np.unpackbits(np.frombuffer(self._read(bitmap, (n + 7) // 8), np.uint8), count=n, bitorder="little")
            places = places[more.astype(bool)]
        return values


def _write_shard(uri: str, doc_ids: list[int | None], parts: list[np.ndarray]) -> int:
    ids = np.concatenate(parts)
    levels = pack_ids(ids)
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype("<i8")
    system, path = fs.FileSystem.from_uri(uri)
    with system.open_output_stream(path) as out:
        out.write(MAGIC + np.array([len(doc_ids), len(ids), len(levels)], "<u8").tobytes())
        out.write(np.array([d or 0 for d in doc_ids], "<i8").tobytes())
        out.write(bytes(d is not None for d in doc_ids))
        out.write(bounds.tobytes())
        for level in levels:
            out.write(level)
    return len(ids)


def write_corpus(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text and write the shards of a new corpus; returns its manifest.

    Documents are stored in ascending doc_id order, a null doc_id first and rows with equal doc_id by
    text. A null or empty text holds only ``end_id``. An empty table gives a corpus without shards.
    A task that runs again writes new files; the manifest names only those of the attempt that counted.
    """
    spark = documents.sparkSession
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(f"{path}/shards", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, doc_ids, parts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def flush() -> pa.RecordBatch:
            uri = f"{folder}/shards/{part:06d}-{number:04d}-{uuid.uuid4().hex}.ids"
            n = _write_shard(uri, doc_ids, parts)
            return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "uri": [uri], "n_ids": [n]}, schema=schema)

        for doc_id, ids in encoded_documents(batches, tokenizer_file, end_id):
            doc_ids.append(doc_id)
            parts.append(ids)
            size += len(ids)
            if size >= SHARD_IDS:
                yield flush()
                number, doc_ids, parts, size = number + 1, [], [], 0
        if doc_ids:
            yield flush()

    schema = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("uri", pa.string()), ("n_ids", pa.int64())])
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "part long, number long, uri string, n_ids long").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shard of a corpus, with the number of ids before it."""
    shards = spark.read.schema("part long, number long, uri string, n_ids long").parquet(f"{folder}/manifest")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return shards.select("uri", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_corpus(manifest: DataFrame) -> DataFrame:
    """Documents as the shards hold them: doc_id, start (ids of all documents before), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = ShardReader(row["uri"])
                doc_ids, bounds = shard.documents()
                ids = shard.all_ids()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()),
                        pa.array(bounds[:-1] + row["start"]),
                        pa.array(np.diff(bounds)),
                        pa.array([crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    shards = manifest.repartition(max(1, manifest.count()))
    return shards.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a token corpus and list what its files hold for each document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, tables_dir, "documents")
    return read_corpus(write_corpus(documents, new_workspace(spark, "token-corpus"), tokenizer))
