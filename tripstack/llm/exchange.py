"""Finding values that texts share, with packed columns so that a value travels in few bytes.

Texts are handled in slices of some megabytes. A slice sends each of its values once, however many of
its texts hold it, so that a value held by a third of all texts costs one entry per slice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tripstack.llm.words import mix


def bucket_count(spark: SparkSession) -> int:
    """Groups that packed values are dealt into: several per shuffle partition, to even out their sizes."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_id(number: int) -> int:
    """An id for slice ``number`` of the running task, unique within one written table."""
    return (TaskContext.get().partitionId() << 32) + number


def pack(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def unpack(table: pa.Table | pa.RecordBatch, column: str, kind: type) -> np.ndarray:
    """The packed values of all rows one after another."""
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype=kind)


def deal(keys: np.ndarray, buckets: int, *columns: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """Split columns by bucket of ``keys``: the buckets in use and for each column its packed parts."""
    bucket = (mix(keys) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    which, first = np.unique(bucket[order], return_index=True)
    return which, [[pack(x) for x in np.split(c[order], first[1:])] if len(which) else [] for c in columns]


def shared_values(slices: DataFrame, buckets: int) -> DataFrame:
    """For every owner of a value that occurs more than once: those values and how often they occur.

    ``slices`` has slice, owners and counts (arrays of equal length) and ``values`` (packed unsigned 64-bit:
    those of the first owner, then those of the next). Returns owner, shared and held, packed and sorted by
    how often a value occurs, then by value.
    """

    def send(batches):
        for batch in batches:
            for name, packed in zip(batch.column("slice").to_pylist(), batch.column("values").to_pylist(), strict=True):
                values, times = np.unique(np.frombuffer(packed, np.uint64), return_counts=True)
                which, (v, t) = deal(values, buckets, values, times.astype(np.uint32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(which), pa.array([name] * len(which), pa.int64()), pa.array(v, pa.binary()), pa.array(t, pa.binary())],
                    ["bucket", "slice", "v", "t"],
                )

    def count(table: pa.Table) -> pa.Table:
        values, times = unpack(table, "v", np.uint64), unpack(table, "t", np.uint32)
        _, which = np.unique(values, return_inverse=True)
        held = np.bincount(which, times).astype(np.int64)[which]
        ends = np.cumsum([len(v) // 8 for v in table["v"].to_pylist()])
        out = []
        for name, a, b in zip(table["slice"].to_pylist(), [0, *ends[:-1]], ends, strict=True):
            keep = held[a:b] > 1
            if keep.any():
                out.append((name, pack(values[a:b][keep]), pack(held[a:b][keep])))
        names, v, t = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({"slice": pa.array(names, pa.int64()), "v": pa.array(v, pa.binary()), "t": pa.array(t, pa.binary())})

    def resolve(found: pa.Table, own: pa.Table) -> pa.Table:
        values, held = unpack(found, "v", np.uint64), unpack(found, "t", np.int64)
        order = np.argsort(values)
        values, held = values[order], held[order]
        owners, shared, times = [], [], []
        if len(values) and len(own):
            mine = unpack(own, "values", np.uint64)
            counts = np.array(own["counts"].to_pylist()[0])
            at = np.minimum(np.searchsorted(values, mine), len(values) - 1)
            hit = np.flatnonzero(values[at] == mine)
            of = np.repeat(np.arange(len(counts)), counts)[hit]
            mine, at = mine[hit], held[at[hit]]
            order = np.lexsort((mine, at, of))
            which, first = np.unique(of[order], return_index=True)
            owners = [own["owners"][0][int(i)].as_py() for i in which]
            shared = [pack(x) for x in np.split(mine[order], first[1:])] if len(which) else []
            times = [pack(x) for x in np.split(at[order], first[1:])] if len(which) else []
        return pa.table({"owner": pa.array(owners, pa.int64()), "shared": pa.array(shared, pa.binary()), "held": pa.array(times, pa.binary())})

    sent = slices.select("slice", "values").mapInArrow(send, "bucket long, slice long, v binary, t binary")
    counted = sent.groupBy("bucket").applyInArrow(count, "slice long, v binary, t binary")
    own = slices.select("slice", "owners", "counts", "values")
    return counted.groupBy("slice").cogroup(own.groupBy("slice")).applyInArrow(resolve, "owner long, shared binary, held binary")
