"""Packing documents into training sequences by minimum bin slack.

A sequence holds at most ``SEQUENCE_TOKENS`` tokens, so pieces have few distinct lengths however large
the corpus is. The plan is therefore made from the number of pieces of each length: a bitset
subset-sum search finds the fullest combination of lengths, which is used as often as the counts
allow, and then removed. Tasks then give every piece its place in the plan by its rank among the pieces
of its length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstack.llm.stored import stored
from tripstack.llm.tokens import crc32, encoded_documents
from tripstack.session import new_workspace
from tripstack.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0


def fullest_combination(counts: dict[int, int], size: int) -> Counter:
    """Lengths, the largest among them, that fill a bin of ``size`` best.

    Bit s of ``reached`` says that lengths seen so far can sum to s. Longer lengths are tried first and
    the search ends when the bin can be filled exactly.
    """
    first = max(counts)
    room = size - first
    reached, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length] - (length == first), room // length)):
            steps.append((length, reached))
            grown = (reached | reached << length) & mask
            if grown == reached:
                steps.pop()
                break
            reached = grown
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, Counter([first])
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def plan_bins(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, pieces, per bin, first bin, first offset).

    The pieces with the ranks from ``first rank`` fill bins from ``first bin``, ``per bin`` in each, one
    after another from ``first offset``. The list is bounded by the square of ``size``, not by the data.
    """
    left, used, plan, bins = {k: v for k, v in counts.items() if v}, Counter(), [], 0
    while left:
        chosen = fullest_combination(left, size)
        times = min(left[x] // n for x, n in chosen.items())
        offset = 0
        for x, n in chosen.items():
            plan.append((x, used[x], n * times, n, bins, offset))
            used[x] += n * times
            offset += n * x
            left[x] -= n * times
            if not left[x]:
                del left[x]
        bins += times
    return plan


def cut_pieces(documents: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of every document with their rank among the pieces of equal length of the same task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, rows = TaskContext.get().partitionId(), Counter(), []

        def flush() -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for doc_id, ids in encoded_documents(batches, tokenizer_file, end_id):
            for piece, start in enumerate(range(0, len(ids), size)):
                part = ids[start : start + size]
                rows.append((doc_id, piece, start, len(part), crc32(part), task, seen[len(part)]))
                seen[len(part)] += 1
            if len(rows) >= 50_000:
                yield flush()
                rows.clear()
        if rows:
            yield flush()

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"]
    return documents.select("doc_id", "text").mapInArrow(cut, ", ".join(f"{n} long" for n in names))


def pack_documents(documents: DataFrame, folder: str, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece of every document a sequence and a place in it.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. Only documents longer than
    ``size`` are cut, into pieces of ``size`` and a rest. A null or empty text is one end id; repeated rows
    are packed each; a null doc_id is kept; an empty table gives no rows. The pieces are written to the
    new ``folder`` first, so that their ranks stay the same when a task is run again.
    """
    pieces = stored(cut_pieces(documents, tokenizer_file, size), folder)
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")).persist()
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    plan = np.array(sorted(plan_bins(counts, size)), dtype=np.int64).reshape(-1, 6)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] * (1 << 48) + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = plan[np.searchsorted(keys, length * (1 << 48) + rank, side="right") - 1]
            inside = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 4] + inside // row[:, 3]), pa.array(row[:, 5] + inside % row[:, 3] * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    ranked = pieces.join(offsets, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank")
    )
    return ranked.mapInArrow(
        place, "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_corpus(read_table(spark, tables_dir, "documents"))


def pack_corpus(documents: DataFrame) -> DataFrame:
    """Pack documents with the word-level vocabulary in ``TOKENIZER_DIR``, keeping state in the shared folder."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(documents, new_workspace(documents.sparkSession, "packing"), tokenizer)
    return packed.withColumn("piece", F.col("piece").cast("int"))
