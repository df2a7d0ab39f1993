"""Removal of repeated passages, found by recompression of the word sequences.

A passage repeats when the same 20 words start at an earlier place: in a document with a smaller doc_id, or
earlier in the same document. Comparing every run of 20 words across the corpus would be wasteful, so texts
are first parsed into symbols. Each round names runs of an equal symbol, then pairs of a left and a
right symbol, by hashes that are the same everywhere. Equal passages therefore get equal symbols, except near
their ends, where a name depends on words outside the passage.

For every window of 20 words the highest symbol that depends on no other word is its anchor, named by all
the words that it depends on. Equal windows have equal anchors, so only windows whose anchor occurs more
than once are compared, by their words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.exchange import bucket_count, deal, pack, shared_values, slice_id, unpack
from tripstack.llm.stored import stored
from tripstack.llm.words import Words, bounded_slices, mix, run_hashes, split_words, window_hashes
from tripstack.session import new_workspace
from tripstack.sources.tables import read_table

WINDOW_WORDS = 20
ROUNDS = 2


class Level(NamedTuple):
    """Symbols of one round: the words, ``low`` to ``high``, that each depends on, and a hash of those."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _neighbours(low: np.ndarray, high: np.ndarray, text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the symbol before each symbol starts with and the one after ends with; beyond the text at its ends."""
    before, after = bounds[text] - 1, bounds[text + 1] + 1
    same = text[1:] == text[:-1]
    before[1:][same] = low[:-1][same]
    after[:-1][same] = high[1:][same]
    return before, after


def recompress(words: Words, rounds: int = ROUNDS) -> list[Level]:
    """The symbols of every round, from single words up."""
    names, text = words.hashes, np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    low, high = np.arange(len(names)), np.arange(1, len(names) + 1)
    levels = [Level(names, low, high)]
    for r in range(1, rounds + 1):
        if len(names) < 2:
            break
        # Runs: a symbol is followed by another one or by its text's end.
        start = np.ones(len(names), dtype=bool)
        start[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(start)
        last = np.append(first[1:], len(names)) - 1
        before, after = _neighbours(low, high, text, words.bounds)
        length = (last - first + 1).astype(np.uint64)
        names = np.where(length > 1, mix(names[first] + length * np.uint64(0x9E3779B97F4A7C15)), names[first])
        low, high, text = np.minimum(low[first], before[first]), np.maximum(high[last], after[last]), text[first]
        # Pairs: one bit of a name says whether it is a left or a right symbol in this round.
        left = (mix(names + np.uint64(r)) >> np.uint64(63)).astype(bool)
        pair = np.zeros(len(names), dtype=bool)
        pair[:-1] = left[:-1] & ~left[1:] & (text[1:] == text[:-1])
        before, after = _neighbours(low, high, text, words.bounds)
        alone_low, alone_high = np.where(left, low, np.minimum(low, before)), np.where(left, np.maximum(high, after), high)
        first = np.flatnonzero(~np.append(False, pair[:-1]))
        paired, second = pair[first], np.minimum(first + 1, len(names) - 1)
        names = np.where(paired, mix(names[first] * np.uint64(3) + mix(names[second])), names[first])
        low, high = np.where(paired, low[first], alone_low[first]), np.where(paired, high[second], alone_high[first])
        text = text[first]
        on = run_hashes(words.hashes, np.clip(low, 0, None), np.clip(high, None, len(words.hashes)))
        levels.append(Level(on, low, high))
    return levels


def window_starts(words: Words) -> np.ndarray:
    """Places of all windows that lie within one text."""
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    return np.flatnonzero(np.arange(len(ends)) + WINDOW_WORDS <= ends)


def _least(names: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Index of the smallest name among ``names[first:last]`` for each of many short, non-empty ranges."""
    best = [np.arange(len(names))]
    span = last - first
    for k in range(int(span.max(initial=1)).bit_length() - 1):
        a, b = best[-1], np.append(best[-1][1 << k :], best[-1][len(names) - (1 << k) :])
        best.append(np.where(names[b] < names[a], b, a))
    out = np.empty(len(first), dtype=np.int64)
    for k, table in enumerate(best):
        of = np.flatnonzero((span >= 1 << k) & (span < 2 << k))
        a, b = table[first[of]], table[last[of] - (1 << k)]
        out[of] = np.where(names[b] < names[a], b, a)
    return out


def anchors(words: Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window the name of its anchor and a number that tells the anchor's occurrences apart.

    Of several symbols of the highest level the one with the smallest name serves, so that neighbouring
    windows mostly have the same anchor.
    """
    names, which = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.int64)
    levels, todo = recompress(words), np.arange(len(starts))
    for number in reversed(range(len(levels))):
        level, left = levels[number], starts[todo]
        # Both bounds rise along a text, so the symbols that depend on one window only are neighbours.
        first = np.searchsorted(level.low, left)
        last = np.searchsorted(level.high, left + WINDOW_WORDS, side="right")
        inside = last > first
        at = _least(level.names, first[inside], last[inside])
        names[todo[inside]] = level.names[at]
        which[todo[inside]] = at * len(levels) + number
        todo = todo[~inside]
    return names, which


def anchor_slices(documents: DataFrame) -> DataFrame:
    """The anchors that the windows of each slice of documents use, one row per slice."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for rows in bounded_slices(batch):
                words = split_words(rows.column("text"))
                starts = window_starts(words)
                names, which = anchors(words, starts)
                _, first = np.unique(which, return_index=True)
                first.sort()
                text = np.searchsorted(words.bounds, starts[first], side="right") - 1
                row = {
                    "slice": slice_id(number),
                    "owners": rows.column("doc_id").to_pylist(),
                    "counts": np.bincount(text, minlength=len(rows)).tolist(),
                    "values": pack(names[first]),
                }
                yield pa.RecordBatch.from_pylist([row], schema=schema)
                number += 1

    longs = pa.list_(pa.int64())
    schema = pa.schema([("slice", pa.int64()), ("owners", longs), ("counts", longs), ("values", pa.binary())])
    return documents.select("doc_id", "text").mapInArrow(parse, "slice long, owners array<long>, counts array<long>, values binary")


def _candidates(rows: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Windows of a slice whose anchor is shared, with the hash of their words."""
    words = split_words(rows.column("text"))
    starts = window_starts(words)
    names, _ = anchors(words, starts)
    packed = [p for parts in rows.column("shared").to_pylist() for p in parts or ()]
    shared = np.unique(np.frombuffer(b"".join(packed), np.uint64))
    if not len(shared):
        return words, starts[:0], names[:0]
    at = np.minimum(np.searchsorted(shared, names), len(shared) - 1)
    starts = starts[shared[at] == names]
    return words, starts, window_hashes(words.hashes, WINDOW_WORDS)[starts]


def first_places(documents: DataFrame, buckets: int) -> DataFrame:
    """Where each compared window occurs first: doc_id and packed starts, counted in words of the document.

    ``documents`` has doc_id, text and ``shared``, arrays of packed anchors. Each slice sends one place per window.
    The places found return to their documents in two steps, each to about the square root of all buckets, as
    every bucket sending to every other would make a number of small rows that grows with the square of the buckets.
    """
    areas = math.isqrt(buckets - 1) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch):
                words, starts, hashes = _candidates(rows)
                text = np.searchsorted(words.bounds, starts, side="right") - 1
                doc = rows.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[text]
                place = (starts - words.bounds[text]).astype(np.int32)
                order = np.lexsort((place, doc))
                _, first = np.unique(hashes[order], return_index=True)
                kept = order[np.sort(first)]
                which, (h, d, p) = deal(hashes[kept], buckets, hashes[kept], doc[kept], place[kept])
                yield pa.RecordBatch.from_arrays([pa.array(which), *(pa.array(x, pa.binary()) for x in (h, d, p))], ["bucket", "h", "d", "p"])

    def earliest(table: pa.Table) -> pa.Table:
        hashes, doc, place = unpack(table, "h", np.uint64), unpack(table, "d", np.int64), unpack(table, "p", np.int32)
        order = np.lexsort((place, doc, hashes))
        new = np.ones(len(order), dtype=bool)
        new[1:] = hashes[order][1:] != hashes[order][:-1]
        first = order[new]
        first = first[np.lexsort((place[first], doc[first]))]
        area, (d, p) = deal(doc[first].astype(np.uint64), areas, doc[first], place[first])
        relay = area * areas + table["bucket"][0].as_py() % areas
        return pa.table({"bucket": relay, "d": pa.array(d, pa.binary()), "p": pa.array(p, pa.binary())})

    def forward(table: pa.Table) -> pa.Table:
        doc, place = unpack(table, "d", np.int64), unpack(table, "p", np.int32)
        which, (d, p) = deal(doc.astype(np.uint64), areas * areas, doc, place)
        return pa.table({"bucket": which, "d": pa.array(d, pa.binary()), "p": pa.array(p, pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        doc, place = unpack(table, "d", np.int64), unpack(table, "p", np.int32)
        order = np.lexsort((place, doc))
        which, first = np.unique(doc[order], return_index=True)
        return pa.table({"doc_id": which, "firsts": pa.array([pack(x) for x in np.split(place[order], first[1:])] if len(which) else [], pa.binary())})

    sent = documents.mapInArrow(send, "bucket long, h binary, d binary, p binary")
    found = sent.groupBy("bucket").applyInArrow(earliest, "bucket long, d binary, p binary")
    found = found.groupBy("bucket").applyInArrow(forward, "bucket long, d binary, p binary")
    return found.groupBy("bucket").applyInArrow(gather, "doc_id long, firsts binary")


def repeated_words(rows: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """The words of a slice and which of them lie in a window that occurs earlier somewhere."""
    words, starts, _ = _candidates(rows)
    firsts = [np.frombuffer(f or b"", np.int32) for f in rows.column("firsts").to_pylist()]
    first = np.zeros(len(words.hashes) + 1, dtype=bool)
    first[np.concatenate(firsts) + np.repeat(words.bounds[:-1], [len(f) for f in firsts])] = True
    again = starts[~first[starts]]
    size = len(words.hashes) + 1
    open_windows = np.cumsum(np.bincount(again, minlength=size) - np.bincount(again + WINDOW_WORDS, minlength=size))
    return words, open_windows[:-1] > 0


def remove_repeats(documents: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the words left, joined by spaces) of every row.

    Windows are judged on the texts as given. Texts of fewer than 20 words lose nothing; a null text has no
    words. Rows without a doc_id are kept whole and compared with nothing. Rows that share a doc_id count as one
    document of which each row shows a part from the first word on: what occurs first at one place in any of
    them is kept at that place in all. ``folder`` is new and takes the anchors.
    """
    spark = documents.sparkSession
    buckets = bucket_count(spark)
    shared = shared_values(stored(anchor_slices(documents.where("doc_id is not null")), folder), buckets)
    shared = shared.groupBy(F.col("owner").alias("doc_id")).agg(F.collect_list("shared").alias("shared"))
    # A key that is never null keeps both uses of this join alike, so that Spark shuffles the texts once.
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    texts = documents.select(key.alias("key"), "doc_id", "text")
    known = texts.join(shared.withColumnRenamed("doc_id", "key").hint("shuffle_hash"), "key", "left")
    firsts = first_places(known.where("shared is not null").drop("key"), buckets)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch):
                words, again = repeated_words(rows)
                kept, removed = [], []
                for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
                    parts = words.data[words.text_bounds[i] : words.text_bounds[i + 1]].tobytes().split()
                    removed.append(int(again[a:b].sum()))
                    kept.append(b" ".join(compress(parts, ~again[a:b]) if removed[-1] else parts))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.array(np.diff(words.bounds)), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return known.join(firsts.withColumnRenamed("doc_id", "key").hint("shuffle_hash"), "key", "left").drop("key").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string"
    )


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from all documents the passages of 20 words or more that occur earlier."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"), new_workspace(spark, "anchors"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
