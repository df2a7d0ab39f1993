"""Groups of documents whose sets of word shingles overlap by a given Jaccard similarity or more.

Shingles have three words and the similarity is 0.9 unless the caller sets them.

The join is exact. It builds on prefix filtering: two linked sets of which each may miss ``m`` shingles of
the other share one of their first ``m + 1`` shingles in any common order, and the first ``k`` shared ones
lie within the first ``m + k``.

1. Documents with equal sets count as one set from here on.
2. A fixed part of all shingles, a quarter at 0.9, comes first in the common order, rarest first. Only
   these are counted across the corpus. Shingles of one set alone match nothing, and most sets begin with more
   than ``m`` of those, so they are done.
3. The others are indexed by single shingles while these are rare. For frequent shingles the prefix is
   extended and combinations of two are indexed, both taken from the same of ``g`` classes: among
   ``g + 1`` shared shingles, two fall into one class.
4. Sets that meet in the index are gathered into neighbourhoods, whose full sets are then compared
   exactly. A neighbourhood too large for one task is compared in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.components import connected_components
from tripstack.llm.exchange import bucket_count, pack, shared_values, slice_id
from tripstack.llm.stored import stored
from tripstack.llm.words import bounded_slices, mix, split_words, window_hashes
from tripstack.session import new_workspace
from tripstack.sources.tables import read_table

SHINGLE_WORDS = 3
SIMILAR, OF = 90, 100  # linked when OF * intersection >= SIMILAR * union
FREQUENT = 64  # texts that hold a frequent shingle, at least
BLOCK_SHINGLES = 4_000_000


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text; a text of fewer words is one shingle, no words give none."""
    w = split_words(texts, lower=True)
    grams = window_hashes(w.hashes, words)
    for a, b in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist(), strict=True):
        if b - a >= words:
            yield np.unique(grams[a : b - words + 1])
        else:
            yield window_hashes(w.hashes[a:b], b - a) if b > a else grams[:0]


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set, the same for every text with that set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def may_miss(n: int, similar: int = SIMILAR) -> int:
    """Shingles of a set of ``n`` that a linked set may lack."""
    return n - -(-similar * n // OF)


def counted_below(similar: int = SIMILAR) -> np.uint64:
    """Shingles below this value are counted across the corpus: more of them than a linked set may lack."""
    return np.uint64(min((OF - similar + 15 << 64) // OF, (1 << 64) - 1))


def class_counts(n: int, similar: int = SIMILAR) -> set[int]:
    """Numbers of classes under which a set of ``n`` and any set linked with it both index their combinations."""
    m = may_miss(n, similar)
    least, most = m * similar // OF - 1, m * OF // similar + 2
    return {1 << k for k in range(max(1, least // 4).bit_length() - 1, max(1, most // 4).bit_length())}


def describe_sets(documents: DataFrame, words: int = SHINGLE_WORDS, similar: int = SIMILAR) -> DataFrame:
    """What is known about the sets of each slice of documents, one row per slice.

    doc_id, set (null without words), n_shingles, counts and plain have one entry per document. ``values``
    holds the counted shingles of all of them, ``plain`` the first shingles by value of sets that have too
    few counted ones.
    """

    def first_by_value(s: np.ndarray, n_counted: int) -> np.ndarray:
        m = may_miss(len(s), similar)
        return s[: m + 1] if n_counted <= m + max(class_counts(len(s), similar)) else s[:0]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, limit = 0, counted_below(similar)
        for batch in batches:
            for rows in bounded_slices(batch):
                sets = list(shingle_sets(rows.column("text"), words))
                counted = [s[: np.searchsorted(s, limit)] for s in sets]
                plain = [first_by_value(s, len(c)) for s, c in zip(sets, counted, strict=True)]
                row = {
                    "slice": slice_id(number),
                    "doc_id": rows.column("doc_id").to_pylist(),
                    "set": [set_id(s) if len(s) else None for s in sets],
                    "n_shingles": [len(s) for s in sets],
                    "counts": [len(c) for c in counted],
                    "plain": [pack(p) for p in plain],
                    "values": pack(np.concatenate(counted)),
                }
                yield pa.RecordBatch.from_pylist([row], schema=schema)
                number += 1

    longs = pa.list_(pa.int64())
    schema = pa.schema(
        [("slice", pa.int64()), ("doc_id", longs), ("set", longs), ("n_shingles", longs), ("counts", longs),
         ("plain", pa.list_(pa.binary())), ("values", pa.binary())]
    )
    return documents.select("doc_id", "text").mapInArrow(
        describe,
        "slice long, doc_id array<long>, set array<long>, n_shingles array<long>, counts array<long>, "
        "plain array<binary>, values binary",
    )


def signatures(n: int, n_counted: int, shared: np.ndarray, held: np.ndarray, similar: int = SIMILAR) -> np.ndarray:
    """Index entries of one set from its counted shingles that others hold, rarest first."""
    alone, m = n_counted - len(shared), may_miss(n, similar)
    if alone > m:
        return shared[:0]
    first_frequent = int(np.searchsorted(held, FREQUENT))
    out = [shared[: min(first_frequent, m + 1 - alone)]]
    for classes in class_counts(n, similar) if m + 1 - alone > first_frequent else ():
        frequent = shared[first_frequent : m + classes + 1 - alone]
        kind = mix(frequent) % np.uint64(classes)
        order = np.argsort(kind, kind="stable")
        frequent, kind = frequent[order], kind[order]
        for gap in range(1, len(frequent)):
            same = kind[gap:] == kind[:-gap]
            if not same.any():
                break
            a, b = frequent[:-gap][same], frequent[gap:][same]
            out.append(mix(np.minimum(a, b) * np.uint64(3) + mix(np.maximum(a, b)) + np.uint64(classes)))
    return np.concatenate(out)


def _index(batches: Iterator[pa.RecordBatch], similar: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            plain = mix(np.frombuffer(row["plain"], np.uint64) ^ np.uint64(1 << 63))
            shared = np.frombuffer(row["shared"] or b"", np.uint64)
            held = np.frombuffer(row["held"] or b"", np.int64)
            found.append(np.append(plain, signatures(row["n_shingles"], row["n_counted"], shared, held, similar)))
        owner = np.repeat(batch.column("set").to_numpy(zero_copy_only=False), [len(f) for f in found])
        entries = np.concatenate(found) if found else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(entries.view(np.int64)), pa.array(owner, pa.int64())], ["entry", "set"])


def spanning_links(sets: list[np.ndarray], similar: int = SIMILAR) -> list[tuple[int, int]]:
    """Links that connect each group of similar sets, found breadth first among sets not yet reached."""
    sizes = np.array([len(s) for s in sets])
    values, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times[token] > 1
    token, owner = token[shared], owner[shared]
    bounds = np.searchsorted(owner, np.arange(len(sets) + 1))
    waiting, links = np.ones(len(sets), dtype=bool), []

    def postings() -> tuple[np.ndarray, np.ndarray]:
        alive = waiting[owner]
        order = np.argsort(token[alive], kind="stable")
        return owner[alive][order], np.concatenate([[0], np.cumsum(np.bincount(token[alive], minlength=len(values)))])

    (holders, starts), built = postings(), len(sets)
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        todo = [seed]
        while todo:
            if (left := int(waiting.sum())) < built // 2:
                (holders, starts), built = postings(), left
            if not left:
                return links
            one = todo.pop()
            mine = token[bounds[one] : bounds[one + 1]]
            counts = starts[mine + 1] - starts[mine]
            at = np.arange(counts.sum()) + np.repeat(starts[mine] - np.cumsum(counts) + counts, counts)
            others, common = np.unique(holders[at], return_counts=True)
            linked = others[waiting[others] & (OF * common >= similar * (sizes[one] + sizes[others] - common))]
            waiting[linked] = False
            links += [(one, int(x)) for x in linked]
            todo += linked.tolist()
    return links


def _compare(table: pa.Table, similar: int) -> pa.Table:
    """Links within every neighbourhood, or pair of its blocks, of one bucket."""
    order = table.sort_by([("near", "ascending"), ("task", "ascending"), ("set", "ascending")])
    near, task = order["near"].to_numpy(), order["task"].to_numpy()
    cuts = np.flatnonzero((near[1:] != near[:-1]) | (task[1:] != task[:-1])) + 1
    names, a, b = order["set"].to_numpy(), [], []
    shingles = order["shingles"]
    for first, last in zip([0, *cuts], [*cuts, len(near)], strict=True):
        if last - first > 1:
            sets = [np.frombuffer(s, np.uint64) for s in shingles[int(first) : int(last)].to_pylist()]
            for x, y in spanning_links(sets, similar):
                a.append(names[first + x])
                b.append(names[first + y])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def link_sets(
    documents: DataFrame, slices: DataFrame, sets: DataFrame, buckets: int, words: int = SHINGLE_WORDS, similar: int = SIMILAR
) -> DataFrame:
    """Links (a, b) between different sets that connect everything that is similar."""
    distinct = sets.where("set is not null").groupBy("set").agg(
        F.min("doc_id").alias("one"), F.first("n_shingles").alias("n_shingles"), F.first("counts").alias("n_counted"),
        F.first("plain").alias("plain"),
    )
    shared = shared_values(slices.withColumnRenamed("set", "owners"), buckets)
    shared = shared.groupBy(F.col("owner").alias("set")).agg(F.first("shared").alias("shared"), F.first("held").alias("held"))
    entries = distinct.join(shared, "set", "left").mapInArrow(lambda b: _index(b, similar), "entry long, set long").checkpoint()
    met = entries.groupBy("entry").agg(F.min("set").alias("a"), F.max("set").alias("z")).where("a < z")
    near = connected_components(entries.join(met, "entry").select("a", F.col("set").alias("b")))

    # Neighbourhoods above the size that one task compares are split into blocks; each pair of blocks is a task.
    placed = near.join(distinct.select("set", "one", "n_shingles"), near.node == F.col("set")).select(
        "set", "one", "component", "n_shingles"
    )
    sizes = placed.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tasks = placed.join(sizes, "component").select("*", own.alias("own"), other.alias("other")).select(
        "set", "one", F.col("component").alias("near"),
        (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("task"),
    )
    wanted = tasks.groupBy("set", "one").agg(F.collect_set(F.struct("near", "task")).alias("tasks"))
    texts = documents.select("doc_id", "text")
    chosen = texts.join(wanted.hint("shuffle_hash"), texts.doc_id.eqNullSafe(wanted.one)).select("set", "text", "tasks")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch):
                out = []
                for name, tasks, s in zip(
                    rows.column("set").to_pylist(), rows.column("tasks").to_pylist(), shingle_sets(rows.column("text"), words), strict=True
                ):
                    if len(s) and set_id(s) == name:  # rows may share a doc_id
                        out += [{"near": t["near"], "task": t["task"], "set": name, "shingles": pack(s)} for t in tasks]
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([("near", pa.int64()), ("task", pa.int64()), ("set", pa.int64()), ("shingles", pa.binary())])
    ready = chosen.mapInArrow(expand, "near long, task long, set long, shingles binary").distinct()
    bucket = F.pmod(F.xxhash64("near", "task"), F.lit(buckets)).alias("bucket")
    return ready.groupBy(bucket).applyInArrow(lambda table: _compare(table, similar), "a long, b long")


def similar_groups(documents: DataFrame, folder: str, words: int = SHINGLE_WORDS, similar: int = SIMILAR) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links, itself included) of every row.

    Texts are linked when their sets of shingles of ``words`` words are at least ``similar`` per cent alike.
    Null and wordless texts have no shingles and stand alone. Rows with equal texts are in one group; a
    null doc_id takes part and does not name a group that has any other. An empty table gives no rows.
    What is known about each document's set is written once to the new ``folder``.
    """
    spark = documents.sparkSession
    slices = stored(describe_sets(documents, words, similar), folder)
    sets = slices.select(F.inline(F.arrays_zip("doc_id", "set", "n_shingles", "counts", "plain")))
    groups = connected_components(link_sets(documents, slices, sets, bucket_count(spark), words, similar))
    firsts = sets.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first")).join(
        groups.withColumnRenamed("node", "set"), "set", "left"
    ).withColumn("component", F.coalesce("component", "set"))
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    named = firsts.join(smallest, "component").select("set", "component_id")
    return sets.select("doc_id", "n_shingles", "set").join(named, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose three-word shingle sets are at least 90 % alike, directly or through others."""
    documents = read_table(spark, tables_dir, "documents")
    return similar_groups(documents, new_workspace(spark, "shingle-sets"), words=3, similar=90)
