"""Benchmark decontamination: find and remove test passages in training text, with DataFrame functions only.

The words of every benchmark item are cut into windows of ten (an item of fewer words is one window).
Every window of every document is looked up among them by hash, and a hit counts only if its words are
equal. The windows of the items are broadcast while there are at most ``BROADCAST_WINDOWS`` of them;
a larger set is joined by a shuffle instead.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.sources.tables import read_table

WINDOW_WORDS = 10
BROADCAST_WINDOWS = 500_000
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def normalised_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A to Z lower-cased; null has none.

    ``lower`` also changes other letters, so it serves only texts that are all ASCII.
    """
    text = F.coalesce(text, F.lit(""))
    ascii_lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.array_remove(F.split(ascii_lower, f"[{SEPARATORS}]+"), "")


def _windows(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """Each document once per window of each size, with size, start and hash, and once with size 0 to keep it.

    The steps are plain columns, as Spark compiles these into one loop that reads the words in place, while
    a lambda function would copy the whole text for each window.
    """
    each = docs.withColumn("size", F.explode(F.array(*map(F.lit, [0, *sizes]))))
    last = F.when(F.col("size") == 0, 0).otherwise(F.size("words") - F.col("size"))
    each = each.where(last >= 0).withColumn("start", F.explode(F.sequence(F.lit(0), last)))
    hashed = F.xxhash64("doc_id")  # spreads the rows of size 0 in a shuffle
    for size in sizes:
        window = F.xxhash64(*(F.get("words", F.col("start") + i) for i in range(size)))
        hashed = F.when(F.col("size") == size, window).otherwise(hashed)
    return each.withColumn("hash", hashed)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: size, hash, words and the ids of the items that hold them."""
    items = benchmark.select("item_id", normalised_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    items = items.withColumn("size", F.least(F.size("w"), F.lit(window)))
    each = items.select(
        "item_id", "size", "w", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)).alias("i")
    ).select("item_id", "size", F.slice("w", F.col("i"), F.col("size")).alias("words"))
    return each.groupBy("size", "words").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")).select(
        "size", F.xxhash64("words").alias("hash"), "words", "items"
    )


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """What each document shares with the benchmark.

    Returns one row per doc_id: n_words, hit_words (sorted positions, from 0, of the words inside any
    occurrence of a benchmark window), items (sorted ids, as strings, of the items found). Rows that
    share a doc_id, null included, give one row with the hits of all of them and the largest n_words.
    An empty benchmark gives no hits, null texts have no words, and items without an id are found but
    not listed.
    """
    index = benchmark_windows(benchmark, window).persist()
    sizes = [r["size"] for r in index.select("size").distinct().orderBy("size").collect()]
    small = index.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    docs = documents.select("doc_id", normalised_words(F.col("text")).alias("words"))
    docs = docs.withColumn("n_words", F.size("words").cast("long"))
    scanned, index = _windows(docs, sizes), index.withColumnRenamed("words", "expected")
    window = F.slice("words", F.col("start") + 1, F.col("size"))
    if small:
        index = F.broadcast(index)
    else:  # rows that are shuffled carry their own window instead of the whole text
        scanned, window = scanned.withColumn("window", window).drop("words"), F.col("window")
    found = scanned.join(index, ["size", "hash"], "left")
    found = found.where((F.col("size") == 0) | (F.col("expected").isNotNull() & (window == F.col("expected"))))
    per = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("size") > 0, F.struct("start", "size"))).alias("hits"),
        F.collect_set(F.when(F.col("size") > 0, F.col("items"))).alias("items"),
    )
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h.start, h.start + h["size"] - 1)))
    return per.select(
        "doc_id", "n_words",
        F.array_sort(F.array_distinct(covered)).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark window, all columns and repeated rows kept; a null doc_id stays."""
    hits = find_contamination(documents, benchmark).where(F.size("hit_words") > 0).select("doc_id")
    return documents.join(hits, "doc_id", "left_anti").select(*documents.columns)


def remove_spans(text: Column, hit_words: Column) -> Column:
    """The text without its hit words and the separators that follow each of them."""
    text = F.coalesce(text, F.lit(""))
    pieces = F.regexp_extract_all(text, F.lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), F.lit(0))
    lead = F.regexp_extract(text, f"^[{SEPARATORS}]*", 0)
    return F.concat(lead, F.concat_ws("", F.filter(pieces, lambda _, i: ~F.array_contains(hit_words, i))))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and which items they come from."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
