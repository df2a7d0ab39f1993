"""Grouping rare spellings with the frequent words that they differ from by one letter.

Words are near when one inserted, deleted or replaced code point turns one into the other. For words of
which the longer has T code points, that holds exactly when their common prefix and common suffix together
reach T - 1. One of the two then covers half of the word, so words are first dealt by halves: to all words of
T or T - 1 code points that begin, or end, alike. Within such a group, padded code-point matrices are
compared block by block. A group of more than ``GROUP_WORDS`` is split into parts, and every pair of parts
goes to a task of its own choice, so no task has to hold a large group.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.stored import stored
from tripstack.llm.words import LOWER_VALUES, bounded_slices, span_hashes, text_bytes
from tripstack.session import new_workspace
from tripstack.sources.tables import read_table

#: One in so many words of a document, picked by checksum, loses a code point, to bring in more misspellings.
DAMAGE = 199
MIN_LETTERS = 6
MIN_COUNT = 5
#: How much more frequent a near word must be to count as the right spelling.
TIMES = 5
GROUP_WORDS = 4096
BLOCK_ROWS = 256
#: Words a task should compare; each is in four groups.
TASK_WORDS = 20_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), 0xC3]] = True  # 0xC3 begins every character from U+00C0 to U+00FF


def _crc_table() -> np.ndarray:
    """CRC-32 steps: what each value of the lowest byte adds when a zero byte follows."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _letter_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte bounds of the maximal runs of letters A-Z, a-z and U+00C0 to U+00FF in each text."""
    inside = _LETTER[data]
    inside[1:] |= data[:-1] == 0xC3
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _checksums(prefixes: list[bytes], of: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of a text's prefix followed by a word, from the CRC-32 of both and the word's bytes.

    A prefix's checksum is carried over zero bytes one at a time, for all texts at once.
    """
    state = np.array([zlib.crc32(p) for p in prefixes], np.uint32)
    out = np.zeros(len(words), np.uint32)
    order = np.argsort(sizes, kind="stable")
    which, first = np.unique(sizes[order], return_index=True)
    done = 0
    for size, rows in zip(which.tolist(), np.split(order, first[1:]), strict=True):
        for _ in range(size - done):
            state = _CRC[state & 0xFF] ^ state >> 8
        done = size
        out[rows] = state[of[rows]] ^ words[rows]
    return out


def count_words(documents: DataFrame, damage: int = DAMAGE, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(word, n) of all letter runs of ``min_letters`` or more, with A to Z lower-cased.

    A word of which the CRC-32 of ``<doc_id>:<word>`` is a multiple of ``damage`` loses one code point everywhere
    in that document. A null doc_id counts as an empty one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch, 4 << 20):
                data, bounds = text_bytes(rows.column("text"))
                if not len(data):
                    continue
                starts, ends = _letter_runs(data, bounds)
                lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8).tobytes()
                hashes = span_hashes(data, starts, ends, LOWER_VALUES)
                _, at, word = np.unique(hashes, return_index=True, return_inverse=True)
                spans = list(zip(starts[at].tolist(), ends[at].tolist(), strict=True))
                prefixes = [f"{'' if i is None else i}:".encode() for i in rows.column("doc_id").to_pylist()]
                of = np.searchsorted(bounds, starts, side="right") - 1
                sums = np.array([zlib.crc32(lower[a:b]) for a, b in spans], np.uint32)
                marks = _checksums(prefixes, of, sums[word], ends - starts)
                hit = marks % damage == 0
                letters = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
                long = letters[ends[at] - 1] - letters[starts[at]] >= min_letters - 1
                times = np.bincount(word[~hit], minlength=len(at))
                found = Counter()
                for i, mark in zip(word[hit].tolist(), marks[hit].tolist(), strict=True):
                    text = lower[slice(*spans[i])].decode()
                    if len(text) > min_letters:
                        cut = mark % len(text)
                        found[text[:cut] + text[cut + 1 :]] += 1
                whole = np.flatnonzero(long & (times > 0))
                words = [lower[slice(*spans[i])].decode() for i in whole.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*words, *found], pa.string()), pa.array([*times[whole].tolist(), *found.values()], pa.int64())],
                    ["word", "n"],
                )

    counted = documents.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _by_halves(words: DataFrame) -> DataFrame:
    """Each word under the groups it may have near words in: rule, group, word, n.

    A rule is twice the longer length T, plus 1 for groups by common ends instead of common beginnings.
    """
    size = F.char_length("word")
    keys = []
    for more in (0, 1):
        longer = size + more
        half = F.floor(longer / 2).cast("int")
        keys.append(F.struct((longer * 2).alias("rule"), F.xxhash64(longer, F.substring("word", F.lit(1), half)).alias("group")))
        end = F.substring("word", size - (longer - half) + 1, longer - half)
        keys.append(F.struct((longer * 2 + 1).alias("rule"), F.xxhash64(-longer, end).alias("group")))
    return words.select("word", "n", F.explode(F.array(*keys)).alias("k")).select("k.rule", "k.group", "word", "n")


def _tiles(grouped: DataFrame, group_words: int) -> DataFrame:
    """Rows of small groups as they are; those of large ones once for every pair of parts that theirs is in.

    ``part`` is null where all words of a tile are compared, and else tells the two parts apart.
    """
    large = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > group_words)
    parts = F.coalesce(F.ceil(F.col("size") / group_words), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("word"), parts).cast("int")
    dealt = grouped.join(large, "group", "left").select("*", parts.alias("parts"), own.alias("own"))
    other = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return other.select(
        "rule", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("tile"),
        F.when(F.col("own") != F.col("other"), F.col("own")).alias("part"), "word", "n",
    )


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every row of ``a`` and of ``b``, how many leading code points they share."""
    same = np.ones((len(a), len(b)), dtype=bool)
    shared = np.zeros(same.shape, np.int32)
    for x, y in zip(a.T, b.T, strict=True):
        same &= x[:, None] == y
        if not same.any():
            break
        shared += same
    return shared


class _Block:
    """Consecutive rows of one rule, with their words as code-point matrices."""

    def __init__(self, rule: int, rows: pa.RecordBatch | pa.Table):
        self.half = rule // 2 // 2
        self.longer, self.by_end = divmod(rule, 2)
        self.tile, self.n = rows["tile"].to_numpy(), rows["n"].to_numpy()
        self.part = rows["part"].fill_null(-1).to_numpy()
        self.words = rows["word"].to_pylist()
        self.forward = self._matrix(self.words)
        self.backward = self._matrix([w[::-1] for w in self.words])

    def _matrix(self, words: list[str]) -> np.ndarray:
        return np.array(words, f"<U{self.longer}").view(np.uint32).reshape(len(words), -1)

    def near(self, other: _Block) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of near words, each row of this block with each row of ``other``."""
        both = self.tile[:, None] == other.tile
        both &= (self.part[:, None] != other.part) | (self.part[:, None] < 0)
        if self is other:
            both = np.triu(both, 1)
        if not both.any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        before = _common(self.forward, other.forward)
        both &= before + _common(self.backward, other.backward) >= self.longer - 1
        both &= (before < self.half) if self.by_end else (before >= self.half)  # a pair counts in one group only
        return np.nonzero(both)


def _best_of(mine: _Block, i: np.ndarray, other: _Block, j: np.ndarray) -> Iterator[tuple[str, int, int, str]]:
    """Per word of ``mine`` with near words: word, their number, and count and text of the best one."""
    order = sorted(set(j.tolist()), key=lambda k: (-other.n[k], other.words[k]))
    rank = np.zeros(len(other.n), np.int64)
    rank[order] = np.arange(len(order))
    by = np.lexsort((rank[j], i))
    which, first, count = np.unique(i[by], return_index=True, return_counts=True)
    for a, b, c in zip(which.tolist(), j[by][first].tolist(), count.tolist(), strict=True):
        yield mine.words[a], c, int(other.n[b]), other.words[b]


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """(word, n_near, form_n, form) of every word that has near ones; form is the most frequent of them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by rule and tile; blocks are kept as long as their last tile may go on."""
        kept: list[_Block] = []
        kept_rule = None
        for batch in batches:
            rules = batch["rule"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(rules)) + 1).tolist(), len(rules)]
            for start, stop in zip(edges, edges[1:], strict=False):
                rule = int(rules[start]) if stop > start else None
                step = max(1, min(BLOCK_ROWS, (1 << 22) // max(1, (rule or 2) // 2)))
                for at in range(start, stop, step):
                    block = _Block(rule, batch.slice(at, min(step, stop - at)))
                    kept = [b for b in kept if kept_rule == rule and b.tile[-1] == block.tile[0]]
                    kept_rule = rule
                    kept.append(block)
                    found = []
                    for other in kept:
                        i, j = other.near(block)
                        if len(i):
                            found += [*_best_of(other, i, block, j), *_best_of(block, j, other, i)]
                    if found:
                        columns = zip(*found, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["word", "near", "form_n", "form"]
                        )

    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    tasks = 1 + words.count() // TASK_WORDS
    tiles = _tiles(_by_halves(words), group_words).repartition(tasks, "tile").sortWithinPartitions("rule", "tile")
    found = tiles.mapInArrow(compare, "word string, near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form"
    )


def follow_forms(linked: DataFrame, most: int, times: int = TIMES) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends.

    Each step multiplies the count by ``times`` or more, so ``most``, the greatest count, bounds the steps. Every
    round doubles the distance covered.
    """
    steps = max(1, math.ceil(math.log(max(most, times), times)))
    roots = linked.select("word", F.col("form").alias("root")).checkpoint()
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return roots


def spelling_groups(
    documents: DataFrame, folder: str, damage: int = DAMAGE, min_count: int = MIN_COUNT, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Every word with its more frequent form and the root of its group: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word if it is at least ``TIMES`` as frequent, ties going to the first in
    code-point order; else it is null and the word is its own root. Null and empty texts have no words, repeated
    rows count each, other columns are not read, and an empty table gives no rows.
    """
    words = stored(count_words(documents, damage).where(F.col("n") >= min_count), f"{folder}/words")
    near = stored(near_words(words, group_words), f"{folder}/near")
    right = F.col("form_n") >= F.col("n") * TIMES
    joined = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(right, F.col("form")).alias("form"), F.when(right, F.col("form_n")).alias("form_n"),
    )
    most = words.agg(F.max("n")).first()[0] or 0
    roots = follow_forms(joined.where("form IS NOT NULL"), most)
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling groups of all words of the documents."""
    return spelling_groups(read_table(spark, tables_dir, "documents"), new_workspace(spark, "spelling"))
