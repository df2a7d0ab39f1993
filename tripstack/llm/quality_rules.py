"""Quality filtering by a learned decision list over text statistics.

One pass counts simple statistics of every text. Sequential covering then learns an ordered list of
rules from labelled documents: each rule is a conjunction of thresholds, grown on two thirds of the
sample and pruned on the rest. A rule keeps or rejects what it covers, and the first that covers a text
decides. The list becomes one Spark conditional expression that anybody can read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.stored import stored
from tripstack.llm.words import bounded_slices, mix, span_hashes, split_words, window_hashes
from tripstack.session import new_workspace
from tripstack.sources.tables import read_table

#: Labelled documents that the rules are learned from at most, taken in the order of a hash of doc_id.
TRAINING_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marked_words")
RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "marked_word_share": ("n_marked_words", "n_words"),
}

_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_UPPER = np.zeros(256, dtype=np.int64)
_UPPER[65:91] = 1
_PLAIN_END = np.zeros(256, dtype=bool)  # bytes that end a word of ordinary prose
_PLAIN_END[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), *b".,;:?'\")"]] = True


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


class Rule(NamedTuple):
    conditions: tuple[Condition, ...]
    keep: bool


def _counts(texts: pa.Array) -> list[np.ndarray]:
    w = split_words(texts)
    n = len(w.bounds) - 1

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[w.text_bounds])

    space = np.isin(w.data, np.array([32, *range(9, 14)], dtype=np.uint8))
    points = ((w.data & 0xC0) != 0x80) & ~space

    # Lines end at a newline or with their text; only lines with a word count.
    ends = np.union1d(np.flatnonzero(w.data == 10), w.text_bounds[w.text_bounds > 0])
    starts = np.concatenate([np.zeros(min(1, len(ends)), np.int64), ends[:-1] + (w.data[ends[:-1]] == 10)])
    lines = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
    starts, ends = starts[lines], ends[lines]
    line_text = np.searchsorted(w.text_bounds, starts, side="right") - 1
    keys = mix(span_hashes(w.data, starts, ends) ^ mix(line_text.astype(np.uint64) + np.uint64(1)))
    firsts = np.zeros(len(keys), dtype=bool)
    firsts[np.unique(keys, return_index=True)[1]] = True

    owner = np.repeat(np.arange(n), np.diff(w.bounds))
    repeated = np.zeros(len(owner), dtype=bool)
    if len(owner) >= 3:
        at = np.flatnonzero(owner[2:] == owner[:-2])
        keys = mix(window_hashes(w.hashes, 3)[at] ^ mix(owner[at].astype(np.uint64) + np.uint64(1)))
        _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
        twice = at[times[which] > 1]
        for i in range(3):
            repeated[twice + i] = True
    marked = ~_PLAIN_END[w.data[w.ends - 1]] if len(owner) else repeated
    of = lambda owners: np.bincount(owners, minlength=n)
    return [
        np.diff(w.bounds), per_text(points), per_text(_SYMBOL[w.data]), of(line_text[~firsts]), of(owner[repeated]),
        of(line_text), per_text(_UPPER[w.data]), of(owner[marked]),
    ]


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and ``COUNTS`` of every row; a null text has no words and zero counts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch):
                counts = [pa.array(c.astype(np.int64)) for c in _counts(rows.column("text"))]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), *counts], ["doc_id", *COUNTS])

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def with_ratios(statistics: DataFrame) -> DataFrame:
    """Add the ratios that rules test; a ratio to nothing is 0."""
    return statistics.withColumns(
        {k: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0) for k, (a, b) in RATIOS.items()}
    )


def _covers(rule: tuple[Condition, ...], x: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(x.values()))), dtype=bool)
    for c in rule:
        out &= (x[c.feature] > c.threshold) if c.above else (x[c.feature] <= c.threshold)
    return out


def _grow(x: dict[str, np.ndarray], wanted: np.ndarray) -> tuple[Condition, ...]:
    """Add the threshold that gains most information about wanted rows until only those are covered."""
    rule: tuple[Condition, ...] = ()
    inside = np.ones(len(wanted), dtype=bool)
    while len(rule) < 4 and inside.any() and not wanted[inside].all():
        p, n = wanted[inside].sum(), inside.sum()
        best = (0.0, None)
        for name, values in x.items():
            v = values[inside]
            for t in np.unique(np.quantile(v, np.linspace(0.02, 0.98, 49))):
                for above in (True, False):
                    hit = v > t if above else v <= t
                    a, b = wanted[inside][hit].sum(), hit.sum()
                    if a and b < n and (gain := a * (np.log2(a / b) - np.log2(p / n))) > best[0] + 1e-9:
                        best = (gain, Condition(name, above, float(t)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside = _covers(rule, x)
    return rule


def _prune(rule: tuple[Condition, ...], x: dict[str, np.ndarray], wanted: np.ndarray) -> tuple[tuple[Condition, ...], float]:
    """The prefix of a rule that tells wanted rows best on rows it was not grown on, and its precision there."""

    def worth(r: tuple[Condition, ...]) -> tuple[float, float]:
        hit = _covers(r, x)
        p, n = wanted[hit].sum(), (~wanted[hit]).sum()
        return (p - n) / max(1, p + n), p / max(1, p + n)

    best = max((rule[:i] for i in range(1, len(rule) + 1)), key=lambda r: (worth(r)[0], -len(r)))
    return best, worth(best)[1]


def learn_rules(x: dict[str, np.ndarray], good: np.ndarray, precision: float = 0.8, most: int = 12) -> list[Rule]:
    """An ordered list of rules; what no rule covers is kept. Without bad rows it is empty.

    Each step learns one rule that rejects and one that keeps, from the rows that no earlier rule covers. On held-out
    rows, a share of ``precision`` of what the first covers must be bad, and the second must avoid that share of the bad
    rows that chance would give it. The one with fewer conditions enters the list; on a tie, the one that rejects.
    """
    rules: list[Rule] = []
    left = np.ones(len(good), dtype=bool)
    held = np.arange(len(good)) % 3 == 2
    while len(rules) < most:
        grow, prune = left & ~held, left & held
        if (~good[grow]).sum() < 5 or not prune.any():
            break
        found = []
        for keep in (False, True):
            wanted = good == keep
            rule = _grow({k: v[grow] for k, v in x.items()}, wanted[grow])
            if rule:
                rule, right = _prune(rule, {k: v[prune] for k, v in x.items()}, wanted[prune])
                wrong_at_most = (1 - precision) * ((~good[prune]).mean() if keep else 1)
                if 1 - right <= wrong_at_most + 1e-9:
                    found.append(Rule(rule, keep))
        if not found:
            break
        rules.append(min(found, key=lambda r: len(r.conditions)))
        left &= ~_covers(rules[-1].conditions, x)
    while rules and rules[-1].keep:  # the rest is kept anyway
        rules.pop()
    return rules


def as_expression(rules: list[Rule]) -> Column:
    """The rules as one conditional expression, first match wins, true for documents to keep."""
    out = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        test = F.lit(True)
        for c in rule.conditions:
            test &= (F.col(c.feature) > c.threshold) if c.above else (F.col(c.feature) <= c.threshold)
        out = out.when(test, F.lit(rule.keep))
    return out.otherwise(F.lit(True))


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated three-word runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_quality(documents: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Statistics, base test and verdict of every row of ``documents``.

    ``labels`` gives doc_id and quality (1 good, 0 bad; null is no label). Without labels everything
    that passes the base test is kept. Statistics are written once to the new ``folder``. Repeated rows
    are judged each, and a null doc_id is judged but never serves as an example.
    """
    stats = with_ratios(stored(text_statistics(documents), folder)).withColumn("base_failed", base_failed())
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    sample = stats.where("not base_failed").join(F.broadcast(chosen), "doc_id")  # at most TRAINING_ROWS labels
    sample = sample.select("quality", *RATIOS, "n_words").orderBy(F.xxhash64("doc_id")).toPandas()
    x = {c: sample[c].to_numpy(dtype=float) for c in (*RATIOS, "n_words")}
    rules = learn_rules(x, sample["quality"].to_numpy() == 1) if len(sample) else []
    return stats.withColumn("kept", ~F.col("base_failed") & as_expression(rules))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the keep or drop verdict of every document."""
    judged = judge_quality(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), new_workspace(spark, "quality")
    )
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept")
