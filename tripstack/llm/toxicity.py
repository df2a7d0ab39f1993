"""Toxicity scores from a chain of linear classifiers over the words of a text.

The categories are learned in order. Each model sees the words and the probabilities that the models
before it gave. In training these come from models that had not seen the row (out-of-fold), so that a
later model learns how far an earlier one can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.words import LOWER_VALUES, PUNCTUATION, bounded_slices, mix, span_hashes, split_words
from tripstack.sources.tables import read_table

#: Labelled documents that the models are trained on at most, taken in the order of a hash of doc_id.
TRAINING_ROWS = 6_000
BUCKETS = 1 << 18
FOLDS = 3
#: Bytes of the word beginnings that are features beside whole words, for languages that compound and inflect.
PREFIX_BYTES = (6, 7)
#: A feature is that a text has a word at least so many times.
TIMES = (1, 2, 4)
FEATURES = BUCKETS * len(TIMES)
LEAST_EVIDENCE = 20.0  # log-likelihood ratio that a feature must reach to be used


class LinearModel(NamedTuple):
    """Weights by feature, of the earlier categories, and the intercept."""

    words: np.ndarray
    chain: np.ndarray
    intercept: float


class Rows(NamedTuple):
    """Distinct (row, feature) pairs of some texts."""

    row: np.ndarray
    bucket: np.ndarray
    n: int

    def take(self, chosen: np.ndarray) -> Rows:
        place = np.full(self.n, -1)
        place[chosen] = np.arange(len(chosen))
        inside = place[self.row] >= 0
        return Rows(place[self.row[inside]], self.bucket[inside], len(chosen))


def word_rows(texts: pa.Array, only: np.ndarray | None = None) -> Rows:
    """The features of each text; ``only`` is a mask of the hash buckets that matter."""
    w = split_words(texts, lower=True, separators=PUNCTUATION)
    owner = np.repeat(np.arange(len(w.bounds) - 1), np.diff(w.bounds))
    parts = [(owner, w.hashes)]
    for size in PREFIX_BYTES:
        long = np.flatnonzero(w.ends - w.starts >= size)
        parts.append((owner[long], span_hashes(w.data, w.starts[long], w.starts[long] + size, LOWER_VALUES) + np.uint64(size)))
    row = np.concatenate([r for r, _ in parts])
    bucket = (np.concatenate([h for _, h in parts]) % np.uint64(BUCKETS)).astype(np.int64)
    if only is not None:
        row, bucket = row[only[bucket]], bucket[only[bucket]]
    pairs, times = np.unique(row * BUCKETS + bucket, return_counts=True)
    often = [pairs[times >= t] for t in TIMES]
    return Rows(
        np.concatenate([p // BUCKETS for p in often]),
        np.concatenate([p % BUCKETS + i * BUCKETS for i, p in enumerate(often)]),
        len(w.bounds) - 1,
    )


def _probability(x: Rows, chain: np.ndarray, model: LinearModel) -> np.ndarray:
    score = np.bincount(x.row, model.words[x.bucket], minlength=x.n) + chain @ model.chain + model.intercept
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_linear(x: Rows, chain: np.ndarray, y: np.ndarray, steps: int = 150) -> LinearModel:
    """Logistic regression on the words whose log odds stand out, by gradient steps with momentum."""
    positives, negatives = max(1, y.sum()), max(1, (~y).sum())
    a = np.bincount(x.bucket[y[x.row]], minlength=FEATURES)
    b = np.bincount(x.bucket[~y[x.row]], minlength=FEATURES)
    odds = np.log((a + 0.5) / (positives + 1)) - np.log((b + 0.5) / (negatives + 1))
    share = positives / (positives + negatives)
    evidence = 2 * (
        a * np.log(np.maximum(a, 1e-9) / np.maximum((a + b) * share, 1e-9))
        + b * np.log(np.maximum(b, 1e-9) / np.maximum((a + b) * (1 - share), 1e-9))
    )
    kept = np.flatnonzero((a + b >= 5) & (evidence >= LEAST_EVIDENCE))
    column = np.full(FEATURES, -1)
    column[kept] = np.arange(len(kept))
    row, col = x.row[column[x.bucket] >= 0], column[x.bucket[column[x.bucket] >= 0]]
    scale = odds[kept]
    w, c, i = np.ones(len(kept)), np.zeros(chain.shape[1]), np.log(positives / negatives)
    speed = [np.zeros_like(w), np.zeros_like(c), 0.0]
    weight = np.where(y, 0.5 / positives, 0.5 / negatives)
    for _ in range(steps):
        score = np.bincount(row, (w * scale)[col], minlength=x.n) + chain @ c + i
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y) * weight
        step = (np.bincount(col, error[row], minlength=len(kept)) * scale + 1e-4 * w, chain.T @ error + 1e-4 * c, error.sum())
        speed = [0.9 * s + g for s, g in zip(speed, step, strict=True)]
        w, c, i = w - 0.3 * speed[0], c - 0.3 * speed[1], i - 0.3 * speed[2]
    words = np.zeros(FEATURES)
    words[kept] = w * scale
    return LinearModel(words, c, float(i))


def fit_chain(x: Rows, targets: Sequence[np.ndarray]) -> list[LinearModel]:
    """One model per category, each trained with out-of-fold probabilities of those before it."""
    models, chain = [], np.zeros((x.n, 0))
    fold = np.arange(x.n) % FOLDS
    for y in targets:
        unseen = np.zeros(x.n)
        for k in range(FOLDS):
            train, test = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            model = fit_linear(x.take(train), chain[train], y[train])
            unseen[test] = _probability(x.take(test), chain[test], model)
        models.append(fit_linear(x, chain, y))
        chain = np.column_stack([chain, unseen])
    return models


def predict_chain(x: Rows, models: Sequence[LinearModel]) -> np.ndarray:
    """Probabilities by row and category."""
    chain = np.zeros((x.n, 0))
    for model in models:
        chain = np.column_stack([chain, _probability(x, chain, model)])
    return chain


def train(documents: DataFrame, labels: DataFrame, categories: Sequence[str]) -> list[LinearModel]:
    """Fit the chain on at most ``TRAINING_ROWS`` rows of ``labels``, which has a 0/1 column per category.

    Rows with a null label or without a document are left out; with none left, every probability is 0.5 or less.
    """
    known = labels.dropna(subset=["doc_id", *categories]).select("doc_id", *categories)
    chosen = known.orderBy(F.xxhash64("doc_id"), *known.columns).limit(TRAINING_ROWS)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most TRAINING_ROWS labels

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch):
                x = word_rows(rows.column("text"))
                order = np.argsort(x.row, kind="stable")
                parts = np.split(x.bucket[order].astype(np.int32), np.searchsorted(x.row[order], np.arange(1, x.n)))
                rest = [rows.column(c).cast(pa.int64()) for c in ("doc_id", *categories)]
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in parts], pa.binary()), *rest], names)

    # Only numbers of features come to the driver, for at most TRAINING_ROWS documents.
    names = ["features", "doc_id", *categories]
    described = sample.mapInArrow(describe, "features binary, " + ", ".join(f"{n} long" for n in names[1:]))
    table = described.toArrow()
    table = table.take(np.argsort(mix(table["doc_id"].to_numpy()), kind="stable"))
    features = [np.frombuffer(f, np.int32) for f in table["features"].to_pylist()]
    x = Rows(
        np.repeat(np.arange(len(features), dtype=np.int32), [len(f) for f in features]),
        np.concatenate([np.zeros(0, np.int32), *features]), len(features),
    )
    return fit_chain(x, [table[c].to_numpy() > 0 for c in categories])


def score_documents(documents: DataFrame, models: Sequence[LinearModel], categories: Sequence[str]) -> DataFrame:
    """doc_id and p_<category> of every row; a null or empty text is scored without words."""
    used = np.flatnonzero(np.any([m.words != 0 for m in models], axis=0))
    shipped = documents.sparkSession.sparkContext.broadcast(  # a few thousand weights at most
        (used, [m.words[used] for m in models], [(m.chain, m.intercept) for m in models])
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, weights, rest = shipped.value
        only = np.zeros(BUCKETS, dtype=bool)
        only[at % BUCKETS] = True
        local = []
        for w, (chain, intercept) in zip(weights, rest, strict=True):
            words = np.zeros(FEATURES)
            words[at] = w
            local.append(LinearModel(words, chain, intercept))
        for batch in batches:
            for rows in bounded_slices(batch):
                p = predict_chain(word_rows(rows.column("text"), only), local)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), *(pa.array(c) for c in p.T)], names)

    names = ["doc_id", *(f"p_{c}" for c in categories)]
    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, " + ", ".join(f"{n} double" for n in names[1:]))


CATEGORIES = ("low_quality", "toxic")


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, p_low_quality, p_toxic and toxic (p_toxic over one half) of every document."""
    targets = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scored = score_documents(documents, train(documents, targets, CATEGORIES), CATEGORIES)
    return scored.withColumn("toxic", F.col("p_toxic") > 0.5)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with models trained on the labelled ones."""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
