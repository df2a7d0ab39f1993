"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all documents that the stage before it kept.
:func:`run` writes each result as Parquet to the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.decontaminate import drop_contaminated
from tripstack.llm.jaccard_join import similar_groups
from tripstack.llm.packing import pack_corpus
from tripstack.llm.secret_scan import redact
from tripstack.llm.stored import stored
from tripstack.llm.toxicity import toxicity_scores
from tripstack.session import new_workspace
from tripstack.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier chain does not call toxic. A null doc_id stays, as no verdict can name it."""
    toxic = toxicity_scores(docs, read_table(spark, tables_dir, "labels")).where("toxic").select("doc_id").distinct()
    return docs.join(toxic.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are 80 % alike: that with the smallest doc_id. Null doc_ids stay."""
    groups = similar_groups(docs, new_workspace(spark, "shingle-sets"), words=5, similar=80)
    extra = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` brought up to date."""
    clean = redact(docs, new_workspace(spark, "secret-ledger"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in a training sequence."""
    return pack_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_workspace(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
