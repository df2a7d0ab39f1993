"""Secret scans over versioned texts that read every distinct content once per rule version.

Each version of a text is addressed by the SHA-256 of its content. A ledger folder records which contents
were scanned under which rule version, with the spans found. A scan reads only pairs of content and rule
version that the ledger lacks, appends them, and joins the findings back to every place where the
content occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.session import new_workspace
from tripstack.sources.tables import read_table


class SecretRule(NamedTuple):
    kind: str
    pattern: re.Pattern
    group: int  # the part that must have ``least`` characters
    least: int
    needs: str | None  # a string without which a text cannot match


_BREAK = r"""(?:\s|\\+[nrt]|["'#>*|,])*+"""  # between lines of a key, also when it is quoted, commented or escaped
#: A private key from its BEGIN line to the next END line or, where that is missing, over the lines that look like a key.
PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{_BREAK}(?:(?:Proc-Type|DEK-Info):\x20*[^\s\\]+|[A-Za-z-]+:[^\n\\]*))*+"
    rf"(?:{_BREAK}[A-Za-z0-9+/=]{{16,}}+)++(?:{_BREAK}[A-Za-z0-9+/=]++(?=\s*(?:[\n\\\"']|\Z)))?"
    r"|)"
)

#: Rules by version, in the order in which spans with the same start are listed. Versions are only added.
#: A later rule of the same kind may find more of a secret; of spans with the same start and kind the longest counts.
RULES = {
    1: (
        SecretRule(
            "assign",
            re.compile(
                r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                re.IGNORECASE | re.ASCII,
            ),
            2, 8, None,
        ),
        SecretRule("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16, "AKIA"),
        SecretRule("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32, None),
    ),
    2: (
        SecretRule("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----"), 0, 1, "PRIVATE KEY-----"),
        SecretRule("bearer", re.compile(r"\b(?:ghp|gho|ghs|xoxb|xoxp)[_-][A-Za-z0-9_-]{20,}"), 0, 1, None),
    ),
    3: (SecretRule("private_key", PRIVATE_KEY, 0, 1, "-----BEGIN "),),
}
KINDS = tuple(dict.fromkeys(r.kind for v in sorted(RULES) for r in RULES[v]))
SPANS = "array<struct<start:long,order:int,end:long>>"
_HEX = str.maketrans({c: "f" for c in "0123456789abcde"})
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("order", pa.int32()), ("end", pa.int64())]))


def find_secrets(text: str, version: int) -> list[dict]:
    """Spans of one rule version in code points, by start and then in the order of ``KINDS``."""
    found = []
    for rule in RULES[version]:
        if rule.needs and rule.needs not in text:
            continue
        if rule.kind == "assign" and ":" not in text and "=" not in text:
            continue
        if rule.kind == "hex" and "f" * 32 not in text.translate(_HEX):
            continue
        found += [
            {"start": m.start(), "order": KINDS.index(rule.kind), "end": m.end()}
            for m in rule.pattern.finditer(text)
            if len(m[rule.group]) >= rule.least
        ]
    return sorted(found, key=lambda s: (s["start"], s["order"]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            rows = batch.slice(at, 1000)
            texts, versions = rows.column("text").to_pylist(), rows.column("versions").to_pylist()
            out = [(i, v, find_secrets(t, v)) for i, t in enumerate(texts) for v in versions[i]]
            blobs = rows.column("blob").take(pa.array([i for i, _, _ in out], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [blobs, pa.array([v for _, v, _ in out], pa.int32()), pa.array([s for _, _, s in out], _SPANS_TYPE)],
                ["blob", "version", "spans"],
            )


def content_address(text: Column) -> Column:
    """SHA-256 of a text; a null is an empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned contents with their spans: blob, version and spans; empty where nothing was scanned yet."""
    schema = f"blob binary, version int, spans {SPANS}"
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def update_ledger(documents: DataFrame, folder: str) -> DataFrame:
    """Scan the contents of ``documents`` that the ledger lacks, append the findings and return the ledger.

    One row stands for all copies of a content. Should a run stop and be repeated, a content may be in
    the ledger twice with the same spans; readers take each pair once.
    """
    spark = documents.sparkSession
    docs = documents.select("doc_id", content_address(F.col("text")).alias("blob"))
    done = read_ledger(spark, folder).groupBy("blob").agg(F.collect_set("version").alias("done"))
    every = F.array(*(F.lit(v) for v in RULES))
    one = docs.groupBy("blob").agg(F.min("doc_id").alias("one")).join(done, "blob", "left")
    unseen = one.select(
        "blob", "one", F.array_except(every, F.coalesce("done", F.array().cast("array<int>"))).alias("versions")
    ).where(F.size("versions") > 0)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Rows may share a doc_id, so the content must agree too.
    chosen = texts.join(unseen.hint("shuffle_hash"), texts.doc_id.eqNullSafe(unseen.one)).where(
        content_address(F.col("text")) == F.col("blob")
    )
    scanned = chosen.select("blob", "text", "versions").mapInArrow(_scan, f"blob binary, version int, spans {SPANS}")
    scanned.write.mode("append").parquet(folder)
    return read_ledger(spark, folder)


def known_spans(ledger: DataFrame) -> DataFrame:
    """blob and sorted spans of every content with secrets; of spans with the same start and kind only the longest."""
    found = ledger.where(F.size("spans") > 0).groupBy("blob").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans")))).alias("spans")
    )

    def longest(s: Column, i: Column) -> Column:
        after = F.get("spans", i + 1)
        return ~F.coalesce((after.start == s.start) & (after.order == s.order), F.lit(False))

    return found.withColumn("spans", F.filter("spans", longest))


def find_in_documents(documents: DataFrame, folder: str) -> DataFrame:
    """doc_id, blob and spans (start, order in ``KINDS``, end) of every row, after bringing the ledger up to date."""
    found = known_spans(update_ledger(documents, folder))
    docs = documents.select("doc_id", content_address(F.col("text")).alias("blob"))
    return docs.join(found, "blob", "left").select("doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def redact(documents: DataFrame, folder: str, mark: str = "[removed]") -> DataFrame:
    """``documents`` with every secret replaced by ``mark``; rows, their order of columns and clean texts stay."""
    found = known_spans(update_ledger(documents, folder))
    keyed = documents.select(F.struct(*documents.columns).alias("d"), content_address(F.col("text")).alias("blob"))
    joined = keyed.join(found, "blob", "left")
    # Text between the ends reached so far and the next span's start is kept; a span inside another adds nothing.
    steps = F.aggregate(
        "spans",
        F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")),
        lambda acc, s: F.struct(
            F.when(
                s.start >= acc["at"],
                F.concat(acc["out"], F.substr(F.col("d.text"), (acc["at"] + 1).cast("int"), (s.start - acc["at"]).cast("int")), F.lit(mark)),
            ).otherwise(acc["out"]).alias("out"),
            F.greatest(acc["at"], s.end).alias("at"),
        ),
        lambda acc: F.concat(acc["out"], F.substr(F.col("d.text"), (acc["at"] + 1).cast("int"))),
    )
    text = F.when(F.col("spans").isNull(), F.col("d.text")).otherwise(steps)
    return joined.select(*(text.alias("text") if c == "text" else F.col("d")[c].alias(c) for c in documents.columns))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, from a ledger that starts empty."""
    found = find_in_documents(read_table(spark, tables_dir, "documents"), new_workspace(spark, "secret-ledger"))
    kind = F.array(*(F.lit(k) for k in KINDS))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s.order), s.start, s.end)))

    def count(order: int) -> Column:
        return F.size(F.filter("spans", lambda s: s.order == order)).cast("long")

    base = F.filter("spans", lambda s: s.order < 3)
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{KINDS[i]}") for i in range(3)),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
