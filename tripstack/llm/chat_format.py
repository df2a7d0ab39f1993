"""Chat training examples by prefix-target expansion, with DataFrame functions only.

Every assistant turn becomes one example: all turns before it as context and that reply as the only
trainable text. Turns after the last assistant turn form one more example without a trainable part,
so that the output holds every turn of every conversation.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. Control strings inside a text get a
backslash between ``<`` and ``|``; strings that already look escaped get one more, so the change can
be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.stored import stored

START, END = "<|im_start|>", "<|im_end|>\n"
ROLE_NEWLINE = "<|newline|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text in which no control string of the template occurs."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The exact inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _header(role: Column) -> Column:
    return F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(ROLE_NEWLINE)), F.lit("\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per training example of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, example (from 0), formatted, loss_start and loss_end: the code points of
    ``formatted`` between those two offsets are trainable. Turns are ordered by ``turn``, then role and
    text, nulls first; a repeated turn stays. A null role or text is empty. A null conv_id is a
    conversation of its own. An empty table gives no rows, and other columns are ignored.
    """
    rows = turns.select(
        F.col("conv_id"),
        F.struct(
            F.col("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("t"),
    )
    pieces = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id",
        F.transform(
            "t",
            lambda t: F.struct(
                _header(t.role).alias("header"), escape(t.text).alias("body"), (t.role == TRAINED_ROLE).alias("trained")
            ),
        ).alias("p"),
    )
    last = F.size("p") - 1
    numbered = pieces.select(
        "conv_id",
        "p",
        F.explode(
            F.filter(F.sequence(F.lit(0), last), lambda i: F.get("p", i).trained | (i == last))
        ).alias("i"),
    )
    context = F.concat_ws(
        "", F.transform(F.slice("p", F.lit(1), F.col("i")), lambda t: F.concat(t.header, t.body, F.lit(END)))
    )
    target = F.get("p", F.col("i"))
    built = numbered.select(
        "conv_id", "i", F.concat(context, target.header).alias("before"), target.body.alias("body"),
        target.trained.alias("trained"),
    )
    start = F.char_length("before")
    return built.select(
        "conv_id",
        F.col("i").alias("example"),
        F.concat("before", "body", F.lit(END)).alias("formatted"),
        start.cast("long").alias("loss_start"),
        (start + F.when(F.col("trained"), F.char_length("body")).otherwise(0)).cast("long").alias("loss_end"),
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of one formatted example as an array of (role, text), read from its text alone."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda p: F.struct(
            unescape(
                F.replace(F.substr(F.substring_index(p, "\n", 1), F.lit(len(START) + 1)), F.lit(ROLE_NEWLINE), F.lit("\n"))
            ).alias("role"),
            unescape(F.substr(p, F.char_length(F.substring_index(p, "\n", 1)) + 2)).alias("text"),
        ),
    )


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Digest of each conversation as its examples hold it, to prove that nothing was lost or trained twice.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, each followed by a newline),
    loss_chars and loss_sha256 (all trainable text in order, unescaped) and formatted_chars.
    """
    loss = unescape(F.substr("formatted", (F.col("loss_start") + 1).cast("int"), (F.col("loss_end") - F.col("loss_start")).cast("int")))
    per = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", loss.alias("text")))).alias("losses"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"),
    )
    per = per.select(
        "conv_id", parse_turns(F.col("whole")).alias("turns"),
        F.concat_ws("", F.transform("losses", lambda x: x.text)).alias("loss"), "formatted_chars",
    )
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))))
    return per.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )


def write_and_summarize(turns: DataFrame, folder: str) -> DataFrame:
    """Write the examples of ``turns`` as Parquet to a new folder and digest what was written."""
    return summarize_examples(stored(format_conversations(turns), folder))
