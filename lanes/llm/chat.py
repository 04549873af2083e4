"""Chat formatting: conversations as one training text each, with a mask of what the model is to learn.

The turns of a conversation are collected as structs and sorted; neighbours of the same role share one
marked turn; then everything is joined. Control strings start with "<|". Where a text holds "<", any number
of backslashes and "|", one more backslash goes before the "|", so no text can imitate a control string
and every text can be read back. All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEXT = "<|im_start|>", "<|im_end|>", "<|im_next|>"
LINE = "<|im_line|>"  # a line feed within a role


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted and loss_spans.

    `turns` has conv_id, turn, role and text; null roles and texts count as empty. Rows are ordered by turn
    (nulls first), then role and text, and repeated rows are turns of their own. Texts of neighbours with the
    same role are parted by a control string. `loss_spans` holds first and length, in code points, of each text
    whose role is `learn`. Other columns are ignored.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", F.replace(escaped(text("role")), F.lit("\n"), F.lit(LINE)).alias("role"), escaped(text("text")).alias("text")).alias("t"))
    collected = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def mark(turn: Column, before: Column) -> Column:
        opened = F.concat(F.lit(START), turn["role"], F.lit("\n"))
        return F.when(before.isNull(), opened).when(before["role"] == turn["role"], NEXT).otherwise(F.concat(F.lit(f"{END}\n"), opened))

    before = F.concat(F.array(F.lit(None)), F.slice("turns", 1, F.size("turns") - 1))
    parts = F.zip_with("turns", before, lambda t, b: F.struct(mark(t, b).alias("mark"), t["text"].alias("text"), (t["role"] == learn).alias("learnt")))
    marked = collected.select("conv_id", parts.alias("parts"))

    def span(done: Column, part: Column) -> Column:
        first = done["at"] + F.char_length(part["mark"])
        length = F.char_length(part["text"])
        spans = F.when(part["learnt"], F.concat(done["spans"], F.array(F.struct(first.alias("first"), length.alias("length"))))).otherwise(done["spans"])
        return F.struct((first + length).alias("at"), spans.alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,length:int>>").alias("spans"))
    return marked.select(
        "conv_id",
        F.concat(F.array_join(F.flatten(F.transform("parts", lambda p: F.array(p["mark"], p["text"]))), ""), F.lit(f"{END}\n")).alias("formatted"),
        F.aggregate("parts", none, span, lambda done: done["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, each with the role and text it was given, in order."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda block: block != "")

    def turns(block: Column) -> Column:
        role = unescaped(F.replace(F.substring_index(block, "\n", 1), F.lit(LINE), F.lit("\n")))
        body = F.regexp_extract(block, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)
        return F.transform(F.split(body, r"<\|im_next\|>"), lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["first"] + 1, s["length"]))), "")
