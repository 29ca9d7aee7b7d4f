r"""Conversations as training text, with the spans that a model learns from.

Turns become ``<|:role|>text``; neighbouring turns of one role share a header and are parted by
``<|+|>``; a conversation ends in ``<|end|>``.  Texts and roles cannot forge these marks: ``\``
becomes ``\\`` and then ``<|`` becomes ``<\|``, which ``parse_conversations`` undoes.  All steps are
Spark expressions over one collected array of turns per conversation.

Turns sort by turn number, then role, then text, so repeated turn numbers have a fixed order.  Null
texts and null roles count as empty, null turn numbers come first, and rows with a null
conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.running_sums import computed_once, running_sums

PART = "<|+|>"
END = "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted``, and ``loss_spans``, an array of (start,
    length) in characters of ``formatted`` that cover the assistant's texts and no marks."""
    turn = F.struct(F.col(turn_column).alias("turn"), F.coalesce(F.col(role_column), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(id_column).agg(F.sort_array(F.collect_list(turn)).alias("_turns"))

    def marked(t: Column, i: Column) -> Column:
        same = (i > 0) & (F.get(F.col("_turns"), i - 1)["role"] == t["role"])
        # An escaped role never holds "|>", so the header's end is certain.
        header = F.concat(F.lit("<|:"), F.replace(escape(t["role"]), F.lit("|>"), F.lit("|\\>")), F.lit("|>"))
        return F.struct(F.when(same, F.lit(PART)).otherwise(header).alias("mark"),
                        escape(t["text"]).alias("text"), (t["role"] == LEARNED_ROLE).alias("learned"))

    parts = sorted_turns.select(F.col(id_column), F.transform("_turns", marked).alias("_parts"))
    formatted = F.concat(F.array_join(F.transform("_parts", lambda p: F.concat(p["mark"], p["text"])), ""), F.lit(END))
    lengths = F.transform("_parts", lambda p: F.struct(F.length(p["mark"]).alias("mark"),
                                                       F.length(p["text"]).alias("text"), p["learned"].alias("learned")))

    def learned_spans(sizes: Column) -> Column:
        ends = running_sums(F.transform(sizes, lambda p: p["mark"] + p["text"]))
        return F.array_compact(F.zip_with(sizes, ends, lambda p, end: F.when(
            p["learned"], F.struct((end - p["text"]).alias("start"), p["text"].alias("length")))))

    return parts.select(F.col(id_column), formatted.alias("formatted"),
                        computed_once(lengths, learned_spans).alias("loss_spans"))


def parse_conversations(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Read formatted text back: id, ``turns`` (array of role and text, one per original row) and
    ``learned`` (the unescaped texts under the loss spans, in order)."""
    body = F.expr(f"left(formatted, length(formatted) - {len(END)})")
    blocks = F.filter(F.split(body, r"<\|:"), lambda _, i: i > 0)

    def block_turns(block: Column) -> Column:
        header = F.substring_index(block, "|>", 1)
        role = unescape(F.replace(header, F.lit("|\\>"), F.lit("|>")))
        texts = F.split(F.substr(block, F.length(header) + 3), r"<\|\+\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    learned = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.select(F.col(id_column), F.flatten(F.transform(blocks, block_turns)).alias("turns"),
                            learned.alias("learned"), F.length("formatted").alias("formatted_chars"))
