"""Chat formatting with a proven way back.

A conversation becomes one string.  Each turn is written as ::

    <|turn|>role<|text|>text<|end|>

and a deterministic parser reads the turns back.  A turn whose plain form
does not parse back to its source holds control strings of its own; it is
written again with those escaped (``<|`` becomes ``<\\|``, ``<\\|`` becomes
``<\\\\|`` and so on).  An escaped text contains no ``<|``, and unescaping
takes away exactly the backslash that escaping put in, so the second form
always parses back and no third round is needed.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def _literal(mark: str) -> str:
    """``mark`` as a regular expression."""
    return mark.replace("|", "\\|")


def escape(text: Column) -> Column:
    """Put one more backslash between each ``<`` and ``|`` that only
    backslashes separate."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    parts = F.split(formatted, _literal(END))
    turns = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))  # nothing follows the last end mark
    return F.transform(
        turns,
        lambda turn: F.struct(
            unescape(F.substring_index(F.substr(turn, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
            unescape(F.get(F.split(turn, _literal(TEXT), 2), F.lit(1))).alias("text"),
        ),
    )


def format_conversations(conversations: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    ``conversations`` has ``conv_id, turn, role, text`` with one row per
    turn; other columns are ignored.  ``loss_spans`` lists where the texts of
    ``loss_role`` stand in ``formatted``, in order, as (start, length) in
    code points from 0; they cover the written text, so a reader unescapes
    what it cuts out.

    Turns are ordered by ``turn`` (NULL first), then role and text, so equal
    turn numbers have a fixed order, and repeated rows are kept.  A NULL role
    or text is empty; a NULL ``conv_id`` is a conversation of its own.  An
    empty table gives no rows.  The turns of one conversation meet in one
    task, since they become one string.
    """
    source = conversations.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    plain = _written(F.col("role"), F.col("text"))
    same = parse_turns(plain) == F.array(F.struct("role", "text"))
    text = F.when(same, F.col("text")).otherwise(escape(F.col("text")))
    role = F.when(same, F.col("role")).otherwise(escape(F.col("role")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = (
        source.withColumns({"written_role": role, "written_text": text})
        .withColumn("written", _written(F.col("written_role"), F.col("written_text")))
        .withColumns(
            {
                "place": F.row_number().over(in_order),
                "end": F.sum(F.char_length("written").cast("long")).over(
                    in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                ),
            }
        )
    )
    length = F.char_length("written_text").cast("long")
    span = F.when(
        F.col("role") == loss_role,
        F.struct((F.col("end") - len(END) - length).alias("start"), length.alias("length")),
    )
    together = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "written", span.alias("span")))).alias("turns")
    )
    return together.select(
        "conv_id",
        F.array_join(F.col("turns.written"), "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def text_under_loss(formatted: Column, spans: Column) -> Column:
    """The unescaped texts that ``spans`` cut out of ``formatted``, joined."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))),
        "",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations``, read the output back and digest what it holds.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``: the digest of all recovered turns (role, line feed,
    text, line feed), and length and digest of the text under the loss mask.
    """
    read = format_conversations(conversations).select(
        "conv_id",
        "formatted",
        parse_turns(F.col("formatted")).alias("turns"),
        text_under_loss(F.col("formatted"), F.col("loss_spans")).alias("loss_text"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
