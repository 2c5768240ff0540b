"""Chat formatting: conversations of typed content parts as single training texts.

A turn holds parts: texts, images, audio clips and documents. Every part is visited by its type. A
text is escaped, so that no string in it can pass for one of the template's own control strings; any
other part leaves a placeholder, and its reference and the number of tokens that the placeholder
stands for are recorded, in the order of the placeholders. Turns are wrapped in control strings and
joined, and the assistant's texts are marked for the loss. All of it is built from Spark functions.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyframe.functions.columns import col

#: A turn is START, role, SEPARATOR, content, END.
START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Strings that must not come from a text: the template's own, and those of other common templates.
CONTROL = (START, SEPARATOR, END, *PLACEHOLDERS.values(), "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
#: Tokens that a part expands to: one for each square of an image, and so many a second and a page.
SQUARE, PER_SECOND, PER_PAGE = 28, 25, 1024
#: The role whose texts are learned.
LEARNED = "assistant"

PART = "struct<type: string, text: string, reference: string, width: int, height: int, seconds: double, pages: int>"

_heads = "[" + "".join(re.escape(head) for head in sorted({one[0] for one in CONTROL})) + "]"
_rests = "(?=" + "|".join(re.escape(one[1:]) for one in CONTROL) + ")"


def escape(text: Column) -> Column:
    r"""Put a backslash after the first character of every control string: ``<s>`` becomes ``<\s>``.

    A control string that already has backslashes there gets one more, so nothing is lost.
    """
    return F.regexp_replace(text, rf"({_heads})(\\*){_rests}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_heads})\\(\\*){_rests}", "$1$2")


def text_parts(text: Column) -> Column:
    """A plain text as the only part of a turn."""
    values = {"type": F.lit("text"), "text": text}
    names = [field.split(":")[0].strip() for field in PART[len("struct<") : -1].split(",")]
    return F.array(F.struct(*[values.get(name, F.lit(None)).alias(name) for name in names]).cast(PART))


def _placeholder(part: Column) -> Column:
    """The placeholder of a part that is no text, else null."""
    return reduce(lambda rest, one: F.when(part["type"] == one[0], one[1]).otherwise(rest), PLACEHOLDERS.items(), F.lit(None))


def _tokens(part: Column) -> Column:
    squares = F.ceil(part["width"] / SQUARE) * F.ceil(part["height"] / SQUARE)
    found = F.when(part["type"] == "image", squares).when(part["type"] == "audio", F.ceil(part["seconds"] * PER_SECOND))
    return F.greatest(F.lit(1), found.otherwise(part["pages"] * PER_PAGE)).cast("long")


def flatten(parts: Column) -> tuple[Column, Column]:
    """The content of a turn as one text, and its attachments: (type, reference, tokens) of each placeholder."""
    content = F.transform(parts, lambda part: F.coalesce(_placeholder(part), escape(part["text"]), F.lit("")))
    others = F.filter(parts, lambda part: _placeholder(part).isNotNull())
    attachments = F.transform(others, lambda part: F.struct(part["type"].alias("type"), part["reference"].alias("reference"), _tokens(part).alias("tokens")))
    return F.array_join(content, ""), attachments


def format_conversations(turns: DataFrame) -> DataFrame:
    """Per conv_id of ``turns`` (conv_id, turn, role, parts): the conversation as one text.

    ``formatted`` is the text, ``loss`` the byte ranges (start, length) of its UTF-8 form that are
    learned, ``attachments`` what its placeholders stand for, ``n_turns`` the number of turns.

    Turns stand in the order of ``turn``, those without one first; ties are ordered by role and
    content, and repeated rows are repeated turns. A null role or text counts as empty, a part of
    unknown type as text, and an attachment without a size as one token. A null conv_id is a
    conversation of its own. A conversation is one training text, so it has to fit into a row; how
    many conversations share a turn makes no difference.
    """
    content, attachments = flatten(F.coalesce(col("parts"), F.array().cast(f"array<{PART}>")))
    role = F.coalesce(col("role"), F.lit(""))
    parted = turns.select("conv_id", "turn", role.alias("role"), content.alias("content"), attachments.alias("attachments"))
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR))
    wrapped = parted.select(
        "conv_id",
        "turn",
        "role",
        F.concat(head, "content", F.lit(END)).alias("wrapped"),
        F.when(F.col("role") == LEARNED, F.octet_length("content")).alias("learned"),
        "attachments",
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "wrapped")
    placed = wrapped.select(
        "*",
        F.row_number().over(order).alias("place"),
        F.sum(F.octet_length("wrapped")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("passed"),
    )
    start = F.col("passed") - len(END) - F.col("learned")
    spans = F.when(F.col("learned").isNotNull(), F.struct(start.alias("start"), F.col("learned").cast("long").alias("length")))
    row = F.struct("place", "wrapped", spans.alias("span"), "attachments")
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    return whole.select(
        "conv_id",
        F.size("rows").cast("long").alias("n_turns"),
        F.array_join("rows.wrapped", "").alias("formatted"),
        F.array_compact("rows.span").alias("loss"),
        F.flatten("rows.attachments").alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, content); placeholders stay in the content."""

    def turn(one: Column) -> Column:
        role = F.substring_index(one, SEPARATOR, 1)
        content = F.substring_index(F.substring_index(one, SEPARATOR, -1), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("content"))

    pieces = F.split(formatted, re.escape(START))
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def read_learned(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, joined without anything between them."""
    text = formatted.cast("binary")
    return F.array_join(F.transform(loss, lambda span: unescape(text.substr(span["start"].cast("int") + 1, span["length"].cast("int")).cast("string"))), "")


def conversation_report(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and learned texts, as read back from its formatted text.

    ``conversations`` has one row per turn: conv_id, turn, role and text.
    """
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", text_parts(col("text")).alias("parts")))
    turns = F.transform(read_turns(F.col("formatted")), lambda one: F.concat(one["role"], F.lit("\n"), one["content"], F.lit("\n")))
    read = formatted.select("conv_id", "formatted", turns.alias("turns"), read_learned(F.col("formatted"), F.col("loss")).alias("learned"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
