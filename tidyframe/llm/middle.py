"""Fill-in-the-middle training texts, arranged with a piece table.

A document is never copied while it is rearranged. It starts as one descriptor, a range of bytes in
the document's own buffer. Cutting splits descriptors, an arrangement permutes them and puts
sentinels, ranges of a second buffer, before them. The inverse permutation over the arranged text
gives the document back. Digests are taken by streaming the ranges, without joining them.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.batches import bound_batches

PREFIX, MIDDLE, SUFFIX = range(3)
#: The sentinel before each part.
SENTINELS = {PREFIX: b"<P>", MIDDLE: b"<M>", SUFFIX: b"<S>"}
#: The order of a document's parts in each form; a plain text stays as it is.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN = "plain"
#: Of 100 documents, so many are rearranged, and of 100 rearranged ones so many put the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20

Piece = tuple[memoryview, int, int]


def _is_letter(codes: np.ndarray) -> np.ndarray:
    """ASCII letters; setting the sixth bit lower-cases them."""
    return ((codes | 32) >= ord("a")) & ((codes | 32) <= ord("z"))


def _begins(codes: np.ndarray) -> np.ndarray:
    """The first bytes of UTF-8 characters."""
    return (codes & 0xC0) != 0x80


def unit_starts(text: bytes) -> np.ndarray:
    """Where the units of a text begin: runs of ASCII letters, and every other character by itself."""
    codes = np.frombuffer(text, np.uint8)
    letters = _is_letter(codes)
    starts = _begins(codes)
    starts[1:] &= ~(letters[1:] & letters[:-1])
    return np.flatnonzero(starts)


def characters(piece: Piece) -> int:
    buffer, start, end = piece
    return int(np.count_nonzero(_begins(np.frombuffer(buffer[start:end], np.uint8))))


def cut(pieces: list[Piece], at: int) -> list[Piece]:
    """The same text with a boundary between descriptors ``at`` bytes from its start, even if one is then empty."""
    found, passed = [], 0
    for number, (buffer, start, end) in enumerate(pieces):
        if passed + end - start >= at:
            middle = start + at - passed
            return [*found, (buffer, start, middle), (buffer, middle, end), *pieces[number + 1 :]]
        found.append((buffer, start, end))
        passed += end - start
    raise ValueError(f"the text ends before byte {at}")


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """The three parts of a document in the order of ``form``, each after its sentinel."""
    marks = {part: (memoryview(mark), 0, len(mark)) for part, mark in SENTINELS.items()}
    return [piece for part in ORDERS[form] for piece in (marks[part], parts[part])]


def restore(arranged: bytes, form: str) -> list[Piece]:
    """The original text of an arranged one, as descriptors over it.

    Documents that hold a sentinel are never rearranged, so every sentinel found is a boundary.
    """
    buffer = memoryview(arranged)
    if form == PLAIN:
        return [(buffer, 0, len(arranged))]
    order = ORDERS[form]
    marks = [arranged.index(SENTINELS[part]) for part in order]
    ends = [*marks[1:], len(arranged)]
    ranges = {part: (buffer, mark + len(SENTINELS[part]), end) for part, mark, end in zip(order, marks, ends, strict=True)}
    return [ranges[part] for part in sorted(ranges)]


def digest(pieces: list[Piece]) -> str:
    total = sha256()
    for buffer, start, end in pieces:
        total.update(buffer[start:end])
    return total.hexdigest()


def join(pieces: list[Piece]) -> bytes:
    return b"".join(buffer[start:end] for buffer, start, end in pieces)


def arrange_text(text: bytes, first: int, second: int, chance: int, turn: int) -> tuple:
    """One document: units, form, characters of prefix and middle, arranged text and its digest.

    ``first`` and ``second`` choose the cuts, ``chance`` whether the text is rearranged and ``turn``
    whether its suffix comes first; all four are any non-negative numbers.
    """
    starts = unit_starts(text)
    whole = [(memoryview(text), 0, len(text))]
    if not text or chance % 100 >= REARRANGED or any(mark in text for mark in SENTINELS.values()):
        return len(starts), PLAIN, None, None, text, digest(whole)
    edges = np.append(starts, len(text))
    for at in sorted((first % len(edges), second % len(edges)), reverse=True):
        whole = cut(whole, int(edges[at]))
    form = "spm" if turn % 100 < SUFFIX_FIRST else "psm"
    arranged = arrange(whole, form)
    return len(starts), form, characters(whole[PREFIX]), characters(whole[MIDDLE]), join(arranged), digest(arranged)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Per row of ``docs``: doc_id, n_units, form, prefix_chars, middle_chars, output and output_sha256.

    The cuts fall between units (:func:`unit_starts`). They and the form depend on ``seed`` and
    doc_id only, so a lost task gives the same rows again; rows that share an id, or have none, share
    their draws. A null text counts as empty. Empty texts and texts that hold a sentinel stay plain,
    without lengths. Texts are handled whole, one at a time. Other columns of ``docs`` are left out.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf("n_units long, form string, prefix_chars long, middle_chars long, output binary, output_sha256 string")
    def arranged(texts: pd.Series, first: pd.Series, second: pd.Series, chance: pd.Series, turn: pd.Series) -> pd.DataFrame:
        rows = [arrange_text(*row) for row in zip(texts, first, second, chance, turn, strict=True)]
        found = pd.DataFrame(rows, columns=["n_units", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring("drawn", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce("text", F.lit("")).cast("binary")
    found = docs.select("doc_id", text.alias("text"), drawn.alias("drawn")).select("doc_id", arranged("text", *numbers).alias("found"))
    return found.select("doc_id", "found.*").withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The original of an arranged text: its ``text`` (UTF-8 bytes) and ``sha256``."""

    @F.pandas_udf("text binary, sha256 string")
    def found(outputs: pd.Series, forms: pd.Series) -> pd.DataFrame:
        pieces = [restore(one, form) for one, form in zip(outputs, forms, strict=True)]
        return pd.DataFrame({"text": [join(one) for one in pieces], "sha256": [digest(one) for one in pieces]})

    return found(output.cast("binary"), form)


def middle_report(docs: DataFrame) -> DataFrame:
    """Lengths and digests of every document's arranged text, and the digest of the text restored from it."""
    arranged = fill_in_middle(docs)
    return arranged.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        restored(F.col("output"), F.col("form"))["sha256"].alias("restored_sha256"),
    )
