"""Which labelled rows a classifier may learn from, and a bounded choice among them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: CRC-32 of its id as text is a multiple of 5."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label at most, chosen by the hash of ``doc_id``.

    All rows of a rarer label are kept. The labels are few (languages, classes), so their counts
    fit the driver.
    """
    counts = rows.groupBy(label).count().collect()
    share = F.lit(1.0)
    for value, count in counts:
        if count > per_label:
            share = F.when(F.col(label).eqNullSafe(F.lit(value)), per_label / count).otherwise(share)
    position = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return rows.where(position < share)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """(doc_id, text, label) of a bounded sample of the labelled rows.

    The rows are chosen among the labels alone; being few, they are broadcast to the texts.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", label)
    return docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, label, per_label)), "doc_id")
