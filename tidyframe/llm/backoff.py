"""Language-model scores by stupid backoff, from counts of all words and word pairs.

The corpus is its own model: a word's score after the word before it is the pair's share of that
word's occurrences, if another document has the pair too, and otherwise a fixed part of the word's
own share. Every word and every pair has its own count.

Documents are taken in chunks. A chunk asks for each of its distinct words and pairs once: the terms
are shuffled by hash, added up over all chunks, and the counts go back to the chunks, which then
score their documents. Terms travel packed by range of hashes, so no process holds a table that grows
with the corpus, and what is shuffled stays close to the size of the texts.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.hashing import sequence_hashes, word_hashes

BACKOFF = 0.4
#: A chunk is closed once it has so many words.
CHUNK_WORDS = 1 << 21
#: Terms are counted in as many ranges of hashes as the texts have times so many bytes.
RANGE_BYTES = 1 << 24
#: ``range`` is negative for a chunk's documents. Its terms have a row for each range they fall in.
ROWS = "range long, chunk long, doc_ids array<string>, lengths array<long>, terms binary, numbers binary"


def _words(text: str | None) -> np.ndarray:
    """Hashes of the words between ASCII white space, A-Z in lower case."""
    return word_hashes((text or "").encode("utf-8", "replace").lower())


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes: all lowest bytes first, then the next ones, compressed."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    """The numbers given to :func:`pack`, unsigned."""
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _steps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=np.uint64(0))


def chunk_terms(words: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's distinct terms in order, the place of each word and then of each pair among them, and where pairs end."""
    second = np.flatnonzero(owners[1:] == owners[:-1]) + 1
    pairs = sequence_hashes(words, 2)[second - 1] if len(second) else words[:0]
    terms, places = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    return terms, places, second


def _chunk_rows(chunk: int, doc_ids: list, texts: list[np.ndarray], ranges: int) -> pd.DataFrame:
    """The documents of a chunk, as places in its list of words, and its terms with how often they occur."""
    lengths, words = [len(one) for one in texts], np.concatenate(texts)
    owners = np.repeat(np.arange(len(texts)), lengths)
    terms, places, second = chunk_terms(words, owners)
    single, paired = places[: len(words)], places[len(words) :]
    is_word = np.zeros(len(terms), bool)
    is_word[single] = True
    listed = np.cumsum(is_word) - 1
    rows = [(-1 - chunk, chunk, doc_ids, lengths, pack(_steps(terms[is_word])), pack(listed[single]))]

    # A pair is known if two documents have it, here or in different chunks; a word always is.
    first, last = np.zeros(len(terms), np.int64), np.zeros(len(terms), np.int64)
    last[paired] = owners[second]
    first[paired[::-1]] = owners[second][::-1]
    numbers = 2 * np.bincount(places, minlength=len(terms)) + (is_word | (first != last))
    place = (terms >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    edges = np.append(np.flatnonzero(np.diff(place, prepend=np.uint64(ranges))), len(terms))
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        rows.append((int(place[start]), chunk, None, None, pack(_steps(terms[start:end])), pack(numbers[start:end])))
    return pd.DataFrame(rows, columns=["range", "chunk", "doc_ids", "lengths", "terms", "numbers"])


def packed_chunks(docs: DataFrame, ranges: int) -> DataFrame:
    """All documents and their terms, in rows of ROWS."""

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, doc_ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_ids.append(doc_id)
                texts.append(_words(text))
                size += len(texts[-1])
                if size >= CHUNK_WORDS:
                    yield _chunk_rows(chunk, doc_ids, texts, ranges)
                    chunk, doc_ids, texts, size = chunk + 1, [], [], 0
        if texts:
            yield _chunk_rows(chunk, doc_ids, texts, ranges)

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(chunks, ROWS)


def count_range(rows: pd.DataFrame) -> pd.DataFrame:
    """Replace each chunk's numbers by counts over all chunks, 0 for a pair of a single document."""
    if rows["range"].iloc[0] < 0:
        return rows
    terms = [np.cumsum(unpack(one)) for one in rows["terms"]]
    numbers = np.concatenate([unpack(one) for one in rows["numbers"]])
    _, places = np.unique(np.concatenate(terms), return_inverse=True)
    known = np.bincount(places, weights=1 + (numbers & np.uint64(1))) > 1
    counts = np.where(known, np.bincount(places, weights=numbers >> np.uint64(1)), 0)[places]
    ends = np.cumsum([len(one) for one in terms])
    return rows.assign(terms=None, numbers=[pack(one) for one in np.split(counts, ends[:-1])])


def score_chunk(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over each document's words; the words scored by their own share still lack the corpus's size."""
    rows = rows.sort_values("range")
    documents = rows.iloc[0]
    listed, lengths = np.cumsum(unpack(documents["terms"])), np.asarray(documents["lengths"], np.int64)
    words, owners = listed[unpack(documents["numbers"]).view(np.int64)], np.repeat(np.arange(len(lengths)), lengths)
    _, places, second = chunk_terms(words, owners)
    counts = np.concatenate([unpack(one) for one in rows["numbers"].iloc[1:]] or [words])[places].astype(float)
    single, paired = counts[: len(words)], counts[len(words) :]
    gains = np.log(single)
    gains[second] += math.log(BACKOFF)
    known = second[paired > 0]
    gains[known] = np.log(paired[paired > 0] / single[known - 1])
    return pd.DataFrame(
        {
            "doc_id": documents["doc_ids"],
            "n_words": lengths,
            "n_known": np.bincount(owners[known], minlength=len(lengths)),
            "total": np.bincount(owners, weights=gains, minlength=len(lengths)),
        }
    )


def backoff_scores(docs: DataFrame, folder: str) -> DataFrame:
    """Per row: ``n_words``, ``n_known`` (words scored by their pair) and ``score``.

    The score is the mean natural logarithm over the words; null for texts without words. Repeated
    rows and null ids are scored one by one. ``folder`` is a new shared folder for the sums.
    """
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).head()[0] or 0
    counted = packed_chunks(docs, 1 + size // RANGE_BYTES).groupBy("range").applyInPandas(count_range, ROWS)
    sums = counted.groupBy("chunk").applyInPandas(score_chunk, "doc_id string, n_words long, n_known long, total double")
    sums.write.parquet(path := posixpath.join(folder, "sums"))
    sums = docs.sparkSession.read.parquet(path)
    all_words = sums.agg(F.sum("n_words")).head()[0] or 1
    total = F.col("total") - (F.col("n_words") - F.col("n_known")) * math.log(all_words)
    score = F.when(F.col("n_words") > 0, total / F.col("n_words"))
    return sums.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_words", "n_known", score.alias("score"))
