"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

The rank file lists byte strings in merge order. Each becomes a piece of printable characters,
one per byte, scored by its negative rank, so sentencepiece merges the same pairs in the same
order. Texts are first cut by the vocabulary's split pattern and every pre-token is encoded alone.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.batches import bound_batches

#: How the vocabulary's texts are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PRE_TOKENS = 150_000
LONGEST_CACHED = 64
GROUP_CHARACTERS = 250_000


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, in rank order; ranks must be 0, 1, 2 and so on."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"{path}: ranks must be consecutive from 0")
    return [tokens[rank] for rank in range(len(tokens))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the ranks; normalisation is the identity."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model, characters = proto.ModelProto(), byte_characters()
    for rank, token in enumerate(tokens):
        piece = model.pieces.add()
        piece.piece, piece.score = "".join(characters[byte] for byte in token), -float(rank)
    unknown = model.pieces.add()
    unknown.piece, unknown.type = "<unk>", proto.ModelProto.SentencePiece.UNKNOWN
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    rules = model.normalizer_spec
    rules.name, rules.precompiled_charsmap = "identity", b""
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
    return model.SerializeToString()


class Encoder:
    """Encodes texts one by one; recent pre-tokens keep their ids."""

    def __init__(self, tokens: list[bytes], model: bytes, pattern: str):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.split = regex.compile(pattern).findall
        self.characters = dict(enumerate(byte_characters()))
        self.processor = SentencePieceProcessor(model_proto=model)
        self.whole = {token: np.array([rank], "<u4").tobytes() for rank, token in enumerate(tokens)}
        self.known: dict[str, bytes] = {}

    def _learn(self, pre_tokens: set[str]) -> dict[str, bytes]:
        """Packed ids of pre-tokens; a pre-token that is itself in the vocabulary is one id."""
        found, merged = {}, {}
        for pre_token in pre_tokens:
            data = pre_token.encode("utf-8", "replace")
            if data in self.whole:
                found[pre_token] = self.whole[data]
            else:
                merged[pre_token] = data.decode("latin-1").translate(self.characters)
        for pre_token, ids in zip(merged, self.processor.encode(list(merged.values()), num_threads=1), strict=True):
            found[pre_token] = pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.split(text) for text in texts]
        new = self._learn(set().union(*cut).difference(self.known))
        if len(self.known) + len(new) > CACHED_PRE_TOKENS:
            self.known = {p: self.known[p] for p in set().union(*cut) if p in self.known}
        self.known.update(new)
        packed = [b"".join(map(self.known.__getitem__, pre_tokens)) for pre_tokens in cut]
        for pre_token in new:
            if len(pre_token) > LONGEST_CACHED:
                del self.known[pre_token]
        return packed


def _groups(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts of about GROUP_CHARACTERS together, so pre-tokens held at once are few."""
    group, characters = [], 0
    for text in texts:
        group.append(text)
        characters += len(text)
        if characters >= GROUP_CHARACTERS:
            yield group
            group, characters = [], 0
    if group:
        yield group


@lru_cache(maxsize=2)
def _encoder(tokens: tuple[bytes, ...], model: bytes, pattern: str) -> Encoder:
    return Encoder(list(tokens), model, pattern)


def encode(docs: DataFrame, text: Column, ranks_path: str, into: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the text's token ids as packed little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids; a column already named ``into`` is replaced. The
    vocabulary (about a megabyte) is read by the driver and sent to every executor once.
    """
    bound_batches(docs.sparkSession)
    tokens = tuple(read_ranks(ranks_path))
    shared = docs.sparkSession.sparkContext.broadcast((tokens, sentencepiece_model(list(tokens))))

    @F.pandas_udf("binary")
    def packed_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(*shared.value, pattern)
        for texts in batches:
            yield pd.Series([ids for group in _groups(texts) for ids in encoder.encode(group)], dtype=object)

    return docs.withColumn(into, packed_ids(F.coalesce(text.cast("string"), F.lit(""))))


def decode(docs: DataFrame, ids: Column, ranks_path: str, into: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids count as none."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = shared.value.__getitem__
        for packed in batches:
            yield pd.Series([b"".join(map(token, np.frombuffer(value, "<u4").tolist())) for value in packed], dtype=object)

    return docs.withColumn(into, joined(F.coalesce(ids, F.lit(b""))))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: token count and SHA-256 of its packed ids and of the bytes they decode to."""
    coded = encode(docs.select("doc_id", "text"), F.col("text"), ranks_path).drop("text")
    return decode(coded, F.col("token_ids"), ranks_path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
