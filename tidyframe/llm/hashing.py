"""Vectorised 64-bit hashes of words and word sequences, equal on every executor."""

from __future__ import annotations

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

_is_word = np.ones(256, bool)
_is_word[list(SPACES)] = False
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, 1 << 16), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit output."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def _hash_piece(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = _is_word[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.multiply(codes, _powers_of(BASE, len(codes)), out=sums[1:])
    np.cumsum(sums, out=sums)
    inverse = _powers_of(pow(BASE, -1, 1 << 64), len(codes))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: bytes) -> np.ndarray:
    """One hash for every word of UTF-8 text, in order; words are split at ASCII white space.

    Long texts are hashed in pieces cut between words, so memory stays bounded.
    """
    if len(data) <= CHUNK_BYTES:
        return _hash_piece(data) if data else np.zeros(0, np.uint64)
    found, start = [], 0
    while start < len(data):
        end = start + CHUNK_BYTES
        while end < len(data) and data[end] not in SPACES:
            end += 1
        found.append(_hash_piece(data[start:end]))
        start = end
    return np.concatenate(found)


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` words; a shorter text counts as one run, none as none."""
    width = min(width, len(words))
    if width == 0:
        return np.zeros(0, np.uint64)
    runs = len(words) - width + 1
    total = np.full(runs, width, np.uint64)
    for offset in range(width):
        total *= MIX_1
        total += words[offset : offset + runs]
    return mix(total)
