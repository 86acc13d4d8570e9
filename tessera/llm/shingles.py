"""Hashes of words and word shingles, computed for many texts at once.

A word is a run of ASCII letters and digits or of any non-ASCII characters,
compared without case.  All texts of a batch are laid end to end in one byte
buffer; a running polynomial hash over the buffer gives the hash of every word
as a difference of two prefix values, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

SHINGLE_WORDS = 5

#: Bytes hashed in one go; longer texts get a buffer of their own.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown when a longer buffer arrives."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.cumprod(np.array([1] + [b] * (n - 1), dtype=np.uint64), dtype=np.uint64)
                for b in (_BASE, _BASE_INVERSE)
            )
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Words:
    """Words of a run of texts: text ``i`` owns ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def hash_words(texts: list[str | None]) -> Words:
    raw = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
    inside = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edges[::2], edges[1::2]
    up, down = _POWERS.get(len(data) + 1)
    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * up[: len(data)], dtype=np.uint64)))
    hashes = mix((running[end] - running[start]) * down[start])
    text_end = np.cumsum([len(r) + 1 for r in raw])
    return Words(hashes, np.concatenate(([0], np.searchsorted(start, text_end))))


def word_shingles(words: Words, short: bool = True) -> Words:
    """Shingles of five consecutive words of each text, in order, repeats included.

    A text of one to four words is one shingle of all its words, or none with
    ``short=False``.
    """
    w, first = words.hashes, words.first
    counts = np.diff(first)
    full = np.maximum(counts - SHINGLE_WORDS + 1, 0)
    at = np.repeat(first[:-1], full) + _within(full)
    total = np.zeros(len(at), dtype=np.uint64)
    for j in range(SHINGLE_WORDS):
        total = total * np.uint64(_BASE) + w[at + j]
    hashes, n = mix(total), full
    few = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)) if short else []
    if len(few):
        n = full.copy()
        n[few] = 1
        merged = np.empty(n.sum(), dtype=np.uint64)
        place = np.cumsum(n) - n
        merged[np.repeat(place, full) + _within(full)] = hashes
        for i in few:
            total = np.uint64(counts[i])
            for h in w[first[i] : first[i + 1]]:
                total = np.uint64((int(total) * _BASE + int(h)) & 0xFFFFFFFFFFFFFFFF)
            merged[place[i]] = mix(np.array([total]))[0]
        hashes = merged
    return Words(hashes, np.concatenate(([0], np.cumsum(n))))


def word_runs(words: Words, length: int) -> Words:
    """Runs of ``length`` words, fewer than a shingle has, hashed as a text of just these words is."""
    first = words.first
    n = np.maximum(np.diff(first) - length + 1, 0)
    at = np.repeat(first[:-1], n) + _within(n)
    total = np.full(len(at), length, dtype=np.uint64)
    for j in range(length):
        total = total * np.uint64(_BASE) + words.hashes[at + j]
    return Words(mix(total), np.concatenate(([0], np.cumsum(n))))


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, .. n-1 for each n of ``counts``, end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def in_chunks(texts: Iterable[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[str | None]]]:
    """Cut a run of texts into lists of about ``limit`` characters, each with the index of its first text."""
    chunk: list[str | None] = []
    size = begin = 0
    for i, text in enumerate(texts):
        if chunk and size + len(text or "") > limit:
            yield begin, chunk
            chunk, size, begin = [], 0, i
        chunk.append(text)
        size += len(text or "")
    if chunk:
        yield begin, chunk
