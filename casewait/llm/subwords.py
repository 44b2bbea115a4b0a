"""Hashed subwords: the bucket numbers of a text's words, neighbouring words and character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

#: Lengths of the character n-grams.
NGRAMS = (3, 4)
#: Characters hashed at a time, which bounds the memory a very long text takes.
BLOCK = 1 << 20

_SPACE = re.compile(r"[\x20\x09-\x0D]")


def _parts(text: str) -> Iterator[str]:
    """The text in parts of about ``BLOCK`` characters, cut at white space only."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + BLOCK)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def _mixed(h: np.ndarray, bits: int) -> np.ndarray:
    """The top ``bits`` of a multiplicative hash of 32-bit values."""
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x9E3779B1)
    return h >> np.uint32(32 - bits)


def text_buckets(text: str | None, bits: int) -> Iterator[np.ndarray]:
    """Yield arrays of bucket numbers: one entry per word, pair of neighbours and character n-gram.

    N-grams may start or end with the white space next to a word, never span
    it. Null and white-space-only texts yield nothing.
    """
    for part in _parts(text or ""):
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        codes = np.where(space, np.uint32(32), codes)
        first = np.flatnonzero(~space[1:] & space[:-1]) + 1
        if not len(first):
            continue
        place = np.arange(len(codes), dtype=np.uint32)
        inside = np.repeat(place[first], np.diff(np.append(first, len(codes))))
        inside = np.concatenate([np.zeros(first[0], np.uint32), inside])
        letter = (codes + np.uint32(1)) * ((place - inside) * np.uint32(0x85EBCA6B) + np.uint32(0x2545F491))
        letter ^= letter >> np.uint32(13)
        letter[space] = 0
        words = np.add.reduceat(letter, first, dtype=np.uint32)
        yield _mixed(words, bits)
        # A pair is hashed by exclusive or, so every word that follows itself falls into one bucket.
        yield _mixed((words[1:] ^ words[:-1]) + np.uint32(0x51ED270B), bits)
        for n in NGRAMS:
            gram, whole = np.full(len(codes) - n + 1, n, np.uint32), np.ones(len(codes) - n + 1, bool)
            for i in range(n):
                gram = gram * np.uint32(0x01000193) + codes[i : len(codes) - n + 1 + i]
                if 0 < i < n - 1:
                    whole &= ~space[i : len(codes) - n + 1 + i]
            yield _mixed(gram[whole], bits)


def bucket_counts(text: str | None, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The used bucket numbers of a text in rising order, and how often each occurs."""
    total = np.zeros(1 << bits, np.int64)
    for found in text_buckets(text, bits):
        total += np.bincount(found, minlength=1 << bits)
    used = np.flatnonzero(total)
    return used, total[used]
