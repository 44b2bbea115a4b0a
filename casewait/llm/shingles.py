"""Word shingles of texts as 64-bit hashes, and their b-bit MinHash sketches."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np

#: Bands of minima: texts that agree on all minima of a band are compared.
BANDS, ROWS = 25, 5
MINIMA = 128
#: Low bits kept of each minimum for the estimate.
KEPT_BITS = 2
#: Bits of the parity map of a shingle set.
PARITY_BITS = 1024
#: Bytes hashed at a time.
BLOCK = 1 << 20

_random = np.random.default_rng(20240229)
_OF_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OF_PLACE = _random.integers(1, 2**63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_XOR = _random.integers(0, 2**32, (MINIMA, 1), dtype=np.uint32)
_TIMES = _random.integers(0, 2**31, (MINIMA, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _scrambled(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the text; words are parted by ASCII white space, A to Z count as a to z."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    found, start = [], 0
    while start < len(data):
        end = min(start + BLOCK, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        part = data[start:end]
        start = end
        space = _SPACE[part]
        first = np.flatnonzero(~space & np.append(True, space[:-1]))
        if len(first):
            part, space = part[first[0] :], space[first[0] :]
            first = first - first[0]
            place = np.arange(len(part)) - np.repeat(first, np.diff(np.append(first, len(part))))
            letters = _OF_BYTE[part] * (_OF_PLACE[place & 1023] + (place >> 10).astype(np.uint64) * np.uint64(2))
            letters[space] = 0
            found.append(_scrambled(np.add.reduceat(letters, first)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the different runs of ``words`` words.

    A shorter text is one shingle; a text without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    n = min(words, len(hashes))
    shingles = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        shingles = _scrambled(shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - n + 1 + i])
    return np.unique(shingles)


class Sketch(NamedTuple):
    """What candidate search needs of a shingle set: its size, digest, band values and packed low bits."""

    n: int
    digest: bytes | None
    bands: list[int]
    bits: list[int]


def sketch(shingles: np.ndarray) -> Sketch:
    """Sketch of a shingle set; an empty set has no digest, bands or bits."""
    if not len(shingles):
        return Sketch(0, None, [], [])
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(MINIMA, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 4096):
        np.minimum(minima, ((short[i : i + 4096] ^ _XOR) * _TIMES).min(axis=1), out=minima)
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in minima[: BANDS * ROWS].reshape(BANDS, ROWS).T:
        bands = _scrambled(bands * np.uint64(0x9E3779B97F4A7C15) + row)
    # The lowest bits of a product depend on few bits of the shingle, so they are taken after mixing.
    mixed = _scrambled(minima.astype(np.uint64))
    planes = [np.packbits((mixed >> np.uint64(b)) & np.uint64(1)).view(np.int64) for b in range(KEPT_BITS)]
    digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
    return Sketch(len(shingles), digest, bands.view(np.int64).tolist(), np.concatenate(planes).tolist())


def parity(shingles: np.ndarray) -> list[int]:
    """Whether an odd number of shingles falls into each of ``PARITY_BITS`` places, packed.

    The maps of two sets differ in no more places than the sets differ in shingles.
    """
    counts = np.bincount((shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64).tolist()


def similar(a: bytes, b: bytes, percent: int) -> bool:
    """Whether two packed shingle sets share at least ``percent`` of their union."""
    one, other = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    shared = len(one) + len(other) - len(np.union1d(one, other))
    return 100 * shared >= percent * (len(one) + len(other) - shared)
