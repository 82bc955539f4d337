"""Hashes of words and n-grams for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text bytes hashed at a time; longer texts are taken alone.
CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20_240_229)
BYTE_VALUES = _random.integers(0, 1 << 64, 256, np.uint64)
FACTORS = _random.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# ASCII bytes that are neither letters nor digits, and those that are no letters.
IS_SIGN, IS_NO_LETTER = np.ones((2, 256), bool)
IS_SIGN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
IS_NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: list[np.ndarray] = []


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 .. length-1 of ``BASE`` and of its inverse, modulo 2^64."""
    if not _powers or len(_powers[0]) < length:
        _powers.clear()
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            factors = np.full(max(length, CHUNK_BYTES + 1), base, np.uint64)
            factors[0] = 1
            _powers.append(np.cumprod(factors))
    return _powers[0][:length], _powers[1][:length]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(texts: pa.Array, lower: bool = False,
                between: np.ndarray = IS_SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash the words of ``texts``, a non-null binary or string array. ``between`` says of each
    byte value whether it lies between words.

    Yields ``(first, bounds, hashes)`` for runs of texts from number ``first`` on: text
    ``first + i`` has the word hashes ``hashes[bounds[i]:bounds[i + 1]]``. A word's hash depends
    on its bytes alone, after A-Z are lowered if ``lower``. Each is a difference of running sums
    over the chunk, so no word is looked at by itself."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        part, starts = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        if lower:
            part = LOWER[part]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~between[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[starts] = True
        begins = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        up, down = powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * up[:-1], out=sums[1:])
        hashes = mixed((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))
        yield first, np.searchsorted(begins, starts), hashes
        first = last


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; of the whole sequence if it is shorter."""
    length = min(length, len(words))
    if not length:
        return words
    count = len(words) - length + 1
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total += words[i:i + count] * FACTORS[i]
    return mixed(total + np.uint64(length))
