"""Hashed word shingles of whole Arrow columns, computed on their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 1 << 19
BASE = 0x9E3779B97F4A7C15
MIXED = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(2)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * MIXED
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word and the number of words before each text's end, for
    texts that lie one after another in `data`. A-Z count as a-z."""
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    opens = np.zeros(len(data) + 1, bool)
    opens[ends] = opens[0] = True  # a word never reaches into the next text
    first = np.flatnonzero(solid & (opens[:-1] | ~np.concatenate([[False], solid[:-1]])))
    after = np.flatnonzero(solid & (opens[1:] | ~np.concatenate([solid[1:], [False]]))) + 1
    n = max(BYTES_AT_ONCE, 1 << int(len(data)).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, n)[:len(data)])])
    words = (sums[after] - sums[first]) * _powers(pow(BASE, -1, 2**64), n)[first]
    return mix(words), np.searchsorted(first, ends)


def shingle_sets(texts: pa.Array, size: int = 3) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its `size`-word shingles. A text
    with fewer words has one, the whole; null and wordless texts have none."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    every = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + BYTES_AT_ONCE, "right")) - 1)
        upto = min(upto, len(texts))
        words, counts = word_hashes(every[ends[at]:ends[upto]], ends[at + 1:upto + 1] - ends[at])
        factors = [np.uint64(pow(BASE, i, 2**64)) for i in range(1, size + 1)]
        joined = sum(words[i:max(len(words) - size + 1 + i, i)] * f for i, f in enumerate(factors))
        joined = mix(joined) if len(words) >= size else words[:0]
        start = 0
        for end in counts.tolist():
            if end - start >= size:
                found = np.sort(joined[start:end - size + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif end > start:
                whole = sum(int(w) * int(f) for w, f in zip(words[start:end], factors)) + 1 + end - start
                yield mix(np.array([whole % 2**64], np.uint64))
            else:
                yield words[:0]
            start = end
        at = upto
