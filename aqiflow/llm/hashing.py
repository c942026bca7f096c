"""Word and shingle hashes of one text, computed with numpy on its UTF-8 bytes.

A word's hash is a polynomial over its bytes modulo 2**64.  Prefix sums give
all words of a text at once, so no Python loop runs over words.  Values depend
on nothing but the text, so every executor computes the same ones.
"""

from __future__ import annotations

import numpy as np

SEPARATORS = b" \t\n\x0b\x0c\r"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_IN_WORD = ~np.isin(np.arange(256), list(SEPARATORS))
_SEGMENT = 1 << 18
_powers = np.ones((2, 1), dtype=np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers 0..n-1 of the base and of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        size = 1 << (n - 1).bit_length()
        steps = np.ones((2, size), dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit touches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word, in order; words are runs without ASCII white space."""
    parts, start = [], 0
    while start < len(text):
        end = min(start + _SEGMENT, len(text))
        while end < len(text) and text[end] not in SEPARATORS:
            end += 1
        parts.append(_segment_hashes(np.frombuffer(text, np.uint8, end - start, start)))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _segment_hashes(data: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.take(_IN_WORD, data, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    values = np.take(_BYTE_VALUES, data)
    values *= powers[0, :len(data)]
    np.cumsum(values, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers[1, starts])


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all ``size``-word shingles, A-Z in lower case.

    A text of fewer words, but not none, is one shingle of all its words.
    """
    words = word_hashes((text or "").encode("utf-8", "replace").lower())
    if not len(words):
        return words
    size = min(size, len(words))
    joined = words[:len(words) - size + 1].copy()
    for k in range(1, size):
        joined *= _BASE
        joined += words[k:len(words) - size + 1 + k]
    joined = mix(joined)
    joined.sort()
    return joined[np.concatenate(([True], joined[1:] != joined[:-1]))]
