"""Hashed word shingles of whole texts, computed for a batch of texts at once.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return) and the letters A-Z count as a-z.
Everything here is numpy arithmetic over the joined bytes of the batch, so no
Python object is made for a word.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(29)
_SHIFT_2 = np.uint64(32)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values: a bijection whose every input bit reaches every output bit."""
    values = (values ^ (values >> _SHIFT_2)) * _ODD
    values = (values ^ (values >> _SHIFT)) * _ODD_2
    return values ^ (values >> _SHIFT_2)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in order, and each text's number of words."""
    joined = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    text_ends = np.cumsum(lengths + 1)
    in_word = ~_IS_SPACE[joined]
    edges = np.diff(in_word.view(np.int8), prepend=np.int8(0))
    starts = np.flatnonzero(edges == 1)
    if not len(starts):
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    ends = np.flatnonzero(edges == -1)
    sizes = ends - starts
    # Only the bytes in words, each with its place in its word.
    letters = _LOWER[joined[in_word]].astype(np.uint64)
    firsts = np.cumsum(sizes) - sizes
    places = np.arange(len(letters), dtype=np.int64) - np.repeat(firsts, sizes)
    parts = mix(letters + (places.astype(np.uint64) << np.uint64(8)) + _ODD)
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return mix(np.add.reduceat(parts, firsts) + sizes.astype(np.uint64)), counts


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """For each text its distinct hashed shingles of ``width`` words, sorted.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    rolled = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):  # shingle i covers words i .. i + width - 1
        rolled[: len(words) - k] = mix(rolled[: len(words) - k] * _ODD_2 + words[k:])
    sets = []
    for end, count in zip(ends.tolist(), counts.tolist()):
        if count >= width:
            sets.append(np.unique(rolled[end - count : end - width + 1]))
        elif count:
            whole = np.zeros(1, dtype=np.uint64)
            for at in range(end - count, end):
                whole = mix(whole * _ODD_2 + words[at : at + 1])
            sets.append(mix(whole))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets
