"""A range asymmetric numeral system coder for arrays of token ids.

Ids are coded in blocks. All blocks of one array share a frequency table; a
block deals its ids in turn to ``LANES`` interleaved coder states, so numpy
codes many ids at a time, and each block can be decoded without the others:
the directory gives its first word, its start states are stored and a CRC-32
of its ids tells whether it is intact.

Layout, all little-endian:

====================  =====================================================
header                magic, scale bits, ids, table entries, words (5 x u8)
table symbols, sizes  u4 per entry, u4 per entry; the sizes sum to 2^scale
directory             per block: words before it (u8) and CRC-32 (u4)
states                u8 per block and lane
words                 u4 each, in the order in which decoding takes them
====================  =====================================================
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = 0x31534E4152444954  # "TIDRANS1"
LANES = 32
BLOCK = LANES * 512
_LOW = np.uint64(1 << 31)  # a state lies in [2^31, 2^63) between symbols
_WORD = np.uint64(32)
_FEW = 1 << 22  # vocabularies under this size are counted and looked up by position


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The distinct ids, a size of at least 1 for each, and the log2 of the sizes' sum."""
    if ids.max() < _FEW:
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        counts = counts[symbols]
    else:
        symbols, counts = np.unique(ids, return_counts=True)
    scale = max(16, int(len(symbols)).bit_length() + 2)
    sizes = np.maximum(1, counts * (1 << scale) // max(1, len(ids)))
    over = int(sizes.sum()) - (1 << scale)
    for i in np.argsort(-sizes, kind="stable"):  # the most frequent ids settle the rounding
        if over <= 0:
            sizes[i] -= over
            break
        cut = min(over, int(sizes[i]) // 2)
        sizes[i] -= cut
        over -= cut
    return symbols.astype("<u4"), sizes.astype("<u4"), scale


def encode(ids: np.ndarray) -> bytes:
    """Code an array of unsigned 32-bit ids."""
    if not len(ids):
        return np.array([MAGIC, 0, 0, 0, 0], dtype="<u8").tobytes()
    ids = ids.astype("<u4")
    symbols, sizes, scale = frequency_table(ids)
    blocks = -(-len(ids) // BLOCK)
    if symbols[-1] < _FEW:
        entry = np.zeros(int(symbols[-1]) + 1, dtype=np.int32)
        entry[symbols] = np.arange(len(symbols))
        index = entry[ids]
    else:
        index = np.searchsorted(symbols, ids).astype(np.int32)
    # The last block is filled up with the most frequent id, the cheapest one.
    index = np.concatenate([index, np.full(blocks * BLOCK - len(ids), sizes.argmax(), np.int32)])
    steps = index.reshape(blocks, BLOCK // LANES, LANES)
    size = sizes.astype(np.uint64)
    start = np.cumsum(size) - size
    most = size << np.uint64(63 - scale)
    shift = np.uint64(scale)
    states = np.full((blocks, LANES), _LOW)
    words, owners = [], []
    for step in range(steps.shape[1] - 1, -1, -1):
        now = steps[:, step]
        full = states >= most[now]
        words.append(states[full].astype("<u4"))  # the low 32 bits
        owners.append(np.nonzero(full)[0])
        states = np.where(full, states >> _WORD, states)
        width = size[now]
        times = states // width
        states = (times << shift) + (states - times * width) + start[now]
    owner = np.concatenate(owners[::-1])
    by_block = np.argsort(owner, kind="stable")
    words = np.concatenate(words[::-1])[by_block]
    per_block = np.bincount(owner, minlength=blocks)
    sums = [zlib.crc32(ids[i : i + BLOCK].tobytes()) for i in range(0, len(ids), BLOCK)]
    header = np.array([MAGIC, scale, len(ids), len(symbols), len(words)], dtype="<u8")
    first_words = (np.cumsum(per_block) - per_block).astype("<u8")
    parts = [header, symbols, sizes, first_words, np.array(sums, dtype="<u4"), states.astype("<u8"), words]
    return b"".join(part.tobytes() for part in parts)


def decode(data: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of the blocks from ``first_block`` to before ``last_block``; all by default.

    Raises ValueError if the data are not of this format or a block is damaged.
    """
    magic, scale, total, entries, n_words = np.frombuffer(data, "<u8", 5).tolist()
    if magic != MAGIC:
        raise ValueError("not a coded id array")
    if not total:
        return np.empty(0, dtype=np.uint32)
    blocks = -(-total // BLOCK)
    at = 40

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(data, kind, count, at)
        at += part.nbytes
        return part

    symbols, sizes = take("<u4", entries), take("<u4", entries).astype(np.uint64)
    first_words, sums = take("<u8", blocks), take("<u4", blocks)
    states, words = take("<u8", blocks * LANES).reshape(blocks, LANES), take("<u4", n_words)
    chosen = slice(first_block, blocks if last_block is None else min(last_block, blocks))
    states, place = states[chosen].copy(), first_words[chosen].astype(np.int64)
    if not len(place):
        return np.empty(0, dtype=np.uint32)
    start = np.cumsum(sizes) - sizes
    entry_of_slot = np.repeat(np.arange(entries, dtype=np.int32), sizes.astype(np.int64))
    mask, shift = np.uint64((1 << scale) - 1), np.uint64(scale)
    found = np.empty((len(place), BLOCK // LANES, LANES), dtype=np.int32)
    for step in range(found.shape[1]):
        slot = states & mask
        now = entry_of_slot[slot]
        found[:, step] = now
        states = sizes[now] * (states >> shift) + slot - start[now]
        low = states < _LOW
        taken = np.cumsum(low, axis=1)
        wanted = (place[:, None] + taken - 1)[low]
        if len(wanted) and wanted[-1] >= len(words):
            raise ValueError("the coded ids are cut short or damaged")
        states[low] = (states[low] << _WORD) | words[wanted]
        place += taken[:, -1]
    ids = symbols[found.reshape(-1)][: total - chosen.start * BLOCK]
    for i, expected in enumerate(sums[chosen].tolist()):
        if zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].tobytes()) != expected:
            raise ValueError(f"block {chosen.start + i} is damaged")
    return ids
