"""Byte-level BPE encoding and decoding.

A tokenizer file holds a vocabulary and a ranked list of merges. A text is cut
into words, a word into its bytes, and neighbouring symbols are merged, the
best-ranked pair first. The symbols of a word form a doubly linked list and
the possible merges lie in a priority queue; an entry whose symbols have since
been merged with others is stale and skipped. Decoding concatenates the byte
strings of the vocabulary.

Words repeat, so each task keeps the ids of those it has met, in bounded memory.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

# The word pattern that byte-level BPE vocabularies of this family are built on.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


def byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def token_bytes(spec: dict) -> dict[int, bytes]:
    """The bytes that each id of a tokenizer file stands for."""
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}
    pieces = {i: bytes(map(byte_of.__getitem__, token)) for token, i in spec["model"]["vocab"].items()}
    return pieces | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


class ByteBpe:
    """The vocabulary and merges of one tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        import regex

        spec = json.loads(tokenizer_json)
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        self.first_ids = [ids[letter] for letter in letters]
        # A pair of neighbours maps to its rank, shifted to leave room for a
        # position: one integer then orders the queue by rank and place.
        self.ranks, self.merges = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left], ids[right]] = rank << 32
            self.merges.append((ids[left], ids[right], ids[left + right]))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = token_bytes(spec)
        self.find_words = regex.compile(WORDS).findall
        self.find_inner_space = re.compile(r"\s ").search
        by_length = sorted(self.special, key=len, reverse=True)
        self.split_special = re.compile(f"({'|'.join(map(re.escape, by_length))})").split

    def merge(self, word: bytes) -> tuple[int, ...]:
        """The ids of one word."""
        symbols = list(map(self.first_ids.__getitem__, word))
        ranks, merges, push = self.ranks.get, self.merges, heapq.heappush
        found = map(ranks, zip(symbols, symbols[1:]))
        queue = [rank | i for i, rank in enumerate(found) if rank is not None]
        if not queue:
            return tuple(symbols)
        heapq.heapify(queue)
        end = len(symbols)
        after = list(range(1, end + 1))
        before = list(range(-1, end - 1))
        while queue:
            entry = heapq.heappop(queue)
            i = entry & 0xFFFFFFFF
            left, right, merged = merges[entry >> 32]
            j = after[i]
            if symbols[i] != left or j >= end or symbols[j] != right:
                continue  # stale: one of the two has been merged with another symbol
            symbols[i], symbols[j] = merged, -1
            j = after[i] = after[j]
            if j < end:
                before[j] = i
                if (rank := ranks((merged, symbols[j]))) is not None:
                    push(queue, rank | i)
            j = before[i]
            if j >= 0 and (rank := ranks((symbols[j], merged))) is not None:
                push(queue, rank | j)
        return tuple([s for s in symbols if s >= 0])

    def encoder(self):
        """A function from a text to its ids as packed 32-bit integers, which remembers words."""
        packed = {i: i.to_bytes(4, "little") for i in self.pieces}.__getitem__

        class Words(dict):
            def __missing__(words, text: str) -> bytes:
                parts = self.find_words(text)
                if len(parts) > 1:
                    ids = b"".join(map(words.__getitem__, parts))
                else:
                    ids = b"".join(map(packed, self.merge(text.encode())))
                if len(words) >= REMEMBERED_WORDS:
                    words.clear()
                if len(text) < 64:
                    words[text] = ids
                return ids

        ids_of = Words().__getitem__

        def encode(text: str) -> bytes:
            if self.special and any(map(text.__contains__, self.special)):
                parts = self.split_special(text)
                return b"".join(packed(self.special[x]) if x in self.special else encode(x) for x in parts)
            if self.find_inner_space(text):
                words = self.find_words(text)
            else:
                # A space after a character that is not white space always begins a word.
                first, *rest = text.split(" ")
                words = [first, *map(" ".__add__, rest)] if first else map(" ".__add__, rest)
            return b"".join(map(ids_of, words))

        return encode

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def encode_text(text: Column, tokenizer_json: str) -> Column:
    """The token ids of every text, as an array; a null text counts as empty.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file.
    Special tokens written out in a text become their own ids.
    """
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = ByteBpe(tokenizer_json).encoder()
        for texts in batches:
            ids = [one(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), dtype=np.int32))

    return F.arrow_udf(encode, ArrayType(IntegerType()))(text)


def decode_ids(ids: Column, tokenizer_json: str) -> Column:
    """The text that every array of token ids stands for; a null array gives a null text."""
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = token_bytes(json.loads(tokenizer_json))
        table = pa.array([pieces.get(i) for i in range(max(pieces) + 1)], pa.large_binary())
        for lists in batches:
            yield _joined(lists, table)

    return F.arrow_udf(decode, StringType())(ids)


def _joined(lists: pa.ListArray, table: pa.Array) -> pa.Array:
    """For each list of ids the bytes that ``table`` has for them, in one text; bytes that are not UTF-8 become U+FFFD."""
    found = table.take(lists.flatten())
    if found.null_count:
        raise ValueError("an id is not in the vocabulary")
    # The bytes of all tokens lie one behind the other, so a text is what lies between two of them.
    _, offsets, content = found.buffers()
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_numpy()])
    starts = np.frombuffer(offsets, dtype=np.int64, count=found.offset + len(found) + 1)[found.offset + ends] if len(found) else ends
    valid = None if lists.null_count == 0 else pa.array(lists.is_valid()).buffers()[1]
    texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [valid, pa.py_buffer(starts.astype(np.int64)), content])
    try:
        return texts.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([None if t is None else t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
