"""Token ids of whole texts from a word-level BPE tokenizer of the tokenizers library.

For tokenizers that drop white space: a text's ids are then those of its
white-space-separated parts in a row. Parts repeat, so each Python worker
tokenizes a part once and remembers its ids, in bounded memory.
"""

from __future__ import annotations

from collections.abc import Callable
from unicodedata import normalize

from pyspark.sql import SparkSession

from scrubline.llm.bpe import byte_letters

# The tokenizer's word pattern, for text without white space.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+"

# Parts whose ids a worker remembers before it starts afresh, some 200 MB.
REMEMBERED_PARTS = 1_000_000


class _Words(dict):
    """The ids of words as the tokenizer cuts them, each found once."""

    def __init__(self, library) -> None:
        super().__init__()
        self.tokenize = library.model.tokenize
        self.packed = [i.to_bytes(4, "little") for i in range(library.get_vocab_size())]

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = b"".join([self.packed[t.id] for t in self.tokenize(word)])
        return ids


class _Parts(dict):
    """The ids of texts without ASCII white space or special tokens, each found once.

    Parts with other signs or capitals share the ids of their words.
    """

    def __init__(self, library) -> None:
        import regex

        super().__init__()
        self.library, self.words = library, _Words(library)
        self.find_parts = regex.compile(PARTS).findall
        self.letters = byte_letters()

    def __missing__(self, part: bytes) -> bytes:
        if len(self) >= REMEMBERED_PARTS:
            self.clear()
            self.words.clear()
        text = part.decode()
        if text.isprintable() and max(text) < "\u0250":  # ASCII and the Latin letters
            text = normalize("NFC", text).lower()
            # Letters alone are one word.
            words = [text] if text.isalpha() else self.find_parts(text)
            if not part.isascii():
                letter = self.letters.__getitem__
                words = ["".join(map(letter, word.encode())) for word in words]
        else:
            normal = self.library.normalizer.normalize_str(text)
            words = [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        ids = self[part] = b"".join(map(self.words.__getitem__, words))
        return ids


class WordTokenizer:
    """``encode`` gives the ids of a UTF-8 text as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_padding()
        self.library.no_truncation()
        self.special = [
            token.content.encode() for token in self.library.get_added_tokens_decoder().values()
        ]
        self.known = _Parts(self.library)

    def encode(self, text: bytes) -> bytes:
        import numpy as np

        if any(token in text for token in self.special):
            ids = self.library.encode(text.decode(), add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        return b"".join(map(self.known.__getitem__, text.split()))


def shared_tokenizer(spark: SparkSession, tokenizer_json: str) -> Callable[[], WordTokenizer]:
    """A function for tasks that gives their worker's tokenizer.

    A worker keeps a broadcast value from task to task, and with it the
    tokenizer and the parts it remembers.
    """
    kept = spark.sparkContext.broadcast({"json": tokenizer_json})

    def tokenizer() -> WordTokenizer:
        if "tokenizer" not in kept.value:
            kept.value["tokenizer"] = WordTokenizer(kept.value["json"])
        return kept.value["tokenizer"]

    return tokenizer
