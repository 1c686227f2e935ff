"""Chat turns as training text that reads back to exactly the same turns.

A turn is written as a header, its text and an end mark::

    ### assistant:
    Good morning.
    </turn>

A text may itself hold such marks. Every turn is therefore read back by the
parser right after it is written. Where that gives anything but the turn
itself, the marks in its text are escaped with a backslash, and the turn is
written again, until both are identical. To the parser a backslash before a
mark is always an escape, so a text without marks stays as it is.

As a turn ends in the state in which the next one starts, a conversation is
its written turns in order. Conversations stream through the tasks turn by
turn; a long one is cut into parts, so that none has to fit into memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, groupby, islice
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Characters after which a conversation goes on in a new part.
PART_CHARS = 1 << 20
ROWS_PER_BATCH = 128
LEARNED_ROLE = "assistant"

_HEADER = r"### ([A-Za-z0-9_.~%-]*):"
_END = "</turn>"
HEADER_LINE = re.compile(_HEADER + "\n")
# A mark with all backslashes before it.
MARK = re.compile(rf"\\*(?:{_HEADER}|{_END})")


PARTS = pa.schema({"part": pa.int32(), "text": pa.string(), "learned": pa.list_(pa.list_(pa.int64()))})
DIGESTS = pa.schema(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class Turn(NamedTuple):
    role: str
    text: str
    # Where the text stands, still escaped, in what was parsed.
    start: int
    end: int


def parse(written: str) -> Iterator[Turn]:
    """The turns of a training text; raises a ValueError where it breaks the grammar."""
    at = 0
    while at < len(written):
        header = HEADER_LINE.match(written, at)
        if not header:
            raise ValueError(f"no turn starts at character {at}")
        start = header.end()
        mark = next((m for m in MARK.finditer(written, start) if m[0][0] != "\\"), None)
        end = mark.start() - 1 if mark else -1
        if end < start or written[end : mark.end() + 1] != f"\n{_END}\n":
            raise ValueError(f"the turn at character {at} has no proper end")
        yield Turn(unquote(header[1]), unescape(written[start:end]), start, end)
        at = mark.end() + 1


def unescape(text: str) -> str:
    """A turn's text as it was before it was escaped."""
    # Of several backslashes before a mark, only the first one goes.
    return MARK.sub(lambda m: m[0].removeprefix("\\"), text)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as training text, and from where to where its own text stands in it."""
    shown = text
    while True:
        header = f"### {quote(role, safe='')}:\n"
        written = f"{header}{shown}\n{_END}\n"
        try:
            if [turn[:2] for turn in parse(written)] == [(role, text)]:
                return written, len(header), len(header) + len(shown)
        except ValueError:
            pass
        shown = MARK.sub(r"\\\g<0>", shown)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write conversations, given as ``conv_id``, ``turn``, ``role`` and ``text``, as training text.

    Turns are ordered by ``turn``, nulls last, then by role and text; repeated
    rows are repeated turns. A null role or text counts as empty, and rows
    without ``conv_id`` make up one conversation. Other columns are left out.

    Returns ``conv_id``, ``part`` (from 0), ``text`` and ``learned``: pairs of
    characters between which the assistant's texts stand in it. The parts
    of a conversation, joined in order, are its text; they stand in order in
    one partition.
    """

    def parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            part, pieces, size, learned = 0, [], 0, []
            for _, role, text in own:
                if size > PART_CHARS:
                    yield conv_id, part, "".join(pieces), learned
                    part, pieces, size, learned = part + 1, [], 0, []
                written, start, end = write_turn(role, text)
                if role == LEARNED_ROLE:
                    learned.append((size + start, size + end))
                pieces.append(written)
                size += len(written)
            yield conv_id, part, "".join(pieces), learned

    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ordered = (
        turns.select("conv_id", "turn", *texts)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
        .select("conv_id", "role", "text")
    )
    return _stream(ordered, parts, PARTS)


def digest(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum up what they hold.

    ``formatted`` is what :func:`format_conversations` returns. Per
    conversation: ``n_turns``; ``turns_sha256``, of every turn's role and text,
    a line feed behind each; ``loss_chars`` and ``loss_sha256``, of all text to
    learn from; ``formatted_chars``. Texts count as they were before escaping.
    """

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, key=lambda row: row[0]):
            n_turns, loss_chars, chars, turns, loss = 0, 0, 0, sha256(), sha256()
            for _, _, text, learned in parts:
                chars += len(text)
                for turn in parse(text):
                    n_turns += 1
                    turns.update(f"{turn.role}\n{turn.text}\n".encode())
                for start, end in learned:
                    own = unescape(text[start:end])
                    loss_chars += len(own)
                    loss.update(own.encode())
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    return _stream(formatted, digests, DIGESTS)


def _stream(df: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], columns: pa.Schema) -> DataFrame:
    """Put each partition's rows through ``work``, which yields ``conv_id`` and ``columns``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conv_id"), *columns])
        rows = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        made = work(rows)
        while some := list(islice(made, ROWS_PER_BATCH)):
            arrays = [pa.array(values, field.type) for values, field in zip(zip(*some), schema)]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return df.mapInArrow(run, StructType([df.schema["conv_id"], *from_arrow_schema(columns)]))
