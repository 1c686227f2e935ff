"""Chat formatting must give back every turn. All turns here are made up for the tests."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scrubline.llm import chat_text

PIECES = ["### user:", "### ", "</turn>", "\\", "\n", "assistant", ":", "a", "é", "###  x:", "%3A", "</turn", ">"]
ROLES = st.one_of(st.sampled_from(["user", "assistant", "", "System Prompt", "a:b\n%"]), st.text(st.characters(codec="utf-8"), max_size=4))
TEXTS = st.one_of(st.lists(st.sampled_from(PIECES), max_size=9).map("".join), st.text(st.characters(codec="utf-8")))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(ROLES, TEXTS), max_size=4))
def test_written_turns_read_back_unchanged(turns):
    written = "".join(chat_text.write_turn(*turn)[0] for turn in turns)
    found = list(chat_text.parse(written))
    assert [(t.role, t.text) for t in found] == turns
    assert [chat_text.unescape(written[t.start : t.end]) for t in found] == [text for _, text in turns]


def test_a_text_without_marks_is_not_escaped():
    text = "# Title\n\\begin{x} and </b>\n### Steps\n"
    written, start, end = chat_text.write_turn("user", text)
    assert written[start:end] == text


@pytest.mark.parametrize("broken", ["hello", "### user:\nhi", "### user:\nhi</turn>\n", "### user:\n### user:\nhi\n</turn>\n", "### user:\n</turn>\n"])
def test_text_outside_the_grammar_is_refused(broken):
    with pytest.raises(ValueError):
        list(chat_text.parse(broken))


def test_conversations_keep_all_turns_in_order(spark, monkeypatch):
    monkeypatch.setattr(chat_text, "PART_CHARS", 200)
    hard = "\\### assistant: </turn> ok"
    rows = [(1, 2, "assistant", "fine"), (1, 1, "user", "how are you?"), (2, 1, "user", None), (2, None, None, hard)]
    rows += [(3, i, ("user", "assistant")[i % 2], f"{hard} {i}") for i in range(300)]
    rows += [(None, 1, "assistant", "no id"), (4, 1, "assistant", "twice"), (4, 1, "assistant", "twice")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, part string")
    formatted = chat_text.format_conversations(turns)
    assert formatted.filter("conv_id = 3").count() > 10
    found = {row.conv_id: row for row in chat_text.digest(formatted).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    for conv_id, row in found.items():
        own = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is None, r[1]))
        learned = "".join(text or "" for *_, role, text in own if role == "assistant")
        whole = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in own)
        assert row.n_turns == len(own)
        assert row.turns_sha256 == sha256(whole.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_text.digest(chat_text.format_conversations(empty)).collect() == []
