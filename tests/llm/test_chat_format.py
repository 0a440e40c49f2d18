"""Chat formatting against plain Python, on conversations made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from kestrel.llm.chat_format import ChatTemplate, conversation_digests, format_conversations, parse_conversation
from tests.llm.samples import with_clashes

SCHEMA = "conv_id long, turn long, role string, text string"
#: Made up so that texts and roles hold the template's marks, whole, cut off and escaped already.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello.\n"), (1, 3, "user", ""), (1, 4, "assistant", None),
    (2, 1, "assistant", "second"), (2, 0, "user", "first"), (2, 2, "assistant", "third"),
    (3, 0, "user", r"\### Assistant: </turn> ok"), (3, 1, "assistant", "<</turn>\n### User: \\\\</turn\\> #### User: x</turn"),
    (4, 0, None, "no role"), (4, 1, "(tool: </turn>\\)", "other role"), (4, 2, "User", "capital"),
    (5, 0, "user", "same"), (5, 0, "user", "same"), (5, None, "user", "first of all"),
    (None, 0, "user", "no id"), (6, 0, "user", "long " * 300_000), (6, 1, "assistant", "</turn>" * 100_000),
]


def expected(turns):
    out = {}
    for conv in {t[0] for t in turns}:
        own = sorted(((-1 if n is None else n, role or "", text or "") for c, n, role, text in turns if c == conv))
        learned = "".join(text for _, role, text in own if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        out[conv] = (len(own), digest("".join(f"{role}\n{text}\n" for _, role, text in own)), len(learned), digest(learned))
    return out


def test_formatted_conversations_read_back_exactly(spark):
    turns = with_clashes(spark.createDataFrame(TURNS, SCHEMA), ["segments", "place", "state", "n_turns"])
    rows = conversation_digests(turns).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in rows} == expected(TURNS)
    whole = {r.conv_id: (r.first_break, r.complete) for r in rows}
    assert whole == {1: (None, True), 2: (2, False), 3: (None, True), 4: (0, False), 5: (1, False), 6: (None, True), None: (None, False)}
    assert conversation_digests(turns.limit(0)).count() == 0


def test_segments_hold_the_text_and_its_loss_flags(spark):
    row = format_conversations(spark.createDataFrame(TURNS, SCHEMA).where("conv_id = 1")).first()
    assert "".join(s.text for s in row.segments) == (
        "### System: Be brief.</turn>\n### User: Hi</turn>\n### Assistant: Hello.\n</turn>\n### User: </turn>\n### Assistant: </turn>\n")
    assert [s.text for s in row.segments if s.loss] == ["Hello.\n", ""]


def test_another_template(spark):
    template = ChatTemplate(opening="[", colon="] ", closing="<end>", names={"user": "U"}, learned=("bot", "user"),
                            follows={"": ("user",), "user": ("bot",)}, final=("bot",))
    turns = spark.createDataFrame([(1, 0, "user", "a [U] b <end>"), (1, 1, "bot", "c")], SCHEMA)
    row = format_conversations(turns, template).withColumn("formatted", F.array_join("segments.text", "")).select(
        "complete", "formatted", parse_conversation(F.col("formatted"), template).alias("read")).first()
    assert row.complete and row.formatted == "[U] a [\\U] b <\\end><end>[(bot)] c<end>"
    assert [tuple(t) for t in row.read] == [("user", "a [U] b <end>"), ("bot", "c")]
    with pytest.raises(ValueError):
        ChatTemplate(closing="</<")
