"""Formatted conversations must read back exactly; the turns are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpflow.llm.chat_format import Template, format_turns, read_back

TEMPLATE = Template()
PIECES = ["<s>", "</s>", "[INST]", "[/INST]", "<turn>", "</role>", "</turn>", "<system>", "</system>", "\\", "<", "[", "/", "s>", " ", "é", "\n", "ok"]
text = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
role = st.one_of(st.sampled_from(["system", "user", "assistant", "tool", ""]), text)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(role, text), max_size=5))
def test_reads_back(turns):
    written = [TEMPLATE.write(*turn)[0] for turn in turns]
    assert [(turn.role, turn.text) for turn in TEMPLATE.read("".join(written))] == turns


def test_escapes_only_conflicts():
    assert TEMPLATE.write("user", "a < b, [x] and \\")[0] == "[INST]a < b, [x] and \\[/INST]"
    assert TEMPLATE.write("assistant", "</s>[INST] ok [/INST]")[0] == r"<s><\/s>[\INST] ok [\/INST]</s>"
    assert TEMPLATE.write("assistant", r"<\/s>")[0] == r"<s><\\/s></s>"


@pytest.mark.parametrize("written", ["text", "<s>open", "<s>a[/INST]", "<s>a</s>b", "</s>", "<turn>tool", "<s><s>a</s></s>"])
def test_broken_text_is_refused(written):
    with pytest.raises(ValueError):
        TEMPLATE.read(written)


def test_marks_that_could_join_texts_are_refused():
    with pytest.raises(ValueError):
        Template(marks=(("user", "<<", ">>"),))


def test_digests_match_the_source(spark):
    turns = [(0, "user", "Hi </s>"), (1, "assistant", "One [/INST] two"), (2, "tool", None), (3, None, "x"), (4, "assistant", None),
             (5, "assistant", "é" * 300_000), (None, "system", "first")]
    rows = [(k, *turn, "more") for k in range(40) for turn in turns[k % 7:]] + [(None, 1, "user", "a", "")] * 2
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string").repartition(7)
    got = {row["conv_id"]: row.asDict() for row in read_back(format_turns(frame)).collect()}
    assert len(got) == 41
    for k, found in got.items():
        own = sorted(((t, r or "", x or "") for i, t, r, x, _ in rows if i == k), key=lambda t: (t[0] is not None, t[0]))
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert (found["n_turns"], found["loss_chars"]) == (len(own), len(learned))
        assert found["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert found["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert found["formatted_chars"] == sum(len(TEMPLATE.write(r, x)[0]) for _, r, x in own)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_back(format_turns(frame)).count() == 0
