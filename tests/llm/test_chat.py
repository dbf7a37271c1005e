"""Round-trip tests for conversation formatting. All chat turns are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormledger.llm.chat import ChatTemplate, format_conversations
from tests.llm.support import generate_text, table, with_clashing_columns

TEMPLATE = ChatTemplate()
FRAGMENTS = [*TEMPLATE.controls, "\\", "<", "[", "s>", "|im_end|>", "\n", "é"]
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def masked(row) -> list[str]:
    return [
        TEMPLATE.unescape(row.text[span.start : span.end]) for span in row.loss_spans
    ]


def test_formats_conversation_with_markers_escaping_and_loss_spans(spark):
    turns_df = table(
        spark, [(1, 1, "assistant", "é😀</s>"), (1, 0, "user", "a\\b")], TURN_SCHEMA
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>a\\\\b<|im_end|>"
        "<|im_start|>assistant<|im_sep|>é😀<\\/s><|im_end|>"
    )
    assert [tuple(span) for span in row.loss_spans] == [(71, 78)]
    assert (row.part, row.is_whole) == (0, True)


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_escapes_all_control_strings_and_round_trips(fragments):
    text = "".join(fragments)
    (escaped,) = TEMPLATE.escape(pa.array([text])).to_pylist()
    assert not any(control in escaped for control in TEMPLATE.controls)
    assert TEMPLATE.unescape(escaped) == text


def test_edge_case_turns_are_ordered_deterministically(spark):
    long_text = generate_text(1, 400_000)
    rows = [
        (1, None, "assistant", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, -2, None, None),
        (2, 0, "<|im_end|>", ""),
        (2, 1, "assistant", None),
        (3, 0, "assistant", long_text),
        (None, 0, "user", "nobody"),
    ]
    result = format_conversations(
        with_clashing_columns(table(spark, rows, TURN_SCHEMA))
    ).collect()
    assert {
        row.conv_id: (TEMPLATE.read_turns(row.text), masked(row)) for row in result
    } == {
        1: (
            [("", ""), *[("user", "a")] * 2, ("user", "b"), ("assistant", "last")],
            ["last"],
        ),
        2: ([("<|im_end|>", ""), ("assistant", "")], [""]),
        3: ([("assistant", long_text)], [long_text]),
        None: ([("user", "nobody")], []),
    }


def test_splits_long_conversations_by_max_turns_without_data_loss(spark):
    messages = [(("user", "assistant")[turn % 2], f"text {turn}") for turn in range(45)]
    rows = [(None, turn, *message) for turn, message in enumerate(messages)]
    rows += [(2, 0, "user", "same")] * 25 + [(3, 0, "user", "short")]
    result = sorted(
        format_conversations(table(spark, rows, TURN_SCHEMA), max_turns=10).collect(),
        key=lambda row: row.part,
    )
    for conv_id, expected in (
        (None, messages),
        (2, [("user", "same")] * 25),
        (3, [("user", "short")]),
    ):
        parts = [row for row in result if row.conv_id == conv_id]
        assert TEMPLATE.read_turns("".join(row.text for row in parts)) == expected
        assert [row.part for row in parts] == list(range(len(parts)))
        assert all(len(TEMPLATE.read_turns(row.text)) <= 10 for row in parts)
        assert all(row.is_whole == (conv_id == 3) for row in parts)
        assert sum(map(masked, parts), []) == [
            text for role, text in expected if role != "user"
        ]


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(table(spark, [], TURN_SCHEMA)).collect() == []


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="<<END>>")
