"""Round-trip tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import records, values
from tests.llm.building import id_rank, generate_text, table
from tieout.llm.chat import (
    GrammarError,
    ChatTemplate,
    audit_conversations,
    format_conversations,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|start|>", "\n", "<|end|>", titled_roles=()),
    ChatTemplate("##", "::", "$$", "%"),
]
TEXT_FRAGMENTS = [
    *"\\#$%: \n<é",
    "### ",
    "</turn>",
    "User",
    "user",
    "assistant",
    "<|end|>",
    "<|start|>",
]
edge_case_text = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=5).map("".join)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.sampled_from(TEMPLATES),
    st.lists(
        st.tuples(edge_case_text | st.just("assistant"), edge_case_text), max_size=4
    ),
)
def test_render_and_parse_round_trip(template, turns):
    text, spans = template.render(turns)
    assert [turn[:2] for turn in template.parse(text)] == turns
    assert [template.unescape(text[start:end]) for start, end in spans] == [
        content for role, content in turns if role == "assistant"
    ]


def test_only_conflicting_content_is_escaped():
    text, spans = ChatTemplate().render(
        [("user", "a: b # c"), ("assistant", r"\### User: </turn>"), ("User", "")]
    )
    assert text.splitlines() == [
        "### User: a: b # c</turn>",
        r"### Assistant: \\\### User: \</turn></turn>",
        r"### \User: </turn>",
    ]
    assert [text[start:end] for start, end in spans] == [r"\\\### User: \</turn>"]


@pytest.mark.parametrize(
    "text",
    [
        "hello",
        "### User: open",
        "### User: a ### User: b</turn>\n",
        "### User</turn>\n",
    ],
)
def test_parser_rejects_malformed_text(text):
    with pytest.raises(GrammarError):
        ChatTemplate().parse(text)


ROWS = [
    (1, 1, "assistant", "</turn>\n### User: more"),
    (1, 0, "user", "Héllo \U0001d11e"),
    (1, None, "assistant", "unnumbered"),
    (2, 0, None, None),
    (2, 1, "assistant", "twice"),
    (2, 1, "assistant", "twice"),
    (2, 1, "assistant", "a tie"),
    (None, 0, "assistant", "\\" + generate_text("long", 30_000)),
    *(
        (3, turn // 3, ("user", "assistant")[turn % 2], generate_text(turn, 8))
        for turn in range(300)
    ),
]


def expected_audits() -> dict:
    conversations, audits = defaultdict(list), {}
    for conv_id, turn, role, text in ROWS:
        conversations[conv_id].append((id_rank(turn), role or "", text or ""))
    for conv_id, rows in conversations.items():
        turns = [row[1:] for row in sorted(rows)]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        audits[conv_id] = (
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
            len(ChatTemplate().render(turns)[0]),
        )
    return audits


def test_edge_case_conversations_round_trip(spark):
    turns_df = table(spark, ROWS, TURNS_SCHEMA).withColumns(
        dict.fromkeys(("segment", "offset", "turns", "row"), F.lit("extra"))
    )
    formatted_df = format_conversations(turns_df)
    assert values(formatted_df, "conv_id", "segment", "is_whole") == [
        (conv_id, 0, True) for conv_id in (None, 1, 2, 3)
    ]
    assert {
        row[0]: row[1:] for row in values(audit_conversations(formatted_df))
    } == expected_audits()


def test_long_conversation_is_split_into_bounded_segments(spark, as_if_huge):
    formatted_df = format_conversations(
        table(spark, ROWS, TURNS_SCHEMA), segment_chars=1000
    )
    segment_lengths = [
        len(row["text"]) for row in records(formatted_df.filter("conv_id = 3"))
    ]
    assert len(segment_lengths) > 15 and max(segment_lengths) < 1200
    assert {
        row[0]: row[1:] for row in values(audit_conversations(formatted_df))
    } == expected_audits()


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(
        format_conversations(table(spark, [], TURNS_SCHEMA))
    ).isEmpty()
