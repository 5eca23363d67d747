"""Chat formatting. All conversations and attachments are made up for the tests."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, table
from tideload.llm.chat import (
    PART_FIELDS,
    audit_formatted_conversations,
    format_conversations,
)
from tideload.llm.chat_template import (
    PLACEHOLDER_PATTERN,
    ConversationFormatter,
    ChatTemplate,
    escape_control_tokens,
    parse_turns,
    unescape,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PARTS_TYPE = (
    "array<struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in PART_FIELDS.items())
    + ">>"
)
CONTROL_TOKENS = ["<|", "<s>", "</s>", "[INST]", "[/INST]"]
TEXT_FRAGMENTS = [
    *CONTROL_TOKENS,
    *"<>[]|\\/s\n😀",
    "INST",
    "<|end|>",
    "<|image_1|>",
    "turn|>",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map(
    "".join
)


@settings(max_examples=500)
@given(ADVERSARIAL_TEXT_STRATEGY)
def test_escaping_round_trips_and_leaves_no_control_tokens(text):
    assert unescape(escape_control_tokens(text)) == text
    assert not any(token in escape_control_tokens(text) for token in CONTROL_TOKENS)


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_TEXT_STRATEGY, st.lists(ADVERSARIAL_TEXT_STRATEGY, max_size=3)
        ),
        max_size=3,
    )
)
def test_roles_and_adjacent_texts_cannot_inject_turns(turns):
    formatter = ConversationFormatter(ChatTemplate())
    for role, texts in turns:
        formatter.visit_turn(role, [{"type": "text", "text": text} for text in texts])
    parsed_turns = list(parse_turns(formatter.result()["formatted"]))
    assert parsed_turns == [(role, "".join(texts)) for role, texts in turns]


def test_attachments_become_placeholders_in_order(spark):
    user_parts = [
        {"text": "See "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "video", "uri": "c.mp4"},
    ]
    assistant_parts = [
        {"type": "text", "text": "Here"},
        {"type": "document", "uri": "d.pdf", "pages": 2},
        {"type": "audio", "seconds": float("nan")},
        {"type": "text", "text": "</s>"},
    ]
    rows = [
        (1, 2, "assistant", assistant_parts),
        (1, 1, "user", user_parts),
        (1, 3, "user", None),
    ]
    turns_df = table(
        spark, f"conv_id int, turn int, role string, parts {PARTS_TYPE}", rows
    )
    (row,) = format_conversations(
        turns_df, "parts", ChatTemplate(learn_end=True)
    ).collect()

    assert row.formatted == (
        "<|turn|>user<|content|>See <|image_1|><|audio_2|><|other_3|><|end|>"
        "<|turn|>assistant<|content|>Here<|document_4|><|audio_5|><\\/s><|end|>"
        "<|turn|>user<|content|><|end|>"
    )
    loss_texts = [row.formatted[start:end] for start, end in row.loss_spans]
    assert loss_texts == ["Here", "<\\/s>", "<|end|>"]
    assert [
        (row.formatted[a.start : a.end], a.uri, a.tokens) for a in row.attachments
    ] == [
        ("<|image_1|>", "a.png", 6),
        ("<|audio_2|>", "b.wav", 38),
        ("<|other_3|>", "c.mp4", 1),
        ("<|document_4|>", "d.pdf", 512),
        ("<|audio_5|>", None, 1),
    ]
    assert row.attachment_tokens == 558


def digests(turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    loss_text = "".join(text or "" for _, role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    return len(turns), transcript_digest, len(loss_text), loss_digest


def test_edge_case_and_long_conversations_round_trip(spark):
    conversations = {
        1: [
            (n, "assistant", text)
            for n, text in enumerate([*EDGE_CASE_TEXTS, "".join(TEXT_FRAGMENTS)])
        ],
        2: [
            (0, None, "z"),
            *((0, "assistant", text) for text in "abb"),
            (None, "user", ""),
        ],
        3: [
            (turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(2000)
        ],
        None: [(5, "user", "no conversation"), (6, "assistant", "none")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = table(spark, TURNS_SCHEMA, rows[::-1]).withColumns(
        {"segment": F.lit(9), "parts": F.lit(9)}
    )
    formatted_df = format_conversations(turns_df, segment_turns=100)
    assert formatted_df.filter("conv_id = 3 AND n_turns = 100").count() == 20

    actual = collect_by_id(audit_formatted_conversations(formatted_df), "conv_id")
    expected = {conv_id: digests(turns) for conv_id, turns in conversations.items()}
    assert {conv_id: row[1:5] for conv_id, row in actual.items()} == expected


def test_concatenated_output_is_independent_of_segment_boundaries(spark):
    def make_parts(index: int) -> list[dict]:
        text_part = {"text": "same opening " * (index % 2 * 30) + str(index % 40)}
        return [
            text_part,
            *[{"type": "image", "uri": f"{index % 50}.png"}] * (index % 3),
        ]

    rows = [
        (1, n // 70, ("user", "assistant")[n % 4 < 1], make_parts(n))
        for n in range(210)
    ]
    turns_df = table(
        spark, f"conv_id int, turn int, role string, parts {PARTS_TYPE}", rows
    )

    def format_and_concat(**limits: int) -> tuple[int, str, list[str]]:
        segments = (
            format_conversations(turns_df, "parts", **limits)
            .orderBy("segment")
            .collect()
        )
        uris = [attachment.uri for row in segments for attachment in row.attachments]
        return len(segments), "".join(row.formatted for row in segments), uris

    unsplit = format_and_concat()
    by_turns = format_and_concat(segment_turns=16)
    by_bytes = format_and_concat(segment_bytes=2000)
    assert (unsplit[0], by_turns[0], by_bytes[0]) == (1, 14, 22)
    assert unsplit[1:] == by_turns[1:] == by_bytes[1:]
    assert PLACEHOLDER_PATTERN.findall(unsplit[1]) == [
        f"<|image_{n}|>" for n in range(1, 211)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_formatted_conversations(
            format_conversations(table(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
