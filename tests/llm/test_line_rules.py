"""Test line cleaning rules on hand-labelled cases and counts against a reference implementation."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import get_query_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tideload.llm import line_rules
from tideload.llm.line_rules import COUNTS, FAULTS, clean_lines
from tideload.llm.words import WHITESPACE

MENU = "Home | Shop | Blog | Contact"

EXPECTED_VIOLATIONS = {
    "A plain sentence.": None,
    "Is it worth $5?": None,
    'She said: "Go home."': None,
    "« Il est parti.\xa0»": None,
    "这是一个句子。": None,
    "วันนี้อากาศดีมาก เราจึงไปเดินเล่นที่สวน": None,
    "Write to us. We answer at a@example.com": None,
    "The prisoner was released under the amnesty.": None,
    "Copyright law changed in 1976.": None,
    generate_text(60, 1) + " It bore a © in the corner.": None,
    MENU: "navigation",
    "Start > Garden > Tools.": "navigation",
    "Read more...": "navigation",
    "Weiterlesen »": "navigation",
    "Copyright 2024 Example Inc.": "boilerplate",
    "© Exemple.": "boilerplate",
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "some### words&&& here.": "punctuation",
}
COPYRIGHT_NOTICES = [
    "All rights reserved.",
    "Alle Rechte vorbehalten.",
    "Tous droits réservés.",
    "Todos los derechos reservados.",
    "This site uses cookies.",
]


def test_each_rule_flags_expected_lines(spark):
    for row in clean_lines(documents(spark, enumerate(EXPECTED_VIOLATIONS))).collect():
        violations = [rule for rule in FAULTS if row[f"n_{rule}_lines"]] or [None]
        assert (row.text, violations) == (row.text, [EXPECTED_VIOLATIONS[row.text]])


def test_plain_prose_skips_menu_and_sentence_end_regexes(spark, monkeypatch):
    # An unclosed bracket is an invalid regex, so the test fails if either pattern is evaluated.
    monkeypatch.setattr(line_rules, "MENU_SEPARATOR", "[")
    monkeypatch.setattr(line_rules, "SENTENCE_END", "[")
    text = f"{generate_text(40, 1)}\n{generate_text(20, 2)} It goes on and/or stops"
    assert clean_lines(documents(spark, [(1, text)])).first().clean_text == text


def test_string_search_fast_path_matches_regexes(spark):
    rng = random.Random(11)
    tokens = [*"|›·•>/.。'\xa0\x85😀 \t\v\f\r", " > ", " / ", ". ", "7 ", "7", "7" * 45]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3000)]
    # Prepend a valid line so that lost_share reflects the length of the line under test.
    texts = [f"{generate_text(30, seed)}\n{line}" for seed, line in enumerate(lines)]
    docs = documents(spark, ((None, text) for text in texts))

    last_line = F.btrim(F.substring_index("text", "\n", -1), F.lit(WHITESPACE))
    n_items = F.regexp_count(last_line, F.lit(r"[|›·•]| [>/] ")) + 1
    structural_rules = line_rules.LineRules(notice_texts=len(texts) + 1, free_noise=9)
    result_df = clean_lines(docs, structural_rules).select(
        "*",
        ((n_items > 2) & (F.length(last_line) <= 30 * n_items)).alias("is_menu"),
        ((last_line == "") | last_line.rlike(line_rules.SENTENCE_END)).alias("has_end"),
    )
    for row in result_df.collect():
        first_length, last_length = (
            len(line.strip(WHITESPACE)) for line in row.text.split("\n")
        )
        assert row.n_navigation_lines == row.is_menu
        assert row.n_punctuation_lines == (not row.is_menu and not row.has_end)
        assert row.lost_share == (
            last_length / (first_length + last_length)
            if row.clean_text != row.text
            else 0
        )


def test_frequent_short_lines_are_boilerplate_in_any_language(spark, no_broadcast):
    rng = random.Random(8)
    passage = generate_text(60, "passage")
    line_pool = [
        *EXPECTED_VIOLATIONS,
        *COPYRIGHT_NOTICES * 12,
        *[passage, "", " "] * 12,
    ]

    def generate_lines(doc_id: int) -> list[str]:
        unique_lines = [
            generate_text(rng.randint(8, 30), (doc_id, i))
            for i in range(rng.randrange(3))
        ]
        lines = [
            *unique_lines,
            *rng.choices(line_pool, k=4),
            f"{rng.choice('Pp')}age {doc_id} of 90.",
        ]
        return rng.sample(lines, len(lines))

    texts = ["\n".join(generate_lines(doc_id)) for doc_id in range(90)] + [
        generate_text(12, "copied")
    ] * 30
    doc_frequency = Counter(
        line for text in set(texts) for line in set(text.split("\n"))
    )
    assert (
        min(doc_frequency[line] for line in COPYRIGHT_NOTICES)
        >= 10
        > max(doc_frequency[line] for line in EXPECTED_VIOLATIONS)
    )

    rows = clean_lines(documents(spark, enumerate(texts))).collect()
    for row in rows:
        lines = row.text.split("\n")
        valid_lines = [
            line
            for i, line in enumerate(lines)
            if not line.strip()
            or not (
                EXPECTED_VIOLATIONS.get(line)
                or line in COPYRIGHT_NOTICES + lines[:i]
                or "of 90" in line
            )
        ]
        total_chars, retained_chars = (
            sum(len(line.strip()) for line in group) for group in (lines, valid_lines)
        )
        assert row.clean_text == "\n".join(valid_lines)
        assert row.kept == (not row.base_failed and 2 * retained_chars >= total_chars)
    assert len(rows) == len(texts) and 30 < sum(row.kept for row in rows) < len(rows)


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(
            bool(split_words(line)) and lines.index(line) < i
            for i, line in enumerate(lines)
        ),
        len(repeated_indices),
    )


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(5)
    tokens = ["a ", "a ", "A ", "é| ", "\n", "\r\n", "b\n", "\t"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(200_000, 2),
        "a.\nb.\n" * 30_000,
    ]
    docs = documents(spark, ((None, text) for text in texts)).withColumn(
        "kept", F.lit("old")
    )
    cleaned_df = clean_lines(docs)
    assert " Exchange" not in get_query_plan(cleaned_df)

    rows = cleaned_df.collect()
    assert [tuple(row[name] for name in COUNTS) for row in rows] == list(
        map(plain_counts, texts)
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)
        assert row.text or row.clean_text == row.text


def test_removes_lines_then_rejects_documents_over_loss_threshold(spark):
    long_line = generate_text(80, 1)
    short_line = generate_text(12, 2)
    half_valid_text = f"{short_line}\n{'x' * len(short_line)}"
    texts = [
        f"{MENU}\n{long_line}\n\nYes.\nYes.\n© All rights reserved.",
        half_valid_text,
        half_valid_text + "x",
    ]
    rows = clean_lines(documents(spark, enumerate(texts))).collect()
    assert [row.clean_text for row in rows] == [
        f"{long_line}\n\nYes.",
        short_line,
        short_line,
    ]
    assert [row.kept for row in rows] == [True, True, False]
    assert (
        rows[0].n_navigation_lines
        == rows[0].n_boilerplate_lines
        == rows[0].n_dup_lines
        == 1
    )


def test_boilerplate_detection_ignores_surrounding_whitespace(spark):
    paddings = ["", *WHITESPACE.replace("\n", ""), " " * 200]
    notices = [padding + COPYRIGHT_NOTICES[0] for padding in paddings] + [
        COPYRIGHT_NOTICES[0] + padding for padding in paddings
    ]
    texts = [
        f"{generate_text(30, seed)}\n{notice}\n \r"
        for seed, notice in enumerate(notices)
    ]
    rules = line_rules.LineRules(notice_texts=len(texts))
    rows = clean_lines(documents(spark, enumerate([*texts, None, ""])), rules).collect()
    assert [row.n_boilerplate_lines for row in rows] == [1] * len(texts) + [0, 0]


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT CAST(X'41FF2E' AS STRING) AS body")
    assert (
        clean_lines(malformed_df, text="body").select("clean_text").first()[0] == "A�."
    )


def test_empty_input_returns_no_rows(spark):
    assert clean_lines(documents(spark, [])).collect() == []
