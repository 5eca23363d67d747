"""Removing repeated passages: what must go, what must stay, and how cuts follow the content."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.comparing import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)
from tideload.llm.substrings import GEAR_TABLE, GEAR_SHIFT, Chunker, remove_repeats
from tideload.llm.words import WordBatch


def get_chunk_boundaries(text: str) -> list[int]:
    return Chunker().cuts(WordBatch(pa.array([text])))[0].tolist()


def test_chunk_boundaries_are_window_minima_of_rolling_gear_hash():
    text = generate_text(500, 1)
    rolling_hash = 0
    word_end_hashes = []
    for byte, next_byte in zip(
        (" " * 8 + text).encode(), (" " * 7 + text + " ").encode()
    ):
        rolling_hash = ((rolling_hash << GEAR_SHIFT) + int(GEAR_TABLE[byte])) % 2**32
        if next_byte == ord(" ") != byte:
            word_end_hashes.append(rolling_hash | 1)
    windows = (range(start, start + 8) for start in range(500 - 7))
    boundaries = {
        i + 1
        for window in windows
        for i in window
        if word_end_hashes[i] == min(word_end_hashes[j] for j in window)
    }
    assert get_chunk_boundaries(text) == sorted(boundaries | {0, 500})


def test_insertion_changes_only_nearby_chunk_boundaries():
    before = get_chunk_boundaries(generate_text(500, 2))
    after = get_chunk_boundaries("three more words " + generate_text(500, 2))
    assert [boundary for boundary in before if boundary > 12] == [
        boundary - 3 for boundary in after if boundary > 15
    ]
    assert np.diff(before).max() <= 8


def test_chunk_boundaries_are_independent_of_surrounding_lines():
    for seed in range(100):
        boundaries = get_chunk_boundaries(
            f"{generate_text(20, -seed - 1)}\n{generate_text(60, seed)}\n{generate_text(20, 'after')}"
        )
        assert [
            boundary - 20 for boundary in boundaries if 20 <= boundary <= 80
        ] == get_chunk_boundaries(generate_text(60, seed))


def test_matches_51_word_passages_but_not_31_word_passages():
    rng = random.Random(8)
    for trial in range(400):
        letters = " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=51))
        for length, should_match in ((51, True), (31, False)):
            passage = (
                generate_text(length, trial) if trial % 2 else letters[: 2 * length - 1]
            )
            seeds = (trial, "z")
            texts = [
                f"{generate_text(trial % 19, seed)} {seed} {passage} {seed} {generate_text(9, seed)}"
                for seed in seeds
            ]
            digests, doc_ids, _, _ = Chunker().runs(
                pa.record_batch({"id": [0, 1], "text": texts})
            )
            assert (
                bool({*digests[doc_ids == 0]} & {*digests[doc_ids == 1]})
                == should_match
            )


def test_removes_only_words_from_previously_seen_passages(spark):
    passage = generate_text(120, "passage")
    long_text = generate_text(250_000, "long")
    texts = [
        f"{generate_text(n, n)} {passage} {generate_text(30, -n)}" for n in range(1, 40)
    ]
    texts += [f"Own line.\n{passage}\nAnother.", texts[0]]
    texts += [apply_random_edits(texts[5], 3, 1), generate_text(400, "own")]
    texts += [
        long_text,
        f"Fresh start. {long_text[-2000:]}",
        "again " * 500,
        f"{generate_text(70, 9)} " * 2,
    ]
    texts += [f"As a line again.\n{passage}\nThe end."]
    rows = collect_by_id(remove_repeats(documents(spark, list(enumerate(texts))[::-1])))

    seen = set()
    for doc_id, text in enumerate(texts):
        words, repeated_indices, row = split_words(text), set(), rows[doc_id]
        for start in range(len(words) - 31):
            if (window_hash := hash(tuple(words[start : start + 32]))) in seen:
                repeated_indices.update(range(start, start + 32))
            seen.add(window_hash)
        word_offsets = enumerate(match.start() for match in re.finditer(r"\S+", text))
        removed_indices = {
            i
            for i, offset in word_offsets
            if any(
                span_start <= offset < span_end
                for span_start, span_end in row.removed_spans
            )
        }
        assert (
            removed_indices <= repeated_indices
            and len(removed_indices) == row.removed_words
        )
        assert split_words(row.clean_text) == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]

    assert all(rows[doc_id].removed_words >= 90 for doc_id in range(1, 40))
    assert [rows[doc_id].clean_text for doc_id in (40, 47)] == [
        "",
        "As a line again.\nThe end.",
    ]
    assert [rows[doc_id].clean_text for doc_id in (0, 42, 43)] == [
        texts[0],
        texts[42],
        long_text,
    ]
    assert all(rows[doc_id].removed_words > 40 for doc_id in (44, 45, 46))


def test_handles_edge_case_rows(spark):
    text = generate_text(60, 1)
    rows = [*enumerate(EDGE_CASE_TEXTS * 2), (None, text), (20, text)]
    docs = documents(spark, [*rows, (20, text)]).withColumns(
        {"runs": F.lit(7), "id": F.lit(7)}
    )
    actual = collect_row_counts(
        remove_repeats(docs), "doc_id", "clean_text", "runs", "removed_words"
    )
    assert actual == {(*row, 7, 0): 1 for row in rows}


def test_handles_null_text_and_empty_input(spark):
    assert collect_row_counts(
        remove_repeats(documents(spark, [(1, None)])), "clean_text"
    ) == {(None,): 1}
    assert remove_repeats(documents(spark, [])).collect() == []


def test_no_duplicate_passage_over_50_words_remains_intact(spark):
    rng = random.Random(9)
    shared_words = split_words(generate_text(600, "shared"))

    def generate_excerpt(seed: object) -> str:
        start = rng.randrange(450)
        return " ".join(
            [
                generate_text(12, seed),
                *shared_words[start : start + rng.randint(20, 150)],
            ]
        )

    texts = [
        f"{generate_excerpt(doc_id)} {generate_excerpt(-doc_id - 1)}"
        for doc_id in range(40)
    ]
    rows = collect_by_id(remove_repeats(documents(spark, enumerate(texts))))
    seen = set()
    n_duplicates = 0
    for doc_id, text in enumerate(texts):
        word_matches, spans = (
            list(re.finditer(r"\S+", text)),
            rows[doc_id].removed_spans,
        )
        is_removed = [
            any(start <= match.start() < end for start, end in spans)
            for match in word_matches
        ]
        for i in range(len(word_matches) - 50):
            window = tuple(match[0] for match in word_matches[i : i + 51])
            assert (
                window not in seen or sum(is_removed[i : i + 51]) >= Chunker.run_words
            )
            n_duplicates += window in seen
            seen.add(window)
    assert n_duplicates > 1000
