"""Line-level cleaning: remove non-prose lines, then filter documents by how much was removed.

The rules are language-agnostic. Navigation is detected by line structure, punctuation is checked
per script, and boilerplate is detected by how many distinct texts contain the same short line.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.llm.batches import Columns, append_computed
from tideload.llm.rows import extend, evaluate_once, sanitize_utf8
from tideload.llm.words import WHITESPACE, WordBatch
from tideload.operators.joins import SizedFrame, lookup_join, store

SYMBOLS = "#*$%&|<>"
# Markup and emphatic punctuation characters, which are rare in prose.
NOISE = rf"[{SYMBOLS}!?{{}}=^~_\\]"
# Terminal punctuation and optional closing quotes or brackets, before whitespace or end of line; or
# a Chinese, Arabic, Urdu, Devanagari, Armenian, Ethiopic, Khmer, Burmese or Tibetan terminator.
SENTENCE_END = r"""[.!?…]["')\]”’“»」』]*+(?:\h|$)|[。！？؟۔।։።។။།]"""
SCRIPT_WITHOUT_ENDS = r"[\p{IsThai}\p{IsLao}]"
MENU_SEPARATORS = ("|", "›", "·", "•", " > ", " / ")
MENU_SEPARATOR = "|".join(map(re.escape, MENU_SEPARATORS))
# Up to three words followed by an ellipsis or arrow, such as "Read more...".
BUTTON = r"^(?:\p{L}++ ?){1,3}(?:\.\.\.|…|[»›→>]++)$"
# Copyright and licence markers used across languages.
LEGAL_SIGN = r"(?i)©|^\W*+copyright\W++(?:c\W++)?\d{4}|spdx-license-identifier"

FAULTS = ("navigation", "boilerplate", "punctuation")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_COUNTS = pa.schema({name: pa.int64() for name in COUNTS if name != "n_dup_lines"})
VERDICT = (
    *(*COUNTS, "base_failed", "kept"),
    *(f"n_{fault}_lines" for fault in FAULTS),
    *("lost_share", "clean_text"),
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for line-level and document-level filtering. Lengths are in characters."""

    max_lost_share: float = 0.5
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_menu_item_length: int = 30
    max_notice_length: int = 160
    notice_texts: int = 10
    free_noise: int = 2
    max_noise_share: float = 0.1

    def fault(self, line: Column, length: Column, boilerplate_keys: Column) -> Column:
        """Return the first of ``FAULTS`` that applies to a trimmed line, or null if none does.

        ``length`` is the line's length. ``boilerplate_keys`` holds the :meth:`notice_key` of each
        line in the text that recurs across the corpus.
        """
        # Substring checks are much cheaper than regexes, so run them first to short-circuit.
        has_separator = reduce(or_, map(line.contains, MENU_SEPARATORS))
        has_terminator = (
            line.endswith(".") | line.contains(". ") | line.rlike(SENTENCE_END)
        )

        n_items = F.regexp_count(line, F.lit(MENU_SEPARATOR)) + 1
        is_menu = (
            has_separator
            & (n_items > 2)
            & (length <= n_items * self.max_menu_item_length)
        )
        is_boilerplate = line.rlike(LEGAL_SIGN) | F.array_contains(
            boilerplate_keys, self.notice_key(line)
        )
        n_noise_chars = F.regexp_count(line, F.lit(NOISE))
        is_noisy = n_noise_chars > F.greatest(
            F.lit(self.free_noise), self.max_noise_share * length
        )
        is_unterminated = ~has_terminator & ~line.rlike(SCRIPT_WITHOUT_ENDS)
        return (
            F.when(line == "", F.lit(None))
            .when(is_menu | line.rlike(BUTTON), "navigation")
            .when((length <= self.max_notice_length) & is_boilerplate, "boilerplate")
            .when(is_unterminated | is_noisy, "punctuation")
        )

    def notice_key(self, line: Column) -> Column:
        """Hash a line after normalising its case and numbers."""
        return F.xxhash64(F.regexp_replace(F.lower(line), r"\d+", "0"))

    def count_words(self, texts: pa.Array) -> Columns:
        """Compute the ``WORD_COUNTS`` columns for each text."""
        words = WordBatch(texts)
        n_repeat_words = words.repeated(self.repeat_window)
        return (
            words.counts,
            words.characters(),
            words.occurrences(SYMBOLS),
            n_repeat_words,
        )


def clean_lines(
    docs: DataFrame, rules: LineRules = LineRules(), text: str = "text"
) -> DataFrame:
    """Append each document's ``clean_text``, its ``kept`` flag and the underlying quality metrics.

    A line is removed if it is navigation (a menu or button), boilerplate, badly punctuated (no
    sentence terminator, or too many symbols), or a duplicate of an earlier line. Boilerplate is a
    short line that has a legal marker or occurs in at least ``notice_texts`` distinct texts; exact
    duplicate texts count once. Blank lines are preserved. ``lost_share`` is the fraction of
    characters in removed lines.

    Counts refer to the original text: words, their code points, ``SYMBOLS``, duplicate lines, and
    words in repeated windows. ``base_failed`` flags texts that are too short or too repetitive by
    those counts. Any other document is kept unless ``lost_share`` exceeds ``max_lost_share``.

    A null or empty text has zero counts, is left unchanged, and is not kept. Texts are never
    truncated, and a value exactly at a limit passes. Duplicate rows are preserved and ids are
    ignored. Output columns replace input columns of the same name. Empty input produces an empty
    result. The corpus is scanned twice, and shuffled only if the lookup table of texts with
    boilerplate is too large to broadcast.
    """
    content = sanitize_utf8(F.col(text))
    boilerplate = _find_boilerplate_lines(docs.select(content.alias("text")), rules)

    def add_quality_columns(staged_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            staged_df.withColumn("text_key", F.xxhash64("text")),
            boilerplate,
            ["text_key"],
        )
        metrics_df = append_computed(
            _apply_line_rules(joined_df, rules),
            ["text"],
            rules.count_words,
            WORD_COUNTS,
        )
        is_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > rules.max_repeat_percent * F.col("n_words")
        base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
        passes_filters = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
        return metrics_df.withColumns(
            {"base_failed": base_failed, "kept": passes_filters}
        )

    return extend(docs, {"text": content}, add_quality_columns, VERDICT)


def _find_boilerplate_lines(texts: DataFrame, rules: LineRules) -> SizedFrame:
    """Map the hash of each text with frequent short lines to those lines' keys (``notices``)."""
    lines = F.transform(F.split("text", "\n"), _strip_whitespace)
    short_lines = F.filter(
        lines, lambda line: (line != "") & (F.length(line) <= rules.max_notice_length)
    )
    hashed_df = texts.select(
        F.xxhash64("text").alias("text_key"),
        F.transform(short_lines, rules.notice_key).alias("keys"),
    )
    line_keys_df = store(
        hashed_df.select("text_key", F.explode_outer("keys").alias("key")).distinct()
    ).rows
    frequent_keys_df = (
        line_keys_df.dropna()
        .groupBy("key")
        .count()
        .filter(F.col("count") >= rules.notice_texts)
    )
    boilerplate_df = lookup_join(
        line_keys_df, store(frequent_keys_df), ["key"], "left_semi"
    )
    return store(
        boilerplate_df.groupBy("text_key").agg(F.collect_list("key").alias("notices"))
    )


def _apply_line_rules(docs: DataFrame, rules: LineRules) -> DataFrame:
    """Add ``clean_text``, ``lost_share`` and counts of rule violations and duplicate lines."""
    sorted_by_text = F.col("by_text")
    lines = F.col("lines")

    def classify_line(entry: Column, index: Column) -> Column:
        is_duplicate = entry["line"].eqNullSafe(
            F.get(sorted_by_text, index - 1)["line"]
        )

        def build_line_struct(line: Column, length: Column) -> Column:
            return F.struct(
                entry["number"].alias("number"),
                entry["line"].alias("line"),
                length.alias("length"),
                rules.fault(line, length, F.col("notices")).alias("fault"),
                (is_duplicate & (line != "")).alias("repeat"),
            )

        return evaluate_once(
            _strip_whitespace(entry["line"]),
            lambda line: evaluate_once(
                F.length(line), lambda length: build_line_struct(line, length)
            ),
        )

    def count_chars(entries: Column) -> Column:
        return F.aggregate(
            entries, F.lit(0.0), lambda total, entry: total + entry["length"]
        )

    # Sorting places duplicates right after their first occurrence, avoiding a pairwise comparison.
    numbered_lines = F.expr(
        "transform(split(text, '\\n'), (line, number) -> struct(line, number))"
    )
    valid_lines = F.filter(
        lines, lambda entry: entry["fault"].isNull() & ~entry["repeat"]
    )
    predicates = {"dup": "repeat"} | {fault: f"fault = '{fault}'" for fault in FAULTS}
    counts = {
        f"n_{name}_lines": F.expr(
            f"nvl(array_size(filter(lines, each -> each.{predicate})), 0L)"
        )
        for name, predicate in predicates.items()
    }
    removed_fraction = F.try_divide(
        count_chars(lines) - count_chars(valid_lines), count_chars(lines)
    )
    return (
        docs.withColumn("by_text", F.sort_array(numbered_lines))
        .withColumn("lines", F.sort_array(F.transform(sorted_by_text, classify_line)))
        .withColumns(counts | {"lost_share": F.zeroifnull(removed_fraction)})
        .withColumn("clean_text", F.array_join(valid_lines["line"], "\n"))
        .drop("text_key", "notices", "by_text", "lines")
    )


def _strip_whitespace(line: Column) -> Column:
    # btrim scans the whole line even if there is nothing to trim, so check both ends first.
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in WHITESPACE)
    )
    return F.when(is_padded, F.btrim(line, F.lit(WHITESPACE))).otherwise(line)
