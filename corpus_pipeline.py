"""Five-stage pipeline that turns raw documents into a mixed, tokenised training corpus.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns and update ``n_chars`` when the text changes. Extra columns pass through unchanged
regardless of their names, and empty input produces empty output. Every stage handles null, empty
and very long texts (without truncation), even if an earlier stage would have filtered them out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.llm import pieces
from tideload.llm.jaccard import JaccardJoin
from tideload.llm.line_rules import clean_lines
from tideload.llm.mixing import round_robin_weights, mix_sources, repeat_rows
from tideload.llm.plans import SOURCE_WEIGHTS, read_table
from tideload.llm.rows import extend
from tideload.llm.substrings import remove_repeats
from tideload.llm.words import WHITESPACE, with_word_count
from tideload.session import make_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents.

    Duplicate rows get the same result. Every line is evaluated, even in very long texts.
    """
    return _apply_text_cleaner(
        docs, lambda staged_df: clean_lines(staged_df).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicate documents.

    Documents match at a Jaccard similarity threshold of 0.8 on five-word shingles. Rows sharing an
    id are deduplicated to one, and all rows with a null id or no words are kept. Every shingle is
    compared, even in very long texts.
    """
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages and drop documents left empty as a result.

    Rows with a null id or no words pass through unchanged. Very long texts are scanned in full.
    """
    is_emptied = (F.col("removed_words") > 0) & ~F.col("clean_text").rlike(
        f"[^{WHITESPACE}]"
    )
    return _apply_text_cleaner(
        docs, lambda staged_df: remove_repeats(staged_df).filter(~is_emptied)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so per-source word counts follow the source weights.

    Copies keep their id. A null source is ordered last, and a null text counts as zero words. Very
    long texts are never truncated and have the same sampling probability as short ones.
    """

    def resample(staged_df: DataFrame) -> DataFrame:
        return repeat_rows(
            mix_sources(
                with_word_count(staged_df, "size"), round_robin_weights(SOURCE_WEIGHTS)
            )
        )

    inputs = {name: F.col(name) for name in ("doc_id", "source", "text")}
    return _select_input_columns(docs, extend(docs, inputs, resample, list(inputs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, without truncation.

    A null or empty text produces no token ids. Duplicate rows are preserved.
    """
    return pieces.encode(docs).drop("text")


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("source_mix", mix_to_weights),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, storing each result in shared space."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        output_path = make_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _apply_text_cleaner(
    docs: DataFrame, cleaner: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the documents that ``cleaner`` keeps, with ``text`` replaced by ``clean_text``."""

    def transform(staged_df: DataFrame) -> DataFrame:
        text = F.col("clean_text")
        return cleaner(staged_df).withColumns(
            {"text": text, "n_chars": F.length(text).cast("bigint")}
        )

    updated_columns = [name for name in ("text", "n_chars") if name in docs.columns]
    inputs = {name: F.col(name) for name in ("doc_id", "text")}
    return _select_input_columns(docs, extend(docs, inputs, transform, updated_columns))


def _select_input_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    return result_df.select(
        *("`" + name.replace("`", "``") + "`" for name in docs.columns)
    )
