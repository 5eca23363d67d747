"""Test that the Arrow batch size limits task memory without affecting results."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_row_counts
from tests.helpers import configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tideload.llm.batches import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, prepare_workers
from tideload.llm.language_model import score_texts
from tideload.llm.substrings import remove_repeats


def test_prepare_workers_limits_batch_size(spark):
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    prepare_workers(spark)
    text_length = 10_000
    texts_df = spark.range(1000, numPartitions=1).select(
        F.repeat(F.lit("x"), text_length)
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (
            batch.from_pydict({"rows": [len(batch)]}) for batch in batches
        ),
        "rows bigint",
    )
    total_rows, max_batch_rows = batch_sizes_df.agg(
        F.sum("rows"), F.max("rows")
    ).first()
    assert total_rows == 1000 and (max_batch_rows - 1) * text_length <= BATCH_BYTES


@pytest.mark.parametrize(
    "apply",
    [
        lambda docs: remove_repeats(docs).select("doc_id", "clean_text"),
        lambda docs: score_texts(docs, held_out=F.col("doc_id") % 5 == 1).select(
            "doc_id", "n_known", F.round("score", 6)
        ),
    ],
    ids=["repeats", "scores"],
)
def test_session_batch_size_is_preserved_and_does_not_affect_results(spark, apply):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            apply_random_edits(generate_text(200, seed % 7), 2, seed)
            for seed in range(40)
        ),
    ]
    docs = documents(spark, enumerate(texts))
    expected = collect_row_counts(apply(docs))
    with configured(spark, {BATCH_BYTES_CONFIG_KEY: "100"}):
        assert collect_row_counts(apply(docs)) == expected
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "100"
