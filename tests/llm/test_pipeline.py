"""Test each corpus pipeline stage on injected documents, and the pipeline end to end."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    table,
    split_words,
)
from tideload.llm import pieces

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = dict.fromkeys(
    ["kept", "clean_text", "id", "size", "copies", "rate"], "mine"
)
PASSAGE = generate_text(60, "passage")
CLEAN = {doc_id: generate_text(60 + doc_id, doc_id) for doc_id in range(90)}
INJECTED_DOCS = {
    100: f"Home | Shop | Blog\n{generate_text(50, 100)}",
    101: "BUY!! " + "!! ".join(generate_text(40, 101).split()),
    102: CLEAN[80],
    103: apply_random_edits(CLEAN[81], 1, 1),
    104: f"{generate_text(90, 104)}\n{PASSAGE}",
    105: f"{PASSAGE}\n{generate_text(90, 105)}",
    106: PASSAGE,
    107: generate_text(20_000, 107),
    None: generate_text(70, "no id"),
} | dict(enumerate(EDGE_CASE_TEXTS, start=200))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    texts = [*CLEAN.items(), *INJECTED_DOCS.items(), (0, CLEAN[0])]
    sources = {doc_id: "ab"[doc_id % 2] for doc_id in CLEAN}
    rows = [
        (doc_id, text, None, sources.get(doc_id), len(text or ""))
        for doc_id, text in texts
    ]
    docs = table(spark, DOCS_SCHEMA, rows).withColumns(
        {column: F.lit(value) for column, value in CONFLICTING_COLUMNS.items()}
    )
    stage_outputs = {"given": docs}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        output_path = str(tmp_path_factory.mktemp(name) / "docs")
        stage(spark, docs, "unused").write.parquet(output_path)
        stage_outputs[name] = docs = spark.read.parquet(output_path)
    return stage_outputs


def to_row_counts(texts_by_id: dict) -> Counter:
    return Counter(texts_by_id.items())


def test_filters_remove_only_injected_noise_and_duplicates(results):
    actual = {
        name: collect_row_counts(results[name], "doc_id", "text")
        for name in list(results)[1:4]
    }
    expected = CLEAN | {
        doc_id: INJECTED_DOCS[doc_id] for doc_id in [*range(102, 108), None]
    }
    expected[100] = generate_text(50, 100)
    assert actual["quality_rules"] == to_row_counts(expected) + to_row_counts(
        {0: CLEAN[0]}
    )
    del expected[102], expected[103]
    assert actual["near_duplicates"] == to_row_counts(expected)
    del expected[106]
    assert actual["substring_dedup"] == to_row_counts(
        expected | {105: generate_text(90, 105)}
    )


def test_stages_before_tokenization_preserve_schema(results):
    for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]:
        assert results[name].dtypes == results["given"].dtypes
        for row in results[name].collect():
            assert (
                row.n_chars == len(row.text)
                and row.asDict().items() >= CONFLICTING_COLUMNS.items()
            )


def test_mix_upsamples_high_weight_source_and_is_fully_tokenized(results):
    mixed_rows = results["source_mix"].collect()
    upsampled_counts = Counter(row.doc_id for row in mixed_rows if row.source == "a")
    assert upsampled_counts == dict.fromkeys(range(0, 90, 2), 3)
    assert (
        sum(len(split_words(row.text)) for row in mixed_rows if row.source is None)
        < 20_000
    )
    decoded_rows = (
        pieces.decode(results["tokenize"]).select("doc_id", "decoded_text").collect()
    )
    assert Counter(map(tuple, decoded_rows)) == Counter(
        (row.doc_id, row.text) for row in mixed_rows
    )


@pytest.mark.parametrize(
    "name", [name for name, _ in corpus_pipeline.PIPELINE_STAGES[1:]]
)
def test_downstream_stage_handles_unfiltered_edge_case_rows(spark, name):
    texts = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(100_000, "long")]),
        (None, None),
        (None, None),
    ]
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, table(spark, DOCS_SCHEMA, rows), "unused"
    )
    if name == "tokenize":
        result_df = pieces.decode(result_df).withColumnRenamed("decoded_text", "text")
        texts = [(doc_id, text or "") for doc_id, text in texts]
    assert collect_row_counts(result_df, "doc_id", "text") == Counter(texts)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, DOCS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert result_df.collect() == []
