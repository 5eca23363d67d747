"""Test that multi-shuffle operators return the same results when tasks fail and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, documents, generate_text
from tideload.llm.language_model import score_texts
from tideload.llm.substrings import remove_repeats

OPERATORS = {
    "repeated passages": remove_repeats,
    "language model": lambda docs: score_texts(docs, F.col("doc_id") % 5 == 1),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_input_task_retries(spark, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    docs = documents(
        spark,
        (
            (doc_id, f"{generate_text(40, doc_id)} {generate_text(60, -1)}")
            for doc_id in range(30)
        ),
    )
    flaky_docs = docs.mapInArrow(fail_first_attempt, docs.schema)
    assert collect_by_id(OPERATORS[name](flaky_docs)) == collect_by_id(
        OPERATORS[name](docs)
    )
