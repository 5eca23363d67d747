"""Test that the README's corpus preparation example runs unmodified."""

import re
from pathlib import Path

from tests.comparing import collect_sorted_values
from tests.llm.corpus import documents, generate_text


def test_example_filters_deduplicates_and_tokenizes_documents(spark, tmp_path):
    readme = (Path(__file__).parents[2] / "README.md").read_text()
    _, example, _ = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {
        "spark": spark,
        "documents_path": f"{tmp_path}/docs",
        "work_path": f"{tmp_path}/work",
    }
    texts = [
        generate_text(50, 1),
        generate_text(50, 1),
        "Too short.",
        generate_text(50, 2),
    ]
    documents(spark, enumerate(texts)).write.parquet(namespace["documents_path"])
    exec(example, namespace)
    assert collect_sorted_values(namespace["tokens"], "doc_id") == [0, 3]
