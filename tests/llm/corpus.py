"""Synthetic test texts and reference implementations for validating the operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ["ka", "lo", "mi", "né", "Ru", "ta", "sho", "ven", "ü", "di", "pa", "xe"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a b \x00 \x1c\x85 😀 É é",
    "x" * 70_000,
]


def generate_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 6))) for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    return " ".join(generate_words(count, seed)) + "."


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Return the text with random words deleted or replaced by one or two new words."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = generate_words(
            rng.randint(len(words) < 2, 2), (seed, edit)
        )
    return " ".join(words)


def split_words(text: str | None, fold_case: bool = False) -> list[str]:
    text = text or ""
    if fold_case:
        text = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def get_shingles(text: str | None, width: int) -> frozenset:
    words = split_words(text, fold_case=True)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_connected_components(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, tuple]:
    """Map each node id to a tuple of (smallest id in its component, node degree)."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    degrees = Counter(node for edge in edges for node in edge)
    return {
        node: (min(component), degrees[node]) for node, component in components.items()
    }


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(3)


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}
