"""Test shared utilities: word hashing, row handling, key shuffling and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    table,
    split_words,
)
from tideload.llm import exchange
from tideload.llm.components import connected_components
from tideload.llm.rows import select_rows_with_id, deduplicate_by_id
from tideload.llm.words import WordBatch, with_word_count
from tideload.operators.joins import store


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("aAé \n\x00", max_size=40)), st.booleans())
def test_word_hashes_match_iff_words_are_equal(texts, fold_case):
    texts = (
        texts
        + EDGE_CASE_TEXTS[:-1]
        + ["abcdefgh12345678 12345678abcdefgh abcdefgh1 abcdefgh"]
    )
    words = WordBatch(pa.array(["skipped", *texts], pa.string())[1:], fold_case)
    expected = [split_words(text, fold_case) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes))


def test_extra_columns_are_preserved_regardless_of_name(spark):
    schema = (
        "text string, input int, `a.b` map<string,int>, carried_0 date, N_WORDS string"
    )
    result_df = with_word_count(
        table(spark, schema, [("a b", 7, {"k": 1}, None, "old")])
    )
    assert result_df.columns == ["text", "input", "a.b", "carried_0", "n_words"]
    assert tuple(result_df.first()) == ("a b", 7, {"k": 1}, None, 2)


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, "c"),
        (2, "c"),
        (3, "d"),
        (None, "e"),
        (None, "e"),
    ]
    deduplicated = collect_row_counts(
        deduplicate_by_id(documents(spark, rows), "doc_id")
    )
    assert Counter(doc_id for doc_id, _ in deduplicated.elements()) == {
        1: 1,
        2: 1,
        3: 1,
        None: 2,
    }
    assert (
        collect_row_counts(deduplicate_by_id(documents(spark, rows[::-1]), "doc_id"))
        == deduplicated
    )


def test_non_integer_ids_are_rejected_before_execution(spark):
    docs = spark.sql("SELECT 'urn:a' AS name, 1.5 AS share, 7BD AS number")
    assert collect_row_counts(select_rows_with_id(docs, "number")) == {(7,): 1}
    for column in ("name", "share"):
        with pytest.raises(TypeError, match=f"xxhash64\\({column}\\)"):
            select_rows_with_id(docs, column)


@pytest.mark.parametrize("entries", [0, 10**6, 10**9, 10**11, 3 * 10**13])
def test_shuffle_plan_bounds_group_size_and_fan_out(spark, entries):
    previous_bits = 0
    for stage in exchange._plan_shuffle_stages(spark, entries):
        assert entries / (stage.teams << stage.bits) <= exchange.GROUP_ENTRIES
        assert 0 < stage.bits - previous_bits <= exchange.BITS_PER_HOP
        previous_bits = stage.bits
    assert stage.teams == 1


@pytest.mark.parametrize(
    ("expected", "with_first"), [(1, False), (10**13, False), (10**13, True)]
)
def test_finds_duplicates_with_single_and_multi_stage_shuffles(
    spark, expected, with_first
):
    rng = random.Random(1)
    key_pool = [rng.randint(-(2**63), 2**63 - 1) for _ in range(150)] + [
        -(2**63),
        2**63 - 1,
    ] * 30
    keys_by_owner = {owner: rng.choices(key_pool, k=5) for owner in range(-20, 40)}

    def extract_entries(batch):
        pairs = [
            (int(key), row["id"])
            for row in batch.to_pylist()
            for key in row["text"].split()
        ]
        return np.array(pairs).T

    rows = [(owner, " ".join(map(str, keys))) for owner, keys in keys_by_owner.items()]
    texts_df = table(spark, "id bigint, text string", rows)
    duplicates_df = exchange.find_duplicate_entries(
        texts_df, extract_entries, ["key", "owner"], expected, with_first
    )
    owners_by_key = {
        key: sorted(owner for owner in keys_by_owner if key in keys_by_owner[owner])
        for key in key_pool
    }
    duplicate_owners = {
        key: owners[not with_first :]
        for key, owners in owners_by_key.items()
        if len(owners) > 1
    }
    assert set(collect_row_counts(duplicates_df)) == {
        (key, owner) for key in duplicate_owners for owner in duplicate_owners[key]
    }


def test_connected_components_merge_chains_and_stars_across_tasks(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-300, 300), 400)
    edges = list(zip(chain, chain[1:])) + [(1200, leaf) for leaf in range(1000, 1400)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(140)
    ]
    rng.shuffle(edges)

    actual = connected_components(
        store(table(spark, "id bigint, root bigint", edges)), 200
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_row_counts(actual.rows) == {
        (node, root): 1 for node, (root, _) in expected.items() if node != root
    }
