"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    apply_random_edits,
    generate_text,
    get_shingles,
)
from tideload.llm import jaccard, tiles
from tideload.llm.jaccard import JaccardJoin
from tideload.llm.partenum import PartEnum
from tideload.llm.shingles import ShingleSets

WIDTH, THRESHOLD = 4, Fraction(17, 20)
NO_SHINGLES = np.empty(0, np.int64)


def generate_numbered_words(start: int, stop: int, prefix: object = "w") -> str:
    return " ".join(f"{prefix}-{i}" for i in range(start, stop))


def corpus() -> dict[int, str | None]:
    base_text = generate_text(150, "crowd")
    passage = generate_text(60, "passage")
    long_text = generate_text(20_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\nWORDS",
        "two words more",
        "É",
        "é",
    ]
    texts += [apply_random_edits(base_text, seed % 5, seed) for seed in range(90)]
    texts += [
        f"{passage} {generate_text(suffix_length, suffix_length)}"
        for suffix_length in range(1, 40)
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 200, 1),
        apply_random_edits(long_text, 900, 2),
    ]
    # A transitive chain with dissimilar endpoints, and sets of 17 and 20 shingles exactly at the threshold.
    texts += [generate_numbered_words(5 * step, 100 + 5 * step) for step in range(25)]
    texts += [generate_numbered_words(0, n_words, "tie") for n_words in (20, 23, 27)]
    texts += [generate_text(length, -length) for length in range(1, 300, 10)]
    random.Random(0).shuffle(texts)
    return {(i - 50) * 10**10: text for i, text in enumerate(texts)}


TEXTS = corpus()
SHINGLE_SETS = {doc_id: get_shingles(text, WIDTH) for doc_id, text in TEXTS.items()}
EXPECTED_EDGES = {
    (a, b): shared / (len(SHINGLE_SETS[a]) + len(SHINGLE_SETS[b]) - shared)
    for a, b in combinations(SHINGLE_SETS, 2)
    if (shared := len(SHINGLE_SETS[a] & SHINGLE_SETS[b]))
    and shared >= THRESHOLD * (len(SHINGLE_SETS[a]) + len(SHINGLE_SETS[b]) - shared)
}
EXPECTED_COMPONENTS = find_connected_components(TEXTS, EXPECTED_EDGES)


@pytest.fixture(scope="module")
def join(spark):
    """Yield a join with blocks small enough that cells and buckets span many tiles."""
    rows = [*TEXTS.items(), (0, TEXTS[0]), (None, TEXTS[0])]
    conflicting_columns = dict.fromkeys(
        ["id", "cell", "size", "component_id"], F.lit("mine")
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jaccard, "BLOCK_SHINGLES", 2000)
        patch.setattr(tiles, "BLOCK_MEMBERS", 3)
        yield JaccardJoin(
            documents(spark, rows).withColumns(conflicting_columns),
            WIDTH,
            float(THRESHOLD),
        )


def test_components_and_edge_counts_match_brute_force(join):
    assert float(THRESHOLD) in EXPECTED_EDGES.values()
    expected = {
        (doc_id, len(SHINGLE_SETS[doc_id]), *EXPECTED_COMPONENTS[doc_id]): 1
        for doc_id in TEXTS
    }
    assert collect_row_counts(join.components()) == expected


def test_pairs_and_membership_cover_each_edge_once(join):
    first_id_by_set = {
        SHINGLE_SETS[doc_id]: doc_id
        for doc_id in reversed(SHINGLE_SETS)
        if SHINGLE_SETS[doc_id]
    }
    assert collect_row_counts(join.membership()) == {
        (doc_id, first_id_by_set.get(SHINGLE_SETS[doc_id], doc_id)): 1
        for doc_id in SHINGLE_SETS
    }
    canonical_ids = set(first_id_by_set.values())
    assert collect_row_counts(join.pairs()) == {
        (*edge, EXPECTED_EDGES[edge]): 1
        for edge in EXPECTED_EDGES
        if canonical_ids >= {*edge}
    }


def test_dedup_keeps_one_document_per_component_and_preserves_columns(
    join, no_broadcast
):
    expected = {doc_id: TEXTS[doc_id] for doc_id, _ in EXPECTED_COMPONENTS.values()} | {
        None: TEXTS[0]
    }
    assert collect_row_counts(join.deduplicated()) == {
        (*row, *["mine"] * 4): 1 for row in expected.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def compute_signatures(texts: list[str], scheme: PartEnum, width: int = 1) -> list[set]:
    signatures, text_indices, _ = scheme.signatures(ShingleSets(pa.array(texts), width))
    return [set(signatures[text_indices == i].tolist()) for i in range(len(texts))]


@pytest.mark.parametrize(
    "threshold", [Fraction(n, 100) for n in (50, 80, 85, 97, 100)], ids=str
)
@pytest.mark.parametrize("common_share", [0, 0.6, 1])
def test_sets_at_threshold_share_a_signature(threshold, common_share):
    rng, texts = random.Random(3), []
    for trial, union_size in enumerate([*range(1, 150)] * 4 + [1000, 5000]):
        diff_size = int(union_size * (1 - threshold))
        offset = rng.choice([0, diff_size, rng.randint(0, diff_size)])
        texts.append(generate_numbered_words(offset, union_size, trial))
        texts.append(generate_numbered_words(0, union_size - diff_size + offset, trial))
    hashes = ShingleSets(pa.array(texts), 1).hashes
    signatures = compute_signatures(
        texts, PartEnum(threshold, hashes[hashes % 101 < 101 * common_share])
    )
    assert all(left & right for left, right in zip(signatures[::2], signatures[1::2]))


def test_known_common_passage_produces_few_candidate_pairs():
    passage = generate_text(100, "passage")
    texts = [f"{passage} {generate_text(150, seed)}" for seed in range(200)]

    def count_candidates(common_shingles: np.ndarray) -> int:
        signatures = compute_signatures(
            texts, PartEnum(THRESHOLD, common_shingles), WIDTH
        )
        return sum(bool(left & right) for left, right in combinations(signatures, 2))

    assert (
        count_candidates(ShingleSets(pa.array([passage]), WIDTH).hashes)
        < count_candidates(NO_SHINGLES) / 50
    )


def test_comparisons_scale_linearly_for_templated_pages(spark, monkeypatch):
    def map_tiles_spy(df, bucket, compare, columns):
        def count_and_compare(tile):
            is_guest = (
                np.asarray(tile["is_guest"])
                if "is_guest" in tile.schema.names
                else None
            )
            pair_mask = (
                tiles.get_tile_pairs(tile)[2]
                if is_guest is None
                else np.outer(is_guest, ~is_guest)
            )
            comparison_counter.add(int(pair_mask.sum()))
            return compare(tile)

        return tiles.map_tiles(df, bucket, count_and_compare, columns)

    monkeypatch.setattr(jaccard, "map_tiles", map_tiles_spy)
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 64)
    template = generate_numbered_words(0, 200)
    comparison_totals = []
    for n_pages in (600, 2400):
        texts = [
            f"{template} {generate_numbered_words(0, 40, page)}"
            for page in range(n_pages)
        ]
        # Add a near-duplicate of one page, and the template alone, which matches every page.
        texts += [f"{texts[7]} more", template]
        comparison_counter = spark.sparkContext.accumulator(0)
        components_df = JaccardJoin(
            documents(spark, enumerate(texts)), 5, 0.8
        ).components()
        assert collect_row_counts(components_df, "n_links") == {
            (1,): n_pages - 1,
            (2,): 2,
            (n_pages + 1,): 1,
        }
        comparison_totals.append(comparison_counter.value)
    assert (
        comparison_totals[1] <= 5 * comparison_totals[0]
        and comparison_totals[1] < 2400**2 / 20
    )


@pytest.mark.parametrize("versions", [1, 2])
def test_cell_pairs_scale_linearly_for_near_duplicates(spark, monkeypatch, versions):
    def map_tiles_spy(df, bucket, compare, columns):
        result_df = tiles.map_tiles(df, bucket, compare, columns)
        if columns == jaccard.MEETING:
            pair_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(jaccard, "map_tiles", map_tiles_spy)
    base_text = generate_text(150, "crowd")
    pair_counts = []
    for n_docs in (300, 1200):
        # Apply synthetic edits, then create versions of each edited text with different suffixes.
        edited_texts = (
            apply_random_edits(base_text, 1 + seed % 5, seed)
            for seed in range(n_docs // versions)
        )
        texts = [
            edited_text + " more" * version
            for edited_text in edited_texts
            for version in range(versions)
        ]
        shingle_sets = [{*map(hash, get_shingles(text, 5))} for text in texts]
        edges = [
            (a, b)
            for a, b in combinations(range(n_docs), 2)
            if 5 * (overlap := len(shingle_sets[a] & shingle_sets[b]))
            >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ]
        expected = find_connected_components(range(n_docs), edges)
        components_df = JaccardJoin(
            documents(spark, enumerate(texts)), 5, 0.8
        ).components()
        assert collect_row_counts(components_df) == {
            (doc_id, len(shingle_sets[doc_id]), *expected[doc_id]): 1
            for doc_id in expected
        }
    assert pair_counts[1] <= 5 * max(pair_counts[0], 300) and pair_counts[1] < 20 * 1200


def test_results_are_exact_when_every_shared_signature_has_a_hub(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(jaccard, "HUB_FROM", 2)
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 2000)
    join = JaccardJoin(documents(spark, TEXTS.items()), WIDTH, float(THRESHOLD))
    expected = {
        (doc_id, len(SHINGLE_SETS[doc_id]), *EXPECTED_COMPONENTS[doc_id]): 1
        for doc_id in TEXTS
    }
    assert collect_row_counts(join.components()) == expected
    assert collect_row_counts(join.deduplicated(), "doc_id") == {
        (doc_id,): 1 for doc_id, _ in EXPECTED_COMPONENTS.values()
    }
