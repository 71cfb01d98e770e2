"""Tests for LSH forest near-deduplication against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import near_dedup
from smeltery.llm.near_dedup import find_leaf_starts, near_duplicates
from smeltery.llm.shingles import ParityBitmaps, Similarity
from tests.helpers import as_multiset, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_near_dedup(rows, threshold):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= Fraction(str(threshold)) * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted([component_ids[left], component_ids[right]])
            component_ids = {
                n: low if root == high else root for n, root in component_ids.items()
            }
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n, _ in rows
    ]


def families(rng):
    """Generate a dense cluster, a loose cluster near the threshold, a chain and non-duplicates."""
    dense_base = generate_text(rng, 300)
    loose_base = generate_text(rng, 150)
    chain = [generate_text(rng, 100)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 1))
    passage = generate_text(rng, 60)
    return [
        *(replace_random_words(rng, dense_base, rng.randrange(3)) for _ in range(120)),
        *(replace_random_words(rng, loose_base, rng.randint(1, 4)) for _ in range(120)),
        *(f"{passage} {generate_text(rng, rng.randrange(60))}" for _ in range(60)),
        *chain,
        *["one two", "One\tTWO", "two one", "one two one", dense_base.upper()],
        *EDGE_CASE_TEXTS * 2,
    ]


@pytest.mark.parametrize(
    "threshold, proposals, block_size", [(0.85, 4, 256), (0.8, 1, 8), (0.85, 0, 16)]
)
def test_components_match_brute_force(spark, threshold, proposals, block_size):
    rng = Random(proposals)
    texts = families(rng)
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    rows += rows[:3]
    docs = add_conflicting_columns(create_documents_df(spark, rows))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        result = near_duplicates(
            docs, Similarity(threshold), proposals=proposals, block_size=block_size
        )
    assert as_multiset(result) == as_multiset(brute_force_near_dedup(rows, threshold))


def test_threshold_is_inclusive_and_null_ids_are_not_matched(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
        (None, make_text("a", 100)),
    ]
    result = near_duplicates(create_documents_df(spark, rows), Similarity(0.85))
    assert as_multiset(result.select("doc_id", "component_id", "kept")) == as_multiset(
        [(1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True), (None, None, True)]
    )


def test_shared_passage_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    def spy_on_tiles(unresolved_df):
        tiles = original_tiles(unresolved_df)
        tile_row_counts.append(tiles.filter("high > 4").count())
        return tiles

    rng = Random(0)
    original_tiles = near_dedup._tiles
    tile_row_counts = []
    passage = generate_text(rng, 90)
    rows = [(n, f"{passage} {generate_text(rng, 30)}") for n in range(600)]
    monkeypatch.setattr(near_dedup, "_tiles", spy_on_tiles)

    assert (
        near_duplicates(create_documents_df(spark, rows), block_size=8)
        .filter("NOT kept")
        .isEmpty()
    )
    assert tile_row_counts == [0]


def test_parity_bitmaps_give_tight_lower_bound_on_symmetric_difference():
    rng = Random(0)
    base_words = generate_text(rng, 300).split()
    texts = [
        replace_random_words(rng, " ".join(base_words[: rng.randint(230, 300)]), 3)
        for _ in range(40)
    ]
    left, right = np.triu_indices(len(texts), 1)
    exact_sizes = np.array(
        [
            len(get_shingles(texts[a]) ^ get_shingles(texts[b]))
            for a, b in zip(left, right)
        ]
    )

    bitmaps = ParityBitmaps(Similarity().sketch(pa.array(texts)).field("parity"))
    lower_bounds = bitmaps.least_difference(left, right)
    assert (
        np.all(lower_bounds <= exact_sizes)
        and lower_bounds.sum() > 0.9 * exact_sizes.sum()
    )


def test_oversized_leaves_are_split_at_deeper_levels():
    level_1, level_2 = 1 << 48, 1 << 40
    paths = np.array([0, level_1, 0, 0, level_2, level_1, level_1 + level_2])
    is_region_start = np.array([True, False, True, False, False, False, False])
    assert find_leaf_starts(is_region_start, paths, leaf_size=2).tolist() == [
        0,
        0,
        2,
        2,
        4,
        5,
        5,
    ]


def test_lower_threshold_requires_more_trees():
    assert [Similarity(threshold).trees for threshold in (1, 0.85, 0.8)] == [1, 19, 27]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(create_documents_df(spark, [])).collect() == []
