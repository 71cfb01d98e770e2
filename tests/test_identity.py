"""Tests for transitive ID clustering and fuzzy name matching, validated against brute force."""

from itertools import combinations, product
from random import Random

import pytest

from smeltery.operators.graph import group_by_shared_tokens
from smeltery.operators.lookalikes import find_fuzzy_match_pairs
from smeltery.plans.customers import identity_clusters
from tests.helpers import as_multiset, create_df


def build_chain_edges(ids):
    return [
        (node_id, f"link {n}")
        for n in range(len(ids) - 1)
        for node_id in ids[n : n + 2]
    ]


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    return min(
        edit_distance(left[1:], right[1:]) + (left[0] != right[0]),
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_forms_one_connected_component(spark, shuffled):
    ids = Random(5).sample(range(700), 700) if shuffled else list(range(700))
    components = group_by_shared_tokens(
        create_df(spark, "id bigint, token string", build_chain_edges(ids)),
        "id",
        "token",
    )
    assert as_multiset(components.table("id")) == as_multiset(
        (node_id, 0) for node_id in range(1, 700)
    )


def test_clusters_link_by_customer_number_and_ignore_blanks(spark, join_strategy):
    records = [
        *build_chain_edges([9, 4, 8, 3]),
        *(
            (customer_id, "shared " if customer_id % 2 else "SHARED")
            for customer_id in range(100, 140)
        ),
        *product([20, 21], [None, "", "  "]),
        (None, "link 0"),
    ]
    expected = [
        *((customer_id, 3, 4) for customer_id in (9, 4, 8, 3)),
        *((customer_id, 100, 40) for customer_id in range(100, 140)),
        (20, 20, 1),
        (21, 21, 1),
    ]
    clusters_df = identity_clusters(
        create_df(spark, "cst_id bigint, cst_key string", records * 2)
    )
    assert as_multiset(clusters_df) == as_multiset(expected)


def test_fuzzy_pairs_within_one_edit_match_brute_force(spark, join_strategy):
    words = [
        "".join(letters)
        for size in range(4)
        for letters in product("a*😀", repeat=size)
    ]
    people = [("big", word) for word in [*words, "a", "a", None]]
    people += [
        ("small", "a"),
        ("small", "aa"),
        ("alone", "a"),
        (None, "a"),
        (None, "a"),
    ]
    records = [(key, *person) for key, person in enumerate(people)]

    expected = [
        (key_a, key_b, edit_distance(text_a, text_b))
        for (key_a, block_a, text_a), (key_b, block_b, text_b) in combinations(
            records, 2
        )
        if block_a == block_b and None not in (block_a, text_a, text_b)
        if edit_distance(text_a, text_b) <= 1
    ]
    people_df = create_df(spark, "id bigint, family string, name string", records * 2)
    assert as_multiset(
        find_fuzzy_match_pairs(people_df, "id", ["family"], "name")
    ) == as_multiset(expected)
