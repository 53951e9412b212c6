"""Test that similarity joins exactly match a brute-force pairwise comparison."""

import random
from itertools import combinations, product

import pytest

from lakedeps.operators import similarity
from tests.comparison import assert_same_rows, collect_sorted
from tests.odd_lake import make_df


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


@pytest.mark.parametrize("crowd", [0, 3, 1_000])
def test_edit_distance_join_matches_brute_force_with_and_without_hot_signatures(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(similarity, "_CROWD", crowd)
    rng = random.Random(crowd)

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(name) + 1)
            name = (
                name[:position]
                + rng.choice(["", "a", "é", "🚚"])
                + name[position + rng.randrange(2) :]
            )
        return name

    base_names = ["", "ab", "gold.", "gold.aaaaaaa", "silver.customer_address"]
    queries, names = (
        {add_typos(base_name) for base_name in base_names for _ in range(40)}
        for _ in range(2)
    )
    pairs = [
        (query, name, edit_distance(query, name))
        for query, name in product(queries, names)
    ]
    matches_df = similarity.edit_distance_join(
        *(make_df(spark, "text STRING", zip(texts)) for texts in (queries, names))
    )
    assert collect_sorted(matches_df) == sorted(pair for pair in pairs if pair[2] <= 2)


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_jaccard_self_join_matches_brute_force_across_set_sizes(spark, threshold):
    rng = random.Random(6)
    sets = {"a": set(range(15)), "b": set(range(3, 15))}
    for size, variant in product([1, 2, 8, 15, 95, 110, 140], range(12)):
        sampled_items = rng.sample(range(size), size - rng.randrange(size // 5 + 1))
        sets[f"{size}-{variant}"] = {
            *sampled_items,
            *(-rng.randrange(1, 500) for _ in range(rng.randrange(3))),
        }
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    sets_df = spark.createDataFrame(
        [(key, list(map(str, items))) for key, items in sets.items()], ["id", "items"]
    )
    expected = [pair for pair in pairs if pair[2] >= threshold]
    assert_same_rows(
        collect_sorted(similarity.jaccard_self_join(sets_df, threshold)), expected
    )


def test_jaccard_self_join_avoids_all_pairs_comparison_of_100k_overlapping_sets(spark):
    items_expr = "concat(transform(sequence(1, 10), n -> 'common' || n), array('a' || id, 'b' || greatest(id, 1))) AS items"
    assert collect_sorted(
        similarity.jaccard_self_join(
            spark.range(100_000).selectExpr("id", items_expr), 0.8
        )
    ) == [(0, 1, 11 / 13)]
