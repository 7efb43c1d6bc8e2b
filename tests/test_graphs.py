"""Test the operators that avoid all-pairs comparison against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.operators.baskets import find_cooccurrence_edges, find_cooccurring_pairs
from martwright.operators.components import with_component
from martwright.operators.itemsets import frequent_itemsets
from martwright.operators.nearest import with_nearest
from martwright.operators.typos import find_single_edit_edges
from martwright.plans.quality import places
from tests.support import (
    assert_same_rows,
    make_df,
    sum_plan_metric,
    collect_sorted,
    write_raw_tables,
)


def reference_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([roots[src], roots[dst]])
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(100), 100)))
    edges += [(199, node) for node in range(100, 199)] + [(250, 250)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    components_df = with_component(
        spark.range(300), "id", make_df(spark, "a long, b long", edges), "root"
    )
    assert dict(collect_sorted(components_df)) == reference_connected_components(
        range(300), edges
    )


@pytest.fixture
def baskets() -> dict[int, set[int]]:
    """Return baskets of varying sizes, with a hot item, one very large basket and duplicates."""
    rng = random.Random(2)
    basket_items = [
        set(rng.sample(range(1, 150), rng.randint(1, 9))) for _ in range(70)
    ]
    basket_items = [
        items | {0} if rng.random() < 0.4 else items for items in basket_items
    ]
    return dict(enumerate([*basket_items, set(range(60)), *[set(range(140, 160))] * 3]))


def members(spark, baskets):
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    return make_df(spark, "basket int, item int", rows)


def count_frequent_pairs(baskets) -> dict:
    counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    return {pair: count for pair, count in counts.items() if count >= 2}


@pytest.mark.parametrize("small_basket", [1, 5, 100])
def test_cooccurring_pairs_are_exact_for_any_basket_size_threshold(
    spark, baskets, small_basket
):
    actual = collect_sorted(
        find_cooccurring_pairs(members(spark, baskets), small_basket)
    )
    assert actual == sorted(
        (*pair, count) for pair, count in count_frequent_pairs(baskets).items()
    )


@pytest.mark.parametrize("small_basket", [1, 5, 100])
def test_cooccurrence_edges_yield_same_components_as_frequent_pairs(
    spark, baskets, small_basket
):
    edges = collect_sorted(
        find_cooccurrence_edges(members(spark, baskets), small_basket)
    )
    assert reference_connected_components(
        range(160), edges
    ) == reference_connected_components(range(160), count_frequent_pairs(baskets))


@pytest.mark.parametrize("min_baskets", [1, 6, 1000])
def test_frequent_itemsets_match_brute_force(large_spark, min_baskets):
    rng = random.Random(3)
    basket_items = [{0, *rng.sample(range(12), rng.randint(1, 5))} for _ in range(80)]
    basket_items += [{3, 4, 5, 6}] * 40
    counts = Counter(
        subset
        for items in basket_items
        for n in range(1, 7)
        for subset in combinations(sorted(items), n)
    )
    itemsets_df = frequent_itemsets(
        members(large_spark, dict(enumerate(basket_items))), min_baskets
    )
    assert collect_sorted(itemsets_df) == sorted(
        (list(s), n) for s, n in counts.items() if n >= min_baskets
    )


def test_frequent_itemsets_prune_rare_items_in_large_basket(spark):
    large_df = spark.range(200_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("item")
    )
    small_df = make_df(spark, "basket int, item long", [(1, 7), (1, 8)])
    assert collect_sorted(frequent_itemsets(large_df.union(small_df), 2)) == [
        ([7], 2),
        ([7, 8], 2),
        ([8], 2),
    ]


def test_large_basket_does_not_cause_quadratic_blowup(spark):
    large_df = spark.range(200_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("item")
    )
    small_df = make_df(spark, "basket int, item long", [(1, 7), (1, 8)])
    assert collect_sorted(find_cooccurring_pairs(large_df.union(small_df))) == [
        (7, 8, 2)
    ]


def test_identical_large_baskets_yield_at_most_one_edge_per_item(spark):
    baskets_df = (
        spark.range(50_000)
        .select(F.explode(F.lit([0, 1])), "id")
        .toDF("basket", "item")
    )
    assert find_cooccurrence_edges(baskets_df).count() <= 50_000


def within_one_edit(left: str, right: str) -> bool:
    left, right = sorted([left, right], key=len)
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right, strict=True)) <= 1
    return any(
        right[:index] + right[index + 1 :] == left for index in range(len(right))
    )


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    rng = random.Random(3)
    texts = [
        (rng.randrange(12), "".join(rng.choices("ab😀ж", k=n % 5))) for n in range(150)
    ]
    texts += [(99, "ab"), (99, "ba")]
    expected_edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(texts), 2)
        if left[0] == right[0] and within_one_edit(left[1], right[1])
    ]
    df = make_df(
        spark, "id int, block int, text string", [(n, *t) for n, t in enumerate(texts)]
    )
    edges = collect_sorted(find_single_edit_edges(df, ["block"], "text", "id"))
    assert reference_connected_components(
        range(len(texts)), edges
    ) == reference_connected_components(range(len(texts)), expected_edges)


def test_single_edit_edges_match_long_strings_differing_in_last_character(spark):
    prefix = "".join(random.Random(4).choices("abcé", k=25_000))
    rows = [(1, 0, prefix + "x"), (2, 0, prefix + "y"), (3, 0, prefix + "zz")]
    edges_df = find_single_edit_edges(
        make_df(spark, "id int, block int, text string", rows), ["block"], "text", "id"
    )
    assert {
        frozenset(edge) for edge in collect_sorted(edges_df) if len(set(edge)) > 1
    } == {frozenset([1, 2])}
    assert sum_plan_metric(edges_df, "Exchange", "dataSize") < 50 << 20


def test_normalizes_non_ascii_city_names(spark, tmp_path):
    expected = {
        "İZMİR": "izmir",
        " Йошкар\t\r\nОла ": "иошкар ола",
        "\ud55c": "\u1112\u1161\u11ab",
        "no\u00a0break": "no\u00a0break",
    }
    sellers = [{"seller_state": "AA", "seller_city": city} for city in expected]
    spellings_df = places.city_spellings(
        spark, write_raw_tables(tmp_path, raw_sellers=sellers)
    )
    assert dict(collect_sorted(spellings_df, "city", "folded_city")) == expected


def great_circle_km(point_a, point_b) -> float:
    (lat_a, lng_a), (lat_b, lng_b) = np.radians(point_a), np.radians(point_b)
    lng_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lng_b - lng_a) / 2) ** 2
    return float(
        2
        * 6371
        * np.arcsin(np.sqrt(min(1, np.sin((lat_b - lat_a) / 2) ** 2 + lng_term)))
    )


def test_nearest_site_in_dense_clusters_at_poles_and_across_antimeridian(spark):
    rng = random.Random(4)

    def make_points(count):
        cluster = [(rng.gauss(-23, 0.05), rng.gauss(-46, 0.05)) for _ in range(count)]
        return cluster + [
            (rng.uniform(-90, 20), rng.uniform(-180, 180)) for _ in range(count // 9)
        ]

    sites = [*make_points(400), (10.0, 179.99), (10.0, 179.99), (-89.99, 0.0)]
    points = [
        *make_points(200),
        (10.0, -179.99),
        (90.0, 0.0),
        (-89.99, 180.0),
        (23.0, 134.0),
        sites[0],
    ]
    expected = []
    for point in points:
        distance, site_id = min(
            (great_circle_km(point, site), n) for n, site in enumerate(sites)
        )
        expected.append((*point, site_id, distance))

    sites_df = make_df(
        spark,
        "site int, lat double, lng double",
        [(n, *s) for n, s in enumerate(sites)],
    )
    actual = collect_sorted(
        with_nearest(
            make_df(spark, "lat double, lng double", points), sites_df, "site", 8
        )
    )
    assert_same_rows(actual, expected)
    assert (*sites[0], 0, 0.0) in actual
