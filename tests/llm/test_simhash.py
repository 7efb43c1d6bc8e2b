"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random

import numpy as np
import pytest
import xxhash

from martwright.llm import jobs
from martwright.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    assert_columns_pass_through,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)
from tests.support import make_df, sort_rows, collect_sorted, sample_data_dir


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return int(np.uint64(value).astype(np.int64))


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def reference_simhash_dedup(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = reference_connected_components(
        distinct, find_near_duplicate_pairs(distinct, 2)
    )
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_id is not None and other_value in components[value]
        ]
        yield doc_id, value, min(ids, default=None)


@pytest.mark.parametrize("distance, bucket_size", [(2, 2048), (2, 5), (3, 40), (0, 1)])
def test_connected_components_match_all_pairs_comparison(spark, distance, bucket_size):
    rng = random.Random(3)
    fingerprints = {0, 2**63, 2**64 - 1}
    for bits in (range(64), range(52, 64), range(0, 64, 4)):
        value = rng.getrandbits(64)
        for _ in range(250):
            value ^= sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 4)))
            fingerprints.add(value)
    fingerprints_df = make_df(
        spark, "fingerprint long", [(to_signed_int64(value),) for value in fingerprints]
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_near_duplicate_edges(
            fingerprints_df, distance, bucket_size
        ).collect()
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_matches_reference_on_edge_cases_and_near_duplicates(large_spark):
    text = generate_text(1, 900)
    rows = [(n, f"{text} edit {n}") for n in range(30)] + make_edge_case_rows(
        "Two WORDS"
    )
    rows += [
        (40, "two\x0bwords"),
        (41, "É"),
        (42, "é"),
        (43, "la " * 70_000),
        (44, "La la la"),
    ]
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in reference_simhash_dedup(rows)
    ]
    assert collect_sorted(
        near_duplicate_groups(documents(large_spark, rows))
    ) == sort_rows(expected)


def test_keeps_one_row_per_near_duplicate_group(spark):
    docs = documents(
        spark,
        [
            (5, generate_text(1, 3000)),
            (4, generate_text(1, 3001)),
            *make_edge_case_rows("a b c"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(
        [
            (4, generate_text(1, 3001)),
            (900, None),
            (903, "a b c"),
            (903, "other"),
            (None, "a b c 🙂"),
        ]
    )
    assert deduplicated_df.columns == docs.columns
    assert_columns_pass_through(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_job_matches_reference_on_sample_data(spark):
    reference_rows = reference_simhash_dedup(
        load_sample_rows("documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_rows
    ]
    assert collect_sorted(
        jobs.simhash_near_dedup(spark, sample_data_dir("sf0.01"))
    ) == sort_rows(expected)
