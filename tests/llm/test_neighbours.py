"""Tests for k-NN search against brute force, and for graph partitioning on synthetic clusters."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import jobs
from martwright.llm.neighbours import (
    build_index,
    nearest_neighbours,
    recall_by_probes,
    search,
)
from martwright.llm.partition_model import partition_graph, build_knn_graph
from tests.llm.corpora import load_sample_rows
from tests.support import make_df, sort_rows, collect_sorted, sample_data_dir

SCHEMA = "vec_id long, embedding array<double>"
QUERY_FILTER = "vec_id % 20 = 0"


def brute_force_knn(rows, k=20):
    ids, vectors = (np.array(column) for column in zip(*rows))
    for query_id, query in rows:
        if query_id % 20 == 0:
            scores = np.cumsum(vectors * query, axis=1)[:, -1]
            top_k = [
                i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
            ][:k]
            yield from (
                (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
            )


def generate_clustered_vectors(n_vectors, n_clusters):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(n_clusters, 32))
    vectors = centroids[np.arange(n_vectors) % n_clusters] + rng.normal(
        0, 0.4, (n_vectors, 32)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    neighbours = build_knn_graph(generate_clustered_vectors(1500, 30), 10)
    partition_ids = partition_graph(neighbours, 6, np.random.default_rng(0))
    assert list(np.bincount(partition_ids)) == [250] * 6
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.9


def test_clustered_vectors_reach_high_recall_with_few_probes(spark):
    index = build_index(
        make_df(
            spark, SCHEMA, enumerate(generate_clustered_vectors(6000, 40).tolist())
        ),
        2560,
    )
    assert len(index.sizes) == 20 and index.sizes.sum() == 6000
    assert recall_by_probes(index, index.vectors.where(QUERY_FILTER), 20)[1] > 0.95


def test_subpartitioning_scans_fewer_vectors_at_same_recall(spark):
    rows = list(enumerate(generate_clustered_vectors(8000, 41).tolist()))
    vectors_df = make_df(spark, SCHEMA, rows)
    exact_pairs = {(row[0], row[2]) for row in brute_force_knn(rows)}
    scan_fractions = []
    for partition_rows in (8000, 250):
        index = build_index(vectors_df, sample_size=640, partition_rows=partition_rows)
        queries = index.vectors.where(QUERY_FILTER)
        n_probes = 1 + int(np.searchsorted(recall_by_probes(index, queries, 20), 0.95))
        actual_pairs = set(
            collect_sorted(search(index, queries, 20, n_probes), "query_id", "vec_id")
        )
        assert index.sizes.sum() == len(rows) and len(
            actual_pairs & exact_pairs
        ) >= 0.9 * len(exact_pairs)
        probed_partitions = index.router.ranking(
            np.array([vector for _, vector in rows[::20]])
        )[:, :n_probes]
        scan_fractions.append(
            index.sizes[probed_partitions].sum(axis=1).mean() / len(rows)
        )
    assert scan_fractions[1] < scan_fractions[0] / 2


def test_subpartitioned_index_is_exact_and_deterministic_under_skew(spark, large_spark):
    vectors = generate_clustered_vectors(3000, 11)
    vectors[::3] = vectors[-1]
    rows = list(enumerate(vectors.tolist()))
    first_index, second_index = (
        build_index(make_df(session, SCHEMA, rows), sample_size=600, partition_rows=100)
        for session in (spark, large_spark)
    )
    assert first_index.router.n_partitions > first_index.router.coarse.shape[1]
    assert list(first_index.sizes) == list(second_index.sizes)
    result = search(
        second_index,
        second_index.vectors.where(QUERY_FILTER),
        20,
        len(second_index.sizes),
    )
    assert collect_sorted(result) == sort_rows(brute_force_knn(rows))


def test_tie_breaking_is_consistent_across_shards_and_blocks(large_spark):
    vectors = generate_clustered_vectors(600, 7) * np.arange(1, 601)[:, None]
    vectors[::3] = vectors[-1]
    rows = list(enumerate(vectors.tolist()))
    index = build_index(make_df(large_spark, SCHEMA, rows))
    result = search(
        index, index.vectors.where(QUERY_FILTER), 20, len(index.sizes), block_rows=16
    )
    assert collect_sorted(result) == sort_rows(brute_force_knn(rows))


def test_search_probes_enough_partitions_to_return_k_results(spark):
    index = build_index(
        make_df(spark, SCHEMA, enumerate(generate_clustered_vectors(520, 4).tolist()))
    )
    assert (
        search(index, index.vectors.where("vec_id = 0"), 300, n_probes=1).count() == 300
    )


def test_excludes_invalid_vectors(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [-2.0, 1.0]), (2, [1.0, 0.0]), (3, [1.0, 5.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        *zip(range(20, 999, 20), invalid_vectors),
        (None, [9.0, 9.0]),
        valid_rows[0],
        (3, [7.0, 7.0]),
    ]
    vectors_df = make_df(spark, SCHEMA, rows).withColumns(
        {"partition": F.lit("x"), "rank": F.lit("y")}
    )
    assert collect_sorted(
        nearest_neighbours(vectors_df, F.expr(QUERY_FILTER))
    ) == sort_rows(brute_force_knn(valid_rows))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_input_without_candidates_returns_no_rows(spark, rows):
    assert (
        nearest_neighbours(make_df(spark, SCHEMA, rows), F.expr(QUERY_FILTER)).collect()
        == []
    )


def test_job_meets_recall_target_on_sample_data(spark):
    result = jobs.embedding_neighbours(spark, sample_data_dir("sf0.1"))
    expected = list(
        brute_force_knn(
            load_sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1")
        )
    )
    actual = set(collect_sorted(result, "query_id", "vec_id", "score"))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert len(actual) == len(expected)
    assert (
        np.mean(
            [
                (query_id, vec_id, score) in actual
                for query_id, _, vec_id, score in expected
            ]
        )
        >= 0.9
    )
