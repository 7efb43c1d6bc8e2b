"""Approximate nearest neighbour search by inner product, using learned partitions.

Each vector is assigned to its most probable partition (see ``partition_model``). A query probes its
most probable partitions and ranks their vectors exactly. The probe count is tuned to the smallest
value at which sample queries reach the target recall against brute-force search.

Partitioning has two levels, so a larger table gets more partitions rather than larger ones. Coarse
regions are learned from one sample, and each large region is subdivided in its own task.

Partitions are split into shards and queries into blocks by hashing their ids. Each task therefore
multiplies two matrices of bounded size, even if one vector makes up a third of the table.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm import arrays
from martwright.llm.partition_model import Router, train_classifier
from martwright.operators.grouping import keep_first, top_per_group
from martwright.workspace import materialize

SAMPLE_PER_PARTITION = 128
_SCORE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``vectors`` (vec_id, embedding, partition), their ``router`` and partition sizes."""

    vectors: DataFrame
    router: Router
    sizes: np.ndarray


def nearest_neighbours(
    embeddings: DataFrame, is_query: Column, k: int = 20, target_recall: float = 0.95
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each ``vec_id`` that satisfies ``is_query``.

    Returns ``query_id``, one-based ``rank``, ``vec_id`` and ``score``, the inner product summed in
    component order in double precision. Self-matches are excluded and ties go to the smaller id. A
    query returns fewer than ``k`` rows only if there are not enough vectors. See ``build_index``
    for which rows are excluded.
    """
    index = build_index(embeddings)
    queries = index.vectors.where(is_query)
    n_probes = 1 + int(
        np.searchsorted(recall_by_probes(index, queries, k), target_recall)
    )
    return search(index, queries, k, n_probes)


def build_index(
    embeddings: DataFrame,
    sample_size: int = 16_384,
    seed: int = 0,
    partition_rows: int = 2048,
) -> VectorIndex:
    """Index every valid ``embedding``, training each classifier on at most ``sample_size`` rows.

    Creates one region per ``SAMPLE_PER_PARTITION`` distinct sampled vectors. Each region gets one
    partition per ``partition_rows`` vectors, capped by applying the same rule to its own sample.
    The defaults allow 16,384 partitions in total, beyond which partitions grow in size instead.

    Rows are excluded if the id or vector is null, or if the vector is zero, has a null or
    non-finite component, or does not have the most common dimension. Duplicate ids keep the
    smallest vector. Other columns are ignored, and an empty table produces an empty index.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    valid = embeddings.select("vec_id", "embedding").dropna()
    valid = valid.where(is_finite & F.exists(vector, lambda x: x != 0))
    length_counts = valid.groupBy(F.size(vector).alias("length")).count()
    length, _ = length_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    vectors = materialize(
        keep_first(valid.where(F.size(vector) == length), ["vec_id"], vector)
    )

    # Sample the ids first so that only the selected vectors are collected.
    ids = (
        vectors.select("vec_id")
        .orderBy(F.xxhash64("vec_id", F.lit(seed)))
        .limit(sample_size)
    )
    sample = (
        vectors.join(F.broadcast(ids), "vec_id").toArrow()["embedding"].combine_chunks()
    )
    sample = np.unique(_to_matrix(sample, length), axis=0)
    coarse = train_classifier(sample, max(1, len(sample) // SAMPLE_PER_PARTITION), seed)

    regions = _index_vectors(vectors, Router.of(coarse, {}))
    if regions.sizes.max() <= partition_rows:
        return regions
    return _index_vectors(
        vectors,
        Router.of(
            coarse, _fit_region_classifiers(regions, sample_size, seed, partition_rows)
        ),
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probes: int,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top ``k`` vectors from each query's ``n_probes`` most probable partitions.

    Each query must have a valid ``embedding`` and a unique ``vec_id``, which is excluded from its
    results. More partitions are probed if these contain fewer than ``k`` other vectors.
    ``block_rows`` sets the size of shards and query blocks and does not affect the result.
    """
    partitions = _select_probe_partitions(index.router, n_probes, index.sizes, k + 1)
    probes = materialize(
        queries.select("vec_id", "embedding", partitions.alias("partitions"))
    )
    probes = probes.select(
        "vec_id", "embedding", F.explode("partitions").alias("partition")
    )
    probe_counts = _rows_per_partition(probes, index.router)

    def salt_and_group(
        df: DataFrame,
        salt_col: str,
        n_own: np.ndarray,
        replica_col: str,
        n_other: np.ndarray,
    ):
        n_own, n_other = (
            F.lit(n // block_rows + 1)[F.col("partition")] for n in (n_own, n_other)
        )
        salted = df.withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), n_own))
        salted = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), n_other - 1))
        )
        return salted.groupBy("partition", "shard", "block")

    query_groups = salt_and_group(probes, "block", probe_counts, "shard", index.sizes)
    vector_groups = salt_and_group(
        index.vectors, "shard", index.sizes, "block", probe_counts
    )
    rerank = partial(_rerank, k=k, length=index.router.n_components)
    candidates = query_groups.cogroup(vector_groups).applyInArrow(
        lambda block, shard: rerank(block, shard),
        "query_id long, vec_id long, score double",
    )
    ranked = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, n_trials: int = 256
) -> np.ndarray:
    """Estimate recall@k for 1, 2, ... probes from a sample of ``n_trials`` queries.

    Ground truth comes from a brute-force search over all indexed vectors.
    """
    n_partitions = index.router.n_partitions
    sample_queries = materialize(queries.orderBy(F.xxhash64("vec_id")).limit(n_trials))
    ground_truth = search(index, sample_queries, k, n_partitions).select(
        "query_id", "vec_id"
    )
    routes = sample_queries.select(
        F.col("vec_id").alias("query_id"),
        _select_probe_partitions(index.router, n_partitions).alias("route"),
    )
    # These have at most n_trials * k and n_trials rows, so both are safe to broadcast.
    neighbours = index.vectors.join(F.broadcast(ground_truth), "vec_id").join(
        F.broadcast(routes), "query_id"
    )
    min_probes = (
        neighbours.select(F.array_position("route", F.col("partition")))
        .toArrow()[0]
        .to_numpy()
    )
    if not len(min_probes):
        return np.ones(n_partitions)
    return np.cumsum(np.bincount(min_probes - 1, minlength=n_partitions)) / len(
        min_probes
    )


def _index_vectors(vectors: DataFrame, router: Router) -> VectorIndex:
    @F.arrow_udf("int")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.homes(_to_matrix(embeddings, router.n_components)))

    assigned = materialize(
        vectors.withColumn("partition", assign_partition("embedding"))
    )
    return VectorIndex(assigned, router, _rows_per_partition(assigned, router))


def _rows_per_partition(df: DataFrame, router: Router) -> np.ndarray:
    counts = np.zeros(router.n_partitions, np.int64)
    for partition, count in df.groupBy("partition").count().collect():
        counts[partition] = count
    return counts


def _fit_region_classifiers(
    regions: VectorIndex, sample_size: int, seed: int, partition_rows: int
) -> dict[int, np.ndarray]:
    """Train a classifier on a sample of each region with more than ``partition_rows`` vectors."""
    sizes = regions.sizes
    length = regions.router.n_components

    def fit_region(region_rows: pa.Table) -> pa.Table:
        region = region_rows["partition"][0].as_py()
        sample = region_rows.sort_by("draw")[:sample_size]["embedding"].combine_chunks()
        sample = np.unique(_to_matrix(sample, length), axis=0)
        target_partitions = math.ceil(sizes[region] / partition_rows)
        n_partitions = max(
            1, min(target_partitions, len(sample) // SAMPLE_PER_PARTITION)
        )
        weights = train_classifier(sample, n_partitions, seed)
        return pa.table({"region": [region], "weights": [weights.ravel()]})

    # Sample before the shuffle so each task receives about sample_size rows regardless of skew.
    size = F.lit(sizes)[F.col("partition")]
    sampled = regions.vectors.withColumn("draw", F.xxhash64("vec_id", F.lit(seed)))
    sampled = sampled.where(
        (size > partition_rows) & (F.pmod("draw", size) < sample_size)
    )
    classifiers = sampled.groupBy("partition").applyInArrow(
        fit_region, "region long, weights array<double>"
    )
    return {
        region.as_py(): weights.values.to_numpy().reshape(length + 1, -1)
        for region, weights in zip(*classifiers.toArrow().columns)
    }


def _to_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, length)


def _select_probe_partitions(
    router: Router, n_probes: int, sizes: np.ndarray | None = None, min_vectors: int = 0
) -> Column:
    """Select the top ``n_probes`` partitions per ``embedding``, or more to reach ``min_vectors``."""

    def route_batch(vectors: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_matrix(vectors, router.n_components))
        probe_mask = np.broadcast_to(
            np.arange(router.n_partitions) < n_probes, ranking.shape
        )
        if sizes is not None:
            probe_mask = probe_mask | (
                sizes[ranking].cumsum(axis=1) - sizes[ranking] < min_vectors
            )
        return arrays.build_list_array(
            ranking[probe_mask], np.nonzero(probe_mask)[0], len(vectors)
        )

    @F.arrow_udf("array<int>")
    def route(vectors: pa.Array) -> pa.Array:
        batch_size = max(1, _SCORE_BATCH_SIZE // router.n_partitions)
        starts = range(0, len(vectors), batch_size)
        return pa.concat_arrays(
            [route_batch(vectors[i : i + batch_size]) for i in starts]
        )

    return route("embedding")


def _rerank(block: pa.Table, shard: pa.Table, k: int, length: int) -> pa.Table:
    """Return the ``k`` nearest vectors in ``shard`` for each query in ``block``."""
    query_ids, ids = (
        table["vec_id"].to_numpy().astype(np.int64) for table in (block, shard)
    )
    queries, vectors = (
        _to_matrix(table["embedding"].combine_chunks(), length)
        for table in (block, shard)
    )
    results = [(query_ids[:0], ids[:0], np.empty(0))]
    batch_size = max(1, _SCORE_BATCH_SIZE // max(len(ids), 1))
    for i in range(0, len(queries) if len(ids) else 0, batch_size):
        batch_ids = query_ids[i : i + batch_size]
        batch = queries[i : i + batch_size]
        query_idx, candidate_idx = _select_top_k_candidates(
            batch, vectors, batch_ids[:, None] != ids, k
        )
        # Sum in component order, since a matrix product may round identical vectors differently.
        scores = np.zeros(len(query_idx))
        for component in range(length):
            scores += (
                batch[:, component][query_idx] * vectors[:, component][candidate_idx]
            )
        order = np.lexsort((ids[candidate_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append(
            (batch_ids[query_idx[top_k]], ids[candidate_idx[top_k]], scores[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _select_top_k_candidates(
    queries: np.ndarray, vectors: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the index pairs in ``mask`` that are in a query's top ``k``, up to rounding error."""
    scores = np.where(mask, queries @ vectors.T, -np.inf)
    kth = max(len(vectors) - k, 0)
    error_bound = (
        np.abs(queries) @ np.abs(vectors).max(axis=0) * queries.shape[1] * 2.0**-50
    )
    return np.nonzero(
        mask & ~(scores < (np.partition(scores, kth)[:, kth] - error_bound)[:, None])
    )
