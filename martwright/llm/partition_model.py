"""Learned vector space partitioning from a bounded sample (based on Dong et al., 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax
classifier is then trained to predict the partitions of a point's neighbours, which generalizes the
partitioning to all vectors. The same two steps split the space into regions, and each large region
into partitions.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from martwright.llm import arrays
from martwright.llm.ordinal import minimize

GRAPH_DEGREE = 10
_ROW_BATCH_SIZE = 256
_SMOOTHING_PASSES = 40
_EXCHANGE_PASSES = 20
_WEIGHT_DECAY = 1e-2


@dataclass(frozen=True)
class Router:
    """Two-level linear classifier that routes normalized vectors to a region, then a partition.

    ``coarse`` has one column per region and ``fine`` one per partition. The last row of each is the
    bias. Region ``i`` contains the partitions ``offsets[i]:offsets[i + 1]``.
    """

    coarse: np.ndarray
    fine: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, coarse: np.ndarray, fine_by_region: Mapping[int, np.ndarray]
    ) -> "Router":
        """Build a router. Regions missing from ``fine_by_region`` get a single partition."""
        default_weights = np.zeros((len(coarse), 1))
        fine = [
            fine_by_region.get(region, default_weights)
            for region in range(coarse.shape[1])
        ]
        return cls(
            coarse,
            np.hstack(fine),
            arrays.lengths_to_offsets([weights.shape[1] for weights in fine]),
        )

    @property
    def n_components(self) -> int:
        return len(self.coarse) - 1

    @property
    def n_partitions(self) -> int:
        return self.fine.shape[1]

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable partition within its most probable region."""
        features = _build_features(vectors)
        regions = np.argmax(features @ self.coarse, axis=1)
        partition_ids = np.empty(len(vectors), np.int32)
        for region in np.unique(regions):
            (start, end), in_region = (
                self.offsets[region : region + 2],
                regions == region,
            )
            partition_ids[in_region] = start + np.argmax(
                features[in_region] @ self.fine[:, start:end], axis=1
            )
        return partition_ids

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank the partitions for each vector by P(region) * P(partition | region), descending."""
        features = _build_features(vectors)
        logits = features @ self.fine
        region_shifts = features @ self.coarse - np.logaddexp.reduceat(
            logits, self.offsets[:-1], axis=1
        )
        logits += np.repeat(region_shifts, np.diff(self.offsets), axis=1)
        return np.argsort(-logits, axis=1, kind="stable").astype(np.int32)


def train_classifier(
    sample: np.ndarray, n_partitions: int, seed: int = 0
) -> np.ndarray:
    """Partition the k-NN graph of a ``sample`` of distinct vectors and fit softmax weights to it."""
    features = _build_features(sample)
    shape = (features.shape[1], n_partitions)
    if n_partitions == 1:
        return np.zeros(shape)
    neighbours = build_knn_graph(sample, min(GRAPH_DEGREE, len(sample) - 1))
    partition_ids = partition_graph(
        neighbours, n_partitions, np.random.default_rng(seed)
    )
    # Soft labels: half the weight goes to the point's own partition and half to its neighbours'.
    labels = np.zeros((len(sample), n_partitions), np.float32)
    np.add.at(
        labels,
        (np.arange(len(sample))[:, None], partition_ids[neighbours]),
        0.5 / len(neighbours.T),
    )
    labels[np.arange(len(sample)), partition_ids] += 0.5
    features = features.astype(np.float32)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights.reshape(shape).astype(np.float32)
        logits -= logits.max(axis=1, keepdims=True)
        exp_logits = np.exp(logits)
        normalizers = exp_logits.sum(axis=1, keepdims=True)
        loss = np.sum(labels * (np.log(normalizers) - logits), dtype=np.float64)
        gradient = (features.T @ (exp_logits / normalizers - labels)).ravel()
        return (
            loss + _WEIGHT_DECAY * weights @ weights / 2,
            gradient + _WEIGHT_DECAY * weights,
        )

    return minimize(loss_and_gradient, np.zeros(shape).ravel(), 1e-4).reshape(shape)


def build_knn_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return each vector's top ``degree`` neighbour indices by inner product, excluding itself."""
    vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
    neighbours = np.empty((len(vectors), degree), np.int64)
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        scores = vectors[start : start + _ROW_BATCH_SIZE] @ vectors.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        neighbours[start : start + _ROW_BATCH_SIZE] = np.argpartition(scores, -degree)[
            :, -degree:
        ]
    return neighbours


def partition_graph(
    neighbours: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to partitions of equal size (up to rounding) by recursive bisection."""
    partition_ids = np.zeros(len(neighbours), np.int64)

    def partition_subgraph(
        nodes: np.ndarray, edges: np.ndarray, first_id: int, count: int
    ) -> None:
        if count == 1:
            partition_ids[nodes] = first_id
            return
        half = count // 2
        is_left = _bisect(len(nodes), edges, len(nodes) * half // count, rng)
        for mask, child_first_id, child_count in (
            (is_left, first_id, half),
            (~is_left, first_id + half, count - half),
        ):
            internal_edges = edges[:, mask[edges].all(axis=0)]
            partition_subgraph(
                nodes[mask],
                (np.cumsum(mask) - 1)[internal_edges],
                child_first_id,
                child_count,
            )

    directed_edges = np.stack(
        [arrays.owners(np.full(*neighbours.shape)), neighbours.ravel()]
    )
    partition_subgraph(
        np.arange(len(neighbours)),
        np.hstack([directed_edges, directed_edges[::-1]]),
        0,
        n_partitions,
    )
    return partition_ids


def _bisect(
    n_nodes: int, edges: np.ndarray, n_left: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a mask of ``n_left`` nodes with a small edge cut: a spectral cut refined by swaps."""
    src, dst = edges
    degrees = np.maximum(np.bincount(src, minlength=n_nodes), 1)
    embedding = rng.standard_normal(n_nodes)
    for _ in range(_SMOOTHING_PASSES):
        embedding = embedding / 2 + np.bincount(src, embedding[dst], n_nodes) / degrees
        embedding -= embedding.mean()
    is_left = np.argsort(np.argsort(embedding)) < n_left

    for _ in range(_EXCHANGE_PASSES):
        gain = np.bincount(
            src, np.where(is_left[src] == is_left[dst], -1.0, 1.0), n_nodes
        )
        # Consider only a random half of the nodes per pass so that neighbours do not oscillate.
        candidates = np.flatnonzero(rng.random(n_nodes) < 0.5)
        candidates = candidates[np.argsort(-gain[candidates], kind="stable")]
        left = candidates[is_left[candidates]]
        right = candidates[~is_left[candidates]]
        left, right = left[: len(right)], right[: len(left)]
        should_swap = gain[left] + gain[right] > 0
        is_left[left[should_swap]], is_left[right[should_swap]] = False, True
    return is_left


def _build_features(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize and append a bias term. A query's magnitude does not affect its neighbours."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    return np.column_stack([unit_vectors, np.ones(len(vectors))])
