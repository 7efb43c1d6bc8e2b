"""Near-duplicate document detection with SimHash.

When split into ``d + 3`` blocks, two fingerprints within Hamming distance ``d`` match exactly on at
least three blocks (Manku, Jain and Das Sarma, 2007). Each combination of three blocks is a join
key, wide enough that unrelated fingerprints rarely collide, even among tens of billions.

Exact duplicates share a fingerprint and are processed once. Oversized buckets are split by the same
scheme on the bits that still vary among their members, which loses no edges. Tasks verify the
distances and return a spanning forest instead of every matching pair.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.documents import document_key
from martwright.operators.components import with_component
from martwright.operators.grouping import summarize, top_per_group, with_group_measures
from martwright.operators.joins import lookup, pair_up
from martwright.operators.reshape import union_all, unique_column_name
from martwright.workspace import materialize

HASH_SEED = 42
KEY_BLOCKS = 3
_ALL_BITS = -1
_SHINGLE_BATCH_SIZE = 1 << 15
_BUCKET = ["free_bits", "shared_bits"]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text``: the strict bitwise majority of its shingles' XXH64.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    once per occurrence. A text with fewer than ``shingle_words`` words forms a single shingle. Null
    texts and texts with no words hash to zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        fingerprints = b"".join(_simhash(value, shingle_words) for value in values)
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return simhash(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. ``bucket_size`` limits the comparisons per task and does
    not affect the result.

    Null and empty texts have fingerprint zero and are clustered like any other. Texts are never
    truncated. Rows with null or duplicate ids are clustered by their own text, and a component with
    only null ids has a null ``component_id``. Only ``doc_id`` and ``text`` are read. Empty input
    produces empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance, bucket_size)
    components = with_group_measures(
        clusters, ["group"], component_id=F.min("first.doc_id")
    )
    return lookup(fingerprints, components, "fingerprint").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 2048,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``near_duplicate_groups`` cluster, keeping all columns.

    The row with the smallest id is kept, with nulls ordered last. Duplicate rows are also reduced
    to one.
    """
    clusters = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, bucket_size
    )
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "number")
    retained_keys = materialize(
        summarize(clusters, ["group"], **{key_col: F.min("first")}).select(key_col)
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    deduplicated_docs = top_per_group(
        keyed_docs.withColumn(rank_col, tiebreaker), [key_col], [rank_col], 1, rank_col
    )
    return deduplicated_docs.join(retained_keys, key_col, "left_semi").drop(
        key_col, rank_col
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges that connect distinct fingerprints as the full set of matching pairs would."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must lie between 0 and 63 bits.")

    @F.arrow_udf("array<long>")
    def split_masks(masks: pa.Array) -> pa.Array:
        unique_masks, inverse = np.unique(masks, return_inverse=True)
        return pa.array(
            [_split_mask(mask, max_distance) for mask in unique_masks]
        ).take(inverse)

    # A bucket with at most max_distance varying bits cannot be split and does not need to be.
    is_oversized = F.col("n_members") > max(bucket_size, 2.0**max_distance)
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    members = _assign_buckets(
        fingerprints, F.lit(np.array(_split_mask(_ALL_BITS, max_distance)))
    )
    final_members = []
    while True:
        bucket_stats = summarize(
            members, _BUCKET, n_members=F.count("*"), varying_bits=varying_bits
        )
        members = materialize(
            pair_up(members, bucket_stats.where(F.col("n_members") > 1), _BUCKET)
        )
        final_members.append(members.where(~is_oversized))
        if members.where(is_oversized).isEmpty():
            break
        rebucketed = _assign_buckets(
            members.where(is_oversized), split_masks("varying_bits")
        )
        members = materialize(rebucketed.distinct())

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                _build_spanning_forest(batch["members"], max_distance), ["one", "other"]
            )

    buckets = summarize(
        union_all(final_members), _BUCKET, members=F.collect_set("fingerprint")
    )
    return buckets.select("members").mapInArrow(
        verify_candidates, "one long, other long"
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    shingles = map(b" ".join, zip(*[words[offset:] for offset in range(width)]))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash = fingerprint(F.col("text"), shingle_words)
    return materialize(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each distinct fingerprint with its smallest key (``first``) and cluster (``group``)."""
    distinct_fingerprints = materialize(
        summarize(fingerprints, ["fingerprint"], first=F.min("key"))
    )
    edges = find_near_duplicate_edges(distinct_fingerprints, max_distance, bucket_size)
    return with_component(distinct_fingerprints, "fingerprint", edges, "group")


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """Emit one row per fingerprint and ``free_bits`` mask, with the other bits as ``shared_bits``."""
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("free_bits"))
    shared_bits = F.col("fingerprint").bitwiseAND(F.bitwise_not("free_bits"))
    return exploded.withColumn("shared_bits", shared_bits)


def _split_mask(mask: int, max_distance: int) -> list[int]:
    """Split ``mask`` into blocks and return each union of ``max_distance`` blocks as a signed long."""
    bits = np.int64(1) << np.arange(64)
    bits = bits[bits & mask != 0]
    blocks = np.array_split(bits, min(len(bits), max_distance + KEY_BLOCKS))
    return [
        sum(block_masks)
        for block_masks in combinations([int(b.sum()) for b in blocks], max_distance)
    ]


def _build_spanning_forest(
    buckets: pa.ListArray, max_distance: int
) -> list[np.ndarray]:
    """Match pairs within each bucket and link every fingerprint to the smallest in its component."""
    fingerprints = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(fingerprints))
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < bucket_end[left]]
        distances = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        )
        matches = left[distances <= max_distance]
        roots = _union_components(roots, node_ids[matches], node_ids[matches + offset])
    has_parent = nodes != nodes[roots]
    return [nodes[has_parent], nodes[roots][has_parent]]


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union each ``src``/``dst`` pair and return every node's root, the smallest in its component."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
