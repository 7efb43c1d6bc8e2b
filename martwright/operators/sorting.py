"""Global sorting with reduced shuffle size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

# Buffer size at which a task compresses and flushes its rows.
_GATHERED_BYTES = 32 << 20


def sort_by_integer_key(
    df: DataFrame, key: str, rows_per_part: int = 100_000
) -> DataFrame:
    """Sort ``df`` by the integer column ``key``, ascending with nulls first, like ``orderBy``.

    ``orderBy`` shuffles individual rows with a codec that cannot compress non-repetitive strings
    such as ids. This instead shuffles each key range as Zstandard-compressed Arrow batches.

    Range boundaries are computed eagerly. Each range has about ``rows_per_part`` rows, or more if
    the number of ranges would exceed the number of shuffle partitions.
    """
    # Column names may contain arbitrary characters, so use positional names during the sort.
    renamed = df.toDF(*[f"column_{index}" for index in range(len(df.columns))])
    key = renamed.columns[df.columns.index(key)]
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        1, min(max_partitions, math.ceil(renamed.count() / rows_per_part))
    )
    probabilities = [index / n_partitions for index in range(1, n_partitions)]
    boundaries = (
        renamed.approxQuantile(key, probabilities, 0.05 / n_partitions)
        if probabilities
        else []
    )

    def compress_by_partition(table: pa.Table) -> Batches:
        keys = np.nan_to_num(table[key].to_numpy().astype(float), nan=-np.inf)
        partition_ids = np.searchsorted(boundaries, keys).astype(np.int32)
        sort_indices = np.argsort(partition_ids, kind="stable")
        table = table.take(sort_indices)
        runs = np.unique(
            partition_ids[sort_indices], return_index=True, return_counts=True
        )
        for partition_id, start, size in zip(*runs, strict=True):
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                writer.write_table(table.slice(start, size))
            yield pa.record_batch(
                {"part": [partition_id], "bundle": [sink.getvalue().to_pybytes()]}
            )

    def serialize_batches(batches: Batches) -> Batches:
        buffer, n_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            n_bytes += batch.nbytes
            if n_bytes >= _GATHERED_BYTES:
                yield from compress_by_partition(pa.Table.from_batches(buffer))
                buffer, n_bytes = [], 0
        if buffer:
            yield from compress_by_partition(pa.Table.from_batches(buffer))

    def deserialize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for payload in batch["bundle"]:
                yield from pa.ipc.open_stream(payload.as_buffer())

    shuffled = renamed.mapInArrow(
        serialize_batches, "part int, bundle binary"
    ).repartitionById(n_partitions, "part")
    return (
        shuffled.mapInArrow(deserialize_batches, renamed.schema)
        .sortWithinPartitions(key)
        .toDF(*df.columns)
    )
