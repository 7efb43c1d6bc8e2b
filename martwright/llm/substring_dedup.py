"""Exact deduplication of long substrings across a corpus, using blockwise suffix arrays.

Suffixes are bucketed by their anchor (minimizer): the smallest hash of any fixed-length window in
their first ``min_bytes`` bytes. Suffixes that share that prefix have the same anchor, so each
bucket can be sorted independently. Adjacent suffixes usually share an anchor too, and are shuffled
together as one piece of text.

1. Split the texts into runs of suffixes with the same anchor. A bucket whose anchor occurs only
   once cannot contain a repeat, so its text is never shuffled.
2. Deduplicate identical pieces and keep their count, so each distinct piece is sorted only once.
3. Sort the suffixes one block of buckets at a time (``suffix_sort``) and compare adjacent ones.
4. Rebucket oversized buckets with longer anchors. In the worst case, the recursion ends when the
   anchor covers the whole substring and each bucket contains a single piece.

Anchors only determine where a suffix is sorted. Repeats are detected by comparing the actual bytes.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm import arrays
from martwright.llm.arrays import TextBatch
from martwright.llm.documents import document_key, text_or_empty, join_findings
from martwright.llm.suffix_sort import mark_repeated_starts
from martwright.operators.grouping import summarize
from martwright.operators.joins import having_match, anti_join, pair_up
from martwright.workspace import materialize, releasing_shuffles

Batches = Iterator[pa.RecordBatch]

SPANS = "array<struct<start: long, end: long>>"
# Each rebucketing pass divides the number of candidate anchor positions by this factor.
_ANCHOR_REDUCTION_FACTOR = 16
_HASH_BATCH_BYTES = 1 << 15
_BLOCK_BYTES = 1 << 19
_PIECE_BATCH_SIZE = 4096


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, bucket_pieces: int = 8192
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in ``docs``.

    Texts are compared as UTF-8 bytes. Repeats may occur within one document or in different ones,
    and may overlap, but never span a document boundary. All occurrences in the original input are
    removed. ``bucket_pieces`` limits how much a task sorts at once and does not affect the result.

    Adds ``removed_spans`` (maximal byte ranges, end exclusive), ``kept_bytes`` and ``kept_text``,
    overwriting existing columns with these names. ``kept_text`` also omits any multi-byte character
    split by a span boundary.

    Every row is returned, and null texts are treated as empty. Texts are never truncated, and those
    shorter than ``min_bytes`` are unchanged. Each row is a separate document even if its id is null
    or duplicated, so duplicate rows count as repeats of each other.
    """
    if min_bytes < 1:
        raise ValueError("A repeated string needs at least one byte.")
    text_bytes = text_or_empty().cast("binary")
    texts = docs.select(
        document_key().alias("key"),
        text_bytes.alias("data"),
        F.lit(1).cast("long").alias("copies"),
    ).where(F.length("data") >= min_bytes)
    byte_span = F.struct("start", (F.col("end") + min_bytes - 1).alias("end"))
    with releasing_shuffles(docs.sparkSession):
        repeats = _find_repeated_ranges(
            texts, min_bytes, 3 * min_bytes // 4 + 1, bucket_pieces
        )
        spans = summarize(
            repeats, ["key"], spans=F.sort_array(F.collect_set(byte_span))
        )
        spans = materialize(
            spans.select("key", _merge_spans(F.col("spans")).alias("spans"))
        )

    def build_output_columns(spans: Column) -> dict[str, Column]:
        affected_text = F.when(spans.isNotNull(), text_bytes)
        return {
            "removed_spans": F.coalesce(spans, F.array().cast(SPANS)),
            "kept_bytes": F.coalesce(
                F.arrow_udf(_remove_spans_as_bytes, "binary")(affected_text, spans),
                text_bytes,
            ),
            "kept_text": F.coalesce(
                F.arrow_udf(_remove_spans_as_text, "string")(affected_text, spans),
                text_or_empty(),
            ),
        }

    return join_findings(docs, spans, build_output_columns)


def _find_repeated_ranges(
    texts: DataFrame, length: int, places: int, bucket_pieces: int
) -> DataFrame:
    """Return ranges (``key``, ``start``, ``end``) of the offsets where a repeated substring starts.

    ``texts`` has the columns ``key``, ``data`` and ``copies`` (the row's occurrence count).
    ``places`` is the number of candidate anchor positions in a substring of ``length`` bytes.
    """
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    runs = texts.mapInArrow(
        partial(_iter_anchor_runs, length=length, places=places),
        f"{key_ddl}, bucket long, start long, n_bytes long, occurrences long",
    )
    runs = materialize(runs)
    candidate_buckets = summarize(runs, ["bucket"], n=F.sum("occurrences")).where(
        F.col("n") > 1
    )
    candidate_runs = summarize(
        having_match(runs, candidate_buckets, "bucket"),
        ["key"],
        runs=F.sort_array(F.collect_set(F.struct("start", "n_bytes", "bucket"))),
    )
    pieces = texts.join(materialize(candidate_runs), "key").mapInArrow(
        _extract_pieces,
        f"{key_ddl}, copies long, start long, bucket long, piece binary, data binary",
    )
    pieces = materialize(pieces)
    distinct_pieces = materialize(
        summarize(pieces, ["bucket", "piece", "data"], copies=F.sum("copies"))
    )
    distinct_pieces = distinct_pieces.withColumnRenamed("piece", "key")

    oversized_buckets = summarize(distinct_pieces, ["bucket"], n=F.count("*")).where(
        F.col("n") > bucket_pieces
    )
    oversized_buckets = materialize(oversized_buckets)
    if places == 1 or oversized_buckets.isEmpty():
        repeats = _find_repeats_by_suffix_sort(distinct_pieces, length)
    else:
        pieces_to_rebucket = materialize(
            having_match(distinct_pieces, oversized_buckets, "bucket").drop("bucket")
        )
        repeats = _find_repeats_by_suffix_sort(
            anti_join(distinct_pieces, oversized_buckets, "bucket"), length
        ).unionByName(
            _find_repeated_ranges(
                pieces_to_rebucket,
                length,
                max(1, places // _ANCHOR_REDUCTION_FACTOR),
                bucket_pieces,
            )
        )
    occurrences = pieces.select("key", "piece", F.col("start").alias("offset"))
    repeats_with_offset = pair_up(occurrences, repeats, {"piece": "key"})
    return repeats_with_offset.select(
        "key",
        *[(F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")],
    )


def _iter_anchor_runs(batches: Batches, length: int, places: int) -> Batches:
    for batch in batches:
        row_offset = 0
        for texts in arrays.iter_text_batches(batch["data"], _BLOCK_BYTES):
            rows, anchors, starts, n_suffixes, n_anchors = _compute_anchor_runs(
                texts, length, places
            )
            source_rows = batch.select(["key", "copies"]).take(row_offset + rows)
            occurrences = n_anchors * source_rows["copies"].to_numpy()
            yield pa.record_batch(
                [
                    source_rows["key"],
                    anchors.view(np.int64),
                    starts,
                    n_suffixes + length - 1,
                    occurrences,
                ],
                ["key", "bucket", "start", "n_bytes", "occurrences"],
            )
            row_offset += len(texts)


def _compute_anchor_runs(
    texts: TextBatch, length: int, places: int
) -> tuple[np.ndarray, ...]:
    """Return each run's row index, anchor, start offset, suffix count and anchor occurrence count."""
    n_suffixes = len(texts.data) - length + 1
    anchors = np.empty(n_suffixes, np.uint64)
    is_boundary = np.zeros(n_suffixes + 1, bool)
    for start in range(0, n_suffixes, _HASH_BATCH_BYTES):
        stop = min(start + _HASH_BATCH_BYTES, n_suffixes)
        hashes = _sliding_hashes(
            texts.data[start : stop + length - 1], length - places + 1
        )
        anchors[start:stop] = _sliding_reduce(np.minimum, hashes, 1, places)
        is_boundary[start + 1 : stop + 1] = (
            hashes[: stop - start] == anchors[start:stop]
        )
    text_ends = texts.offsets[1:] - length + 1
    is_boundary[:-1] |= arrays.mark_run_starts(anchors)
    is_boundary[texts.offsets[:-1]] = is_boundary[text_ends] = True

    bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    within_text = bounds[:-1] < text_ends[rows]
    rows = rows[within_text]
    sizes = np.diff(bounds)[within_text]
    run_anchors = anchors[bounds[:-1][within_text]]
    run_starts = bounds[:-1][within_text] - texts.offsets[rows]
    # In periodic text the same anchor recurs every few bytes. Merge these short runs into one piece.
    first_runs = np.flatnonzero(
        arrays.mark_run_starts(rows, run_anchors, run_starts // length)
    )
    n_anchors = np.diff(first_runs, append=len(rows))
    return (
        rows[first_runs],
        run_anchors[first_runs],
        run_starts[first_runs],
        np.add.reduceat(sizes, first_runs),
        n_anchors,
    )


def _sliding_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes."""
    word_bytes = min(width, 8)
    words = arrays.sliding_uint64(data)[: len(data) - word_bytes + 1] << np.uint64(
        64 - 8 * word_bytes
    )
    return arrays.mix64(
        _sliding_reduce(lambda a, b: arrays.mix64(a) + b, words, word_bytes, width)
    )


def _sliding_reduce(
    combine, values: np.ndarray, current_width: int, target_width: int
) -> np.ndarray:
    """Combine sliding windows of ``current_width`` into windows of ``target_width`` by doubling."""
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_pieces(batches: Batches) -> Batches:
    """Extract the bytes of each run, with a 128-bit content hash as the ``piece`` id."""
    for batch in batches:
        texts = [memoryview(text.as_buffer()) for text in batch["data"]]
        all_rows = pc.list_parent_indices(batch["runs"])
        all_runs = batch["runs"].flatten()
        for offset in range(0, len(all_runs), _PIECE_BATCH_SIZE):
            rows = all_rows.slice(offset, _PIECE_BATCH_SIZE)
            starts, sizes, buckets = all_runs.slice(offset, _PIECE_BATCH_SIZE).flatten()
            runs = zip(rows.to_pylist(), starts.to_pylist(), sizes.to_pylist())
            pieces = [
                bytes(texts[row][start : start + size]) for row, start, size in runs
            ]
            digests = [hashlib.sha256(piece).digest()[:16] for piece in pieces]
            source_rows = batch.select(["key", "copies"]).take(rows)
            yield pa.record_batch(
                [*source_rows.columns, starts, buckets, digests, pieces],
                ["key", "copies", "start", "bucket", "piece", "data"],
            )


def _find_repeats_by_suffix_sort(pieces: DataFrame, length: int) -> DataFrame:
    """Return the ranges of repeated suffixes. Expects distinct ``pieces`` and no oversized buckets."""

    def sort_blocks(batches: Batches) -> Batches:
        for block in _rebatch_by_bucket(batches):
            sizes = pc.binary_length(block["data"]).to_numpy()
            offsets = arrays.lengths_to_offsets(sizes)
            n_suffixes = sizes - length + 1
            suffix_starts = arrays.concat_ranges(offsets[:-1], n_suffixes)
            piece_indices = arrays.owners(n_suffixes)
            is_repeated = mark_repeated_starts(
                b"".join(block["data"].to_pylist()), suffix_starts, length
            )
            is_repeated |= block["copies"].to_numpy()[piece_indices] > 1
            bounds = np.flatnonzero(arrays.mark_run_starts(piece_indices, is_repeated))
            n_repeated = np.diff(bounds, append=len(piece_indices))[is_repeated[bounds]]
            bounds = bounds[is_repeated[bounds]]
            range_starts = suffix_starts[bounds] - offsets[piece_indices[bounds]]
            columns = [
                block["key"].take(piece_indices[bounds]),
                range_starts,
                range_starts + n_repeated,
            ]
            yield pa.record_batch(columns, ["key", "start", "end"])

    partitioned_pieces = pieces.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned_pieces.mapInArrow(
        sort_blocks, "key binary, start long, end long"
    )


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Rebatch bucket-sorted pieces into blocks of about ``_BLOCK_BYTES``, keeping buckets intact."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        bounds = np.append(
            np.flatnonzero(arrays.mark_run_starts(rows["bucket"].to_numpy())), len(rows)
        )
        offsets = arrays.lengths_to_offsets(pc.binary_length(rows["data"]).to_numpy())[
            bounds
        ]
        *blocks, remainder = (
            rows[bounds[start] : bounds[stop]]
            for start, stop in arrays.iter_batch_ranges(offsets, _BLOCK_BYTES)
        )
        yield from blocks
    if remainder is not None:
        yield remainder


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping ``spans``. Both starts and ends must be in ascending order."""
    opening_spans = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1).end < span.start)
    )
    closing_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span.end < F.get(spans, i + 1).start),
    )
    return F.arrays_zip(opening_spans["start"], closing_spans["end"]).cast(SPANS)


def _iter_retained_segments(
    texts: pa.Array, spans: pa.Array
) -> Iterator[list[bytes] | None]:
    for text, removed_spans in zip(texts, spans):
        text, removed_spans = text.as_py(), removed_spans.as_py() or []
        starts = [0, *(span["end"] for span in removed_spans)]
        stops = [*(span["start"] for span in removed_spans), None]
        yield text and [text[start:stop] for start, stop in zip(starts, stops)]


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        (
            segments and b"".join(segments)
            for segments in _iter_retained_segments(texts, spans)
        ),
        "binary",
    )


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decoded = (
        segments and "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in _iter_retained_segments(texts, spans)
    )
    return pa.array(decoded, "string")
