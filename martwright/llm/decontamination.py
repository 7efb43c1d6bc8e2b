"""Detection and removal of benchmark contamination in training documents.

The benchmark's normalized word windows (n-grams) are broadcast as a hash set. Tasks scan documents
with the same rolling hash and verify matches by comparing words, so documents are never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm import arrays
from martwright.llm.arrays import TextBatch, Words
from martwright.llm.documents import with_struct_fields
from martwright.operators.grouping import summarize
from martwright.operators.reshape import unique_column_name
from martwright.workspace import materialize

# A prefilter indexed by the high bits of the hash rejects most windows without a binary search.
_FILTER_BITS = 22
_FILTER_SHIFT = np.uint64(64 - _FILTER_BITS)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Annotate ``docs`` with their n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a benchmark item, or the entire item if it is shorter. A
    document word is a hit if it falls within any occurrence of a window.

    Adds ``n_words``, ``hit_words`` (zero-based positions), ``item_ids`` (sorted ids of matching
    items) and ``clean_text`` (the text with matched spans removed), overwriting any input columns
    with those names.

    If the windows exceed ``broadcast_bytes``, they are hash-partitioned into shards of about that
    size and the documents are scanned once per shard. This does not affect the result.

    Each row's full text is checked independently, so null and duplicate ids are safe. Null and
    empty texts have no words. Items with a null id still match but are omitted from ``item_ids``,
    and duplicate item ids are listed once. An empty benchmark produces no matches.
    """
    windows = materialize(_benchmark_windows(benchmark, window_words))
    entry_bytes = (
        F.octet_length(F.concat_ws(" ", "window", F.col("item_id").cast("string"))) + 24
    )
    total_bytes = windows.select(F.sum(entry_bytes)).first()[0] or 1
    n_shards = math.ceil(total_bytes / broadcast_bytes)
    shard_id = F.pmod(F.xxhash64("window", "item_id"), F.lit(n_shards))

    hits_col = unique_column_name(docs, "found")
    shard_hits_col = unique_column_name(docs, "more")
    scanned = docs.withColumn(
        hits_col, _find_window_matches(windows.where(shard_id == 0))
    )
    for shard in range(1, n_shards):
        scanned = materialize(scanned).withColumn(
            shard_hits_col, _find_window_matches(windows.where(shard_id == shard))
        )
        merged = [
            F.array_union(F.col(hits_col)[name], F.col(shard_hits_col)[name]).alias(
                name
            )
            for name in ("hit_words", "item_ids")
        ]
        n_words = F.col(hits_col)["n_words"].alias("n_words")
        scanned = scanned.withColumn(hits_col, F.struct(n_words, *merged)).drop(
            shard_hits_col
        )
    result = with_struct_fields(scanned, F.col(hits_col)).drop(hits_col)
    result = result.withColumns(
        {name: F.sort_array(name) for name in ("hit_words", "item_ids")}
    )
    return result.withColumn(
        "clean_text", _remove_word_spans(F.col("text"), F.col("hit_words"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents with any ``find_contamination`` match, leaving other rows unchanged."""
    packed = docs.select("text", F.struct("*").alias("row"))
    annotated = find_contamination(packed, benchmark, window_words)
    return annotated.where(F.size("hit_words") == 0).select("row.*")


@dataclass(frozen=True)
class _WindowSet:
    """Index of distinct windows, sorted by hash, with the ids of the items containing each."""

    hashes: np.ndarray
    flags: np.ndarray
    lengths: frozenset[int]
    windows: pa.Array
    items: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> "_WindowSet":
        windows = table["window"].combine_chunks().cast(pa.large_binary())
        hashes, lengths = [np.empty(0, np.uint64)], set()
        for words in map(Words.of, arrays.iter_text_batches(windows)):
            counts = words.counts()
            word_hashes = words.hashes()
            rolling_hashes = np.zeros(len(counts), np.uint64)
            for position in range(counts.max()):
                active_idx = np.flatnonzero(counts > position)
                next_hashes = word_hashes[words.offsets[active_idx] + position]
                rolling_hashes[active_idx] = _extend_rolling_hash(
                    rolling_hashes[active_idx], next_hashes
                )
            hashes.append(rolling_hashes)
            lengths.update(counts.tolist())
        hashes = np.concatenate(hashes)
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[hashes >> _FILTER_SHIFT] = True
        order = np.argsort(hashes)
        items = table["items"].combine_chunks().take(order)
        return cls(
            hashes[order], prefilter, frozenset(lengths), windows.take(order), items
        )

    def search(self, texts: TextBatch) -> pa.Array:
        """Return the word count, matched word positions and matching item ids for each text."""
        words = Words.of(texts)
        word_to_text = words.owners()
        word_hashes = words.hashes()
        is_hit = np.zeros(len(word_to_text), bool)
        matches = [np.empty((0, 2), np.int64)]
        rolling_hashes = word_hashes
        for length in range(1, max(self.lengths, default=0) + 1):
            if length in self.lengths:
                starts, window_idx = self._occurrences(
                    words, word_to_text, rolling_hashes, length
                )
                is_hit[starts[:, None] + np.arange(length)] = True
                matches.append(np.column_stack([word_to_text[starts], window_idx]))
            rolling_hashes = _extend_rolling_hash(
                rolling_hashes[:-1], word_hashes[length:]
            )

        matched_text_idx, matched_window_idx = np.unique(
            np.concatenate(matches), axis=0
        ).T
        items = self.items.take(matched_window_idx)
        pairs = pa.table(
            [np.repeat(matched_text_idx, items.value_lengths()), items.flatten()],
            ["text", "item"],
        )
        pairs = (
            pairs.group_by(["text", "item"], use_threads=False)
            .aggregate([])
            .sort_by("text")
        )
        hit_idx = np.flatnonzero(is_hit)
        return arrays.build_struct_array(
            n_words=words.counts(),
            hit_words=arrays.build_list_array(
                hit_idx - words.offsets[word_to_text[hit_idx]],
                word_to_text[hit_idx],
                len(texts),
            ),
            item_ids=arrays.build_list_array(
                pairs["item"].combine_chunks(), pairs["text"].to_numpy(), len(texts)
            ),
        )

    def _occurrences(
        self,
        words: Words,
        word_to_text: np.ndarray,
        rolling_hashes: np.ndarray,
        length: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and window index of each verified ``length``-word match."""
        starts = np.flatnonzero(
            self.flags[(rolling_hashes >> _FILTER_SHIFT).view(np.int64)]
        )
        starts = starts[word_to_text[starts] == word_to_text[starts + length - 1]]
        first_idx = np.searchsorted(self.hashes, rolling_hashes[starts], "left")
        n_candidates = (
            np.searchsorted(self.hashes, rolling_hashes[starts], "right") - first_idx
        )
        starts = np.repeat(starts, n_candidates)
        window_idx = arrays.concat_ranges(first_idx, n_candidates)
        if not len(starts):
            return starts, window_idx
        is_match = pc.equal(
            _join_words(words, starts, length), self.windows.take(window_idx)
        )
        is_match = is_match.to_numpy(zero_copy_only=False)
        return starts[is_match], window_idx[is_match]


def _extend_rolling_hash(
    rolling_hashes: np.ndarray, next_hashes: np.ndarray
) -> np.ndarray:
    return rolling_hashes * arrays.ODD_MULTIPLIER + next_hashes


def _join_words(
    words: Words, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    """Join the words in each span defined by ``starts`` and ``lengths`` with spaces."""
    lengths = np.broadcast_to(lengths, starts.shape)
    span_words = words.values().take(arrays.concat_ranges(starts, lengths))
    spans = pa.LargeListArray.from_arrays(
        arrays.lengths_to_offsets(lengths), span_words
    )
    return pc.binary_join(spans, pa.scalar(b" ", pa.large_binary()))


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct pairs of ``item_id`` and normalized ``window``."""
    if window_words < 1:
        raise ValueError("A window needs at least one word.")

    def extract_windows(texts: TextBatch) -> pa.Array:
        words = Words.of(texts)
        widths = np.clip(words.counts(), 1, window_words)
        n_windows = words.counts() - widths + 1
        item_idx = arrays.owners(n_windows)
        joined = _join_words(
            words, arrays.concat_ranges(words.offsets[:-1], n_windows), widths[item_idx]
        )
        return arrays.build_list_array(joined.cast(pa.string()), item_idx, len(texts))

    @F.arrow_udf("array<string>")
    def extract_windows_udf(texts: pa.Array) -> pa.Array:
        return arrays.map_texts(texts, extract_windows)

    return benchmark.select(
        "item_id", F.explode(extract_windows_udf("text")).alias("window")
    ).distinct()


def _find_window_matches(windows: DataFrame) -> Column:
    """Broadcast ``windows`` and apply ``_WindowSet.search`` to the ``text`` column.

    The caller must ensure that ``windows`` is small enough to collect and broadcast.
    """
    table = summarize(windows, ["window"], items=F.collect_list("item_id")).toArrow()
    broadcast_index = windows.sparkSession.sparkContext.broadcast(
        vars(_WindowSet.of(table))
    )
    item_type = windows.schema["item_id"].dataType.simpleString()

    @F.arrow_udf(f"n_words long, hit_words array<long>, item_ids array<{item_type}>")
    def find_matches_udf(texts: pa.Array) -> pa.Array:
        return arrays.map_texts(texts, _WindowSet(**broadcast_index.value).search)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on the result.
    return find_matches_udf.asNondeterministic()("text")


def _remove_word_spans(text: Column, positions: Column) -> Column:
    """Remove each run of consecutive word ``positions`` from ``text``, with inner separators."""

    def remove_spans(text: bytes, hit_idx: np.ndarray) -> bytes:
        words = Words.of(TextBatch(text, np.array([0, len(text)])))
        is_run_start = arrays.mark_run_starts(hit_idx - np.arange(len(hit_idx)))
        keep_starts = [0, *words.ends[hit_idx[np.roll(is_run_start, -1)]]]
        keep_ends = [*words.starts[hit_idx[is_run_start]], len(text)]
        return b"".join(text[start:end] for start, end in zip(keep_starts, keep_ends))

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, hits: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.large_binary()).to_pylist(), hits)
        return pa.array(
            [
                text and remove_spans(text, hit_idx.values.to_numpy())
                for text, hit_idx in pairs
            ],
            "string",
        )

    return F.coalesce(
        remove_spans_udf(F.when(F.size(positions) > 0, text), positions), text
    )
