"""Flat array representations of text batches and their words, for vectorized processing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Small enough for the arrays derived from one batch to fit in the CPU cache.
BATCH_BYTES = 1 << 18

# A word is a run of ASCII letters, digits and non-ASCII characters. This ``bytes.translate``
# table lowercases A-Z and maps non-word bytes to zero.
WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0 for b in range(256)).lower()

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass(frozen=True)
class Words:
    """A tokenized ``TextBatch``; text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, translation_table: bytes = WORD_BYTES) -> "Words":
        """Tokenize ``texts`` into runs of bytes that ``translation_table`` maps to nonzero."""
        folded = texts.data.translate(translation_table)
        in_word = np.frombuffer(b"\0" + folded + b"\0", np.uint8) != 0
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(folded, starts, ends, np.searchsorted(starts, texts.offsets))

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return owners(self.counts())

    def values(self) -> pa.Array:
        """Return the normalized words as an Arrow binary array."""
        return binary_array(
            self.folded.replace(b"\0", b""), lengths_to_offsets(self.ends - self.starts)
        )

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Pack the first ``n_bytes`` (at most eight) of each word into a uint64."""
        masks = _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, n_bytes)]
        return sliding_uint64(self.folded)[self.starts] & masks

    def hashes(self) -> np.ndarray:
        """Hash each word using its length and its first and last eight bytes."""
        lengths = self.ends - self.starts
        suffix_lengths = np.minimum(lengths, 8)
        suffixes = (
            sliding_uint64(self.folded)[self.ends - suffix_lengths]
            & _LOW_BYTE_MASKS[suffix_lengths]
        )
        return mix64(mix64(self.prefixes(8) + lengths.astype(np.uint64)) + suffixes)


def iter_text_batches(
    column: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[TextBatch]:
    """Yield batches of up to ``max_bytes`` from ``column``, treating nulls as empty.

    Texts are never split; an oversized text gets its own batch.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    for start, end in iter_batch_ranges(offsets, max_bytes):
        bounds = offsets[start : end + 1]
        yield TextBatch(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])


def map_texts(
    column: pa.Array,
    function: Callable[[TextBatch], pa.Array],
    max_bytes: int = BATCH_BYTES,
) -> pa.Array:
    """One value per text of ``column``, computed batch by batch."""
    return pa.concat_arrays(
        [function(batch) for batch in iter_text_batches(column, max_bytes)]
    )


def iter_batch_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges covering items of total size up to ``limit``, or one oversized item."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent index of each element in flattened lists of the given ``lengths``."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, parent_idx: np.ndarray, n_lists: int
) -> pa.Array:
    """Group ``values`` into ``n_lists`` lists by ``parent_idx``, which must be sorted ascending."""
    offsets = np.searchsorted(parent_idx, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at every byte offset of ``data``, zero-padding past the end."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each uint64. The mapping is bijective, so it introduces no collisions."""
    mixed = values * ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= ODD_MULTIPLIER
    return mixed
