"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), within a single task.

For any two positions, some shift below ``PERIOD`` moves both into the cover sample. Once the
sampled suffixes are ranked, two suffixes that share their first ``PERIOD`` bytes can be compared
with one pair of ranks, regardless of their common prefix length. Suffixes are therefore sorted one
bucket at a time, and only the text, the sample ranks and the current bucket are held in memory.
"""

from collections.abc import Iterator

import numpy as np

from martwright.llm import arrays

PERIOD = 13
# Every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 3, 9)
_PREFIX_BYTES = 16
_PAIR_BATCH_SIZE = 4096

_SLOT = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_SHIFTS = [
    {(offset - residue) % PERIOD for offset in DIFFERENCE_COVER}
    for residue in range(PERIOD)
]


def iter_suffix_buckets(
    text: bytes, starts: np.ndarray, depth: int, bucket_size: int = 1 << 16
) -> Iterator[np.ndarray]:
    """Yield the suffix array of ``starts`` in consecutive buckets, sorted to ``depth`` bytes.

    Suffixes that share their first ``depth`` bytes are adjacent and in the same bucket.
    """
    words = arrays.sliding_uint64(text + bytes(3 * PERIOD + _PREFIX_BYTES), ">")
    cover_ranks = _cover_ranks(words, len(text), depth)
    bucket_keys = words[starts] >> np.uint64(8 * max(0, 8 - depth))
    splitters = np.unique(np.sort(bucket_keys)[bucket_size::bucket_size])
    bucket_ids = np.searchsorted(splitters, bucket_keys, "right")
    for bucket_id in range(len(splitters) + 1):
        positions = starts[bucket_ids == bucket_id]
        prefix_ranks = _prefix_ranks(words, positions)
        order = np.argsort(prefix_ranks)
        positions = positions[order]
        prefix_ranks = prefix_ranks[order]
        is_tied = np.bincount(prefix_ranks)[prefix_ranks] > 1
        positions[is_tied] = _resolve_ties(
            positions[is_tied], prefix_ranks[is_tied], cover_ranks
        )
        yield positions


def mark_repeated_starts(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the ``starts`` whose ``length``-byte substring occurs at another start."""
    substrings = np.ndarray(len(text) - length + 1, f"V{length}", text, strides=(1,))
    tails = (
        arrays.sliding_uint64(text)[length - 8 :]
        if length >= 8
        else np.zeros(len(text), bool)
    )
    is_repeated = np.zeros(len(text), bool)
    for bucket in iter_suffix_buckets(text, starts, length):
        candidates = np.flatnonzero(tails[bucket[:-1]] == tails[bucket[1:]])
        for offset in range(0, len(candidates), _PAIR_BATCH_SIZE):
            batch = candidates[offset : offset + _PAIR_BATCH_SIZE]
            left, right = bucket[batch], bucket[batch + 1]
            bytes_equal = substrings[left].view(np.uint8) == substrings[right].view(
                np.uint8
            )
            is_match = bytes_equal.reshape(-1, length).all(axis=1)
            is_repeated[left[is_match]] = is_repeated[right[is_match]] = True
    return is_repeated[starts]


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(arrays.mark_run_starts(keys[order]))
    return ranks


def _prefix_ranks(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the 1-based dense rank of the first ``_PREFIX_BYTES`` bytes at each position."""
    high, low = (
        _dense_ranks(words[positions + offset].astype(np.uint64)) for offset in (0, 8)
    )
    return _dense_ranks(high << 32 | low)


def _cover_ranks(words: np.ndarray, n_bytes: int, depth: int) -> np.ndarray:
    """Rank the sampled suffixes by at least their first ``depth`` bytes, using prefix doubling."""
    sample = (
        np.arange(0, n_bytes + PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
    ).ravel()
    ranks = _prefix_ranks(words, sample)
    n_periods = 1
    while n_periods * PERIOD < depth and ranks.max() < len(ranks):
        keys = ranks << 32
        next_ranks = ranks[n_periods * len(DIFFERENCE_COVER) :]
        keys[: len(next_ranks)] |= next_ranks
        ranks = _dense_ranks(keys)
        n_periods *= 2
    return ranks


def _resolve_ties(
    positions: np.ndarray, prefix_ranks: np.ndarray, cover_ranks: np.ndarray
) -> np.ndarray:
    """Sort ``positions`` in suffix order, breaking ties in ``prefix_ranks`` with ``cover_ranks``.

    Each residue class is sorted using a single shift. Any two classes share a shift, which gives
    the number of suffixes in one class that precede each suffix in the other. Summing these counts
    over all classes gives the final rank.
    """
    class_positions, class_keys = [], []
    residues = positions % PERIOD
    for residue, shifts in enumerate(_SHIFTS):
        indices = np.flatnonzero(residues == residue)
        keys_by_shift = {}
        for shift in shifts:
            period = (positions[indices] + shift) // PERIOD
            slot = _SLOT[(residue + shift) % PERIOD]
            keys_by_shift[shift] = (
                prefix_ranks[indices] << 32
                | cover_ranks[period * len(DIFFERENCE_COVER) + slot]
            )
        # The largest shift covers the longest prefix, so its order is valid for the other shifts.
        order = np.argsort(keys_by_shift[max(shifts)])
        class_positions.append(positions[indices[order]])
        class_keys.append({shift: key[order] for shift, key in keys_by_shift.items()})

    final_ranks = [np.zeros(len(group), np.int64) for group in class_positions]
    for ranks, keys in zip(final_ranks, class_keys):
        for other_keys in class_keys:
            shift = max(keys.keys() & other_keys.keys())
            ranks += np.searchsorted(other_keys[shift], keys[shift])
    return np.concatenate(class_positions)[np.argsort(np.concatenate(final_ranks))]
