"""Vectorized byte-pair encoding (BPE) that merges many words in rank order in one ragged array."""

from dataclasses import dataclass

import numpy as np

from martwright.llm import arrays

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Merges:
    """Lookup arrays for the symbols and ranked merges of a byte-level BPE model."""

    # Symbol ids indexed by code point, for non-final and final positions in a pre-token.
    inner_symbols: np.ndarray
    final_symbols: np.ndarray
    # Mergeable symbol pairs, packed into sorted int64 keys, and their ranks.
    pairs: np.ndarray
    ranks: np.ndarray
    # Merged symbol ids, indexed by rank.
    products: np.ndarray

    @classmethod
    def of(cls, model: dict, alphabet: list[str]) -> "Merges":
        """Parse the ``model`` section of a tokenizer file whose pre-tokens use ``alphabet``."""
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get("type") != "BPE" or any(
            model.get(option) for option in unsupported
        ):
            raise ValueError(f"The model must be BPE without {', '.join(unsupported)}.")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        code_points = [ord(character) for character in alphabet]
        inner, final = np.zeros((2, max(code_points) + 1), np.int64)
        inner[code_points] = [vocab[character] for character in alphabet]
        final[code_points] = [vocab[character + suffix] for character in alphabet]

        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        merge_rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left, right, merged_ids = np.array(merge_rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged_ids), dtype=np.int32)
        rank_by_symbol = np.full(max(vocab.values()) + 1, -1)
        rank_by_symbol[merged_ids] = ranks
        # Merging all occurrences of a pair at once is equivalent to merging them sequentially only
        # if every merge ranks after the merges that produce its inputs.
        if (np.maximum(rank_by_symbol[left], rank_by_symbol[right]) >= ranks).any():
            raise ValueError(
                "Every merge must rank after those that produce its parts."
            )
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        order = np.argsort(pairs)
        return cls(
            inner, final, pairs[order], np.append(ranks, _NO_MERGE)[order], merged_ids
        )

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the token count of each non-empty pre-token after applying all merges.

        Each iteration merges the lowest-ranked pair in every pre-token. Finished pre-tokens are
        removed from the arrays, and ranks are recomputed only for pairs adjacent to a merge.
        """
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        last_idx = np.cumsum(lengths) - 1
        symbols = self.inner_symbols[code_points]
        symbols[last_idx] = self.final_symbols[code_points[last_idx]]
        ranks = np.empty(len(symbols), np.int32)
        stale_idx = np.arange(len(symbols) - 1)

        counts = lengths.copy()
        active_idx = np.arange(len(lengths))
        while len(active_idx):
            ranks[stale_idx] = self._rank(symbols[stale_idx], symbols[stale_idx + 1])
            offsets = arrays.lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            merge_idx = _select_non_overlapping(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )

            symbols[merge_idx] = self.products[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            stale_idx = np.flatnonzero(ranks[:-1] < 0)
            counts[active_idx] = lengths = lengths - np.diff(
                np.searchsorted(merge_idx, offsets)
            )
            active_idx = active_idx[can_merge]
            lengths = lengths[can_merge]
        return counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        pair_idx = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[pair_idx] == pairs, self.ranks[pair_idx], _NO_MERGE)


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Select every other position in each consecutive run, e.g. only the first pair in ``aaa``."""
    run_starts = np.where(
        arrays.mark_run_starts(positions - np.arange(len(positions))), positions, 0
    )
    return positions[(positions - np.maximum.accumulate(run_starts)) % 2 == 0]
