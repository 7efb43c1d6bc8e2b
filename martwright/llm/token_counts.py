"""Exact token counts for a byte-level BPE tokenizer, without materializing the tokens.

Each task splits its texts at spaces and counts each distinct chunk once. Chunks go through the
tokenizer's own normalizer and pre-tokenizer, so their Unicode rules apply, and ``bpe`` then applies
the merges.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from martwright.llm import arrays
from martwright.llm.arrays import TextBatch
from martwright.llm.bpe import Merges

# Larger batches contain a higher fraction of duplicate chunks.
_BATCH_BYTES = 16 << 20
_CHUNK_BATCH_SIZE = 1 << 14
# The first UTF-8 byte of every control and whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add an ``n_tokens`` column to ``docs``, replacing any existing column of that name.

    Counts match the ``tokenizers`` library with no special tokens added, no truncation and no
    padding. A special token that appears literally in a text counts as one token.

    ``tokenizer_file`` is read on the driver from ``tokenizer_dir``, which defaults to the
    ``TOKENIZER_DIR`` environment variable. Its pre-tokenizer must split before a word's leading
    space.

    Each row's full text is counted independently, regardless of its id. Null and empty texts have
    zero tokens.
    """
    path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    spec = json.loads(path.read_text(encoding="utf-8"))
    _check_supported(spec)
    merges = Merges.of(spec["model"], ByteLevel.alphabet())
    added_tokens = [token["content"] for token in spec["added_tokens"]]
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    preprocessor_json = json.dumps({**spec, "model": empty_model, "added_tokens": []})
    # The broadcast size is bounded by the vocabulary and does not grow with the corpus.
    merges_bc = docs.sparkSession.sparkContext.broadcast(vars(merges))

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(
            Tokenizer.from_str(preprocessor_json),
            added_tokens,
            Merges(**merges_bc.value),
        )
        for texts in batches:
            yield arrays.map_texts(texts, counter.count_texts, _BATCH_BYTES)

    return docs.withColumn("n_tokens", count_tokens("text"))


def _check_supported(spec: dict) -> None:
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers") or [
        spec["pre_tokenizer"] or {}
    ]
    if steps[-1].get("type") != "ByteLevel" or steps[-1].get("add_prefix_space"):
        raise ValueError(
            "The pre-tokenizer must end in a byte-level step that adds no space."
        )
    for token in spec["added_tokens"]:
        is_normalized = token["normalized"] and spec["normalizer"]
        is_context_sensitive = (
            token["single_word"] or token["lstrip"] or token["rstrip"]
        )
        if is_normalized or is_context_sensitive or " " in token["content"]:
            raise ValueError(
                f"The added token {token['content']!r} is not a plain string."
            )


class _TokenCounter:
    def __init__(
        self, preprocessor: Tokenizer, added_tokens: list[str], merges: Merges
    ):
        self._normalise = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str
        self._merges = merges
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        # A space followed by one of these bytes may belong to the preceding whitespace run.
        self._joins_left = np.zeros(256, bool)
        self._joins_left[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = True

    def count_texts(self, texts: TextBatch) -> pa.Array:
        data = np.frombuffer(texts.data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & ~self._joins_left[data[1:]]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = arrays.binary_array(texts.data, boundaries).dictionary_encode()
        distinct_chunks = chunks.dictionary.cast(pa.large_string())
        counts = np.zeros(len(distinct_chunks), np.int32)
        for offset in range(0, len(distinct_chunks), _CHUNK_BATCH_SIZE):
            batch = slice(offset, offset + _CHUNK_BATCH_SIZE)
            counts[batch] = self._count_chunks(distinct_chunks[batch].to_pylist())
        cumulative_counts = arrays.lengths_to_offsets(counts[chunks.indices.to_numpy()])
        return pa.array(
            np.diff(cumulative_counts[np.searchsorted(boundaries, texts.offsets)])
        )

    def _count_chunks(self, chunks: list[str]) -> np.ndarray:
        pre_tokens, offsets, n_added = [], [0], []
        for chunk in chunks:
            parts = self._added.split(chunk)
            for part in parts:
                pre_tokens += [
                    token for token, _ in self._pre_tokenize(self._normalise(part))
                ]
            offsets.append(len(pre_tokens))
            n_added.append(len(parts) - 1)
        return (
            np.diff(arrays.lengths_to_offsets(self._merges.count(pre_tokens))[offsets])
            + n_added
        )
