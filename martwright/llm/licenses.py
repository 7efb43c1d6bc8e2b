"""License detection by exact phrase matching and order-independent template matching.

Templates are matched with an exact containment join (based on Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008). Tokens are sorted by ascending corpus frequency. Two
sets with enough overlap must share a token in their prefixes, so only the prefixes are joined.
Length and positional filters then prune most candidate pairs before their overlap is computed.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm import arrays
from martwright.llm.arrays import TextBatch, Words
from martwright.llm.documents import document_key
from martwright.operators.grouping import summarize
from martwright.workspace import materialize

# Phrases that explicitly name a license, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, text) pairs for well-known public license notices.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "cc-by",
        "Licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Licensed under a Creative Commons Attribution-ShareAlike License"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "Licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Template tokens are serialized with every task, so cap their number.
MAX_TEMPLATE_WORDS = 100_000
_MATCHES = "array<struct<first_word: long, label: string, containment: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    block_words: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``phrases`` and ``matches`` for every row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased, indexed from
    0. ``phrases`` lists the ``first_word`` and ``label`` of every exact phrase match. ``matches``
    lists ``first_word``, ``label`` and ``containment`` for every block of ``block_words`` words
    that contains at least ``threshold`` of a template's distinct words. Blocks overlap by half, so
    any passage up to half a block long is fully contained in one. Both lists are sorted.

    Null and empty texts yield zero words and empty lists. Texts are never truncated, and each row
    is scanned independently, even if its id is null or duplicated. Other columns are ignored.
    """
    template_words = [_tokenize(text) for _, text in templates]
    phrase_words = [_tokenize(phrase) for phrase in phrases]
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and not above 1.")
    if not templates or not all(
        0 < len(words) <= block_words // 2 for words in template_words
    ):
        raise ValueError(
            "There must be templates, each of one word up to half a block."
        )
    if (
        not all(phrase_words)
        or sum(map(len, template_words + phrase_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Phrases need words, and {MAX_TEMPLATE_WORDS} are allowed in all."
        )
    vocabulary = sorted(
        {word for words in template_words + phrase_words for word in words}
    )
    word_to_token = {word: token for token, word in enumerate(vocabulary)}
    scan_batch = partial(
        _scan_text_batch,
        vocabulary=pa.array(vocabulary, pa.large_binary()),
        phrases=[[word_to_token[word] for word in words] for words in phrase_words],
        labels=pa.array(phrases.values(), pa.string()),
        stride=block_words // 2,
    )

    @F.arrow_udf(
        "n_words long, phrases array<struct<first_word: long, label: string>>, "
        "blocks array<struct<first_word: long, tokens: array<int>>>"
    )
    def scan_texts(texts: pa.Array) -> pa.Array:
        return arrays.map_texts(texts, scan_batch)

    scanned = docs.select(document_key().alias("key"), scan_texts("text").alias("read"))
    scanned = materialize(scanned.select("key", "read.*"))
    token_sets = [
        (label, {word_to_token[word] for word in words})
        for (label, _), words in zip(templates, template_words)
    ]
    blocks = scanned.select("key", F.inline("blocks"))
    pairs = containment_join(blocks, token_sets, len(vocabulary), threshold)
    match = F.struct("first_word", "label", "containment")
    matches = summarize(pairs, ["key"], matches=F.sort_array(F.collect_set(match)))
    return scanned.join(matches, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.sort_array("phrases").alias("phrases"),
        F.coalesce("matches", F.array().cast(_MATCHES)).alias("matches"),
    )


def containment_join(
    blocks: DataFrame,
    templates: Sequence[tuple[str, set[int]]],
    n_tokens: int,
    threshold: float,
) -> DataFrame:
    """Return one row per (block, template) pair with containment of at least ``threshold``.

    A block's ``tokens`` must be distinct ids below ``n_tokens``. Adds the template's ``label`` and
    ``containment``, the fraction of the template's tokens present in the block.
    """
    occurrences = blocks.select(F.explode("tokens").alias("token"))
    counts = dict(occurrences.groupBy("token").count().collect())
    tokens_by_frequency = sorted(
        range(n_tokens), key=lambda token: counts.get(token, 0)
    )
    token_to_rank = np.argsort(tokens_by_frequency).tolist()

    prefixes = []
    for label, tokens in templates:
        ranks = sorted(token_to_rank[token] for token in tokens)
        min_overlap = max(1, math.ceil(threshold * len(ranks) - 1e-9))
        prefixes += [
            (rank, label, ranks, min_overlap)
            for rank in ranks[: len(ranks) - min_overlap + 1]
        ]
    prefix_index = blocks.sparkSession.createDataFrame(
        pa.table(
            list(map(list, zip(*prefixes))), ["rank", "label", "template", "needed"]
        )
    )
    global_min_overlap = min(min_overlap for *_, min_overlap in prefixes)

    rank_lookup = F.lit(np.array(token_to_rank))
    ranked = blocks.where(F.size("tokens") >= global_min_overlap).withColumn(
        "ranks", F.sort_array(F.transform("tokens", lambda token: rank_lookup[token]))
    )
    prefix = F.slice("ranks", 1, F.size("ranks") - global_min_overlap + 1)
    probes = ranked.select("*", F.posexplode(prefix).alias("position", "rank"))
    length_filter = F.size("ranks") >= F.col("needed")
    positional_filter = F.size("ranks") - F.col("position") >= F.col("needed")
    candidates = probes.join(F.broadcast(prefix_index), "rank").where(
        length_filter & positional_filter
    )

    # The join emits a pair once per shared prefix token. Deduplicate by keeping only the first.
    overlap = F.array_intersect("template", "ranks")
    verified = candidates.where(
        (F.size(overlap) >= F.col("needed")) & (overlap[0] == F.col("rank"))
    )
    containment = (F.size(overlap) / F.size("template")).alias("containment")
    return verified.select(*blocks.columns, "label", containment)


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(arrays.WORD_BYTES).replace(b"\0", b" ").split()


def _scan_text_batch(
    texts: TextBatch,
    vocabulary: pa.Array,
    phrases: list[list[int]],
    labels: pa.Array,
    stride: int,
) -> pa.Array:
    """Return the word count, phrase matches and token blocks of each text.

    Blocks omit out-of-vocabulary words, which cannot contribute to any overlap.
    """
    words = Words.of(texts)
    tokens = pc.index_in(words.values(), vocabulary).fill_null(-1).to_numpy()
    in_vocab_idx = np.flatnonzero(tokens >= 0)
    text_idx = words.owners()

    phrase_hits = [np.empty((0, 2), np.int64)]
    for phrase_id, phrase in enumerate(phrases):
        starts = in_vocab_idx[
            in_vocab_idx + len(phrase) <= words.offsets[text_idx[in_vocab_idx] + 1]
        ]
        for offset, token in enumerate(phrase):
            starts = starts[tokens[starts + offset] == token]
        phrase_hits.append(np.column_stack([starts, np.full(len(starts), phrase_id)]))
    match_start, phrase = np.unique(np.concatenate(phrase_hits), axis=0).T
    phrase_matches = arrays.build_struct_array(
        first_word=match_start - words.offsets[text_idx[match_start]],
        label=labels.take(phrase),
    )

    # Blocks overlap by one stride, so a word belongs to its stride's block and the previous one.
    text_start = words.offsets[text_idx[in_vocab_idx]]
    text_end = words.offsets[text_idx[in_vocab_idx] + 1]
    last_block_idx = np.maximum(text_end - text_start - stride - 1, 0) // stride
    block_idx = (in_vocab_idx - text_start) // stride
    starts = text_start + stride * np.clip(
        [block_idx - 1, block_idx], 0, last_block_idx
    )
    block_token_keys = np.sort(starts << 32 | tokens[in_vocab_idx], axis=None)
    block_token_keys = block_token_keys[arrays.mark_run_starts(block_token_keys)]
    is_block_start = arrays.mark_run_starts(block_token_keys >> 32)
    block_start = block_token_keys[is_block_start] >> 32
    blocks = arrays.build_struct_array(
        first_word=block_start - words.offsets[text_idx[block_start]],
        tokens=arrays.build_list_array(
            block_token_keys.astype(np.int32),
            np.cumsum(is_block_start) - 1,
            len(block_start),
        ),
    )
    return arrays.build_struct_array(
        n_words=words.counts(),
        phrases=arrays.build_list_array(
            phrase_matches, text_idx[match_start], len(texts)
        ),
        blocks=arrays.build_list_array(blocks, text_idx[block_start], len(texts)),
    )
