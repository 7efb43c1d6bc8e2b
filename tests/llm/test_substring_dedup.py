"""Tests for suffix sorting and substring deduplication against a brute-force reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from martwright.llm import jobs
from martwright.llm.substring_dedup import remove_repeated_substrings
from martwright.llm.suffix_sort import (
    DIFFERENCE_COVER,
    PERIOD,
    mark_repeated_starts,
    iter_suffix_buckets,
)
from tests.llm.corpora import (
    assert_columns_pass_through,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)
from tests.support import sort_rows, collect_sorted, sample_data_dir


def reference_substring_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes


def assert_matches_reference(spark, rows, length, **options):
    result = remove_repeated_substrings(
        documents(spark, rows), length, **options
    ).collect()
    actual = [
        (r.doc_id, list(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in result
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, length))


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("depth", [1, 5, 16, 17, 60, 400])
def test_sorts_suffixes_with_long_common_prefixes(depth):
    for seed in range(12):
        rng = random.Random(seed)
        fragments = [
            bytes(rng.choices(b"\0ab", k=rng.choice([1, 7, 13, 90, 420])))
            for _ in range(4)
        ]
        text = b"".join(
            rng.choice(fragments) * rng.randint(1, 3) for _ in range(12)
        ) + bytes(450)
        starts = np.array(
            [start for start in range(len(text) - depth + 1) if rng.random() < 0.8]
        )
        prefixes = [text[start : start + depth] for start in starts]

        suffix_array = np.concatenate(
            list(iter_suffix_buckets(text, starts, depth, bucket_size=300))
        )
        assert sorted(suffix_array) == list(starts)
        assert [text[start : start + depth] for start in suffix_array] == sorted(
            prefixes
        )
        counts = Counter(prefixes)
        assert list(mark_repeated_starts(text, starts, depth)) == [
            counts[prefix] > 1 for prefix in prefixes
        ]


def test_duplicates_respect_min_length_and_document_boundaries(large_spark):
    shared = generate_text(1, 200).encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{shared[:400]}>"),
        (2, f"[{shared[:400]}]"),
        (3, f"<{shared[500:899]}>"),
        (4, f"[{shared[500:899]}]"),
        (5, "a" * 400),
        (6, "b" * 401),
        (7, "c" * 399),
        (8, "c" * 399),
        (9, generate_text(2, 100) * 2 + generate_text(3, 100)),
        (10, generate_text(4, 90_000) + "xyz" * 20_000 + generate_text(5, 50)),
        *make_edge_case_rows(generate_text(6, 100)),
    ]
    assert_matches_reference(large_spark, rows, 400)


def test_finds_duplicates_across_batches_and_blocks(spark):
    rows = load_sample_rows("documents", "doc_id", "text")
    assert_matches_reference(spark, rows, 60)


def test_repartitions_oversized_buckets_without_missing_duplicates(spark):
    passage = generate_text(0, 14)
    rows = [
        (
            n,
            generate_text(n % 25, 4)
            + passage[n % 7 : 90 - n % 40]
            + generate_text(n, 3),
        )
        for n in range(120)
    ]
    assert_matches_reference(spark, rows, 60, bucket_pieces=2)


def test_drops_partial_utf8_characters_and_preserves_other_columns(spark):
    result = remove_repeated_substrings(
        documents(spark, [(1, "1abcé2"), (2, "3abcè4")]), 4
    )
    assert collect_sorted(result, "kept_text", "kept_bytes") == [
        ("12", b"1\xa92"),
        ("34", b"3\xa84"),
    ]
    assert_columns_pass_through(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_job_matches_reference_on_sample_data(spark):
    rows = load_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, spans, kept_bytes), (_, text) in zip(
            reference_substring_dedup(rows, 400), rows
        )
        for n_bytes in [len(text.encode())]
    ]
    assert collect_sorted(
        jobs.suffix_array_dedup(spark, sample_data_dir("sf0.001"))
    ) == sort_rows(expected)


def test_job_measures_min_length_in_bytes_not_words(spark, tmp_path):
    short, long = (" ".join(f"{letter}{n:03d}" for n in range(80)) for letter in "sl")
    texts = [
        f"<{short}>",
        f"[{short}]",
        f"<{long}.>",
        f"[{long}.]",
        "a text of its own",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = jobs.suffix_array_dedup(spark, str(tmp_path))
    assert collect_sorted(result, "doc_id", "n_bytes", "n_removed") == [
        (0, 401, 0),
        (1, 401, 0),
        (2, 402, 400),
        (3, 402, 400),
        (4, 17, 0),
    ]
