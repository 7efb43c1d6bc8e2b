"""Tests for line-window deduplication against a sequential reference implementation."""

import random

from martwright.llm import jobs
from martwright.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import assert_columns_pass_through, documents, load_sample_rows
from tests.support import sort_rows, collect_sorted, sample_data_dir


def reference_line_dedup(rows, window_size=3):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        for start in range(len(non_blank_indices) - window_size + 1):
            window = tuple(
                lines[i] for i in non_blank_indices[start : start + window_size]
            )
            if window in seen:
                removed.update(
                    range(
                        non_blank_indices[start],
                        non_blank_indices[start + window_size - 1] + 1,
                    )
                )
            seen.add(window)
        remaining_lines = [line for i, line in enumerate(lines) if i not in removed]
        yield doc_id, len(lines) if text else 0, len(removed), "\n".join(
            remaining_lines
        )


def test_matches_reference_on_random_and_long_texts(large_spark):
    rng = random.Random(1)
    lines = ["a", "b", "c", "dé", "e\r", "", " "]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for n in range(80)]
    rows.append((80, "\n".join(f"line {i % 70_000}" for i in range(100_000))))
    result = remove_repeated_lines(documents(large_spark, rows))
    assert collect_sorted(
        result, "doc_id", "n_lines", "n_removed", "text"
    ) == sort_rows(reference_line_dedup(rows))


def test_handles_nulls_ties_and_column_name_collisions(spark):
    rows = [
        (None, "a\nb\nc\nd"),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (8, "a\nb\nc"),
        (1, None),
        (2, ""),
    ]
    result = remove_repeated_lines(documents(spark, rows))
    assert collect_sorted(result, "doc_id", "text", "removed_lines", "n_lines") == [
        (None, "d", [0, 1, 2], 4),
        (1, None, [], 0),
        (2, "", [], 0),
        (7, "a\nb\nc", [], 3),
        (7, "a\nb\nc", [], 3),
        (8, "", [0, 1, 2], 3),
    ]
    assert_columns_pass_through(result)


def test_deduplicates_window_across_different_texts_with_same_id(spark):
    result = remove_repeated_lines(
        documents(spark, [(1, "x\na\nb\nc"), (1, "a\nb\nc\ny")])
    )
    assert collect_sorted(result, "n_removed") == [(0,), (3,)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_job_matches_reference_on_sample_data(spark):
    expected = reference_line_dedup(load_sample_rows("documents", "doc_id", "text"))
    assert collect_sorted(
        jobs.line_dedup(spark, sample_data_dir("sf0.01"))
    ) == sort_rows(expected)
