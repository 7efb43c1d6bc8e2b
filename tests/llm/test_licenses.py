"""Tests for the filtered containment join against a brute-force block-template comparison."""

import random

import pytest

from martwright.llm import jobs
from martwright.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    reference_tokenize,
    generate_text,
    load_sample_rows,
)
from tests.support import sort_rows, collect_sorted, sample_data_dir


def reference_license_scan(rows, templates=TEMPLATES, threshold=0.9, block_words=128):
    stride = block_words // 2
    templates = [(label, set(reference_tokenize(text))) for label, text in templates]
    tokenized_phrases = [
        (reference_tokenize(phrase), label) for phrase, label in PHRASES.items()
    ]
    for doc_id, text in rows:
        words = reference_tokenize(text)
        phrases = [
            (start, label)
            for start in range(len(words))
            for phrase, label in tokenized_phrases
            if words[start : start + len(phrase)] == phrase
        ]
        containment_scores = {
            (
                start,
                label,
                len(template.intersection(words[start : start + block_words]))
                / len(template),
            )
            for start in range(0, max(len(words) - stride, 1), stride)
            for label, template in templates
        }
        yield doc_id, len(words), phrases, sorted(
            m for m in containment_scores if m[2] >= threshold
        )


def run_license_scan(spark, rows, **options):
    result = scan_licenses(documents(spark, rows), **options).collect()
    return sort_rows(
        (*r[:2], list(map(tuple, r.phrases)), list(map(tuple, r.matches)))
        for r in result
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(5)

    def random_text(n_words):
        return " ".join(rng.choices("abcdefghijklmnopqr", range(1, 19), k=n_words))

    options = dict(
        templates=[(f"label{n}", random_text(rng.randint(2, 10))) for n in range(25)],
        threshold=threshold,
        block_words=20,
    )
    rows = [(n, random_text(n % 55)) for n in range(110)]
    assert run_license_scan(spark, rows, **options) == sort_rows(
        reference_license_scan(rows, **options)
    )


def test_handles_edge_cases_and_multiline_notices(large_spark):
    notice = dict(TEMPLATES)["bsd"].replace(" ", "\n * ").replace("following", "listed")
    rows = [
        (1, f"{generate_text(1, 60_030)} {notice} {generate_text(2, 99)}"),
        (2, "all rights"),
        (3, "reserved"),
    ]
    rows += make_edge_case_rows("CC-BY, cc by; ALL RIGHTS\nreserved")
    actual = run_license_scan(large_spark, rows)
    assert actual == sort_rows(reference_license_scan(rows))
    assert {label for row in actual for _, label, _ in row[3]} == {"bsd"}


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []) == []


def test_rejects_template_longer_than_half_a_block(spark):
    with pytest.raises(ValueError, match="half a block"):
        scan_licenses(documents(spark, []), block_words=10)


def test_job_matches_reference_on_sample_data(spark):
    expected = []
    for doc_id, n_words, phrases, matches in reference_license_scan(
        load_sample_rows("documents", "doc_id", "text")
    ):
        starts, phrase_labels = [start for start, _ in phrases], {
            label for _, label in phrases
        }
        labels = [
            ",".join(sorted(label_set))
            for label_set in (phrase_labels, phrase_labels | {m[1] for m in matches})
        ]
        score = max([float(bool(phrases)), *(m[2] for m in matches)])
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append((doc_id, n_words, len(starts), *start_bounds, *labels, score))
    assert collect_sorted(
        jobs.license_scan(spark, sample_data_dir("sf0.01"))
    ) == sort_rows(expected)
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl", "reserved"} <= {
        row[6] for row in expected
    }
