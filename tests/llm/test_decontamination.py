"""Tests for benchmark decontamination against a brute-force n-gram search."""

import hashlib
import random
from collections import defaultdict

import pytest

from martwright.llm import jobs
from martwright.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    assert_columns_pass_through,
    documents,
    make_edge_case_rows,
    reference_tokenize,
    generate_text,
    load_sample_rows,
)
from tests.support import (
    get_physical_plan,
    make_df,
    sort_rows,
    collect_sorted,
    sample_data_dir,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_decontaminate(rows, items, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = reference_tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 500])
def test_matches_reference_with_single_or_multiple_broadcasts(spark, broadcast_bytes):
    rng = random.Random(2)

    def random_text(n_words):
        words = rng.choices(["a", "B", "b", "É", "é", "7"], k=n_words)
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "\0"]) for word in words
        )

    items = [(n % 14, random_text(rng.randint(3, 8))) for n in range(18)]
    items += [(20, None), (21, "..."), (None, "other"), (22, "the end")]
    rows = [
        (n, random_text(rng.randint(0, 40)).strip()) for n in range(150)
    ] + make_edge_case_rows(items[0][1])
    rows += [(200, "the"), (201, "end"), (202, generate_text(1, 80_000) + " The-End")]
    result = find_contamination(
        documents(spark, rows), make_df(spark, ITEM_SCHEMA, items), 4, broadcast_bytes
    )
    columns = ("doc_id", "n_words", "hit_words", "item_ids")
    assert collect_sorted(result, *columns) == sort_rows(
        reference_decontaminate(rows, items, 4)
    )
    assert_columns_pass_through(result)


def test_hash_collisions_do_not_cause_false_matches(spark):
    docs = documents(spark, [(1, "aaaaaaaaXbbbbbbbb"), (2, "aaaaaaaaYbbbbbbbb")])
    clean_df = drop_contaminated(
        docs, make_df(spark, ITEM_SCHEMA, [(1, "aaaaaaaaxbbbbbbbb")])
    )
    assert (
        collect_sorted(clean_df, "doc_id") == [(2,)]
        and clean_df.columns == docs.columns
    )
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)


def test_removes_contaminated_spans_from_text(spark):
    docs = documents(
        spark, [(1, "Où: one, TWO! stays one two"), (2, "clean"), (3, None)]
    )
    result = find_contamination(docs, make_df(spark, ITEM_SCHEMA, [(1, "one two")]))
    assert collect_sorted(result, "doc_id", "clean_text") == [
        (1, "Où: ! stays "),
        (2, "clean"),
        (3, None),
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "a")]), make_df(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )


def test_job_matches_reference_on_sample_data(spark):
    rows = load_sample_rows("documents", "doc_id", "text")
    reference_rows = reference_decontaminate(
        rows, load_sample_rows("benchmark", "item_id", "text"), 10
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(joined_ids).hexdigest(),
            bool(hit_positions),
        )
        for doc_id, n_words, hit_positions, item_ids in reference_rows
        for joined_ids in [",".join(sorted(map(str, item_ids))).encode()]
    ]
    result = jobs.benchmark_decontamination(spark, sample_data_dir("sf0.01"))
    assert collect_sorted(result) == sort_rows(expected)
