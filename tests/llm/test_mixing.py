"""Tests that mix targets match a water-filling reference and sampling follows the weights."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.llm import jobs
from martwright.llm.mixing import fixed_weights, expand_mix, plan_mix, cyclic_weights
from tests.llm.corpora import (
    assert_columns_pass_through,
    documents,
    make_edge_case_rows,
    load_sample_rows,
)
from tests.support import make_df, collect_sorted, sample_data_dir

SCHEMA = "doc_id long, text string, source string"


def compute_water_filling_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if rate * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(result, rows):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        size = len((text or "").encode().split())
        sizes[source] += size
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = compute_water_filling_targets(sizes)
    plan_rows = result.collect()
    assert len(plan_rows) == len(rows)
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target // row.source_size if row.source_size else 0
        assert (
            epochs <= row.copies <= min(epochs + 1, 3)
            and row.taken == row.copies * row["size"]
        )
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_job_meets_targets_deterministically_on_sample_data(spark, large_spark):
    result = jobs.source_mix(spark, sample_data_dir("sf0.01"))
    assert_meets_targets(
        result, load_sample_rows("documents", "doc_id", "text", "source")
    )
    assert collect_sorted(result) == collect_sorted(
        jobs.source_mix(large_spark, sample_data_dir("sf0.01"))
    )


def test_redistributes_excess_budget_from_capped_sources(large_spark):
    n_documents = {"B": 200, "a": 1, "～": 22, "🙂": 90, "é": 3, None: 40}
    rows = [
        (n, "w " * (n % 9), name)
        for name, count in n_documents.items()
        for n in range(count)
    ]
    rows += [(doc_id, text, "odd") for doc_id, text in make_edge_case_rows("x y\vz")]
    rows += [(1, None, "void"), *[(2, "same row", "copies")] * 300]
    assert_meets_targets(
        plan_mix(make_df(large_spark, SCHEMA, rows), cyclic_weights([1, 2, 3])), rows
    )


def test_sampling_is_weighted_by_quality(spark):
    docs = make_df(spark, SCHEMA, [(n, "word", "web") for n in range(30_000)])
    quality = F.lit([1.0, 4.0, float("nan")])[F.col("doc_id") % 3]
    plan_df = plan_mix(
        docs, fixed_weights({"web": 1}), quality=quality, budget_share=0.05
    )
    sample_counts = Counter(
        doc_id % 3 for doc_id, in collect_sorted(expand_mix(plan_df), "doc_id")
    )
    assert (
        sample_counts.total() == 1500
        and 3.2 < sample_counts[1] / sample_counts[0] < 4.5
        and sample_counts[2] == 0
    )


def test_upsamples_long_texts_intact_and_excludes_unlisted_sources(spark):
    docs = documents(spark, [(1, "long " * 200_000), (2, "unwanted " * 900_000)])
    plan_df = plan_mix(
        docs.withColumn("source", F.left("text", F.lit(4))), fixed_weights({"long": 2})
    )
    mix = expand_mix(plan_df)
    assert collect_sorted(mix, "doc_id", "epoch", "target") == [
        (1, n, 600_000.0) for n in (1, 2, 3)
    ]
    assert_columns_pass_through(plan_df, replaced=["Copies"])


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(make_df(spark, SCHEMA, []), cyclic_weights([1, 2, 3])).collect() == []
    )
