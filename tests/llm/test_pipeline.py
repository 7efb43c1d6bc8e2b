"""Tests for the corpus pipeline stages on synthetic documents and edge-case inputs."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martwright.llm.jobs import read_table
from martwright.workspace import materialize
from tests.llm.corpora import (
    assert_columns_pass_through,
    documents,
    make_edge_case_rows,
    load_sample_rows,
)
from tests.support import collect_sorted, sample_data_dir


def iter_stage_outputs(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_data_dir("sf0.01")))
        yield name, docs


def test_each_stage_removes_expected_documents(spark):
    docs = read_table(spark, sample_data_dir("sf0.01"), "documents")
    texts = dict(load_sample_rows("documents", "doc_id", "text"))
    labels = load_sample_rows("labels", "doc_id", "quality", "toxic")
    words = " ".join(
        texts[doc_id] for doc_id, *flags in labels if flags == [1, 0]
    ).split()[::7]
    unique_texts = [
        " ".join(words[start : start + 1500]) for start in range(0, 9000, 1500)
    ]
    lines = "\n".join(unique_texts[:3])
    benchmark_text = load_sample_rows("benchmark", "text")[0][0]
    # Synthetic test documents built from the words of documents labelled clean.
    synthetic_docs = {
        2000: lines,
        2001: lines,
        2002: f"{lines}\n{unique_texts[3]}",
        2003: unique_texts[4],
        2004: unique_texts[4].replace(" ", "  ", 5),
        2005: f"{unique_texts[5]} {benchmark_text}",
        2006: unique_texts[0].replace(" ", "### "),
    }
    rows = [
        (doc_id, text, "en", "new", len(text))
        for doc_id, text in synthetic_docs.items()
    ]
    results = dict(
        iter_stage_outputs(spark, docs.union(spark.createDataFrame(rows, docs.schema)))
    )

    remaining_ids = [
        {i for i, in collect_sorted(stage_df, "doc_id")} & synthetic_docs.keys()
        for stage_df in results.values()
    ]
    removed_ids = [
        before - after
        for before, after in zip([set(synthetic_docs), *remaining_ids], remaining_ids)
    ]
    assert removed_ids == [{2006}, {2001}, {2004}, {2005}, set()]
    mix = results.pop("source_mix").where("doc_id = 2002")
    assert set(collect_sorted(mix, "text", "n_chars")) == {
        (unique_texts[3], len(unique_texts[3]))
    }
    assert all(stage_df.dtypes == docs.dtypes for stage_df in results.values())


@pytest.mark.parametrize(
    "name, n_rows", list(zip(dict(corpus_pipeline.STAGES), [9, 8, 4, 9, 9]))
)
def test_each_stage_handles_edge_cases_and_column_name_collisions(spark, name, n_rows):
    unlabelled = [
        (doc_id and doc_id + 5000, text)
        for doc_id, text in make_edge_case_rows("a\nb\nc")
    ]
    null_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.lit(None).cast("long"),
    }
    colliding_columns = dict.fromkeys(
        ["keep", "n_removed", "hit_words", "size", "a.b"], F.lit("own")
    )
    docs = documents(spark, unlabelled).withColumns(null_columns | colliding_columns)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_data_dir("sf0.01"))
    assert result.drop("epoch").dtypes == docs.dtypes
    assert (
        collect_sorted(result, *[f"`{name}`" for name in colliding_columns])
        == [("own",) * 5] * n_rows
    )
    assert_columns_pass_through(result)


def test_empty_input_returns_no_rows_at_every_stage(spark):
    docs = read_table(spark, sample_data_dir("sf0.01"), "documents").limit(0)
    assert all(result.isEmpty() for _, result in iter_stage_outputs(spark, docs))


def test_run_returns_source_mix(spark):
    mix = corpus_pipeline.run(spark, sample_data_dir("sf0.001"))
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
    assert 100 < mix.count() == mix.select("doc_id", "epoch").distinct().count()
