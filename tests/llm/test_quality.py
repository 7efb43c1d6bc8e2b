"""Tests for ordinal regression on known parameters and the quality classifier on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import jobs
from martwright.llm.ordinal import OrdinalModel, SparseRows, fit_calibrated, fit_ordinal
from martwright.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    drop_rejected,
    labels_to_grades,
    train_quality_model,
    with_quality,
)
from tests.llm.corpora import (
    assert_columns_pass_through,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df, collect_sorted, sample_data_dir

RATING_SCHEMA = "doc_id long, grade int"


def test_fit_ordinal_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [2, -1, 0]
    thresholds = [-1.5, 0, 0.5, 3]
    ratings = 10 * np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows = SparseRows(
        np.arange(len(features) + 1) * 3,
        np.tile(range(3), len(features)),
        features.ravel(),
    )
    model = fit_ordinal(rows, ratings, np.full(3, 10.0))
    assert list(model.grades) == [0, 10, 20, 30, 40]
    assert [*model.weights, *model.thresholds] == pytest.approx(
        weights + thresholds, abs=0.1
    )
    assert (np.diff(model.tails(rows)) <= 0).all()


@pytest.mark.parametrize("weight, expected", [(1.0, [-1, 2]), (0.0, [0.5, 4])])
def test_calibration_adjusts_thresholds_only_for_predictive_scores(weight, expected):
    rng = np.random.default_rng(1)
    scores = 3 * rng.normal(size=20_000)
    ratings = np.searchsorted([-1, 2], scores + rng.logistic(size=len(scores)))
    rows = SparseRows(np.arange(len(scores) + 1), np.zeros(len(scores), int), scores)
    uncalibrated_model = OrdinalModel(
        np.arange(3), np.array([0.5, 4]), np.array([weight])
    )
    model = fit_calibrated(lambda *_: uncalibrated_model, rows, ratings)
    assert model.thresholds == pytest.approx(expected, abs=0.1)


@pytest.mark.parametrize("max_rows, junk, toxic", [(100, 0.35, 0.7), (400, 0.05, 0.2)])
def test_model_trained_on_small_sample_rejects_held_out_junk_and_toxic(
    spark, max_rows, junk, toxic
):
    docs, labels = (
        jobs.read_table(spark, sample_data_dir("sf0.1"), t)
        for t in ("documents", "labels")
    )
    ratings = labels_to_grades(labels)
    is_held_out = F.col("doc_id") % 2 == 0
    model = train_quality_model(docs, ratings.where(~is_held_out), max_rows)
    scored = with_quality(docs.where(is_held_out), model).join(ratings, "doc_id")
    keep_rates = dict(
        collect_sorted(scored.groupBy("grade").agg(F.avg(F.col("keep").cast("int"))))
    )
    assert (
        keep_rates[JUNK] < junk
        and keep_rates[TOXIC] < toxic
        and keep_rates[CLEAN] > 0.98
    )


def test_predicted_grades_match_held_out_labels(spark):
    docs, labels = (
        jobs.read_table(spark, sample_data_dir("sf0.1"), t)
        for t in ("documents", "labels")
    )
    ratings = labels_to_grades(labels)
    is_held_out = F.col("doc_id") % 4 == 0
    scored = with_quality(
        docs.where(is_held_out), train_quality_model(docs, ratings.where(~is_held_out))
    )
    means = scored.join(ratings, "doc_id").groupBy("grade")
    means = collect_sorted(
        means.agg(F.avg("expected_grade"), F.avg(F.col("keep").cast("int")))
    )
    assert [mean_grade for _, mean_grade, _ in means] == pytest.approx(
        [JUNK, TOXIC, CLEAN], abs=0.15
    )
    assert means[JUNK][2] < 0.05 and means[TOXIC][2] < 0.05 and means[CLEAN][2] > 0.99


def test_grade_is_null_when_required_flag_is_null(spark):
    flags = [(1, 0, None), (2, 1, 1), (3, 1, 0), (4, 1, None), (5, None, 0)]
    ratings = labels_to_grades(
        make_df(spark, "doc_id long, quality int, toxic int", flags)
    )
    assert collect_sorted(ratings) == [
        (1, JUNK),
        (2, TOXIC),
        (3, CLEAN),
        (4, None),
        (5, None),
    ]


def test_edge_case_scores_depend_only_on_text(large_spark):
    # Texts with "###" inserted are synthetic junk examples.
    rows = [
        (n, generate_text(n, 60).replace(" ", "### " if n % 2 else " "))
        for n in range(80)
    ]
    ratings = [(n, JUNK if n % 2 else CLEAN) for n in range(60)]
    ratings += [
        (None, JUNK),
        (0, None),
        (1, CLEAN),
        (903, CLEAN),
        (903, CLEAN),
        (5000, TOXIC),
    ]
    docs = documents(
        large_spark,
        [
            *rows,
            (82, generate_text(1, 90_000)),
            *make_edge_case_rows(generate_text(99, 60)),
        ],
    )
    model = train_quality_model(docs, make_df(large_spark, RATING_SCHEMA, ratings))
    assert list(model.grades) == [JUNK, CLEAN]

    scored = with_quality(docs, model)
    tail_probs = {
        (text or "", prob)
        for text, prob in collect_sorted(scored, "text", "tail_probability")
    }
    assert len(tail_probs) == len(dict(tail_probs)) and all(
        0 <= prob <= 1 for _, prob in tail_probs
    )
    accepted_df = drop_rejected(docs, model).where("doc_id < 900")
    assert collect_sorted(accepted_df, "doc_id") == [
        (n,) for n in (*range(0, 80, 2), 82)
    ]
    assert_columns_pass_through(scored)


@pytest.mark.parametrize("bound", [{"max_rows": 1}, {"max_bytes": 7}])
def test_training_sample_respects_size_limits(spark, bound):
    docs = documents(spark, [(n, "word") for n in range(10)])
    model = train_quality_model(
        docs, make_df(spark, RATING_SCHEMA, [(n, n) for n in range(10)]), **bound
    )
    assert (
        collect_sorted(with_quality(docs, model), "expected_grade")
        == [tuple(model.grades)] * 10
    )


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_keeps_all_documents_when_ratings_are_empty(spark, rows):
    docs = documents(spark, rows)
    scored = with_quality(
        docs, train_quality_model(docs, make_df(spark, RATING_SCHEMA, []))
    )
    assert collect_sorted(scored, "expected_grade", "keep") == [(None, True)] * len(
        rows
    )


def test_job_scores_all_documents_deterministically(spark, large_spark):
    first_run, second_run = (
        jobs.quality_classifier(s, sample_data_dir("sf0.01"))
        for s in (spark, large_spark)
    )
    assert first_run.count() == 1000 and collect_sorted(first_run) == collect_sorted(
        second_run
    )
