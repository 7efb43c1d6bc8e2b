"""Tests that the models beat baselines on held-out data, avoid leakage and handle edge cases."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import cycle
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from martwright.plans.learning import clusters, predictions
from martwright.plans.learning.forecast import forecast_daily_orders
from martwright.plans.learning.recommendations import (
    POPULARITY_WEIGHT,
    SMOOTHING_BUYERS,
    recommend_products,
)
from tests.support import (
    query_duckdb,
    assert_same_rows,
    name_of,
    collect_sorted,
    sample_data_dir,
    write_raw_tables,
)

PURCHASES_SQL = """
    SELECT DISTINCT customer_unique_id, product_id, order_purchase_timestamp < '2018-05-01'
    FROM raw_order_items JOIN person_orders USING (order_id) WHERE product_id IS NOT NULL"""
DATED_ORDER_COUNT_SQL = (
    "SELECT count(*) FROM first_orders WHERE order_purchase_timestamp IS NOT NULL"
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request) -> str:
    return sample_data_dir(request.param)


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def odd_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_labelled_splits(
    predictions_df, label: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = predictions_df.toArrow().to_pandas().dropna(subset=[label])
    return pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]


@pytest.mark.parametrize(
    ("job", "label", "prediction", "limit"),
    [
        (predictions.predict_delivery_days, "actual_days", "predicted_days", 0.85),
        (predictions.predict_freight, "freight_value", "predicted_freight", 0.70),
    ],
    ids=["delivery days", "freight"],
)
def test_regression_mae_beats_median_baseline(
    spark, data_dir, job, label, prediction, limit
):
    train, test = get_labelled_splits(job(spark, data_dir), label)
    actual = test[label].astype(float)
    baseline_mae = (actual - train[label].astype(float).median()).abs().mean()
    assert (actual - test[prediction]).abs().mean() <= limit * baseline_mae


def test_low_review_classifier_meets_auc_threshold(spark, data_dir):
    _, test = get_labelled_splits(
        predictions.predict_low_review(spark, data_dir), "is_low"
    )
    is_low = test["is_low"].astype(bool)
    mean_rank = test["low_probability"].rank()[is_low].mean()
    roc_auc = (mean_rank - (is_low.sum() + 1) / 2) / (~is_low).sum()
    assert roc_auc >= 0.7


def test_category_imputation_meets_accuracy_threshold(spark, data_dir):
    imputed_df = predictions.impute_product_category(spark, data_dir)
    _, test = get_labelled_splits(imputed_df, "product_category_name")
    assert (test["predicted_category"] == test["product_category_name"]).mean() >= 0.5


@pytest.mark.parametrize(
    ("job", "n_rows", "highest"),
    [
        (predictions.predict_delivery_days, DATED_ORDER_COUNT_SQL, 1e6),
        (predictions.predict_low_review, DATED_ORDER_COUNT_SQL, 1),
        (predictions.predict_freight, "SELECT count(*) FROM raw_order_items", 1e16),
    ],
    ids=["delivery days", "low review", "freight"],
)
def test_every_edge_case_row_gets_prediction_in_range(
    spark, odd_dir, job, n_rows, highest
):
    rows = collect_sorted(job(spark, odd_dir))
    assert [(len(rows),)] == query_duckdb(odd_dir, n_rows)
    assert all(0 <= row[-1] <= highest for row in rows)


def test_every_edge_case_product_gets_category_from_training_set(spark, odd_dir):
    rows = collect_sorted(predictions.impute_product_category(spark, odd_dir))
    assert [(len(rows),)] == query_duckdb(
        odd_dir, "SELECT count(*) FROM first_products"
    )
    assert {row[3] for row in rows} <= {row[2] for row in rows if row[1] == "train"}


def test_imputation_predicts_rare_category_at_high_cardinality(spark, tmp_path):
    samples = [(f"c{i // 2}", 1 + i % 5) for i in range(20_100)] + [("rare", 10**6)]
    products = [
        {
            "product_id": f"p{i}9",
            "product_category_name": category,
            "product_weight_g": weight,
        }
        for i, (category, weight) in enumerate([*samples, (None, 10**6)])
    ]
    imputed_df = predictions.impute_product_category(
        spark, write_raw_tables(tmp_path, raw_products=products)
    )
    assert collect_sorted(
        imputed_df.where("split = 'unlabelled'"), "predicted_category"
    ) == [("rare",)]


def make_small_marketplace(held_out_shift: int) -> dict[str, list[dict]]:
    """Build 40 single-item orders, offsetting the held-out half's labels by ``held_out_shift``."""
    tables = defaultdict(list)
    for i in range(40):
        is_held_out = i >= 20
        label = i % 3 + is_held_out * held_out_shift
        purchased_at = datetime(2018, 6 if is_held_out else 2, 1 + i % 20)
        order = {"order_id": f"o{i}"}
        product = {"product_id": f"p{i}{0 if is_held_out else 9}"}
        timestamps = {
            "order_purchase_timestamp": purchased_at,
            "order_estimated_delivery_date": purchased_at + timedelta(i % 3 + i % 2),
            "order_delivered_customer_date": purchased_at + timedelta(label),
        }
        item = {"seller_id": f"s{i % 2}", "freight_value": Decimal(label)}
        attributes = {
            "product_category_name": f"c{label}",
            "product_weight_g": 9 ** (i % 3),
        }
        review = {"review_score": 1 + label, "review_answer_timestamp": purchased_at}
        tables["raw_orders"].append(order | timestamps)
        tables["raw_order_items"].append(order | product | item)
        tables["raw_products"].append(product | attributes)
        tables["raw_order_reviews"].append(order | review)
    return tables


@pytest.mark.parametrize(
    ("job", "labels"),
    [
        (predictions.predict_delivery_days, "raw_orders"),
        (predictions.predict_low_review, "raw_order_reviews"),
        (predictions.predict_freight, "raw_order_items"),
        (predictions.impute_product_category, "raw_products"),
    ],
    ids=name_of,
)
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, job, labels):
    def predict(shift: int) -> list[tuple]:
        tables = make_small_marketplace(0) | {
            labels: make_small_marketplace(shift)[labels]
        }
        result_df = job(spark, write_raw_tables(tmp_path / str(shift), **tables))
        return collect_sorted(result_df, result_df.columns[0], result_df.columns[-1])

    original = predict(0)
    assert len({prediction for _, prediction in original}) > 1
    assert_same_rows(predict(2), original)


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    daily_orders = query_duckdb(
        data_dir,
        """SELECT customer_state, order_purchase_timestamp::DATE, count(*)
           FROM first_orders JOIN first_customers USING (customer_id) GROUP BY ALL""",
    )
    counts = Counter({(state, day): count for state, day, count in daily_orders})
    rows = collect_sorted(forecast_daily_orders(spark, data_dir))
    start = min(day for _, day, _, _ in rows)
    assert len(rows) == 28 * len({s for s, day in counts if s and day and day < start})

    model_sse = baseline_sse = 0
    for state, day, actual, forecast in rows:
        assert actual == counts[state, day]
        model_sse += (actual - forecast) ** 2
        baseline_sse += (
            actual - counts[state, start + timedelta((day - start).days % 7 - 7)]
        ) ** 2
    assert model_sse < baseline_sse


def test_forecast_ignores_orders_within_horizon(spark, tmp_path):
    def run_forecast(n_horizon_orders: int) -> list[tuple]:
        timestamps = [datetime(2018, 8, 3) - timedelta(n) for n in range(200)]
        timestamps += [datetime(2018, 8, 4)] * n_horizon_orders
        data_dir = write_raw_tables(
            tmp_path / str(n_horizon_orders),
            raw_customers=[{"customer_id": "c", "customer_state": "AA"}],
            raw_orders=[
                {
                    "order_id": str(i),
                    "customer_id": "c",
                    "order_purchase_timestamp": timestamp,
                }
                for i, timestamp in enumerate(timestamps)
            ],
        )
        return collect_sorted(forecast_daily_orders(spark, data_dir), "forecast_orders")

    for n_horizon_orders in (0, 50):
        assert_same_rows(run_forecast(n_horizon_orders), [(1.0,)] * 28)


@pytest.mark.parametrize("n_days", [3, 4 * 7, 45, 16 * 7, 100 * 7])
def test_constant_demand_gives_constant_forecast_for_any_history_length(
    spark, tmp_path, n_days
):
    timestamps = [datetime(2018, 8, 3) - timedelta(n // 10) for n in range(10 * n_days)]
    data_dir = write_raw_tables(
        tmp_path,
        raw_customers=[{"customer_id": "c", "customer_state": "AA"}],
        raw_orders=[
            {
                "order_id": str(i),
                "customer_id": "c",
                "order_purchase_timestamp": timestamp,
            }
            for i, timestamp in enumerate(timestamps)
        ],
    )
    forecast = collect_sorted(forecast_daily_orders(spark, data_dir), "forecast_orders")
    assert_same_rows(forecast, [(10.0,)] * 28)


def test_forecasts_are_finite_on_edge_case_data(spark, odd_dir):
    assert all(
        0 <= row[3] < 1e6
        for row in collect_sorted(forecast_daily_orders(spark, odd_dir))
    )


def get_validated_recommendations(spark, data_dir: str) -> tuple[dict, dict, dict]:
    """Check eligibility and return each customer's recommended, train and test products."""
    train = defaultdict(set)
    test = defaultdict(set)
    recs = defaultdict(list)
    for customer, product, is_train in query_duckdb(data_dir, PURCHASES_SQL):
        (train if is_train else test)[customer].add(product)
    for customer, position, product in collect_sorted(
        recommend_products(spark, data_dir)
    ):
        recs[customer].append(product)
        assert position == len(recs[customer])

    catalog = set().union(*train.values())
    assert recs.keys() <= train.keys()
    for customer, history in train.items():
        assert (
            len(set(recs[customer]))
            == len(recs[customer])
            == min(10, len(catalog) - len(history))
        )
        assert catalog.issuperset(recs[customer]) and history.isdisjoint(recs[customer])
    return recs, train, test


def test_recommendation_hit_rate_beats_popularity_baseline(spark):
    recs, train, test = get_validated_recommendations(spark, sample_data_dir("sf0.1"))
    buyer_counts = Counter(product for history in train.values() for product in history)
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    model_hits = baseline_hits = 0
    for customer in train.keys() & test.keys():
        best_sellers = [
            product for product in by_popularity if product not in train[customer]
        ][:10]
        model_hits += not test[customer].isdisjoint(recs[customer])
        baseline_hits += not test[customer].isdisjoint(best_sellers)
    assert model_hits > baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    recs, train, _ = get_validated_recommendations(spark, sample_data_dir("sf0.01"))
    buyer_counts = Counter(product for history in train.values() for product in history)
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    rank = {product: i for i, product in enumerate(by_popularity)}
    n_buyers = np.array([buyer_counts[p] for p in by_popularity])
    cooccurrence = np.zeros((len(rank),) * 2)
    history_ranks = {
        customer: sorted(map(rank.get, history)) for customer, history in train.items()
    }
    for top_rank, *other_ranks in history_ranks.values():
        cooccurrence[top_rank, other_ranks] += 1
    affinity = (cooccurrence + cooccurrence.T) / (n_buyers[:, None] + SMOOTHING_BUYERS)
    for customer, ranks in history_ranks.items():
        scores = affinity[ranks].max(axis=0) + POPULARITY_WEIGHT * n_buyers / len(
            history_ranks
        )
        scores[ranks] = -1
        assert recs[customer] == [
            by_popularity[i] for i in np.argsort(-scores, kind="stable")[:10]
        ]


def test_recommendations_are_eligible_on_edge_case_data(spark, odd_dir):
    get_validated_recommendations(spark, odd_dir)


def test_recommends_remaining_products_when_nearly_all_are_purchased(spark, tmp_path):
    purchases = {
        "hoarder": range(49_997),
        "rival": range(40_000),
        "other": range(49_995, 50_000),
    }
    order_fields = {"order_purchase_timestamp": datetime(2018, 1, 1)}
    data_dir = write_raw_tables(
        tmp_path,
        raw_customers=[
            {"customer_id": name, "customer_unique_id": name} for name in purchases
        ],
        raw_orders=[
            {"order_id": name, "customer_id": name, **order_fields}
            for name in purchases
        ],
        raw_order_items=[
            {"order_id": name, "product_id": f"p{i:05}"}
            for name, product_indices in purchases.items()
            for i in product_indices
        ],
    )
    recs, _, _ = get_validated_recommendations(spark, data_dir)
    assert recs["hoarder"] == ["p49997", "p49998", "p49999"]


def validate_and_score_hubs(spark, data_dir: str) -> float:
    """Check that the hubs are a k-means solution and return the unexplained variance ratio."""
    pdf = clusters.delivery_hubs(spark, data_dir).toArrow().to_pandas()
    if pdf.empty:
        return 0.0
    points = pdf[["lat", "lng"]].to_numpy()
    assigned_hubs = pdf[["hub_lat", "hub_lng"]].to_numpy()
    hubs = np.unique(assigned_hubs, axis=0)
    assert len(hubs) == min(12, len(np.unique(points, axis=0)))
    assert set(pdf["hub"]) == set(range(1, len(hubs) + 1))

    distances = np.linalg.norm(points - assigned_hubs, axis=1)
    assert (
        distances <= np.linalg.norm(points[:, None] - hubs, axis=2).min(axis=1) + 1e-12
    ).all()
    centroids = pdf.groupby("hub")[["lat", "lng"]].transform("mean").to_numpy()
    assert np.linalg.norm(centroids - assigned_hubs, axis=1).max() <= 0.05
    return (distances**2).sum() / ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_hubs_explain_most_variance(spark, scale):
    assert validate_and_score_hubs(spark, sample_data_dir(scale)) <= 0.15


def test_delivery_hubs_raises_when_kmeans_does_not_converge(spark):
    oscillating = cycle([([(0.0, 0.0), (1.0, lng)], None) for lng in (1.0, 9.0)])
    with mock.patch.object(clusters, "_assign", side_effect=oscillating), pytest.raises(
        ArithmeticError
    ):
        clusters.delivery_hubs(spark, sample_data_dir("sf0.001"), n_hubs=2)


def test_hubs_are_valid_on_edge_case_data(spark, odd_dir):
    validate_and_score_hubs(spark, odd_dir)


def test_segments_separate_dissimilar_customers(spark, tmp_path):
    profiles = {
        "thrifty": (datetime(2017, 1, 1), 10, 1),
        "lavish": (datetime(2018, 6, 1), 900, 12),
    }
    tables = defaultdict(list)
    for profile, (purchased_at, base_amount, installments) in profiles.items():
        for i in range(20):
            name = f"{profile}{i}"
            amount = Decimal(base_amount + i)
            ids = {"order_id": name, "customer_id": name, "customer_unique_id": name}
            payment = {"payment_value": amount, "payment_installments": installments}
            tables["raw_customers"].append(ids)
            tables["raw_orders"].append(
                ids | {"order_purchase_timestamp": purchased_at}
            )
            tables["raw_order_payments"].append(
                ids | payment | {"payment_type": profile}
            )

    segments_df = clusters.customer_segments(
        spark, write_raw_tables(tmp_path, **tables), n_segments=2
    )
    counts = Counter(collect_sorted(segments_df, "main_payment_type", "segment"))
    assert sorted(counts.values()) == [20, 20] and {
        segment for _, segment in counts
    } == {1, 2}


def test_segments_separate_customers_differing_only_in_rare_categories(spark, tmp_path):
    common_products = [f"common{i}" for i in range(12)]
    tables = defaultdict(list)
    for name in [*common_products, "rare0", "rare1"]:
        tables["raw_products"].append(
            {"product_id": name, "product_category_name": name}
        )
    for i in range(20):
        ids = dict.fromkeys(
            ["order_id", "customer_id", "customer_unique_id"], f"{i:02}"
        )
        tables["raw_customers"].append(ids)
        tables["raw_orders"].append(
            ids | {"order_purchase_timestamp": datetime(2018, 1, 1)}
        )
        tables["raw_order_items"] += [
            ids | {"product_id": p} for p in [*common_products, f"rare{i % 2}"]
        ]

    segments_df = clusters.customer_segments(
        spark, write_raw_tables(tmp_path, **tables), n_segments=2
    )
    actual = [
        segment
        for _, segment in collect_sorted(segments_df, "customer_unique_id", "segment")
    ]
    assert actual in ([1, 2] * 10, [2, 1] * 10)


def test_every_edge_case_customer_gets_segment(spark, odd_dir):
    segments = collect_sorted(
        clusters.customer_segments(spark, odd_dir), "customer_unique_id", "segment"
    )
    customers = query_duckdb(
        odd_dir, "SELECT DISTINCT customer_unique_id FROM person_orders ORDER BY ALL"
    )
    assert [row[:1] for row in segments] == customers
    assert all(1 <= segment <= 6 for _, segment in segments)
