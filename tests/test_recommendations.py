"""Tests that the short- and long-history code paths produce the same recommendations."""

import random
from datetime import datetime

from martwright.plans.learning import recommendations
from tests.support import sum_plan_metric, collect_sorted, write_raw_tables


def test_short_history_path_matches_long_history_path_with_less_shuffle(
    large_spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    ids = [str(i) for i in range(300)]
    data_dir = write_raw_tables(
        tmp_path,
        raw_customers=[{"customer_id": n, "customer_unique_id": n} for n in ids],
        raw_orders=[
            {
                "order_id": n,
                "customer_id": n,
                "order_purchase_timestamp": datetime(2018, 1, 1),
            }
            for n in ids
        ],
        raw_order_items=[
            {"order_id": n, "product_id": str(int(200 * rng.random() ** 3))}
            for n in ids
            for _ in range(300 if n == "0" else rng.randint(1, 6))
        ],
    )

    def run_recommender() -> tuple[list[tuple], int]:
        df = recommendations.recommend_products(large_spark, data_dir)
        return collect_sorted(df), sum_plan_metric(
            df, "Exchange", "shuffleRecordsWritten"
        )

    rows, n_shuffled = run_recommender()
    assert len(rows) == 3000 and 0 < n_shuffled < 5 * len(rows)
    monkeypatch.setattr(recommendations, "SHORT_HISTORY", 0)
    long_path_rows, long_path_n_shuffled = run_recommender()
    assert rows == long_path_rows and 2 * n_shuffled < long_path_n_shuffled
