"""Test reporting jobs against hand-computed results for nulls, ties and boundary values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.plans.analytics import (
    baskets,
    customers,
    delivery,
    finance,
    sales,
    sellers,
)
from martwright.plans.quality import discovery, keys, measures, orders
from tests.support import assert_same_rows, collect_sorted, write_raw_tables

JANUARY, FEBRUARY, APRIL = (date(2018, month, 1) for month in (1, 2, 4))


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: collect_sorted(
        job(spark, write_raw_tables(tmp_path, **tables))
    )


def at(month: int, day: int, hour: int = 0) -> datetime:
    return datetime(2018, month, day, hour)


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build records keyed by the space-separated ``columns``, with amounts as exact decimals."""

    def cast(name: str, value: object) -> object:
        is_amount = (
            name in ("price", "freight_value", "payment_value") and value is not None
        )
        return Decimal(str(value)) if is_amount else value

    return [
        {n: cast(n, value) for n, value in zip(columns.split(), row, strict=True)}
        for row in rows
    ]


def make_purchase_tables(*rows: tuple) -> dict[str, list[dict]]:
    """Build orders and customers from ``(order_id, customer_unique_id, purchase timestamp)``."""
    columns = "customer_id order_id customer_unique_id order_purchase_timestamp"
    records = table(columns, *[(row[0], *row) for row in rows])
    return {"raw_orders": records, "raw_customers": records}


def test_sales_cube_distinguishes_null_values_from_subtotals(run):
    actual = run(
        sales.sales_cube,
        raw_order_items=table(
            "order_id product_id price freight_value",
            ("o", "p", 10, 1),
            ("o", "p", None, 2),
            ("unknown", "q", 5, None),
            (None, None, None, None),
        ),
        raw_orders=table(
            "order_id customer_id order_purchase_timestamp",
            ("o", "c", at(1, 31)),
            ("o", "c", at(2, 1)),
        ),
        raw_customers=table("customer_id customer_state", ("c", "AA")),
        raw_products=table("product_id product_category_name", ("p", "x"), ("q", "y")),
        raw_translation=table(
            "product_category_name product_category_name_english",
            ("x", "z"),
            ("x", "y"),
            ("y", None),
        ),
    )
    matched_groups = [
        (0, JANUARY, "AA", "y"),
        (1, JANUARY, "AA", None),
        (2, JANUARY, None, "y"),
        (3, JANUARY, None, None),
        (4, None, "AA", "y"),
        (5, None, "AA", None),
        (6, None, None, "y"),
    ]
    null_rows = [
        (grouping_id, None, None, None, 2, 1, 5, 0) for grouping_id in range(7)
    ]
    total = (7, None, None, None, 4, 2, 15, 3)
    assert_same_rows(
        actual, [*[(*key, 2, 1, 10, 3) for key in matched_groups], *null_rows, total]
    )


def test_backlog_includes_inactive_days_and_counts_overdue_only_after_estimated_date(
    run,
):
    actual = run(
        delivery.open_order_backlog,
        raw_orders=table(
            "order_id order_status order_purchase_timestamp order_delivered_customer_date "
            "order_estimated_delivery_date",
            ("late", None, at(1, 1, 23), at(1, 5), at(1, 2)),
            ("delivered before bought", "delivered", at(1, 2), at(1, 1), at(1, 1)),
            ("never delivered", "Canceled", at(1, 4), None, None),
            ("dropped", "canceled", at(1, 1), None, None),
            ("dropped", "shipped", at(1, 1), None, None),
            ("untimed", "shipped", None, at(1, 9), None),
            (None, "shipped", at(1, 1), None, None),
        ),
    )
    assert [(day.day, *counts) for day, *counts in actual] == [
        (1, 1, 0, 1, 0),
        (2, 1, 1, 1, 0),
        (3, 0, 0, 1, 1),
        (4, 1, 0, 2, 1),
        (5, 0, 1, 1, 0),
    ]


def test_rfm_scores_count_only_strictly_lower_ranked_customers(run):
    actual = run(
        customers.customer_rfm,
        **make_purchase_tables(
            ("a1", "a", at(1, 1)),
            ("a2", "a", at(1, 10, 1)),
            ("b1", "b", at(1, 9, 23)),
            ("c1", "c", at(1, 9)),
            ("d1", "d", at(1, 2)),
            ("nobody's", None, at(3, 1)),
            ("untimed", "e", None),
        ),
        raw_order_payments=table(
            "order_id payment_value", ("a1", 5), ("a1", 5), ("b1", 10), ("c1", None)
        ),
    )
    assert actual == [
        ("a", 0, 2, 10, 4, 4, 3),
        ("b", 1, 1, 10, 2, 1, 3),
        ("c", 1, 1, 0, 2, 1, 1),
        ("d", 8, 1, 0, 1, 1, 1),
    ]


def test_drift_requires_values_in_previous_calendar_month(run):
    prices = {
        "1": [1, 2, 2, 7],
        "2": [2, 3, None],
        "3": [None],
        "4": [9],
        "unknown": [5],
    }
    actual = run(
        measures.monthly_drift,
        raw_orders=table(
            "order_id order_purchase_timestamp", *[(n, at(int(n), 28)) for n in "1234"]
        ),
        raw_order_items=table(
            "order_id price", *[(o, p) for o in prices for p in prices[o]]
        ),
    )
    expected = [
        (JANUARY, 4, 3.0, None),
        (FEBRUARY, 2, 2.5, 0.25),
        (APRIL, 1, 9.0, None),
    ]
    assert_same_rows(actual, [("price", *row) for row in expected])


def test_price_on_iqr_bound_is_not_an_outlier(run):
    within_bounds = [("p", price) for price in (0.7, 1, 1.05, 1.1, 1.4, None)]
    with_outliers = [
        (None, 0.69),
        (None, 1),
        ("unknown", 1.05),
        ("blank", 1.1),
        ("blank", 1.41),
    ]
    actual = run(
        measures.price_outliers,
        raw_products=table(
            "product_id product_category_name", ("p", "x"), ("blank", None)
        ),
        raw_order_items=table("product_id price", *within_bounds, *with_outliers),
    )
    assert actual == [
        (700, None, None, Decimal("0.69"), 1.0, 1.1),
        (1100, "blank", None, Decimal("1.41"), 1.0, 1.1),
    ]


def test_scorecard_counts_distinct_orders_and_treats_shipping_at_deadline_as_on_time(
    run,
):
    actual = run(
        sellers.seller_scorecard,
        raw_order_items=table(
            "seller_id order_id product_id price shipping_limit_date",
            ("s", "o", "p", 1, at(1, 5)),
            ("s", "o", "p", 2, at(1, 4)),
            ("s", "o", None, None, None),
            ("s", "unknown", "q", 4, at(1, 1)),
            ("bare", None, None, None, None),
            (None, "o", "p", 8, at(1, 1)),
        ),
        raw_orders=table("order_id order_delivered_carrier_date", ("o", at(1, 5))),
        raw_order_reviews=table(
            "order_id review_score review_answer_timestamp",
            ("o", 1, at(2, 1)),
            ("o", 3, at(2, 2)),
            ("o", 5, at(2, 2)),
            ("o", 1, None),
            ("unknown", 1, at(2, 1)),
            (None, 5, at(2, 1)),
        ),
    )
    assert actual == [("bare", 1, 0, 0, 0, None, None), ("s", 4, 2, 2, 7, 0.5, 2.5)]


def test_cohort_retention_uses_calendar_months_and_omits_empty_months(run):
    actual = run(
        customers.cohort_retention,
        **make_purchase_tables(
            ("a1", "a", at(1, 31, 23)),
            ("a2", "a", at(2, 1)),
            ("a3", "a", at(2, 2)),
            ("b1", "b", at(1, 1)),
            ("b2", "b", at(4, 30)),
            ("c0", "c", None),
            ("c1", "c", at(4, 1)),
            ("nobody's", None, at(1, 1)),
        ),
    )
    assert actual == [
        (JANUARY, 0, 2, 2, 2, 1.0),
        (JANUARY, 1, 1, 2, 2, 0.5),
        (JANUARY, 3, 1, 1, 2, 0.5),
        (APRIL, 0, 1, 1, 1, 1.0),
    ]


def test_reconciliation_is_exact_and_flags_sequence_gaps_duplicates_and_nulls(run):
    actual = run(
        orders.payment_reconciliation,
        raw_order_items=table(
            "order_id price freight_value",
            ("a", 0.1, 0.2),
            ("b", 1, None),
            ("c", 1, 0),
            ("d", None, None),
            (None, 1, 1),
        ),
        raw_order_payments=table(
            "order_id payment_sequential payment_value",
            ("a", 2, 0.3),
            ("a", 1, None),
            ("b", 1, 0.5),
            ("b", 1, 0.5),
            ("b", 3, 0.01),
            ("c", 2, 0.99),
            ("e", None, None),
        ),
    )
    assert actual == [
        ("a", Decimal("0.3"), Decimal("0.3"), 0, "balanced", True),
        ("b", 1, Decimal("1.01"), Decimal("0.01"), "overpaid", False),
        ("c", 1, Decimal("0.99"), Decimal("-0.01"), "underpaid", False),
        ("d", 0, None, None, "no_payments", None),
        ("e", None, 0, None, "no_items", False),
    ]


def test_near_key_threshold_includes_exactly_99_percent_distinct(run):
    customer_ids = [None, None, *map(str, range(98))]
    unique_ids = [*map(str, range(97)), "same", "same", "same"]
    actual = run(
        keys.discover_keys,
        raw_customers=table(
            "customer_id customer_unique_id", *zip(customer_ids, unique_ids)
        ),
    )
    assert len(actual) == 24
    assert [row[1:] for row in actual if row[0] == "raw_customers"] == [
        ("customer_id", 100, 99, False, True, True),
        ("customer_id,customer_unique_id", 100, 100, True, True, False),
        ("customer_unique_id", 100, 98, False, False, False),
    ]


@pytest.mark.parametrize(("n_baskets", "is_frequent"), [(3000, True), (3001, False)])
def test_frequent_itemset_requires_min_count_and_min_support(
    run, n_baskets, is_frequent
):
    contents = ["aB", "aaB", "aBc", "c", *"x" * (n_baskets - 4), "?"]
    items = [
        (str(index), product)
        for index, basket in enumerate(contents)
        for product in basket
    ]
    actual = run(
        baskets.frequent_category_sets,
        raw_products=table("product_id product_category_name", *zip("aBcx", "aBcx")),
        raw_order_items=table("order_id product_id", *items, (None, "c")),
    )
    borderline_itemsets = [
        (["B"], 1, 3, 0.001),
        (["B", "a"], 2, 3, 0.001),
        (["a"], 1, 3, 0.001),
    ]
    frequent_itemset = (["x"], 1, n_baskets - 4, (n_baskets - 4) / n_baskets)
    assert actual == [*borderline_itemsets * is_frequent, frequent_itemset]


def test_functional_dependency_violations_exclude_most_frequent_value(run):
    pairs = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), ("b", None)]
    actual = run(
        discovery.discover_dependencies,
        raw_sellers=table("seller_city seller_state", *pairs),
    )
    assert len(actual) == 284
    assert ("raw_sellers", "seller_city", "seller_state", 4, 2, 1, 1, 0.75) in actual


def test_revenue_bridge_rounds_base_away_from_zero_and_includes_month_without_sales(
    run,
):
    items = [
        ("1", "p", 0.01),
        ("1", "p", 0.02),
        ("1", "q", 5),
        ("2", "p", 1),
        ("4", "q", 7),
    ]
    actual = run(
        finance.revenue_bridge,
        raw_orders=table(
            "order_id order_purchase_timestamp", *[(n, at(int(n), 9)) for n in "124"]
        ),
        raw_order_items=table("order_id product_id price", *items),
    )
    assert [(month.month, *map(float, amounts)) for month, _, *amounts in actual] == [
        (1, 5.03, 0, 5.03, 0, 0, 0),
        (2, 1, 5.03, 0, 5, 0.98, -0.01),
        (3, 0, 1, 0, 1, 0, 0),
        (4, 7, 0, 7, 0, 0, 0),
    ]


def test_first_installment_gets_remainder_and_excessive_counts_have_null_due_month(run):
    payments = [
        ("o", 3, 10),
        ("o", 2, -0.03),
        ("o", 0, 1),
        ("o", 10**15, 4),
        ("unknown", 2, 5),
    ]
    actual = run(
        finance.installment_schedule,
        raw_orders=table("order_id order_purchase_timestamp", ("o", at(1, 31))),
        raw_order_payments=table(
            "order_id payment_installments payment_value", *payments
        ),
    )
    assert [
        (due and due.month, n, *map(float, amounts)) for _, due, n, *amounts in actual
    ] == [
        (None, 2, 9, 0),
        (1, 3, 4.32, 6.65),
        (2, 2, 3.32, 3.33),
        (3, 1, 3.33, 0),
    ]
