"""Tests that sketches and samples stay within their documented error bounds."""

import math

import pytest

from martwright.operators.sketches import (
    estimate_distinct,
    estimate_quantiles,
    estimate_heavy_hitters,
)
from martwright.plans.analytics.customers import approx_active_customers
from martwright.plans.profile import sketches
from martwright.plans.profile.sampling import sample_orders
from martwright.sources.schemas import TABLE_SCHEMAS
from martwright.sources.stored import read_table
from tests.support import (
    query_duckdb,
    collect_sorted,
    sample_data_dir,
    write_raw_tables,
)


@pytest.fixture(params=["supplied", "awkward", "empty"])
def data_dir(request) -> str:
    if request.param == "supplied":
        return sample_data_dir("sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def close_enough(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT table_name, column_name, list(number ORDER BY number) FROM source_cells
           WHERE number IS NOT NULL GROUP BY ALL""",
    )
    values_by_column = {(table, column): values for table, column, values in exact}
    estimated = collect_sorted(sketches.approx_quartiles(spark, data_dir))
    assert len(estimated) == 19
    for table, column, n_values, min_value, *quartiles, max_value in estimated:
        values = values_by_column.get((table, column), [])
        assert n_values == len(values)
        if not values:
            assert [min_value, *quartiles, max_value] == [None] * 5
            continue
        assert (min_value, max_value) == (values[0], values[-1])
        for fraction, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            rank = fraction * n_values
            margin = 0.001 * n_values + 1
            assert (
                value
                in values[
                    max(math.ceil(rank - margin) - 1, 0) : math.floor(rank + margin)
                ]
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT table_name, column_name, count(value),
               count(DISTINCT if(number = 0, '0', value))
           FROM source_columns LEFT JOIN source_cells USING (table_name, column_name)
           WHERE table_name <> 'raw_translation' GROUP BY ALL ORDER BY ALL""",
    )
    estimated = collect_sorted(sketches.approx_distinct_counts(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, n_non_null, estimate), (*_, n_distinct) in zip(
        estimated, exact, strict=True
    ):
        assert (
            close_enough(estimate, n_distinct)
            and min(n_non_null, 1) <= estimate <= n_non_null
        )


def test_finds_all_heavy_hitters_and_excludes_rare_keys(spark, data_dir):
    columns = [
        (table, name)
        for table, names in sketches.HEAVY_HITTER_COLUMNS.items()
        for name in names
    ]
    exact = query_duckdb(
        data_dir,
        f"""SELECT column_name, value, count(*) AS n, sum(n) OVER (PARTITION BY column_name)
            FROM source_cells WHERE value IS NOT NULL AND (table_name, column_name) IN {*columns,}
            GROUP BY column_name, value""",
    )
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted(sketches.approx_heavy_keys(spark, data_dir))
    }
    assert heavy_hitters.keys() <= {row[:2] for row in exact}
    for column, value, n_rows, n_values in exact:
        if (column, value) in heavy_hitters:
            estimate, total = heavy_hitters[column, value]
            assert total == n_values and abs(estimate - n_rows) <= 0.001 * n_values
            assert n_rows >= 0.002 * n_values
        else:
            assert n_rows < 0.004 * n_values


def test_merging_sketches_across_partitions_preserves_accuracy(
    large_spark, monkeypatch
):
    monkeypatch.setattr("martwright.operators.sketches.MERGE_GROUPS", 4)
    n_rows = 600_000
    df = large_spark.range(n_rows, numPartitions=24).selectExpr(
        "if(id % 3 = 0, -1, id) AS x"
    )

    ((_, n_values, min_value, median, max_value),) = collect_sorted(
        estimate_quantiles(df, median=0.5)
    )
    assert (n_values, min_value, max_value) == (n_rows, -1, n_rows - 1)
    assert abs(median - n_rows / 4) <= 0.001 * n_rows
    assert close_enough(estimate_distinct(df).first().approx_distinct, n_rows * 2 // 3)
    ((_, value, approx_rows, _),) = collect_sorted(estimate_heavy_hitters(df, 0.003))
    assert value == "-1" and abs(approx_rows - n_rows / 3) <= 0.001 * n_rows


def test_approx_active_customers_are_within_tolerance(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """WITH dated AS (
               SELECT order_purchase_timestamp::DATE AS bought, customer_unique_id AS person
               FROM person_orders)
           SELECT today, count(*) FILTER (bought = today),
               count(DISTINCT person) FILTER (bought = today), count(DISTINCT person)
           FROM (SELECT DISTINCT bought AS today FROM dated)
           JOIN dated ON bought BETWEEN today - 29 AND today GROUP BY ALL ORDER BY ALL""",
    )
    estimated = collect_sorted(approx_active_customers(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert all(map(close_enough, estimated_row[2:], exact_row[2:]))


def test_samples_ten_percent_of_orders_with_all_related_rows(spark, data_dir, tmp_path):
    tables = (
        "raw_orders",
        "raw_order_items",
        "raw_order_payments",
        "raw_order_reviews",
    )
    counts = [
        f"(SELECT count(*) FROM {table} WHERE order_id = o.order_id)"
        for table in tables
    ]
    exact = query_duckdb(
        data_dir, f"SELECT order_id, {', '.join(counts)} FROM first_orders o"
    )
    sampled = collect_sorted(sample_orders(spark, data_dir, str(tmp_path)))

    assert set(sampled) <= set(exact)
    assert abs(len(sampled) - len(exact) / 10) <= 1.5 * math.sqrt(len(exact)) + 1
    for table in tables:
        assert read_table(spark, f"{tmp_path}/{table}").schema == TABLE_SCHEMAS[table]


def test_sampling_is_stable_when_orders_are_added(spark, tmp_path):
    def get_sampled_ids(name: str, order_ids: range) -> set[int]:
        data_dir = write_raw_tables(
            tmp_path / name, raw_orders=[{"order_id": str(n)} for n in order_ids]
        )
        return {
            int(key)
            for (key,) in collect_sorted(sample_orders(spark, data_dir), "order_id")
        }

    assert get_sampled_ids("few", range(300)) == get_sampled_ids(
        "more", range(900, -1, -1)
    ) & set(range(300))
