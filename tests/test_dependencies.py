"""Tests that functional dependency discovery is exact and limits shuffle volume."""

from datetime import datetime, timedelta

from martwright.plain_sql import get_plain_sql
from martwright.plans.quality.discovery import discover_dependencies
from martwright.sources.schemas import ORDER_TIMESTAMP_COLUMNS
from tests.support import assert_matches_sql, sum_plan_metric, write_raw_tables


def test_rows_are_not_shuffled_once_per_ordered_column_pair(spark, tmp_path):
    def make_order(index: int) -> dict:
        timestamps = {
            name: datetime(2018, 1, 1)
            + timedelta(microseconds=index % (3000 - 100 * position))
            for position, name in enumerate(ORDER_TIMESTAMP_COLUMNS)
        }
        customer_id = "hot" if index % 10 == 0 else str(index // 2)
        status = ("created", "shipped", None)[index % 3]
        return {
            "order_id": str(index),
            "customer_id": customer_id,
            "order_status": status,
            **timestamps,
        }

    data_dir = write_raw_tables(tmp_path, raw_orders=map(make_order, range(3000)))
    result_df = discover_dependencies(spark, data_dir)
    assert_matches_sql(result_df, get_plain_sql(discover_dependencies), data_dir)
    assert (
        0 < sum_plan_metric(result_df, "Exchange", "shuffleRecordsWritten") < 35 * 3000
    )
