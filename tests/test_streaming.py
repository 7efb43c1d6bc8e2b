"""Test streaming jobs with late and duplicate rows, injected failures and checkpoint recovery."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright.sources import schemas
from martwright.streaming import facts, ingest, rollups
from martwright.streaming.runner import STATE_STORE_CONF, StreamOptions
from tests.support import make_raw_table, collect_sorted, stopping_at, write_raw_tables

OPTIONS = StreamOptions(files_per_batch=1, state_partitions=2)
DST_GAP_HOUR = datetime(2017, 10, 15, 0)


def day(day_of_month: int) -> datetime:
    return datetime(2018, 1, day_of_month)


def write_input_file(
    input_dir: Path, table: str, columns: str, rows: list[tuple]
) -> None:
    input_dir.mkdir(exist_ok=True)
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    pq.write_table(make_raw_table(table, records), input_dir / ".unfinished")
    (input_dir / ".unfinished").rename(
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    )


@pytest.fixture
def stream(large_spark, tmp_path):
    """Run a job over two input files, with a failure and restart between them.

    The first run fails after the initial rows are committed to ``sink_table`` but before the batch
    is committed to the checkpoint, so the second run replays that batch.
    """

    def run_with_restart(
        job, sink_table, source_table, columns, initial_rows, late_rows, *inputs
    ):
        args = (large_spark, f"{tmp_path}/in", *inputs, f"{tmp_path}/out", OPTIONS)
        write_input_file(tmp_path / "in", source_table, columns, initial_rows)
        with stopping_at(sink_table, version=2, published=True), pytest.raises(
            Exception, match="Stop"
        ):
            job(*args)
        write_input_file(tmp_path / "in", source_table, columns, late_rows)
        return job(*args)

    return run_with_restart


def test_order_state_ignores_duplicates_and_counts_late_updates(stream):
    state_df = stream(
        rollups.maintain_order_state,
        "order_state",
        schemas.ORDER_UPDATES,
        "update_seq updated_at order_id order_status",
        [
            (1, day(5), "o1", "shipped"),
            (2, day(5), "o2", "shipped"),
            (3, day(5), None, "lost"),
        ],
        [
            (1, day(5), "o1", "shipped"),
            (4, day(3), "o1", "created"),
            (5, day(5), "o2", None),
        ],
    )
    latest = collect_sorted(
        state_df, "order_id", "order_status", "update_seq", "n_updates"
    )
    assert latest == [("o1", "shipped", 1, 2), ("o2", None, 5, 2)]


def test_late_orders_update_their_wall_clock_hour_window(stream):
    def at_minute(minutes: int) -> datetime:
        return DST_GAP_HOUR + timedelta(minutes=minutes)

    hourly_df = stream(
        rollups.maintain_hourly_orders,
        "hourly_orders",
        schemas.ORDERS,
        "order_id order_purchase_timestamp",
        [
            ("o1", at_minute(0)),
            ("o2", at_minute(60)),
            (None, at_minute(0)),
            ("o3", None),
        ],
        [("o1", at_minute(30)), ("o2", at_minute(59))],
    )
    assert collect_sorted(hourly_df) == [
        (at_minute(0), at_minute(60), 3, 2),
        (at_minute(60), at_minute(120), 1, 1),
    ]


def test_item_facts_are_appended_exactly_once_with_dimension_keys(stream, tmp_path):
    static_tables = write_raw_tables(
        tmp_path / "raw",
        raw_orders=[{"order_id": "o1", "customer_id": "c"}] * 2,
        raw_customers=[{"customer_id": None}, {"customer_id": "c"}],
        raw_sellers=[{"seller_id": "s"}],
    )
    fact_df = stream(
        facts.append_item_facts,
        "fact_items",
        schemas.ORDER_ITEMS,
        "row_seq order_id seller_id",
        [(1, "o1", "s")],
        [(2, "unknown", None)],
        static_tables,
    )
    assert collect_sorted(
        fact_df, "item_row_seq", "order_row_seq", "customer_key", "seller_key"
    ) == [
        (1, 100, 2, 1),
        (1, 200, 2, 1),
        (2, None, 1, None),
    ]


def test_records_are_ingested_exactly_once_after_failure_between_table_writes(stream):
    # The corrupt records are synthetic.
    counts_df = stream(
        ingest.ingest_records,
        schemas.SELLERS,
        schemas.CSV_RECORDS,
        "source_name record_text",
        [(schemas.SELLERS, "s,1,NA,"), (schemas.SELLERS, "s,x,,")],
        [(schemas.SELLERS, "s,1,NA,"), ("other", "a,b")],
    )
    assert collect_sorted(counts_df) == [("other", 0, 1, 0), (schemas.SELLERS, 2, 1, 4)]


@pytest.mark.parametrize("stored", ["matched_reviews", "seen_orders"])
def test_reviews_join_to_orders_regardless_of_arrival_order(
    large_spark, tmp_path, stored
):
    def write_inputs(orders: list[tuple], reviews: list[tuple]) -> None:
        write_input_file(
            tmp_path / "o",
            schemas.ORDERS,
            f"row_seq order_id {schemas.PURCHASED_AT}",
            orders,
        )
        columns = f"row_seq order_id {schemas.ANSWERED_AT}"
        write_input_file(tmp_path / "r", schemas.ORDER_REVIEWS, columns, reviews)

    def run_job():
        paths = [f"{tmp_path}/{name}" for name in ("o", "r", "out")]
        return facts.match_reviews_to_orders(large_spark, *paths, OPTIONS)

    start = DST_GAP_HOUR
    end = DST_GAP_HOUR + timedelta(30)
    epsilon = timedelta(microseconds=1)
    write_inputs([(1, "a", start), (2, None, start)], [(1, "a", start), (2, "b", end)])
    with stopping_at(stored, version=2, published=True), pytest.raises(
        Exception, match="Stop"
    ):
        run_job()
    unmatched_reviews = [
        (4, "a", end + epsilon),
        (5, "a", start - epsilon),
        (6, None, start),
    ]
    write_inputs([(3, "b", start)], [(3, "a", end), *unmatched_reviews])
    matches = collect_sorted(
        run_job(), "order_row_seq", "review_row_seq", "hours_to_review"
    )
    assert matches == [(1, 1, 0.0), (1, 3, 720.0), (3, 2, 720.0)]


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path):
    def write_payment() -> None:
        write_input_file(tmp_path / "in", schemas.ORDER_PAYMENTS, "order_id", [("o1",)])

    write_payment()
    args = (f"{tmp_path}/in", f"{tmp_path}/out", replace(OPTIONS, interval="1 second"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(rollups.maintain_payment_totals, spark, *args)
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_payment()
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted(future.result(), "order_id", "n_payments") == [("o1", 2)]


def test_empty_input_returns_empty_table_and_preserves_session_conf(spark, tmp_path):
    conf_keys = [*STATE_STORE_CONF, "spark.sql.shuffle.partitions"]
    original_values = [spark.conf.get(key, None) for key in conf_keys]
    (tmp_path / "in").mkdir()
    totals_df = rollups.maintain_payment_totals(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", OPTIONS
    )
    assert collect_sorted(totals_df) == []
    assert [spark.conf.get(key, None) for key in conf_keys] == original_values
