"""Tests that incremental loads give the same tables regardless of batching, crashes or replays."""

from datetime import date, datetime
from unittest import mock

import pytest

from martwright.operators import surrogate_keys
from martwright.plain_sql import get_plain_sql
from martwright.plans.incremental import key_maps, orders, sellers
from martwright.plans.incremental.feeds import process_new_updates, split_into_batches
from martwright.plans.quality.orders import validate_orders
from martwright.sources.raw_tables import RawTables
from martwright.sources.stored import KeyedTable, PartitionedTable, read_table
from martwright.workspace import checkpointed, materialize
from tests.support import (
    Stop,
    assert_matches_sql,
    name_of,
    sum_plan_metric,
    collect_sorted,
    stopping_at,
    write_raw_tables,
)


def day(day_of_month: int, month: int = 1) -> datetime:
    return datetime(2018, month, day_of_month)


def make_seller_update(
    update_seq: int, day_of_month: int, city: str, seller_id: str = "s"
) -> dict:
    return {
        "update_seq": update_seq,
        "updated_at": day(day_of_month),
        "seller_id": seller_id,
        "seller_city": city,
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (orders.merge_orders, "current_orders"),
        (orders.refresh_fact_months, "items_by_month"),
        (sellers.merge_dim_sellers, "current_sellers"),
        (sellers.seller_history, "seller_history"),
        (key_maps.stable_customer_keys, "person_keys"),
    ],
    ids=name_of,
)
def test_rerun_with_different_batch_count_recovers_from_crash(
    spark, awkward_dir, tmp_path, job, table
):
    with stopping_at(table, version=3), pytest.raises(Stop):
        job(spark, awkward_dir, str(tmp_path), n_batches=3)
    result_df = job(spark, awkward_dir, str(tmp_path), n_batches=1)
    assert_matches_sql(result_df, get_plain_sql(job), awkward_dir)


def test_batches_are_consecutive_and_complete(spark):
    df = spark.range(100)
    batches = [collect_sorted(batch) for batch in split_into_batches(df, "id", 4)]
    assert [len(batch) for batch in batches] == [25] * 4
    assert [row for batch in batches for row in batch] == collect_sorted(df)


def test_merge_ignores_stale_updates_and_allows_reverts(spark, tmp_path):
    def merge(update_seq: int, day_of_month: int, status: str) -> list[tuple]:
        order = {"order_id": "o", "order_status": status}
        data_dir = write_raw_tables(
            tmp_path / str(update_seq),
            raw_orders=[{"order_id": "o", "order_status": "created"}],
            order_updates=[
                {"update_seq": update_seq, "updated_at": day(day_of_month), **order}
            ],
        )
        merged_df = orders.merge_orders(spark, data_dir, f"{tmp_path}/out")
        return collect_sorted(merged_df, "order_status", "outcome")

    assert merge(1, 5, "shipped") == [("shipped", "changed")]
    assert merge(2, 3, "approved") == [("shipped", "changed")]
    assert merge(3, 5, "created") == [("created", "unchanged")]


def test_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    def make_order(order_id: str, month: int) -> dict:
        return {"order_id": order_id, "order_purchase_timestamp": day(9, month)}

    def refresh(name: str, updates: list[dict]) -> PartitionedTable:
        data_dir = write_raw_tables(
            tmp_path / name,
            raw_orders=[make_order("stays", 1), make_order("moves", 2)],
            raw_order_items=[{"order_id": "stays"}, {"order_id": "moves"}],
            order_updates=updates,
        )
        orders.refresh_fact_months(spark, data_dir, str(tmp_path))
        return PartitionedTable(spark, f"{tmp_path}/items_by_month", "purchase_month")

    january = [date(2018, 1, 1)]
    update = {"update_seq": 1, "updated_at": day(1, 6), **make_order("moves", 3)}
    before = refresh("a", [])
    after = refresh("b", [update])
    replayed = refresh("c", [update])

    months = collect_sorted(after.read(), "order_id", "purchase_month")
    assert months == [("moves", date(2018, 3, 1)), ("stays", *january)]
    january_files = before.read_partitions(january).inputFiles()
    assert after.read_partitions(january).inputFiles() == january_files
    assert replayed.version == after.version


def make_order_month_update(month: int) -> dict:
    timestamps = {
        "updated_at": day(month, 9),
        "order_purchase_timestamp": day(1, month),
    }
    return {"update_seq": month, "order_id": "o2", **timestamps}


def write_monthly_orders(data_dir, updates: list[dict]) -> str:
    rows = [
        {"order_id": f"o{n}", "order_purchase_timestamp": day(1, n)} for n in (1, 2)
    ]
    return write_raw_tables(
        data_dir, raw_orders=rows, raw_order_items=rows, order_updates=updates
    )


def test_refresh_does_not_read_unaffected_partitions(spark, tmp_path):
    orders.refresh_fact_months(
        spark, write_monthly_orders(tmp_path / "a", []), str(tmp_path)
    )
    (january_file,) = tmp_path.glob(
        "items_by_month/data/*/purchase_month=2018-01-01/*.parquet"
    )
    january_file.write_text("corrupted for the test")
    orders.refresh_fact_months(
        spark,
        write_monthly_orders(tmp_path / "b", [make_order_month_update(3)]),
        str(tmp_path),
    )
    table = PartitionedTable(spark, f"{tmp_path}/items_by_month", "purchase_month")
    assert collect_sorted(table.read_partitions([date(2018, 3, 1)]), "order_id") == [
        ("o2",)
    ]


def test_refresh_recovers_from_crash_while_moving_items_between_partitions(
    spark, tmp_path
):
    data_dir = write_monthly_orders(
        tmp_path / "raw", [make_order_month_update(3), make_order_month_update(4)]
    )
    with stopping_at("items_by_month", version=2, published=True), pytest.raises(Stop):
        orders.refresh_fact_months(spark, data_dir, str(tmp_path), n_batches=2)
    result_df = orders.refresh_fact_months(spark, data_dir, str(tmp_path), n_batches=1)
    assert collect_sorted(result_df, "purchase_month", "n_items") == [
        (date(2018, n, 1), 1) for n in (1, 4)
    ]


def test_rerun_processes_only_new_updates(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    batch_sizes = []
    for n_updates in (9, 9, 11, 11):
        feed_df = spark.range(n_updates).toDF("update_seq")
        process_new_updates(
            feed_df, table, 1, lambda batch: batch_sizes.append(batch.count())
        )
    assert batch_sizes == [9, 2]


def test_small_batch_does_not_shuffle_full_key_map(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    key_map_df = materialize(
        session.range(300_000).selectExpr("md5(string(id)) AS id", "id + 1 AS key")
    )
    batch_df = materialize(
        session.range(-1, 2).selectExpr("md5(string(id)) AS id", "id AS seq")
    )
    with mock.patch.object(
        surrogate_keys, "checkpointed", wraps=checkpointed
    ) as checkpoint_spy:
        new_keys_df = surrogate_keys.assign_surrogate_keys(
            batch_df, key_map_df, "id", "key", "seq"
        )
    assert collect_sorted(new_keys_df, "seq", "key") == [(-1, 300_001)]
    assert (
        sum_plan_metric(
            checkpoint_spy.call_args.args[0], "Exchange", "shuffleRecordsWritten"
        )
        < 10
    )


def test_late_arriving_update_corrects_validity_ranges(spark, tmp_path):
    def merge(update: dict) -> list[tuple]:
        data_dir = write_raw_tables(
            tmp_path / str(update["update_seq"]),
            raw_sellers=[{"seller_id": "s", "seller_city": "home"}],
            seller_updates=[update],
        )
        history_df = sellers.seller_history(spark, data_dir, f"{tmp_path}/out")
        return collect_sorted(
            history_df, "version", "seller_city", "valid_from", "valid_to"
        )

    assert merge(make_seller_update(1, 9, "home")) == [(1, "home", None, None)]
    assert merge(make_seller_update(2, 4, "away")) == [
        (1, "home", None, day(4)),
        (2, "away", day(4), day(9)),
        (3, "home", day(9), None),
    ]
    assert merge(make_seller_update(3, 4, "home")) == [(1, "home", None, None)]


def test_surrogate_keys_are_stable_when_load_order_changes(spark, tmp_path):
    def load(ids: str) -> list[tuple]:
        data_dir = write_raw_tables(
            tmp_path / ids, raw_customers=[{"customer_id": key} for key in ids]
        )
        keys_df = key_maps.stable_customer_keys(
            spark, data_dir, f"{tmp_path}/out", n_batches=1
        )
        return collect_sorted(keys_df, "customer_id", "customer_key")

    assert load("bba") == [("a", 2), ("b", 1)]
    assert load("cab") == [("a", 2), ("b", 1), ("c", 3)]


def test_inferred_members_are_not_duplicated_on_rerun(spark, awkward_dir, tmp_path):
    key_maps.inferred_members(spark, awkward_dir, str(tmp_path))
    rerun_df = key_maps.inferred_members(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, get_plain_sql(key_maps.inferred_members), awkward_dir)

    key_map = collect_sorted(
        read_table(spark, f"{tmp_path}/seller_key_map"), "seller_id", "seller_key"
    )
    ids, keys = zip(*key_map, strict=True)
    referenced_ids = collect_sorted(
        RawTables.at(spark, awkward_dir).order_items.dropna(), "seller_id"
    )
    assert len(set(ids)) == len(set(keys)) == len(key_map)
    assert {seller_id for (seller_id,) in referenced_ids} <= set(ids)


def test_inferred_member_keeps_key_when_dimension_row_arrives(spark, tmp_path):
    def load(seller_ids: str) -> list[tuple]:
        data_dir = write_raw_tables(
            tmp_path / seller_ids,
            raw_sellers=[{"seller_id": key} for key in seller_ids],
            raw_order_items=[{"seller_id": key} for key in "axy"],
        )
        inferred_df = key_maps.inferred_members(spark, data_dir, f"{tmp_path}/out")
        return collect_sorted(inferred_df, "natural_id", "surrogate_key")

    assert load("a") == [("x", 2), ("y", 3)]
    assert load("abx") == [("y", 3)]
    key_map_df = read_table(spark, f"{tmp_path}/out/seller_key_map")
    assert collect_sorted(key_map_df, "seller_id", "seller_key") == [
        ("a", 1),
        ("b", 4),
        ("x", 2),
        ("y", 3),
    ]
    assert collect_sorted(key_map_df.where("is_inferred"), "seller_id") == [("y",)]


def test_every_order_row_is_either_accepted_or_quarantined(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        validate_orders(spark, awkward_dir, str(tmp_path))
    tables = [
        read_table(spark, f"{tmp_path}/{name}") for name in ("accepted", "quarantine")
    ]
    actual = sorted(row for table in tables for row in collect_sorted(table, "row_seq"))
    assert actual == collect_sorted(RawTables.at(spark, awkward_dir).orders, "row_seq")
