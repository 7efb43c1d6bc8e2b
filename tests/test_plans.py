"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators import joins
from martwright.operators.grouping import keep_first
from martwright.plans.analytics.sales import allocate_payments
from martwright.plans.model import tables
from martwright.sources.schemas import TABLE_SCHEMAS
from martwright.workspace import CHECKPOINT_DIR_CONF_KEY, materialize, shared_folder
from tests.support import get_physical_plan, collect_sorted

N_ROWS = 60_000


@pytest.fixture(scope="module")
def skew_spark(spark):
    """Return a session with default AQE skew handling, scaled to trigger on a few thousand rows."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "24",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionFactor": "5",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def make_skewed_df(spark, *keys: str) -> DataFrame:
    """Build rows with a unique ``row_seq``, a third of which share a value in each of ``keys``."""
    df = spark.range(N_ROWS, numPartitions=12).toDF("row_seq")
    for key in keys:
        is_hot = F.pmod(F.xxhash64("row_seq", F.lit(key)), 3) == 0
        df = df.withColumn(
            key, F.when(is_hot, 0).otherwise(F.col("row_seq")).cast("string")
        )
    return df


def unique(spark, key: str) -> DataFrame:
    df = spark.range(N_ROWS, numPartitions=12).toDF("row_seq")
    return df.withColumn(key, F.col("row_seq").cast("string"))


def max_partition_size(df: DataFrame) -> int:
    counts_df = df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max(F.hash("*")))
    return max(size for _, size, _ in collect_sorted(counts_df))


@pytest.mark.parametrize("join", [joins.lookup, joins.pair_up, joins.having_match])
def test_join_splits_skewed_key_when_other_side_is_grouped(skew_spark, join):
    deduplicated_df = keep_first(unique(skew_spark, "k"), ["k"], "row_seq").toDF(
        "other", "k"
    )
    assert (
        max_partition_size(join(make_skewed_df(skew_spark, "k"), deduplicated_df, "k"))
        < N_ROWS / 10
    )


def test_join_splits_skewed_parent_key(skew_spark):
    child_df = unique(skew_spark, "k").toDF("child", "k")
    parent_df = joins.add_placeholder_parents(
        make_skewed_df(skew_spark, "k"), child_df, "k"
    )
    assert (
        max_partition_size(joins.pair_up(child_df, parent_df, "k", match_nulls=True))
        < N_ROWS / 10
    )


def test_item_fact_uses_skew_join_for_all_four_keys(skew_spark):
    def apply_schema(df: DataFrame, table_name: str) -> DataFrame:
        return df.to(TABLE_SCHEMAS[table_name])

    def make_key_map(entity: str) -> DataFrame:
        return tables.build_key_map(unique(skew_spark, f"{entity}_id"), entity)

    orders_df = make_skewed_df(skew_spark, "customer_id").withColumn(
        "order_id", F.col("row_seq")
    )
    skewed_orders_df = make_skewed_df(skew_spark, "order_id")
    fact_df = tables.build_item_fact(
        apply_schema(
            make_skewed_df(skew_spark, "order_id", "seller_id", "product_id"),
            "raw_order_items",
        ),
        apply_schema(orders_df, "raw_orders"),
        customers=make_key_map("customer"),
        sellers=make_key_map("seller"),
        products=make_key_map("product"),
        payments=tables.payment_totals(
            apply_schema(skewed_orders_df, "raw_order_payments")
        ),
        scores=tables.review_scores(
            apply_schema(skewed_orders_df, "raw_order_reviews")
        ),
    )
    assert fact_df.toArrow().num_rows == N_ROWS
    assert get_physical_plan(fact_df).count("Join(skew=true)") == 4


def test_keep_first_applies_partial_group_limit_before_shuffle(spark):
    plan = get_physical_plan(keep_first(make_skewed_df(spark, "k"), ["k"], "row_seq"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit .* 1, Partial", plan)


def test_materialize_writes_to_configured_shared_folder(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert shared_folder(spark).removeprefix("file:") in file


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster"])
def test_cluster_requires_configured_shared_folder(master):
    session = mock.Mock(conf={}, sparkContext=mock.Mock(master=master))
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF_KEY):
        shared_folder(session)

    session.conf[CHECKPOINT_DIR_CONF_KEY] = "hdfs:///shared/"
    assert shared_folder(session) == "hdfs:///shared"
