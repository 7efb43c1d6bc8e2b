"""Tests for the profiling operators, checked against hand-computed values and NumPy."""

import random
from datetime import datetime
from unittest import mock

import numpy as np
import pytest

from martwright.operators import ordered, profiling
from martwright.operators.histogram import histograms
from martwright.plans.profile import jobs
from martwright.plans.profile.report import build_table_report
from martwright.plans.profile.specs import SPECS, ProfileSpec
from martwright.plans.profile.undeclared import profile_undeclared_csv
from martwright.sources.raw_tables import RawTables
from martwright.sources.stored import read_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    make_df,
    sum_plan_metric,
    collect_sorted,
    sample_data_dir,
    write_raw_tables,
)


def column(spark, data_type: str, values):
    return make_df(spark, f"x {data_type}", [(value,) for value in values])


def test_describe_interpolates_quantiles_and_skips_missing_values(spark):
    stats_df = profiling.describe(
        column(spark, "double", [1, 2, 3, 4, None, float("nan")])
    )
    assert_same_rows(
        collect_sorted(stats_df),
        [("x", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0)],
    )


def test_describe_returns_null_stddev_for_single_value(spark):
    stats_df = profiling.describe(column(spark, "bigint", [7]))
    assert collect_sorted(stats_df) == [("x", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0)]


def test_describe_returns_categorical_stats_without_numeric_columns(spark):
    stats_df = profiling.describe(
        column(spark, "string", ["b", "a", "b", "a", "c", None])
    )
    assert collect_sorted(stats_df) == [("x", 5, 3, "a", 2)]


@pytest.mark.parametrize(
    ("values", "unique"),
    [([1, None], True), ([1, None, None], False), ([1, 1, None], False)],
)
def test_uniqueness_treats_null_as_value(spark, values, unique):
    df = column(spark, "int", values)
    assert collect_sorted(profiling.key_counts(df, [["x"]]), "is_unique") == [(unique,)]
    assert collect_sorted(profiling.uniqueness(df, ["x"])) == [("x", unique)]


def test_key_counts_detects_duplicate_composite_keys_with_nulls(spark):
    df = make_df(spark, "a int, b int", [(1, None)] * 3 + [(1, 2)])
    counts_df = profiling.key_counts(df, [["a", "b"], ["a"]])
    assert collect_sorted(counts_df, "key_columns", "extra_rows") == [
        ("a", 3),
        ("a,b", 2),
    ]


def test_date_range_spans_columns_and_skips_nulls(spark):
    days = [(2, None), (3, 9), (None, 1)]
    rows = [[day and datetime(2018, 1, day) for day in pair] for pair in days]
    range_df = profiling.date_range(
        make_df(spark, "a timestamp_ntz, b timestamp_ntz", rows), ["a", "b"]
    )
    assert collect_sorted(range_df) == [(datetime(2018, 1, 1), datetime(2018, 1, 9))]


def test_rank_by_value_uses_numeric_order(spark):
    ranked_df = profiling.rank_frequencies(
        column(spark, "int", [10, 9, 10, -1]), ["x"], by_value=["x"]
    )
    assert collect_sorted(ranked_df, "position", "value") == [
        (1, "-1"),
        (2, "9"),
        (3, "10"),
    ]


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([0, 1, 4, 4], 4),
        ([5, 5], 2),
        ([], 3),
        ([1, 2, 3], 1),
        ([cents / 100 for cents in range(11)], 30),
        ([random.Random(seed).randrange(300) / 10 for seed in range(500)], 50),
    ],
    ids=["gap", "constant", "empty", "one bin", "values on edges", "random"],
)
def test_histograms_match_numpy(spark, values, bins):
    counts, edges = np.histogram(np.array(values, dtype=float), bins)
    expected = list(zip(range(bins), edges[:-1], edges[1:], counts, strict=True))
    histogram_df = histograms(
        column(spark, "double", [*values, None, float("nan")]), {"x": bins}
    )
    assert (
        collect_sorted(histogram_df, "bin", "bin_lo", "bin_hi", "n_values") == expected
    )


def test_report_handles_column_name_collisions(spark):
    df = make_df(
        spark, "value int, column_name string, count int", [(1, "a", 2), (3, "a", 2)]
    )
    spec = ProfileSpec(
        unique=("count",), counts=("column_name",), histograms={"value": 2}
    )
    metrics = {row[:3]: row[3] for row in collect_sorted(build_table_report(df, spec))}
    assert metrics["describe", "value", "p50"] == 2
    assert metrics["counts", "column_name", "a"] == 2
    assert metrics["unique", "count", "is_unique"] == 0
    assert metrics["histogram", "value", "1"] == 1


def test_profile_writes_column_types_and_first_rows(spark, tmp_path):
    sellers = [{"row_seq": -i, "seller_id": f"s{i}"} for i in range(8)]
    data_dir = write_raw_tables(tmp_path / "raw", raw_sellers=sellers)
    for _ in range(2):
        jobs.profile_sellers(spark, data_dir, str(tmp_path))

    first_rows_df = read_table(spark, f"{tmp_path}/raw_sellers/first_rows")
    assert collect_sorted(first_rows_df, "position", "seller_id") == [
        (n, f"s{8 - n}") for n in range(1, 6)
    ]
    types_df = read_table(spark, f"{tmp_path}/raw_sellers/column_types")
    assert collect_sorted(types_df, "position", "data_type") == [
        (1, "string"),
        (2, "bigint"),
        (3, "string"),
        (4, "string"),
    ]


def test_frequency_ties_are_broken_in_numeric_order(spark):
    df = column(spark, "int", [10, 9, 2])
    ranked_df = profiling.rank_frequencies(df, ["x"])
    assert collect_sorted(ranked_df, "position", "value") == [
        (1, "2"),
        (2, "9"),
        (3, "10"),
    ]
    assert collect_sorted(profiling.describe_categorical(df), "top") == [("2",)]


def test_uniqueness_is_lazily_evaluated(spark):
    failing_df = spark.range(3).selectExpr("CAST(raise_error('read') AS INT) AS x")
    assert profiling.uniqueness(failing_df, ["x"]).columns == [
        "column_name",
        "is_unique",
    ]


def test_uniqueness_avoids_full_shuffle_for_columns_with_duplicates(spark):
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "md5(string(id % 19500)) AS resent", "IF(id < 2, NULL, id) AS missing_twice"
    )
    uniqueness_df = profiling.uniqueness(df, df.columns)
    assert collect_sorted(uniqueness_df) == [
        ("missing_twice", False),
        ("resent", False),
    ]
    assert (
        0 < sum_plan_metric(uniqueness_df, "Exchange", "shuffleRecordsWritten") < 2_000
    )


def test_uniqueness_detects_single_duplicate_of_any_value(spark):
    duplicate_exprs = [f"IF(id = 1999, {n}, id) AS repeats_{n}" for n in range(40)]
    other_exprs = [
        "id",
        "string(id) AS text",
        "array(id % 1999) AS nested",
        "nullif(id, 5) AS one_null",
    ]
    df = spark.range(2000, numPartitions=4).selectExpr(*duplicate_exprs, *other_exprs)
    is_unique_by_column = dict(collect_sorted(profiling.uniqueness(df, df.columns)))
    assert is_unique_by_column == {
        name: name in ("id", "text", "one_null") for name in df.columns
    }


@pytest.mark.parametrize("source", SPECS)
def test_report_scans_source_at_most_three_times(spark, source):
    df = RawTables.at(spark, sample_data_dir("sf0.001")).source_rows(source)
    with mock.patch.object(ordered, "checkpointed", wraps=ordered.checkpointed) as spy:
        report_df = build_table_report(df, SPECS[source])
    plans = [
        get_physical_plan(report_df),
        *(get_physical_plan(call.args[0]) for call in spy.call_args_list),
    ]
    assert 2 <= sum(plan.count("FileScan parquet") for plan in plans) <= 3


def test_undeclared_csv_profile_includes_all_columns(spark, tmp_path):
    (tmp_path / "in").mkdir()
    csv_text = "seller_id,unit.price,position,odd `name`\nb,1.5,007,x\na,4.5,7,NA\n"
    (tmp_path / "in" / "offers.csv").write_text(csv_text)
    for _ in range(2):
        report_df = profile_undeclared_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    columns = (
        "position",
        "column_name",
        "inferred_type",
        "nulls",
        "is_unique",
        "p25",
        "top",
    )
    assert collect_sorted(report_df, *columns) == [
        (1, "seller_id", "string", 0, True, None, "a"),
        (2, "unit.price", "double", 0, True, 2.25, None),
        (3, "position", "bigint", 0, False, 7, None),
        (4, "odd `name`", "string", 1, True, None, "x"),
    ]
    assert read_table(spark, f"{tmp_path}/out/offers/first_rows").count() == 2


def test_report_handles_dots_in_column_names(spark):
    df = make_df(spark, "`a.b` double, `c.d` string", [(1, "x"), (3, "x")])
    spec = ProfileSpec(
        unique=("a.b",), composite_key=("a.b", "c.d"), histograms={"a.b": 2}
    )
    metrics = {row[:3]: row[3] for row in collect_sorted(build_table_report(df, spec))}
    assert metrics["describe", "a.b", "mean"] == 2
    assert metrics["duplicates", "a.b,c.d", "extra_rows"] == 0
