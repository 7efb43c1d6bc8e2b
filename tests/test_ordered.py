"""Tests for ordered operators on skewed groups, checked against plain Python references."""

import random
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.operators import ordered
from martwright.operators.allocation import allocate
from martwright.operators.quantiles import exact_quantiles
from martwright.operators.temporal import lookup_as_of, build_scd2_history
from tests.support import assert_same_rows, make_df, collect_sorted

GROUPS = ["hot"] * 6 + [None, None, "a", "z"]


@pytest.fixture(params=["spark", "large_spark"], ids=["one slice", "many slices"])
def session(request):
    return request.getfixturevalue(request.param)


def group_rows(rows):
    groups = defaultdict(list)
    for group, *rest in rows:
        groups[group].append(rest)
    return groups


def test_scan_matches_python_reference(session):
    rng = random.Random(1)
    # Values are sparse so that some slices are all null and state must carry across them.
    rows = [
        (rng.choice(GROUPS), n, n if n in (3, 4, 9, 20, 290) else None)
        for n in range(300)
    ]
    expected = []
    for group, members in group_rows(rows).items():
        values = [value for _, value in members]
        for index, (sort_key, value) in enumerate(members):
            non_null = [v for v in values[: index + 1] if v is not None]
            lag = [None, *values][index]
            lead = [*values, None][index + 1]
            aggregates = (index + 1, sum(non_null), sum(filter(None, values)))
            expected.append(
                (group, sort_key, value, *aggregates, lag, lead, [None, *non_null][-1])
            )

    scanned_df = ordered.scan(
        make_df(session, "g string, n int, v int", rng.sample(rows, len(rows))),
        ["g"],
        ["n"],
        position=ordered.running_count(),
        so_far=ordered.running_sum("v"),
        in_all=ordered.group_sum("v"),
        before=ordered.lag("v"),
        after=ordered.following("v"),
        last=ordered.last_non_null("v"),
    )
    assert_same_rows(collect_sorted(scanned_df), expected)


def test_scan_distributes_single_group_across_partitions(large_spark):
    scanned_df = ordered.scan(
        large_spark.range(10_000), [], ["id"], n=ordered.running_count()
    )
    counts_df = scanned_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("n") == F.col("id") + 1)
    )
    partition_sizes = [size for _, size in collect_sorted(counts_df)]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 3_000


def test_quantiles_match_numpy(session):
    rng = random.Random(3)
    rows = [
        (rng.choice(GROUPS), rng.choice([1.5, rng.gauss(0, 9)])) for _ in range(400)
    ]
    rows.append(("single", 2.0))
    probabilities = {
        "least": 0.0,
        "lower": 0.25,
        "middle": 0.5,
        "high": 0.9,
        "most": 1.0,
    }
    expected = [
        (group, *np.quantile(values, list(probabilities.values())).tolist())
        for group, values in group_rows(rows).items()
    ]
    df = make_df(
        session, "g string, v double", [*rows, ("hot", None), ("valueless", None)]
    )
    assert_same_rows(
        collect_sorted(exact_quantiles(df, ["g"], "v", **probabilities)), expected
    )


def test_scd2_creates_new_version_when_value_reverts(session):
    days = [None, *(datetime(2018, 1, day) for day in range(1, 6))]
    cities = ["x", "x", None, None, "x", "x"]
    entries = [
        ("s", timestamp, city) for timestamp, city in zip(days, cities, strict=True)
    ]
    entries = make_df(session, "k string, t timestamp_ntz, city string", entries)
    history_df = build_scd2_history(entries, "k", "t", ["city"])
    assert collect_sorted(history_df) == [
        ("s", 1, "x", None, days[2], 2, False),
        ("s", 2, None, days[2], days[4], 2, False),
        ("s", 3, "x", days[4], None, 2, True),
    ]


def test_as_of_lookup_returns_latest_change_at_or_before_event(session):
    changes = [
        ("a", 10, 1, "old"),
        ("a", 20, 3, "tie won"),
        ("a", 20, 2, "tie"),
        (None, 0, 4, ""),
    ]
    events = [
        ("a", 9, 1),
        ("a", 10, 2),
        ("a", 25, 3),
        ("a", None, 4),
        ("b", 25, 5),
        (None, 25, 6),
    ]
    result_df = lookup_as_of(
        make_df(session, "k string, at int, id int", events),
        make_df(session, "k string, since int, seq int, note string", changes),
        "k",
        event_order=("at", "id"),
        change_order=("since", "seq"),
        name="change",
    )
    notes = [note for _, note in collect_sorted(result_df, "id", "change.note")]
    assert notes == [None, "old", "tie won", None, None, None]


def test_allocation_matches_exact_largest_remainder_method(session):
    rng = random.Random(4)
    cents = {"hot": 100_003, "refund": -1_001, "weightless": 100, "huge": 10**18 - 1}
    weights_by_key = {
        "hot": [rng.choice([0, 500, rng.randrange(9_999)]) for _ in range(200)],
        "refund": [1, 1, 1],
        "weightless": [0, 0, 0],
        "huge": [10**18 - 1, 10**18 - 3, 7],
    }
    rows = [(0, "unpaid", Decimal(1))]
    expected = [(0, "unpaid", None)]
    for key, raw_weights in weights_by_key.items():
        weights = raw_weights if any(raw_weights) else [1] * len(raw_weights)
        shares = [Fraction(cents[key] * weight, sum(weights)) for weight in weights]
        by_remainder = sorted(
            range(len(shares)), key=[floor(x) - x for x in shares].__getitem__
        )
        rounded_up = by_remainder[: cents[key] - sum(map(floor, shares))]
        for index, share in enumerate(shares):
            expected.append(
                (len(rows), key, Decimal(floor(share) + (index in rounded_up)) / 100)
            )
            rows.append((len(rows), key, Decimal(raw_weights[index]) / 100))

    amounts = [(key, Decimal(total) / 100) for key, total in cents.items()]
    allocated_df = allocate(
        make_df(session, "id int, k string, w decimal(18,2)", rows),
        make_df(session, "k string, total decimal(28,2)", amounts),
        "k",
        F.col("w"),
        "id",
        "share",
    )
    assert collect_sorted(allocated_df) == expected
