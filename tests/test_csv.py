"""Tests for reading and writing CSV. All corrupt records are synthetic."""

import csv
import gzip
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from martwright.functions.csv_text import NULL_TOKENS
from martwright.plans.ingest import records
from martwright.sources.csv_files import read_csv, write_csv
from martwright.sources.csv_records import RecordTables
from martwright.sources.exports import load_sources
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import ORDERS, SELLERS, TRANSLATION
from tests.support import (
    LARGE_DATA_CONF,
    get_physical_plan,
    make_df,
    sum_plan_metric,
    collect_sorted,
    write_raw_tables,
)


def read(spark, path: Path, ddl: str | None = None) -> list[tuple]:
    """Return the CSV rows at ``path`` in ``row_seq`` order, asserting ``row_seq`` is unique."""
    rows = collect_sorted(read_csv(spark, str(path), ddl and StructType.fromDDL(ddl)))
    assert len({row[0] for row in rows}) == len(rows)
    return [row[1:] for row in rows]


@pytest.fixture(params=["128m", "701", "23"], ids=["whole", "in pieces", "in scraps"])
def splitting_spark(request, large_spark):
    """Return a session that reads files whole or divides even small ones into many splits."""
    session = large_spark.newSession()
    for name, value in LARGE_DATA_CONF.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    session.conf.set("spark.sql.files.maxPartitionNum", "7")
    return session


def test_parses_csv_dialect(splitting_spark, tmp_path):
    path = tmp_path / "odd name+é%.csv"
    lines = [
        '\ufeff"zip",note,ignored,at',
        '01037,"a, ""b""\r\nc",x,2017-10-15 00:30:00',
        ",,,",
        'NA," back\\ ",x,"null"',
    ]
    path.write_bytes("\r\n".join(lines).encode())
    ddl = "note string, zip bigint, at timestamp_ntz"
    assert read(splitting_spark, path, ddl) == [
        ('a, "b"\r\nc', 1037, datetime(2017, 10, 15, 0, 30)),
        (None, None, None),
        (" back\\ ", None, None),
    ]


@pytest.mark.parametrize(
    "line_break", ["", "\n\n"], ids=["plain", "quoted line breaks"]
)
def test_preserves_records_and_order_across_splits(
    splitting_spark, tmp_path, line_break
):
    rng = random.Random(1)
    notes = ["plain", f'"quoted"{line_break}, text', f"{line_break}x{line_break}"]
    rows = [(i, rng.choice(notes)) for i in range(600)]
    for name, part in {
        "a.csv": rows[:50],
        "b.csv": rows[50:500],
        "c.csv": rows[500:],
    }.items():
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file).writerows([("n", "note"), *part])
    assert read(splitting_spark, tmp_path, "n bigint, note string") == rows


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ('1,"open', "has an unclosed quote"),
        ('1,tv 32" ok', "has an unclosed quote"),
        ('1,tv 32" ok\n2,between\n3,tv 40" ok', "malformed record in line [35]"),
        ('1,"ab"cd', "malformed record in line 3"),
        ("1,too,many", "malformed record in line 3"),
        ("1", "malformed record in line 3"),
    ],
)
def test_malformed_records_raise_same_error_for_any_split_size(
    splitting_spark, tmp_path, line, complaint
):
    path = tmp_path / "malformed.csv"
    path.write_text(f"n,note\n0,fine\n{line}\n" + "9,fine\n" * 200)
    with pytest.raises(Exception, match=complaint):
        read_csv(splitting_spark, str(path), StructType.fromDDL("n bigint")).count()


def test_shuffles_only_multiline_records(large_spark, tmp_path):
    for name, last_record, n_shuffles in [
        ("plain.csv", '"a,b"', 0),
        ("spanning.csv", '"a\nb"', 1),
    ]:
        (tmp_path / name).write_text("note\n" + "complete\n" * 100 + last_record)
        df = read_csv(
            large_spark, str(tmp_path / name), StructType.fromDDL("note string")
        )
        assert len(df.collect()) == 101
        assert get_physical_plan(df).count("Exchange hashpartitioning") == n_shuffles
        assert sum_plan_metric(df, "Exchange", "shuffleRecordsWritten") == n_shuffles


def test_numeric_boundary_values_round_trip(spark, tmp_path):
    rows = [
        (2**63 - 1, float("inf"), Decimal("9" * 16 + ".99")),
        (-(2**63), -1e-300, Decimal(0)),
    ]
    ddl = "n bigint, x double, `unit.price` decimal(18,2)"
    df = make_df(
        spark, f"row_seq bigint, {ddl}", [(i, *row) for i, row in enumerate(rows)]
    )
    write_csv(df, f"{tmp_path}/out")
    assert read(spark, tmp_path / "out", ddl) == rows


@pytest.mark.parametrize(
    ("data_type", "text"),
    [
        ("decimal(18,2)", "1.005"),
        ("bigint", '" 5 "'),
        ("bigint", "9" * 19),
        ("double", "1.5d"),
        ("timestamp_ntz", "2018"),
        ("timestamp_ntz", "2018-03-04T10:00:00-03:00"),
        ("date", "2018-03"),
    ],
)
def test_rejects_invalid_values_instead_of_coercing(spark, tmp_path, data_type, text):
    (tmp_path / "value.csv").write_text(f"x\n{text}\n")
    with pytest.raises(Exception, match="column x holds no valid"):
        read(spark, tmp_path, f"x {data_type}")


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(ValueError, match="b.csv has the header"):
        read_csv(spark, str(tmp_path))


def test_round_trip_preserves_values_and_order(large_spark, tmp_path):
    texts = [
        " x ",
        "\\",
        '\\"',
        '""',
        "#x",
        "a,b",
        "\t",
        "a\rb",
        "a\nb",
        "é😀",
        "x" * 50_000,
    ]
    timestamp = datetime(2017, 10, 15, 0, 30, 0, 250)
    rows = [(text, 0.1 + i * 1e-17, timestamp) for i, text in enumerate(texts)]
    ddl = "text string, x double, at timestamp_ntz"
    numbered_rows = [(-i, *row) for i, row in enumerate(rows)]
    write_csv(
        make_df(large_spark, f"row_seq bigint, {ddl}", numbered_rows), f"{tmp_path}/out"
    )
    assert read(large_spark, tmp_path / "out", ddl) == rows[::-1]


def test_null_tokens_match_only_whole_fields(spark, tmp_path):
    path = tmp_path / "tokens.csv"
    path.write_text(
        "a,b\n" + "".join(f'{text},"{text}"\n' for text in (*NULL_TOKENS, "na", "NA "))
    )
    assert read(spark, path, "a string, b string") == [
        *[(None, None)] * 19,
        ("na", "na"),
        ("NA ", "NA "),
    ]


def test_infers_schema_from_all_rows(spark, tmp_path):
    path = tmp_path / "undeclared.csv"
    path.write_text(
        "zip,unit.price,code,nothing\n" + "01037,1,7,\n" * 500 + "NA,2.5,7b,\n"
    )
    inferred_df = read_csv(spark, str(path))
    assert inferred_df.dtypes[1:] == [
        ("zip", "bigint"),
        ("unit.price", "double"),
        ("code", "string"),
        ("nothing", "double"),
    ]
    assert collect_sorted(inferred_df)[-1][1:] == (None, 2.5, "7b", None)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("n,other\n1,x\n", "lacks the columns at"),
        ("n,at\n1,nope\n", "column at holds no valid timestamp_ntz: nope"),
        ("n,at\n1,2018-02-30 00:00:00\n", "column at holds no valid"),
        ("n,at\n1,,too many\n", "malformed record in line 2: 1,,too many"),
    ],
)
def test_invalid_files_raise_descriptive_errors(spark, tmp_path, content, complaint):
    path = tmp_path / "bad.csv"
    path.write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(
            spark, str(path), StructType.fromDDL("n bigint, at timestamp_ntz")
        ).collect()


def test_rejects_subdirectories(spark, tmp_path):
    (tmp_path / "year=2018").mkdir()
    (tmp_path / "year=2018" / "part.csv").write_text("n\n1\n")
    with pytest.raises(ValueError, match="has sub-folders"):
        read_csv(spark, str(tmp_path))


def test_matches_exports_by_name_suffix(spark, tmp_path):
    sellers_csv = (
        "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,7,x,AA\n"
    )
    (tmp_path / "shop_sellers_dataset.csv.gz").write_bytes(
        gzip.compress(sellers_csv.encode())
    )
    (tmp_path / "category_translation.csv").write_text(
        "product_category_name,product_category_name_english\na,b"
    )
    tables = load_sources(spark, str(tmp_path), [SELLERS, TRANSLATION])
    assert collect_sorted(tables[SELLERS].drop("row_seq")) == [("s1", 7, "x", "AA")]
    assert collect_sorted(tables[TRANSLATION].drop("row_seq")) == [("a", "b")]

    with pytest.raises(FileNotFoundError, match="no export for raw_orders"):
        load_sources(spark, str(tmp_path), [ORDERS])
    (tmp_path / "sellers.csv").write_text(sellers_csv)
    with pytest.raises(ValueError, match="several exports for raw_sellers"):
        load_sources(spark, str(tmp_path), [SELLERS])


def test_quarantine_reports_first_matching_reason(spark, tmp_path):
    cases = [
        ("raw_translation", 'a"b', "unknown_source", None),
        ("raw_sellers", 's,"1"x', "bad_quoting", None),
        ("raw_sellers", "s,1,x,AA\n", "bad_quoting", None),
        ("raw_sellers", "s,x", "field_count", None),
        ("raw_order_payments", "o, 1,card,x,1.234", "bad_value", "payment_sequential"),
        ("raw_order_payments", 'o,"1",card,NA,1.234', "bad_value", "payment_value"),
        ("raw_sellers", 's,007,"' + 'x""' * 100_000 + '",', None, None),
    ]
    rows = [{"source_name": source, "record_text": text} for source, text, *_ in cases]
    quarantine_df = records.csv_quarantine(
        spark, write_raw_tables(tmp_path, csv_records=rows)
    )
    reasons = [
        row[1:]
        for row in collect_sorted(quarantine_df, "row_seq", "reason", "column_name")
    ]
    assert reasons == [case[2:] for case in cases[:-1]]


def test_stores_each_record_exactly_once_across_reruns(spark, awkward_dir, tmp_path):
    for _ in range(2):
        records.csv_quarantine(spark, awkward_dir, str(tmp_path))
    record_tables = RecordTables(spark, str(tmp_path))
    tables = [*record_tables.typed.values(), record_tables.quarantine]
    actual = sorted(
        row for table in tables for row in collect_sorted(table.read(), "row_seq")
    )
    assert actual == collect_sorted(
        RawTables.at(spark, awkward_dir).csv_records, "row_seq"
    )


def test_strict_parsing_rejects_invalid_timestamps_but_allows_nulls(spark, tmp_path):
    def count_parsed(name: str, timestamp: str) -> int:
        record = {"source_name": ORDERS, "record_text": f"o,c,s,{timestamp},NA,,,"}
        data_dir = write_raw_tables(tmp_path / name, csv_records=[record])
        return records.parse_order_timestamps(spark, data_dir, strict=True).count()

    assert count_parsed("good", "2017-10-15 00:30:00") == 5
    with pytest.raises(
        Exception, match="order_purchase_timestamp holds no valid time: nope"
    ):
        count_parsed("bad", "nope")
