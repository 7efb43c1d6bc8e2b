"""Read and write CSV files, preserving row order and values.

Spark's built-in reader supports either file splitting or quoted line breaks, but not both, and it
silently repairs malformed quoting. This module reads files as lines, in any number of splits. A
line with an odd number of quotes toggles the quote state (the ``turn`` column), opening or closing
a multiline record. The parity of the preceding toggles therefore shows whether a line is inside
such a record. Only the lines of multiline records are shuffled.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby, pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from martwright.functions import column_named
from martwright.functions.csv_text import parse_exported, split_record, token_as_null
from martwright.operators.grouping import summarize
from martwright.operators.reshape import literal_table, stack_columns
from martwright.operators.sorting import sort_by_integer_key
from martwright.operators.type_inference import infer_types
from martwright.sources.folders import HadoopFolder
from martwright.sources.scans import pin_file_splits
from martwright.sources.schemas import ROW_SEQ
from martwright.workspace import materialize

# A header line, doubled quotes instead of backslash escapes, and no trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SPLIT_KEYS = ["file", "piece"]
_IDS_PER_TASK = 2**33


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file, or a directory of them in name order, as ``row_seq`` plus typed columns.

    Columns are matched by header name. Without a ``schema``, all are read and their types are
    inferred from all values. Null tokens become null and blank lines are skipped. Byte-order marks,
    CRLF and quoted line breaks are supported. ``row_seq`` is the line on which the record starts,
    numbered continuously across files.

    A missing file or column, mismatched headers or an unclosed quote raises immediately. A stray
    quote or an incorrect field count fails any job that reads the rows. A value that is invalid for
    its type fails any job that reads the column. None of this depends on file or split sizes.
    """
    folder = HadoopFolder(spark, path)
    lines = _read_lines(spark, path) if folder.exists() else None
    splits = _collect_split_summaries(lines) if lines else []
    if not splits:
        raise FileNotFoundError(f"There is no CSV file at {path}.")
    if not folder.holds_directly(split.file for split in splits):
        raise ValueError(
            f"{path} has sub-folders, so the order of its rows is not defined."
        )
    header = _parse_header(splits, path)
    missing = [field.name for field in schema or [] if field.name not in header]
    if missing:
        raise ValueError(
            f"{path} lacks the columns {', '.join(missing)}; its header is {header}."
        )

    # Headers can contain arbitrary text, so use positional column names until the fields are cast.
    columns = {name: f"_field_{index}" for index, name in enumerate(header)}
    records = _assemble_records(lines, splits, path)
    raw_fields = _parse_fields(records, len(header), path).toDF(
        ROW_SEQ, *columns.values()
    )
    schema = schema or _infer_schema(raw_fields, columns)
    return raw_fields.select(
        ROW_SEQ, *[_cast_field(columns[field.name], field, path) for field in schema]
    )


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``rows`` as CSV to the new directory ``path``, sorting by and dropping ``row_seq``."""
    _write_parts(sort_by_integer_key(rows, ROW_SEQ), path, compression)


def copy_as_csv(table: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a plain ``table`` scan like ``write_csv``, avoiding a shuffle where possible.

    If the partitions' ``row_seq`` ranges do not overlap, each task writes its own rows and the
    part files are numbered in range order. Otherwise this falls back to ``write_csv``.
    """
    scan = pin_file_splits(table)
    partition_id = F.spark_partition_id().alias("task")
    ranges = summarize(
        scan.select(partition_id, ROW_SEQ),
        ["task"],
        lo=F.min(ROW_SEQ),
        hi=F.max(ROW_SEQ),
    )
    ranges = sorted(ranges.collect(), key=lambda bounds: bounds.lo)
    if not ranges or any(
        previous.hi >= current.lo for previous, current in pairwise(ranges)
    ):
        write_csv(table, path, compression)
        return
    _write_parts(scan.sortWithinPartitions(ROW_SEQ), path, compression)
    rank_by_task = {bounds.task: rank for rank, bounds in enumerate(ranges, start=1)}
    folder = HadoopFolder(table.sparkSession, path)
    for name in folder.names():
        # Spark names files part-<task>-...; an empty partition may produce a header-only file.
        folder.rename(
            name, f"{rank_by_task.get(int(name.split('-')[1]), 0):010d}-{name}"
        )


def _write_parts(rows: DataFrame, path: str, compression: str | None) -> None:
    names = [name for name in rows.columns if name != ROW_SEQ]
    columns = [column_named(name).cast("string").alias(name) for name in names]
    rows.select(*columns).write.options(**CSV_OPTIONS).csv(
        path, compression=compression
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their file, split offset, and per-task row and quote toggle counters.

    The splits are pinned because another scan could choose different split boundaries.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    n_quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    lines = lines.select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("piece"),
        (n_quotes % 2).alias("turn"),
        F.monotonically_increasing_id().alias("rows_before"),
    )
    # The ID increments only when evaluated, so each branch counts only the lines that reach it.
    toggles_before = F.when(
        F.col("turn") == 1, F.monotonically_increasing_id() % _IDS_PER_TASK
    )
    toggles_before = toggles_before.otherwise(
        F.col("rows_before") - F.monotonically_increasing_id()
    )
    return pin_file_splits(lines.withColumn("turns_before", toggles_before))


def _collect_split_summaries(lines: DataFrame) -> list[Row]:
    """Collect split summaries in source order, at most one row per split that Spark planned."""
    splits = summarize(
        lines,
        _SPLIT_KEYS,
        first_row=F.min("rows_before"),
        first_turn=F.min("turns_before"),
        n_lines=F.count("*"),
        n_turns=F.sum("turn"),
    )
    splits = materialize(splits)
    header_row_ids = F.broadcast(splits.where(F.col("piece") == 0).select("first_row"))
    first_lines = lines.join(header_row_ids, F.col("rows_before") == F.col("first_row"))
    header = split_record(
        _strip_carriage_return(F.regexp_replace("value", "^\ufeff", ""))
    )
    headers = first_lines.select("first_row", header.alias("header"))
    summaries = splits.join(headers, "first_row", "left").collect()
    return sorted(summaries, key=lambda split: (unquote(split.file), split.piece))


def _parse_header(splits: Sequence[Row], path: str) -> list[str]:
    header = splits[0].header
    if header is None or len({name.lower() for name in [ROW_SEQ, *header]}) <= len(
        header
    ):
        raise ValueError(
            f"The header of {path} is malformed, repeats a name or uses {ROW_SEQ}."
        )
    for split in splits:
        if split.piece == 0 and split.header != header:
            raise ValueError(
                f"{unquote(split.file)} has the header {split.header}, not {header}."
            )
    return header


def _assemble_records(lines: DataFrame, splits: Sequence[Row], path: str) -> DataFrame:
    """Return ``row_seq`` and the full text of each record, excluding headers."""
    split_offsets, n_lines, n_toggles = [], 0, 0
    for file, file_splits in groupby(splits, key=lambda split: split.file):
        for split in file_splits:
            offsets = (n_lines + 1 - split.first_row, n_toggles - split.first_turn)
            split_offsets.append(
                (file, split.piece, split.first_row + (split.piece == 0), *offsets)
            )
            n_lines = n_lines + split.n_lines
            n_toggles = n_toggles + split.n_turns
        if n_toggles % 2:
            raise ValueError(f"{unquote(file)} has an unclosed quote.")
    names = [*_SPLIT_KEYS, "first_record", "row_shift", "turn_shift"]
    offsets_df = literal_table(
        lines.sparkSession, **dict(zip(names, zip(*split_offsets)))
    )
    lines = lines.join(F.broadcast(offsets_df), _SPLIT_KEYS).where(
        "rows_before >= first_record"
    )
    lines = lines.select(
        (F.col("rows_before") + F.col("row_shift")).alias(ROW_SEQ),
        (F.col("turns_before") + F.col("turn_shift")).alias("turns_before"),
        "turn",
        "value",
    )

    is_fragment = (F.col("turn") == 1) | (F.col("turns_before") % 2 == 1)
    records = lines.where(~is_fragment).select(ROW_SEQ, "value")
    if n_toggles:
        records = records.union(
            _merge_multiline_records(lines.where(is_fragment), path)
        )
    return records.withColumn("value", _strip_carriage_return(F.col("value"))).where(
        "value != ''"
    )


def _merge_multiline_records(fragments: DataFrame, path: str) -> DataFrame:
    """Merge the lines of each multiline record into a single ``row_seq`` and ``value``.

    Each line must be well formed once its quotes are balanced, so a pair of stray quotes fails
    validation before the lines between them are aggregated.
    """
    opening_quote = F.repeat(F.lit('"'), (F.col("turns_before") % 2).cast("int"))
    closing_quote = F.repeat(
        F.lit('"'), ((F.col("turns_before") + F.col("turn")) % 2).cast("int")
    )
    is_valid = split_record(
        _strip_carriage_return(F.concat(opening_quote, "value", closing_quote))
    ).isNotNull()
    lines = F.sort_array(F.collect_list(F.struct(ROW_SEQ, "value")))["value"]
    return summarize(
        fragments.where(_fail_if_malformed(is_valid, path)),
        [F.shiftright("turns_before", 1).alias("record")],
        row_seq=F.min(ROW_SEQ),
        value=F.array_join(lines, "\n"),
    ).drop("record")


def _parse_fields(records: DataFrame, n_fields: int, path: str) -> DataFrame:
    """Return ``row_seq`` and one string column per field, converting null tokens to null."""
    # A generator blocks predicate pushdown, so the check reuses the parsed fields.
    parsed = records.withColumn("fields", F.explode(F.array(split_record("value"))))
    validated = parsed.where(_fail_if_malformed(F.size("fields") == n_fields, path))
    return validated.select(
        ROW_SEQ, *[token_as_null(F.get("fields", index)) for index in range(n_fields)]
    )


def _fail_if_malformed(is_valid: Column, path: str) -> Column:
    """Return a predicate that asserts ``is_valid``. As a filter, it survives column pruning."""
    error_message = F.format_string(
        "%s has a malformed record in line %d: %.200s", F.lit(path), ROW_SEQ, "value"
    )
    return F.assert_true(is_valid, error_message).isNull()


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _infer_schema(raw_fields: DataFrame, columns: Mapping[str, str]) -> StructType:
    inferred = infer_types(
        stack_columns(raw_fields, list(columns.values())), ["column_name"], "value"
    )
    types = dict(inferred.select("column_name", "inferred_type").collect())
    schema = StructType()
    for name, column in columns.items():
        schema.add(name, DataType.fromDDL(types.get(column, "double")))
    return schema


def _cast_field(column: str, field: StructField, path: str) -> Column:
    error_prefix = (
        f"{path}: column {field.name} holds no valid {field.dataType.simpleString()}: "
    )
    cast_error = F.raise_error(
        F.format_string("%s%.200s in line %d", F.lit(error_prefix), column, ROW_SEQ)
    )
    value = F.coalesce(parse_exported(column, field.dataType), cast_error)
    return F.when(F.isnotnull(column), value).alias(field.name)
