"""Helpers for building document keys and joining results back to documents."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.reshape import unique_column_name


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a composite key that identifies a document even if ids are null or duplicated.

    Keys sort by id (nulls last), then by text hash. Rows share a key only if both their id and
    text match.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` to ``df``, overwriting columns with the same names."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so small test runs use the same plan as full-scale runs.

    Use this for join inputs that grow with the corpus. Spark would otherwise choose a strategy from
    their size in Parquet, where position lists compress tenfold.
    """
    return df.hint("merge")


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and add the columns that ``build_columns`` derives.

    ``findings`` must have two columns: a unique ``document_key`` and the finding. The finding is
    passed to ``build_columns`` and is null for unmatched documents.
    """
    join_key = unique_column_name(docs, "key")
    finding_col = unique_column_name(docs, "finding")
    findings = disable_broadcast(findings.toDF(join_key, finding_col))
    joined = docs.withColumn(join_key, document_key()).join(findings, join_key, "left")
    return joined.withColumns(dict(build_columns(F.col(finding_col)))).drop(
        join_key, finding_col
    )
