"""Type inference for string columns, based on all of their values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from martwright.functions.csv_text import is_null_token, matches_type_pattern
from martwright.operators.grouping import summarize

_KINDS = ("null", "integer", "fraction", "text")


def infer_types(
    cells: DataFrame, column_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Infer the type of each column, identified by ``column_keys``, from its ``text_col`` values.

    Returns the keys, ``n_null``, ``n_integer``, ``n_fraction``, ``n_text`` and ``inferred_type``.
    A column with any non-numeric value is ``string``, so timestamps remain strings. A column whose
    non-null values are all integers is ``bigint``. Anything else, including an all-null column, is
    ``double``.
    """
    value_kind = (
        F.when(F.col(text_col).isNull() | is_null_token(text_col), "null")
        .when(matches_type_pattern(text_col, LongType()), "integer")
        .when(matches_type_pattern(text_col, DoubleType()), "fraction")
        .otherwise("text")
    )
    count_aggs = {f"n_{kind}": F.count_if(F.col("_kind") == kind) for kind in _KINDS}
    inferred_type = (
        F.when(F.col("n_text") > 0, "string")
        .when((F.col("n_integer") > 0) & (F.col("n_fraction") == 0), "bigint")
        .otherwise("double")
    )
    kind_counts = summarize(
        cells.withColumn("_kind", value_kind), column_keys, **count_aggs
    )
    return kind_counts.withColumn("inferred_type", inferred_type)
