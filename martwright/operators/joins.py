"""Equi-joins that stay eligible for Spark's skew join optimization.

Adaptive query execution splits a skewed join partition across tasks, but only if both inputs come
directly from a shuffle and nothing downstream relies on the join's partitioning. A plain join next
to a ``groupBy`` or window on the same key reuses that shuffle and so sends a hot key to one task.

These joins use null-safe equality, which Spark partitions differently from the plain join key.
They therefore get their own shuffles and skewed partitions can still be split. None uses a
broadcast hint: Spark broadcasts a side only if it considers it small enough.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.reshape import drop_nulls, union_all

# A shared column name, a sequence of shared names, or a mapping from left to right column names.
JoinKeys = str | Sequence[str] | Mapping[str, str]


def lookup(
    rows: DataFrame, table: DataFrame, on: JoinKeys, *, match_nulls: bool = False
) -> DataFrame:
    """Left join ``rows`` to ``table``, adding its non-key columns (null for unmatched rows).

    Only ``rows`` may have hot keys. Duplicate keys in ``table`` duplicate the matching rows.
    Null keys do not match unless ``match_nulls`` is set.
    """
    return _join(rows, table, on, "left", match_nulls)


def pair_up(
    left: DataFrame, right: DataFrame, on: JoinKeys, *, match_nulls: bool = False
) -> DataFrame:
    """Inner join ``left`` and ``right``. Either side may have duplicate or hot keys."""
    return _join(left, right, on, "inner", match_nulls)


def having_match(
    rows: DataFrame, table: DataFrame, on: JoinKeys, *, match_nulls: bool = False
) -> DataFrame:
    """Left semi join ``rows`` to ``table``, which should have few or no duplicate keys."""
    return _join(rows, table, on, "left_semi", match_nulls)


def anti_join(
    rows: DataFrame, table: DataFrame, on: JoinKeys, *, match_nulls: bool = False
) -> DataFrame:
    """Left anti join ``rows`` to ``table``, which should have few or no duplicate keys."""
    return _join(rows, table, on, "left_anti", match_nulls)


def add_placeholder_parents(
    parents: DataFrame, children: DataFrame, key: str
) -> DataFrame:
    """Add a placeholder row to ``parents`` for each ``key`` found only in ``children``.

    This includes the null key, and all other placeholder columns are null. Inner joining the
    children to the result is equivalent to a left outer join. Unlike an outer join, it lets Spark
    split hot keys on the parent side, and further columns can be looked up once per parent instead
    of once per child.
    """
    tagged_keys = union_all(
        df.select(key, F.lit(is_parent).alias("_is_parent"))
        for df, is_parent in ((parents, True), (children, False))
    )
    keys = tagged_keys.groupBy(key).agg(F.bool_or("_is_parent").alias("_is_parent"))
    return union_all([parents, keys.where(~F.col("_is_parent")).select(key)])


def translate(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values of ``column`` that have an exact match in ``mapping``, keeping all others.

    ``mapping`` has two columns: a unique value and its replacement, which may be null. Replacements
    are not chained: if a maps to b and b maps to c, a becomes b.
    """
    replacements = mapping.toDF(column, "_replacement").withColumn(
        "_listed", F.lit(True)
    )
    mapped_value = F.when(F.col("_listed"), F.col("_replacement")).otherwise(
        F.col(column)
    )
    return (
        lookup(rows, replacements, column)
        .withColumn(column, mapped_value)
        .select(*rows.columns)
    )


def _join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str, match_nulls: bool
) -> DataFrame:
    if isinstance(on, str):
        on = [on]
    if not isinstance(on, Mapping):
        on = {name: name for name in on}
    if not match_nulls:
        right = drop_nulls(right, *on.values())
    # Alias the right join keys to avoid ambiguous columns when both sides derive from one table.
    aliases = {name: f"_right_{name}" for name in on.values()}
    condition = [
        F.col(left_key).eqNullSafe(F.col(aliases[right_key]))
        for left_key, right_key in on.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
