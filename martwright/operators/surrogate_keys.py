"""Surrogate key assignment for new natural keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import having_match, anti_join
from martwright.operators.numbering import with_position
from martwright.workspace import checkpointed


def assign_surrogate_keys(
    candidates: DataFrame,
    existing: DataFrame,
    natural_key: str,
    key: str,
    sequence_col: str,
) -> DataFrame:
    """Return the ``candidates`` not found in ``existing``, each with a new surrogate ``key``.

    Rows are matched on ``natural_key``, which must be unique and non-null in ``candidates``. New
    keys continue from the largest existing key without gaps, ordered by the unique integer column
    ``sequence_col``. Once the result is appended to ``existing``, rerunning with the same
    candidates returns no rows.
    """
    # A semi-join can broadcast a small batch, whereas an anti-join would shuffle all existing keys.
    matched_keys = having_match(
        existing.select(natural_key), candidates.select(natural_key), natural_key
    )
    new_records = checkpointed(anti_join(candidates, matched_keys, natural_key))
    max_key = existing.agg(F.zeroifnull(F.max(key))).scalar()
    return with_position(new_records, sequence_col, key).withColumn(
        key, F.col(key) + max_key
    )
