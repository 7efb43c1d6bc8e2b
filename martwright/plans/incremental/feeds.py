"""Helpers for change feeds, which may contain duplicates, late-arriving rows and timestamp ties."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.grouping import keep_last
from martwright.sources.folders import HadoopFolder
from martwright.sources.schemas import UPDATE_SEQ, UPDATED_AT
from martwright.sources.stored import StoredTable
from martwright.workspace import materialize

# Number of batches to split a backlog into. Each batch is committed before the next one starts.
DEFAULT_N_BATCHES = 2


def split_into_batches(df: DataFrame, seq_col: str, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into at most ``n_batches`` consecutive, equal-width ranges of ``seq_col``."""
    ranges = _split_sequence_ranges(df, seq_col, n_batches)
    return [df.where(F.col(seq_col).between(start, end)) for start, end in ranges]


def process_new_updates(
    feed: DataFrame,
    table: StoredTable,
    n_batches: int,
    apply_batch: Callable[[DataFrame], None],
) -> None:
    """``apply`` the updates that have arrived since the last that ``table`` got, batch by batch.

    The position is recorded after each batch. A stop in between repeats that batch, which ``apply``
    must tolerate. Batches are stored first, so that Spark knows when one is small enough to
    broadcast.
    """
    offsets_dir = HadoopFolder(table.spark, f"{table.path}/feed_positions")
    if committed_offsets := offsets_dir.names():
        feed = feed.where(F.col(UPDATE_SEQ) > max(map(int, committed_offsets)))
    for start, end in _split_sequence_ranges(feed, UPDATE_SEQ, n_batches):
        apply_batch(materialize(feed.where(F.col(UPDATE_SEQ).between(start, end))))
        offsets_dir.publish_text(str(end), "")


def _split_sequence_ranges(
    df: DataFrame, seq_col: str, n_ranges: int
) -> list[tuple[int, int]]:
    min_seq, max_seq = df.agg(F.min(seq_col), F.max(seq_col)).first()
    if min_seq is None:
        return []
    boundaries = {
        min_seq + (max_seq + 1 - min_seq) * i // n_ranges for i in range(n_ranges + 1)
    }
    return [(start, end - 1) for start, end in pairwise(sorted(boundaries))]


def get_latest_updates(updates: DataFrame, key: str) -> DataFrame:
    """Return the latest update for each non-null ``key``, breaking ties by latest arrival."""
    return keep_last(updates.where(F.isnotnull(key)), [key], UPDATED_AT, UPDATE_SEQ)


def with_null_update_columns(df: DataFrame) -> DataFrame:
    """Add null update timestamp and sequence columns so that any update supersedes the raw rows."""
    return df.withColumns(
        {
            UPDATED_AT: F.lit(None).cast("timestamp_ntz"),
            UPDATE_SEQ: F.lit(None).cast("long"),
        }
    )


def revision() -> Column:
    """Return a sortable row version, where a higher value supersedes a lower one."""
    return F.struct(UPDATED_AT, UPDATE_SEQ)
