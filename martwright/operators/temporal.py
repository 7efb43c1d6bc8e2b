"""Date spines, SCD Type 2 history and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.ordered import (
    following,
    group_sum,
    last_non_null,
    lag,
    running_count,
    scan,
)
from martwright.operators.reshape import drop_nulls, union_all


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per date from the earliest to the latest ``date_col`` in ``df``, inclusive."""
    dates = df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("span"))
    return dates.select(F.explode("span").alias(date_col))


def build_scd2_history(
    df: DataFrame,
    key: str,
    time_col: str,
    attributes: Sequence[str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``attributes`` into SCD Type 2 versions.

    The comparison is null-safe. Rows are ordered by ``time_col`` (nulls first), then by ``ties``.
    Returns the key, a 1-based ``version``, the attributes, ``valid_from``, ``valid_to``
    (exclusive), ``n_entries`` and ``is_current``. Reverting to earlier values starts a new version.
    """
    state = F.struct(*attributes)
    numbered = scan(
        df.select(key, time_col, *ties, *attributes),
        [key],
        [time_col, *ties],
        _entry=running_count(),
        _n_entries=group_sum(F.lit(1)),
        _state_before=lag(state),
    )
    changes = numbered.where(~state.eqNullSafe(F.col("_state_before"))).drop(
        "_state_before"
    )
    next_change = following(F.struct(F.col(time_col).alias("time"), "_entry"))
    versions = scan(
        changes, [key], ["_entry"], version=running_count(), _next=next_change
    )
    end_position = F.coalesce("_next._entry", F.col("_n_entries") + 1)
    return versions.select(
        key,
        "version",
        *attributes,
        F.col(time_col).alias("valid_from"),
        F.col("_next.time").alias("valid_to"),
        (end_position - F.col("_entry")).alias("n_entries"),
        F.col("_next").isNull().alias("is_current"),
    )


def lookup_as_of(
    events: DataFrame,
    changes: DataFrame,
    join_key: str,
    event_order: tuple[str, str],
    change_order: tuple[str, str],
    name: str,
) -> DataFrame:
    """Join each event to its key's latest change at or before the event time, as struct ``name``.

    ``event_order`` and ``change_order`` each name a time column and an integer tiebreaker column.
    The struct is null if no change matches, or if the event's key or time is null.

    Events and changes are unioned into one timeline per key and the latest change is
    forward-filled. This needs only a sort, whereas a range join would pair each event with every
    change.
    """
    timeline = union_all(
        df.select(
            F.col(join_key).alias("_key"),
            F.col(time_col).alias("_time"),
            F.lit(side == "_event").alias("_is_event"),
            F.col(tiebreaker_col).alias("_tie"),
            F.struct("*").alias(side),
        )
        for df, (time_col, tiebreaker_col), side in (
            (events, event_order, "_event"),
            (drop_nulls(changes, join_key, change_order[0]), change_order, "_change"),
        )
    )
    filled = scan(
        timeline,
        ["_key"],
        ["_time", "_is_event", "_tie"],
        _last=last_non_null("_change"),
    )
    return filled.where("_is_event").select("_event.*", F.col("_last").alias(name))
