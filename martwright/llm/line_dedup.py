"""Corpus-wide deduplication of line windows, using only built-in Spark functions.

Only hashes and line numbers are shuffled to find duplicates. Skew is handled even if a third of the
corpus shares a window: partial aggregation reduces it to one row per task before its first
occurrence is chosen, and the join that marks later occurrences can be split across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.documents import document_key, with_struct_fields, join_findings
from martwright.operators.grouping import summarize
from martwright.operators.joins import pair_up
from martwright.workspace import materialize

# Two 64-bit hashes form a 128-bit key, making collisions between different windows negligible.
_WINDOW_HASH = ["forward_hash", "backward_hash"]


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every window of ``window_lines`` lines that occurs earlier in the corpus.

    Windows overlap and are computed on the original text. Occurrences are ordered by ``doc_id``
    (nulls last), then by line number. Lines are split on LF and compared exactly. Windows skip
    blank lines, which are removed only if they fall inside a removed window.

    Rewrites ``text`` and adds ``removed_lines`` (zero-based line numbers), ``n_lines`` and
    ``n_removed``, overwriting input columns with those names. Other columns pass through.

    Every row is returned. Null text stays null and, like empty text, has zero lines. Texts shorter
    than a window are unchanged, and long texts are never truncated. Different texts with the same
    id are ordered by hash. Rows with identical id and text tie, so neither counts as a duplicate of
    the other.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    windows = materialize(_hash_line_windows(docs, window_lines))
    position = F.struct("key", "first_line")
    repeated = summarize(
        windows, _WINDOW_HASH, earliest=F.min(position), n=F.count("*")
    )
    repeated = repeated.where(F.col("n") > 1)
    duplicates = pair_up(windows, repeated, _WINDOW_HASH).where(
        position != F.col("earliest")
    )
    duplicate_lines = duplicates.select(
        "key", F.explode(F.sequence("first_line", "last_line")).alias("line")
    )
    removals = summarize(
        duplicate_lines, ["key"], lines=F.sort_array(F.collect_set("line"))
    )

    empty_array = F.array().cast("array<int>")
    marked = join_findings(
        docs,
        materialize(removals),
        lambda lines: {"removed_lines": F.coalesce(lines, empty_array)},
    )
    return with_struct_fields(
        marked, _remove_lines(F.col("text"), F.col("removed_lines"))
    )


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window, with its hashes and its first and last line numbers."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.when(
            line.rlike(r"\S"),
            F.struct(line_number.alias("n"), F.xxhash64(line).alias("hash")),
        )

    lines = F.array_compact(F.transform(F.split("text", "\n"), hash_line))
    # Wrap the lines in a generator so Spark evaluates them once instead of once per filter.
    doc_lines = docs.select(
        document_key().alias("key"), F.explode(F.array(lines)).alias("lines")
    )
    n_windows = F.size("lines") - window_lines + 1
    starts = doc_lines.where(n_windows > 0).withColumn(
        "at", F.explode(F.sequence(F.lit(1), n_windows))
    )
    window_entries = [
        F.element_at("lines", F.col("at") + offset) for offset in range(window_lines)
    ]
    hashes = [entry["hash"] for entry in window_entries]
    return starts.select(
        "key",
        window_entries[0]["n"].alias("first_line"),
        window_entries[-1]["n"].alias("last_line"),
        F.xxhash64(*hashes).alias("forward_hash"),
        F.xxhash64(F.lit(window_lines), *reversed(hashes)).alias("backward_hash"),
    )


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    # Sort to align a keep flag with each line; searching the removals per line would be quadratic.
    lines = F.split(text, "\n")
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    keep_flags = F.sort_array(
        F.concat(
            _tag_line_numbers(kept_indices, True),
            _tag_line_numbers(removed_indices, False),
        )
    )
    kept_lines = F.zip_with(
        lines, keep_flags, lambda line, flag: F.when(flag["stays"], line)
    )
    n_lines = F.when(text != "", F.size(lines)).otherwise(0)
    return F.struct(
        F.when(F.size(removed_indices) > 0, F.array_join(kept_lines, "\n"))
        .otherwise(text)
        .alias("text"),
        n_lines.cast("long").alias("n_lines"),
        F.size(removed_indices).cast("long").alias("n_removed"),
    )


def _tag_line_numbers(line_numbers: Column, keep: bool) -> Column:
    return F.transform(
        line_numbers, lambda n: F.struct(n.alias("n"), F.lit(keep).alias("stays"))
    )
