"""Weighted mixing of data sources, using only built-in Spark functions.

A source whose target exceeds its size is repeated in full epochs. The remainder is filled by
weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an
exponential key divided by its quality, and the smallest keys are selected until the target is met.

To avoid sorting a source in a single task, its keys are bucketed into slices of equal width on a
log scale. Running totals are computed within each slice and offset by the preceding slices' totals.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.documents import document_key, text_or_empty
from martwright.operators.grouping import summarize, with_group_measures
from martwright.operators.joins import lookup
from martwright.operators.ordered import group_sum, running_count, running_sum, scan
from martwright.operators.reshape import unique_column_name
from martwright.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# For any quality distribution, a slice's expected share of its source is below 1 / (e * this).
SLICES_PER_LOG_UNIT = 1024
MIN_QUALITY = 1e-9


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    weight = F.lit(0.0)
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = scan(
            sources, [], [F.col("source").isNull(), "source"], rank=running_count()
        )
        weights = F.array(*[F.lit(float(weight)) for weight in cycle])
        return ranked.withColumn(
            "weight", weights[(F.col("rank") - 1) % len(cycle)]
        ).drop("rank")

    return assign_weights


def word_count() -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return F.size(_words()).cast("long")


def type_token_ratio() -> Column:
    """Return the ratio of distinct words to total words, a cheap proxy for a quality score."""
    return F.try_divide(F.size(F.array_distinct(_words())), F.size(_words()))


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    size: Column | None = None,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``budget_share`` times the total ``size``.

    The budget is allocated to sources by weight. Each target is capped at ``max_epochs`` times the
    source's size; the excess is redistributed, or left unused if all sources are at capacity. Each
    source's sample is within half a document of its target. ``size`` defaults to ``word_count``,
    and ``quality``, the document's sampling weight, defaults to ``type_token_ratio``.

    Adds ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size),
    overwriting input columns with those names. The result depends only on ``seed`` and the rows.

    Every row is returned. A null source is treated as its own source. Null or empty text has size
    0, and documents are never split. Documents with null, NaN or non-positive quality are sampled
    last. Rows with identical id and text, including null ids, share a sampling key but are counted
    and selected individually.
    """
    size = F.greatest(word_count() if size is None else size, F.lit(0)).cast("long")
    key = _sampling_key(type_token_ratio() if quality is None else quality, seed)
    sampling_col, slice_col, plan_col = (
        unique_column_name(docs, name) for name in ("draw", "cell", "plan")
    )
    keyed_docs = docs.withColumn(
        sampling_col, F.struct(size.alias("size"), key.alias("key"))
    )
    size = F.col(sampling_col)["size"]
    key = F.col(sampling_col)["key"]
    slice_number = F.floor(F.log(key) * SLICES_PER_LOG_UNIT).alias("slice")
    keyed_docs = keyed_docs.withColumn(slice_col, F.struct("source", slice_number))

    slices = materialize(
        summarize(keyed_docs, [F.col(slice_col).alias("cell")], slice_size=F.sum(size))
    )
    slices = slices.withColumn("source", F.col("cell.source"))
    sources = materialize(
        summarize(slices, ["source"], source_size=F.sum("slice_size"))
    )
    targets = compute_source_targets(weighting(sources), budget_share, max_epochs)
    source_window = Window.partitionBy("source").orderBy("cell.slice")
    slices = slices.withColumn(
        "before", F.sum("slice_size").over(source_window) - F.col("slice_size")
    )
    slice_plans = lookup(slices, targets, "source", match_nulls=True).select(
        F.col("cell").alias(slice_col),
        F.struct("before", "source_size", "target").alias(plan_col),
    )

    source_size = F.col(plan_col)["source_size"]
    target = F.col(plan_col)["target"]
    epochs = F.zeroifnull(F.floor(F.try_divide(target, source_size)))
    slice_window = Window.partitionBy(slice_col).orderBy(key, "doc_id", size)
    running_size = F.sum(size).over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_sampled = (
        F.col(plan_col)["before"] + running_size - size / 2
        < target - epochs * source_size
    )
    copies = epochs + is_sampled.cast("long")
    new_columns = dict(size=size, source_size=source_size, target=target, copies=copies)
    planned = keyed_docs.join(slice_plans, slice_col).withColumns(
        {**new_columns, "taken": copies * size}
    )
    return planned.drop(sampling_col, slice_col, plan_col)


def expand_mix(planned: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per copy, with a one-based ``epoch``."""
    selected = planned.where(F.col("copies") > 0)
    return selected.withColumn("epoch", F.explode(F.sequence(F.lit(1), "copies")))


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by ``weight``, returning ``source``, ``source_size`` and ``target``.

    Uses water-filling: sources saturate in order of capacity per unit weight. Assuming that all
    sources before a given one are saturated yields a candidate rate per unit weight for the rest.
    The actual rate is the maximum of these candidates.
    """
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    running_totals = scan(
        sources,
        [],
        [F.try_divide(capacity, weight), "source"],
        corpus_size=group_sum("source_size"),
        all_weight=group_sum(weight),
        weight_so_far=running_sum(weight),
        capacity_so_far=running_sum(capacity),
    )
    rate = F.try_divide(
        F.col("corpus_size") * budget_share - (F.col("capacity_so_far") - capacity),
        F.col("all_weight") - F.col("weight_so_far") + weight,
    )
    sources_with_rate = with_group_measures(
        running_totals.withColumn("in_mix", weight > 0), ["in_mix"], rate=F.max(rate)
    )
    target = F.least(capacity.cast("double"), F.zeroifnull("rate") * weight)
    return sources_with_rate.select("source", "source_size", target.alias("target"))


def _words() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"), 0)


def _sampling_key(quality: Column, seed: int) -> Column:
    """Return an exponential key with rate ``quality``, hash-based so retries are deterministic."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), document_key()), 12) + 0.5
    ) / 2.0**52
    rate = F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY))
    return -F.log(uniform) / rate
