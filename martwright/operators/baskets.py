"""Exact detection of item pairs that co-occur in at least two baskets, for baskets of any size.

Enumerating a basket's pairs is quadratic in its size, so it is only done for baskets of at most
``MAX_SMALL_BASKET_SIZE`` items. For larger baskets, two items that share two baskets form a 4-cycle
in the basket-item graph. These cycles are found from their highest-degree vertex, following Wang et
al., "Vertex Priority Based Butterfly Counting for Large-scale Bipartite Networks" (2019). Each edge
is expanded only from its lower-degree endpoint, which avoids quadratic blowup on very large baskets
and very popular items.

All functions expect distinct, non-null ``basket, item`` rows. The input is read several times.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.grouping import summarize, with_group_measures
from martwright.operators.joins import having_match, anti_join, lookup, pair_up
from martwright.operators.reshape import union_all
from martwright.workspace import materialize

MAX_SMALL_BASKET_SIZE = 64

_PAIR = ["item_a", "item_b"]
_OVERLAP = ["basket", "larger_basket"]


def find_cooccurring_pairs(
    basket_items: DataFrame, max_small_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose shared basket count, ``n_both``, is at least two."""
    small_baskets, large_baskets = _split_by_size(basket_items, max_small_size)
    if large_baskets is None:
        return _filter_repeated_pairs(_sum_pair_counts(_explode_pairs(small_baskets)))
    candidates = _find_item_anchored_pairs(large_baskets).union(
        _generate_overlap_pairs(_find_basket_overlaps(large_baskets), max_small_size)
    )
    return _filter_repeated_pairs(
        _add_large_basket_counts(
            _sum_pair_counts(union_all([_explode_pairs(small_baskets), candidates])),
            large_baskets,
        )
    )


def find_cooccurrence_edges(
    basket_items: DataFrame, max_small_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return ``item_a, item_b`` edges with the connected components of ``find_cooccurring_pairs``.

    Items shared by two large baskets are connected in a star around one item instead of pairwise.
    """
    small_baskets, large_baskets = _split_by_size(basket_items, max_small_size)
    pair_counts = _sum_pair_counts(_explode_pairs(small_baskets))
    if large_baskets is None:
        return _filter_repeated_pairs(pair_counts).select(*_PAIR)
    confirmed_pairs = _filter_repeated_pairs(
        _add_large_basket_counts(pair_counts, large_baskets)
    ).select(*_PAIR)
    star_edges = (
        _find_basket_overlaps(large_baskets).select("first_item", "item").toDF(*_PAIR)
    )
    return union_all(
        [confirmed_pairs, _find_item_anchored_pairs(large_baskets), star_edges]
    )


def _split_by_size(
    basket_items: DataFrame, max_small_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the small-basket rows and the large-basket rows (None if no basket is large).

    Large-basket rows include the basket's ``size`` and the item's large-basket count as ``reach``.
    """
    sizes = summarize(basket_items, ["basket"], size=F.count("*"))
    large_sizes = materialize(sizes.where(F.col("size") > max_small_size))
    if large_sizes.isEmpty():
        return basket_items, None
    large_baskets = pair_up(basket_items, large_sizes, "basket")
    large_baskets = materialize(
        with_group_measures(large_baskets, ["item"], reach=F.count("*"))
    )
    return anti_join(basket_items, large_sizes, "basket"), large_baskets


def _explode_pairs(small_baskets: DataFrame) -> DataFrame:
    """Return one row per item pair in each small basket, with ``n_both`` set to 1."""
    baskets = summarize(
        small_baskets, ["basket"], items=F.sort_array(F.collect_list("item"))
    )
    exploded = baskets.select("items", F.posexplode("items").alias("index", "item_a"))
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return exploded.select(
        "item_a", F.explode(later_items).alias("item_b"), F.lit(1).alias("n_both")
    )


def _filter_repeated_pairs(pair_counts: DataFrame) -> DataFrame:
    return pair_counts.where(F.col("n_both") >= 2)


def _sum_pair_counts(pair_counts: DataFrame) -> DataFrame:
    return summarize(pair_counts, _PAIR, n_both=F.zeroifnull(F.sum("n_both")))


def _add_large_basket_counts(
    pair_counts: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Add large-basket co-occurrences to each pair's count, joining on its less frequent item."""
    pair_counts = materialize(pair_counts)
    item_degrees = large_baskets.select("item", "reach").distinct()
    pairs = pair_up(pair_counts, item_degrees.toDF("item_a", "reach_a"), "item_a")
    pairs = pair_up(pairs, item_degrees.toDF("item_b", "reach_b"), "item_b")
    a_is_rarer = F.col("reach_a") <= F.col("reach_b")
    pairs = pairs.select(
        *_PAIR,
        F.when(a_is_rarer, F.col("item_a")).otherwise(F.col("item_b")).alias("item"),
        F.when(a_is_rarer, F.col("item_b")).otherwise(F.col("item_a")).alias("partner"),
    )
    basket_items = large_baskets.select("basket", "item")
    candidates = pair_up(pairs, basket_items, "item")
    cooccurrences = having_match(
        candidates, basket_items, {"basket": "basket", "partner": "item"}
    )
    large_counts = materialize(summarize(cooccurrences, _PAIR, n_large=F.count("*")))
    n_both = F.col("n_both") + F.zeroifnull("n_large")
    return lookup(pair_counts, large_counts, _PAIR).select(
        *_PAIR, n_both.alias("n_both")
    )


def _find_item_anchored_pairs(large_baskets: DataFrame) -> DataFrame:
    """Return the item pairs in 4-cycles whose highest-degree vertex is an item."""
    anchors = large_baskets.where(F.col("reach") >= F.col("size")).select(
        "basket", F.struct("reach", "item").alias("leader")
    )
    paths = pair_up(anchors, large_baskets, "basket").where(
        F.struct("reach", "item") < F.col("leader")
    )
    pairs = paths.select(
        F.least("leader.item", "item"), F.greatest("leader.item", "item")
    )
    path_counts = summarize(pairs.toDF(*_PAIR), _PAIR, n_paths=F.count("*"))
    return path_counts.where(F.col("n_paths") >= 2).select(*_PAIR)


def _find_basket_overlaps(large_baskets: DataFrame) -> DataFrame:
    """Return the basket overlaps that form 4-cycles whose highest-degree vertex is a basket.

    Each row is one ``item`` shared by two baskets, with the overlap's size as ``n_common`` and its
    smallest item as ``first_item``.
    """
    anchors = large_baskets.where(F.col("size") > F.col("reach")).select(
        "item", F.struct("size", "basket").alias("leader")
    )
    paths = pair_up(anchors, large_baskets, "item").where(
        F.struct("size", "basket") < F.col("leader")
    )
    overlaps = paths.select(
        "basket", "size", F.col("leader.basket").alias("larger_basket"), "item"
    )
    overlaps = with_group_measures(
        overlaps, _OVERLAP, n_common=F.count("*"), first_item=F.min("item")
    )
    return overlaps.where(F.col("n_common") >= 2)


def _generate_overlap_pairs(overlaps: DataFrame, tile_size: int) -> DataFrame:
    """Generate candidates covering every pair within an overlap, since all such pairs qualify.

    If a basket's overlaps would produce more pairs than the basket contains, they are merged into
    a single item list.
    """
    overlaps = with_group_measures(overlaps, ["basket"], n_pairs=F.sum("n_common"))
    keep_separate = F.col("n_pairs") < F.col("size") * F.col("size")
    list_id = F.struct("basket", F.when(keep_separate, F.col("larger_basket"))).alias(
        "list"
    )
    list_items = overlaps.select(list_id, "item").distinct()
    list_items = with_group_measures(
        list_items, ["list"], n_tiles=F.ceil(F.count("*") / tile_size)
    )
    list_items = materialize(list_items)

    # Salt the self-join by tile to spread a long list across many tasks.
    # Set the partition count explicitly, because Spark would base it on the small pre-explode input.
    n_partitions = int(list_items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    replicated = list_items.repartition(n_partitions, "item").select(
        "list", F.col("item").alias("item_a"), all_tiles.alias("tile")
    )
    item_tile = F.pmod(F.xxhash64("item"), "n_tiles")
    salted = list_items.select(
        "list", F.col("item").alias("item_b"), item_tile.alias("tile")
    )
    pairs = pair_up(replicated, salted, ["list", "tile"])
    return pairs.where(F.col("item_a") < F.col("item_b")).select(*_PAIR)
