"""Item-to-item product recommendations based on co-purchases."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.times import day_of
from martwright.operators.grouping import summarize, top_per_group, with_group_measures
from martwright.operators.joins import lookup, pair_up
from martwright.operators.ordered import running_count, scan
from martwright.operators.reshape import drop_nulls, union_all
from martwright.plans import entities
from martwright.plans.entities import PERSON_KEY
from martwright.plans.learning.fitting import TEST_START_DATE
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import PURCHASED_AT
from martwright.workspace import materialize

# Smoothing term added to a product's buyer count to shrink similarities based on few buyers.
SMOOTHING_BUYERS = 10
# Weight of popularity (share of all buyers) versus similarity (share of a related product's buyers).
POPULARITY_WEIGHT = 5
# Maximum history length for ranking a person's candidates in a single row. Does not affect results.
SHORT_HISTORY = 64


def recommend_products(
    spark: SparkSession, data_dir: str, as_of: date = TEST_START_DATE, n: int = 10
) -> DataFrame:
    """Recommend the top ``n`` products per person, excluding those they bought before ``as_of``.

    Each purchase is paired with the person's anchor product (``lead``), the most popular one they
    bought. Popular products give the most reliable co-purchase rates, and each purchase adds just
    one pair regardless of history length. A candidate's score is its popularity plus its maximum
    similarity to any product the person bought. Ties are broken by buyer count, so every person
    gets a full list.
    """
    raw = RawTables.at(spark, data_dir)
    orders = entities.person_orders(raw).where(day_of(PURCHASED_AT) < as_of)
    items = pair_up(raw.order_items, orders, "order_id")
    purchases = materialize(
        drop_nulls(items, "product_id").select(PERSON_KEY, "product_id").distinct()
    )

    # From here on, identify products by popularity rank: a compact key that also breaks ties.
    buyer_counts = summarize(purchases, ["product_id"], n_buyers=F.count("*"))
    product_ranks = scan(
        buyer_counts, [], [-F.col("n_buyers"), "product_id"], rank=running_count()
    )
    product_ranks = materialize(product_ranks)
    history = pair_up(purchases, product_ranks, "product_id").select(PERSON_KEY, "rank")
    history = with_group_measures(
        history, [PERSON_KEY], lead=F.min("rank"), n_bought=F.count("*")
    )
    history = materialize(history)

    n_persons = history.agg(F.count_if(F.col("rank") == F.col("lead"))).scalar()
    popularity = POPULARITY_WEIGHT * F.col("n_buyers") / n_persons
    products = product_ranks.select("rank", "product_id", popularity).toDF(
        "offer", "product_id", "popularity"
    )
    similarities = _compute_product_similarities(history, product_ranks, products)
    is_short = F.col("n_bought") <= SHORT_HISTORY
    top_n = _top_n_for_short_histories(
        history.where(is_short), similarities, products, n
    ).unionByName(
        _top_n_for_long_histories(history.where(~is_short), similarities, products, n)
    )
    return pair_up(top_n, products, "offer").select(
        PERSON_KEY, "position", "product_id"
    )


def _top_n_for_short_histories(
    history: DataFrame, similarities: DataFrame, products: DataFrame, n: int
) -> DataFrame:
    """Rank each person's top ``n`` candidates using arrays, shuffling only one row per purchase.

    Only the first ``n_bought + n`` entries of the popularity ranking and of each purchased
    product's neighbour list can reach the top ``n``.
    """

    def collect_ranked(score: Column) -> Column:
        return F.sort_array(F.collect_list(F.struct((-score).alias("order"), "offer")))

    max_cutoff = SHORT_HISTORY + n
    cutoff = (F.col("n_bought") + n).cast("int")
    best_sellers = products.where(F.col("offer") <= max_cutoff).agg(
        collect_ranked(F.col("popularity"))
    )
    related = summarize(
        similarities.where(F.col("place") <= max_cutoff),
        ["rank"],
        related=collect_ranked(F.col("strength") + F.col("popularity")),
    )
    purchases = lookup(history, related, "rank").withColumn(
        "related", F.slice("related", 1, cutoff)
    )
    # Identical arrays compress so well that Spark's size-based planning would create too few tasks.
    n_partitions = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    persons = summarize(
        purchases.repartition(n_partitions, PERSON_KEY),
        [PERSON_KEY],
        n_bought=F.count("*"),
        owned=F.collect_list("rank"),
        related=F.flatten(F.collect_list("related")),
    )
    candidates = F.sort_array(
        F.concat("related", F.slice(best_sellers.scalar(), 1, cutoff))
    )
    # array_except also deduplicates, keeping each candidate's first (highest-scoring) occurrence.
    top_n = F.slice(F.array_except(candidates["offer"], "owned"), 1, max(n, 0))
    exploded = persons.select(
        PERSON_KEY, F.posexplode(top_n).alias("position", "offer")
    )
    return exploded.withColumn("position", F.col("position") + 1)


def _top_n_for_long_histories(
    history: DataFrame, similarities: DataFrame, products: DataFrame, n: int
) -> DataFrame:
    """Rank each person's top ``n`` with one row per candidate, to spread them across all tasks."""
    related = _prune_related_candidates(history, similarities, n)
    purchased = history.withColumns({"offer": F.col("rank"), "is_owned": F.lit(True)})
    candidates = summarize(
        union_all([related, _generate_popular_candidates(history, n), purchased]),
        [PERSON_KEY, "offer"],
        strength=F.zeroifnull(F.max("strength")),
        is_new=F.count("is_owned") == 0,
    )
    scored = pair_up(candidates.where("is_new"), products, "offer")
    return top_per_group(scored, [PERSON_KEY], _ranking_order(), n).select(
        PERSON_KEY, "position", "offer"
    )


def _ranking_order() -> list[Column]:
    return [-(F.col("strength") + F.col("popularity")), F.col("offer")]


def _compute_product_similarities(
    history: DataFrame, product_ranks: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the similarity (``strength``) of each product (``rank``) to its neighbours (``offer``).

    ``place`` ranks each product's neighbours by similarity plus popularity.
    """
    both_directions = F.stack(F.lit(2), "rank", "lead", "lead", "rank").alias(
        "rank", "offer"
    )
    pairs = history.where(F.col("rank") != F.col("lead")).select(both_directions)
    pairs = pair_up(
        summarize(pairs, ["rank", "offer"], n_both=F.count("*")), product_ranks, "rank"
    )
    similarity = (F.col("n_both") / (F.col("n_buyers") + SMOOTHING_BUYERS)).alias(
        "strength"
    )
    scored = pair_up(
        pairs.select("rank", "offer", similarity), products.drop("product_id"), "offer"
    )
    return materialize(scan(scored, ["rank"], _ranking_order(), place=running_count()))


def _prune_related_candidates(
    history: DataFrame, similarities: DataFrame, n: int
) -> DataFrame:
    """Join each purchase to the neighbours that could reach the person's top ``n``.

    A neighbour ranked beyond ``n_bought + n`` is always outranked by ``n`` unpurchased products.
    The join is keyed on exponentially growing rank buckets to avoid matching every buyer of a
    popular product with all of its neighbours.
    """

    def to_bucket(position: Column) -> Column:
        return F.floor(F.log2(F.floor(position / (2 * n)) + 1))

    cutoff = F.col("n_bought") + n
    exploded = history.withColumn(
        "tier", F.explode(F.sequence(F.lit(0), to_bucket(cutoff)))
    )
    pairs = pair_up(
        exploded,
        similarities.withColumn("tier", to_bucket(F.col("place"))),
        ["rank", "tier"],
    )
    return pairs.where(F.col("place") <= cutoff)


def _generate_popular_candidates(history: DataFrame, n: int) -> DataFrame:
    """Generate candidate ranks that include each person's ``n`` most popular unpurchased products.

    Each such product is in the overall top ``n`` or at most ``n`` ranks below a purchased product,
    so the rows added per purchase stay bounded even for a person who bought everything. Ranks
    beyond the end of the popularity ranking match no product.
    """
    popular_purchases = history.where(F.col("rank") < F.col("n_bought") + n).select(
        PERSON_KEY, "rank"
    )
    persons = history.where(F.col("rank") == F.col("lead"))
    start_ranks = popular_purchases.union(persons.select(PERSON_KEY, F.lit(0)))
    next_ranks = F.explode(F.sequence(F.col("rank") + 1, F.col("rank") + n))
    return start_ranks.select(PERSON_KEY, next_ranks.alias("offer"))
