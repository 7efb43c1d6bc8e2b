"""Exact frequent itemset mining, extending itemsets by one item per pass.

Each row pairs an itemset with its candidate extensions: the remaining items (``rest``) of a basket
that contains it (based on Pei et al., "H-Mine", 2001). Rows with the same itemset and extensions
are merged into one weighted row. An itemset's rows stay distributed across tasks and only partial
counts are combined, so even an item in a third of all baskets is mined across the whole cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.grouping import summarize
from martwright.operators.joins import having_match
from martwright.operators.reshape import union_all
from martwright.workspace import materialize


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return itemsets in at least ``min_baskets`` baskets, as sorted ``items`` and ``n_baskets``.

    ``basket_items`` must contain distinct, non-null ``basket, item`` rows and is read twice.
    Infrequent extensions are pruned before an itemset's baskets are assembled, so a very large
    basket is never collected in full.
    """
    candidates = basket_items.select(
        "basket", F.array("item").alias("items"), F.lit(1).alias("weight")
    )
    frequent_by_size = []
    while True:
        support_counts = summarize(candidates, ["items"], n_baskets=F.sum("weight"))
        frequent_by_size.append(
            materialize(support_counts.where(F.col("n_baskets") >= min_baskets))
        )
        # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        if frequent_by_size[-1].count() <= len(frequent_by_size):
            return union_all(frequent_by_size)
        candidates = _extend_itemsets(
            materialize(
                _project_baskets(
                    having_match(candidates, frequent_by_size[-1], "items")
                )
            )
        )


def _project_baskets(frequent_df: DataFrame) -> DataFrame:
    """Return each prefix (``stem``) and suffix (``rest``) with its basket count (``weight``)."""
    prefix = F.slice("items", 1, F.size("items") - 1).alias("stem")
    suffix = F.sort_array(F.collect_list(F.element_at("items", -1)))
    baskets = summarize(frequent_df, ["basket", prefix, "weight"], rest=suffix)
    return summarize(
        baskets.where(F.size("rest") > 1), ["stem", "rest"], weight=F.sum("weight")
    )


def _extend_itemsets(projected_df: DataFrame) -> DataFrame:
    """Extend each prefix with every pair of suffix items, using the suffix hash as ``basket``."""
    exploded = projected_df.withColumn(
        "basket", F.unhex(F.sha2(F.to_json("rest"), 256))
    )
    exploded = exploded.select("*", F.posexplode("rest").alias("place", "first"))
    later_items = F.slice("rest", F.col("place") + 2, F.size("rest"))
    items = F.concat("stem", F.array("first", "second")).alias("items")
    return exploded.withColumn("second", F.explode(later_items)).select(
        "basket", items, "weight"
    )
