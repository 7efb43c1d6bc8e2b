"""Cluster customers by location and by purchasing behaviour."""

import math
from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently
from martwright.functions.geo import has_finite_coordinates
from martwright.functions.numbers import money_sum, most_frequent, safe_divide
from martwright.functions.times import calendar_days_between
from martwright.operators.grouping import (
    summarize,
    summarize_non_null_keys,
    with_group_measures,
)
from martwright.operators.joins import pair_up
from martwright.operators.reshape import union_all
from martwright.plans import entities
from martwright.plans.entities import PERSON_KEY
from martwright.plans.learning import fitting
from martwright.plans.learning.fitting import SEED, log_scale
from martwright.plans.model.tables import location_lookup, with_coordinates
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import CATEGORY, CUSTOMER_ADDRESS, PURCHASED_AT
from martwright.workspace import checkpointed, materialize

Coordinates = tuple[float, float]

# Random initialization may waste centroids on outliers, so keep the best of several runs.
HUB_KMEANS_RUNS = 3
# Hubs have converged once each is within this many degrees of its customers' mean location.
CONVERGENCE_TOLERANCE_DEGREES = 0.01
# Number of sparse vector indices used for feature hashing of payment types and categories.
NUM_SHARE_FEATURES = 2**14


def delivery_hubs(spark: SparkSession, data_dir: str, n_hubs: int = 12) -> DataFrame:
    """Assign each geocoded customer to the nearest of ``n_hubs`` k-means centroids.

    Distance is in degrees. Customers at the same location are clustered as one weighted point.
    """
    raw = RawTables.at(spark, data_dir)
    locations = location_lookup(raw.geolocation)
    customers = with_coordinates(entities.customers(raw), CUSTOMER_ADDRESS, locations)
    customers = checkpointed(
        customers.where(has_finite_coordinates()).select("customer_id", "lat", "lng")
    )
    points = checkpointed(summarize(customers, ["lat", "lng"], weight=F.count("*")))

    assignments = customers.withColumn(
        "nearest", _nearest_hub(_fit_hub_centroids(points, n_hubs))
    )
    return assignments.select(
        *customers.columns, "nearest.hub", "nearest.hub_lat", "nearest.hub_lng"
    )


def _fit_hub_centroids(points: DataFrame, n_hubs: int) -> list[Coordinates]:
    """Fit centroids so that each is the weighted mean of the ``points`` nearest to it."""
    first_points = points.select("lat", "lng").take(n_hubs + 1)
    if len(first_points) <= n_hubs:
        return sorted(map(tuple, first_points))

    vectors = points.select(
        fitting.to_feature_vector([F.col("lat"), F.col("lng")]), "weight"
    )
    estimators = [
        KMeans(
            k=n_hubs,
            weightCol="weight",
            seed=SEED + run,
            tol=CONVERGENCE_TOLERANCE_DEGREES / 2,
        )
        for run in range(HUB_KMEANS_RUNS)
    ]
    models = map_concurrently(
        points.sparkSession, lambda kmeans: kmeans.fit(vectors), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    hubs = sorted(tuple(centroid.tolist()) for centroid in best_model.clusterCenters())
    # Spark's k-means may stop early or leave a cluster empty; extra Lloyd iterations fix both.
    # Each iteration lowers the sum of squared distances, so only rounding error can cause a cycle.
    visited = []
    while hubs not in visited:
        visited.append(hubs)
        means, farthest = _assign(points, hubs)
        if (
            len(means) == n_hubs
            and max(map(math.dist, hubs, means)) <= CONVERGENCE_TOLERANCE_DEGREES
        ):
            return hubs
        hubs = means if len(means) == n_hubs else [*means, farthest]
    raise ArithmeticError(
        "The hubs cannot settle: their coordinates are too large to average."
    )


def _assign(
    points: DataFrame, hubs: list[Coordinates]
) -> tuple[list[Coordinates], Coordinates]:
    """Return the weighted mean of each non-empty cluster, and the point farthest from its hub."""
    clusters = summarize(
        points.withColumn("nearest", _nearest_hub(hubs)),
        ["nearest.hub"],
        lat=F.sum(F.col("lat") * F.col("weight")) / F.sum("weight"),
        lng=F.sum(F.col("lng") * F.col("weight")) / F.sum("weight"),
        farthest=F.max(F.struct("nearest.distance", "lat", "lng")),
    )
    clusters = sorted(clusters.collect())
    farthest = max(cluster.farthest for cluster in clusters)
    return [(cluster.lat, cluster.lng) for cluster in clusters], (
        farthest.lat,
        farthest.lng,
    )


def _nearest_hub(hubs: list[Coordinates]) -> Column:
    candidates = [
        F.struct(
            F.hypot(F.col("lat") - lat, F.col("lng") - lng),
            *map(F.lit, (hub_id, lat, lng)),
        )
        for hub_id, (lat, lng) in enumerate(hubs, start=1)
    ]
    candidate_type = (
        "struct<distance: double, hub: int, hub_lat: double, hub_lng: double>"
    )
    return F.array_min(F.array(*candidates).cast(f"array<{candidate_type}>"))


def customer_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 6
) -> DataFrame:
    """Return each person's k-means ``segment`` (1-based) and descriptive features.

    Clustering uses standardized recency, order count, spend and instalments, plus each person's
    share of payments by payment type and share of items by category.
    """
    persons = _build_person_features(RawTables.at(spark, data_dir))
    numeric_features = {
        "recency": F.col("recency_days"),
        "frequency": log_scale("n_orders"),
        "spend": log_scale("total_paid"),
        "credit": log_scale("mean_installments"),
    }
    persons = materialize(persons.withColumns(numeric_features))
    scaled_features = fitting.standardize_features(
        fitting.compute_feature_stats(persons, list(numeric_features))
    )
    scaled_entries = [
        F.struct(F.lit(NUM_SHARE_FEATURES + index).alias("place"), value.alias("value"))
        for index, value in enumerate(scaled_features)
    ]
    entries = F.flatten(
        F.array_compact(F.array("shares", *map(F.array, scaled_entries)))
    )

    segmented = persons.withColumn("prediction", F.lit(0))
    if not persons.isEmpty():
        features = fitting.to_sparse_feature_vector(
            entries, NUM_SHARE_FEATURES + len(scaled_features)
        )
        vectors = materialize(persons.select("*", features))
        segmented = (
            KMeans(k=n_segments, seed=SEED, tol=0.01).fit(vectors).transform(vectors)
        )
    return segmented.select(
        PERSON_KEY,
        (F.col("prediction") + 1).alias("segment"),
        "recency_days",
        "n_orders",
        F.zeroifnull("total_paid").alias("total_paid"),
        "mean_installments",
        F.col("payment_type").alias("main_payment_type"),
        F.col(CATEGORY).alias("favourite_category"),
    )


def _build_person_features(raw: RawTables) -> DataFrame:
    """Build one feature row per person, with ``shares`` as sparse vector entries."""
    orders = materialize(
        entities.person_orders(raw).select(PERSON_KEY, "order_id", PURCHASED_AT)
    )
    payments = pair_up(raw.order_payments, orders, "order_id")
    payments = materialize(
        payments.select(
            PERSON_KEY, "payment_type", "payment_value", "payment_installments"
        )
    )
    items = pair_up(raw.order_items, entities.products(raw), "product_id")
    items = pair_up(items, orders, "order_id")

    reference_time = orders.agg(F.max(PURCHASED_AT)).scalar()
    recency = calendar_days_between(F.max(PURCHASED_AT), reference_time)
    persons = summarize(
        orders, [PERSON_KEY], recency_days=recency, n_orders=F.count("*")
    )
    spending = summarize(
        payments,
        [PERSON_KEY],
        total_paid=money_sum("payment_value"),
        mean_installments=F.avg("payment_installments"),
    )
    value_counts = {"payment_type": payments, CATEGORY: items}
    value_counts = {
        column: materialize(
            summarize_non_null_keys(df, [PERSON_KEY, column], n=F.count("*"))
        )
        for column, df in value_counts.items()
    }
    modes = [
        summarize(counts, [PERSON_KEY], **{column: most_frequent(column, "n")})
        for column, counts in value_counts.items()
    ]
    for features in (spending, *modes, _compute_value_shares(value_counts)):
        persons = persons.join(features, PERSON_KEY, "left")
    return persons


def _compute_value_shares(value_counts: Mapping[str, DataFrame]) -> DataFrame:
    """Convert each column's per-person value counts ``n`` into feature-hashed shares."""

    def compute_shares(column: str) -> DataFrame:
        feature_index = F.pmod(
            F.hash(F.lit(column), column), F.lit(NUM_SHARE_FEATURES)
        ).alias("place")
        counts = with_group_measures(
            value_counts[column], [PERSON_KEY], total=F.sum("n")
        )
        return counts.select(
            PERSON_KEY, feature_index, safe_divide("n", "total").alias("share")
        )

    # Scale shares by 2 so that their range is comparable to that of a standardized feature.
    entries = summarize(
        union_all(map(compute_shares, value_counts)),
        [PERSON_KEY, "place"],
        value=2 * F.sum("share"),
    )
    shares = F.sort_array(F.collect_list(F.struct("place", "value")))
    return summarize(entries, [PERSON_KEY], shares=shares)
