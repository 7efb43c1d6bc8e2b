"""Location data quality checks and fallback geocoding for unmatched addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.geo import great_circle_km, has_finite_coordinates
from martwright.functions.numbers import most_frequent
from martwright.functions.text import (
    collapse_whitespace,
    fold_case_and_accents,
    remove_whitespace,
)
from martwright.operators.components import with_component
from martwright.operators.grouping import (
    summarize,
    summarize_non_null_keys,
    with_group_measures,
)
from martwright.operators.joins import lookup
from martwright.operators.quantiles import exact_quantiles
from martwright.operators.reshape import stack_columns, union_all, unstack_columns
from martwright.operators.typos import find_single_edit_edges
from martwright.plans import entities
from martwright.plans.model.tables import LOCATION_COLUMNS, select_location_points
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import CUSTOMER_ADDRESS, ROW_SEQ
from martwright.workspace import checkpointed

# Join keys for each geocoding match level, from most to least precise.
MATCH_LEVELS = {
    "exact": LOCATION_COLUMNS,
    "zip": ("zip_code_prefix",),
    "city": ("city", "state"),
}


def geocode_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each customer by exact address, falling back to zip prefix and then city."""
    raw = RawTables.at(spark, data_dir)
    points = (
        select_location_points(raw.geolocation)
        .drop(ROW_SEQ)
        .where(has_finite_coordinates())
        .distinct()
    )
    locations = summarize(
        points, LOCATION_COLUMNS, n=F.count("*"), lat=F.sum("lat"), lng=F.sum("lng")
    )
    locations = checkpointed(locations)

    customers = entities.customers(raw).select("customer_id", *CUSTOMER_ADDRESS)
    customers = customers.toDF("customer_id", *LOCATION_COLUMNS)
    for level, join_keys in MATCH_LEVELS.items():
        match = F.struct(
            F.lit(level).alias("level"),
            F.sum("n").alias("n_points"),
            *[(F.sum(axis) / F.sum("n")).alias(axis) for axis in ("lat", "lng")],
        )
        customers = lookup(
            customers,
            summarize(locations, join_keys, **{f"by_{level}": match}),
            join_keys,
        )

    best_match = F.coalesce(*[f"by_{level}" for level in MATCH_LEVELS])
    return customers.select(
        "customer_id",
        F.coalesce(best_match["level"], F.lit("none")).alias("match_level"),
        F.zeroifnull(best_match["n_points"]).alias("n_points"),
        best_match["lat"].alias("lat"),
        best_match["lng"].alias("lng"),
    )


def geolocation_outliers(
    spark: SparkSession, data_dir: str, limit_km: float = 50.0
) -> DataFrame:
    """Return distinct points more than ``limit_km`` from the median point of their zip prefix."""
    points = select_location_points(RawTables.at(spark, data_dir).geolocation).where(
        has_finite_coordinates()
    )
    point_keys = ["zip_code_prefix", "lat", "lng"]
    points = checkpointed(
        summarize_non_null_keys(points, point_keys, first_row_seq=F.min(ROW_SEQ))
    )

    coordinates = stack_columns(points, ["lat", "lng"], keep=["zip_code_prefix"])
    medians = exact_quantiles(
        coordinates, ["zip_code_prefix", "column_name"], "value", median=0.5
    )
    centres = unstack_columns(
        medians, ["lat", "lng"], "median", keep=["zip_code_prefix"]
    )
    centres = centres.toDF("zip_code_prefix", "centre_lat", "centre_lng")

    return (
        lookup(points, centres, "zip_code_prefix")
        .select(
            "first_row_seq", "zip_code_prefix", "lat", "lng", "centre_lat", "centre_lng"
        )
        .withColumn(
            "distance_km", great_circle_km("lat", "lng", "centre_lat", "centre_lng")
        )
        .where(F.col("distance_km") > limit_km)
    )


def zip_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (zip prefix, state) pairs that conflict with the prefix's most frequent state.

    ``usual_state`` holds the most frequent state, with ties broken by the smallest value.
    """
    points = select_location_points(RawTables.at(spark, data_dir).geolocation)
    state_counts = summarize_non_null_keys(
        points, ["zip_code_prefix", "state"], n_rows=F.count("*")
    )
    with_usual_state = with_group_measures(
        state_counts,
        ["zip_code_prefix"],
        usual_state=most_frequent("state", "n_rows"),
        usual_rows=F.max("n_rows"),
    )
    return with_usual_state.where(F.col("state") != F.col("usual_state"))


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling to its state's most frequent case, accent or whitespace variant."""
    raw = RawTables.at(spark, data_dir)
    sources = {
        "geolocation": raw.geolocation,
        "customer": raw.customers,
        "seller": raw.sellers,
    }
    cities = union_all(
        df.select(f"{prefix}_state", f"{prefix}_city").toDF("state", "city")
        for prefix, df in sources.items()
    )
    spellings = summarize_non_null_keys(cities, ["state", "city"], n_rows=F.count("*"))
    spellings = spellings.withColumn(
        "folded_city", collapse_whitespace(fold_case_and_accents("city"))
    )
    return _with_preferred_city(
        checkpointed(spellings), ["state", "folded_city"], "n_spellings"
    )


def city_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling to the most frequent one in its cluster of fuzzy matches.

    Two spellings share an edge if they have the same state and zip prefix and are within one edit
    of each other, ignoring case, accents and whitespace. Clusters are the connected components.
    """
    points = select_location_points(RawTables.at(spark, data_dir).geolocation)
    locations = summarize_non_null_keys(
        points, LOCATION_COLUMNS, n_rows=F.count("*")
    ).withColumns(
        {
            "spelling": F.struct("state", "city"),
            "letters": remove_whitespace(fold_case_and_accents("city")),
        }
    )
    locations = checkpointed(locations)
    edges = find_single_edit_edges(
        locations, ["state", "zip_code_prefix"], "letters", "spelling"
    )

    spellings = summarize(
        locations, ["state", "city", "spelling"], n_rows=F.sum("n_rows")
    )
    clustered = with_component(spellings, "spelling", edges, "cluster")
    preferred = _with_preferred_city(clustered, ["cluster"], "cluster_size")
    return preferred.select("state", "city", "preferred_city", "cluster_size")


def _with_preferred_city(
    spellings: DataFrame, group_keys: list[str], size_column: str
) -> DataFrame:
    """Add the group size and ``preferred_city``, its most frequent spelling (smallest on ties)."""
    measures = {
        size_column: F.count("*"),
        "preferred_city": most_frequent("city", "n_rows"),
    }
    return with_group_measures(spellings, group_keys, **measures)
