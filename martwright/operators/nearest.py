"""Exact geospatial nearest-neighbour search, with no distance limit and no cross join.

Sites are indexed in a hierarchical grid of cubes around the unit sphere. All points traverse the
index together, with one equi-join per level. A cube is pruned for a point when the bounding box of
its sites is farther away than the closest site found so far. Only dense cubes are subdivided, so a
dense city adds a few levels rather than a long list of candidates.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.geo import great_circle_km, unit_vector
from martwright.operators.grouping import summarize
from martwright.operators.joins import having_match, lookup, pair_up
from martwright.workspace import checkpointed, materialize

# A cube with more sites than this is subdivided.
SITES_PER_CUBE = 64

_AXES = ("x", "y", "z")
# Level 0 is the eight octants. Each further level splits a cube into eight along every axis, so
# cubes at the maximum level are less than a micrometre wide.
_MAX_LEVEL = 15
# Floating-point tolerance for comparing distances on the unit sphere.
_TOLERANCE = 1e-12


def with_nearest(
    points: DataFrame,
    sites: DataFrame,
    site_id_col: str,
    sites_per_cube: int = SITES_PER_CUBE,
) -> DataFrame:
    """Add the nearest site's ``site_id_col`` and great-circle ``distance_km`` to ``points``.

    Both DataFrames must have finite ``lat`` and ``lng``. Ties are broken by the smallest id, and
    both columns are null if there are no sites. Locations are deduplicated before the search.
    """
    sites = _with_unit_vector(summarize(sites, ["lat", "lng"], id=F.min(site_id_col)))
    sites = checkpointed(
        sites.select(F.struct("id", "lat", "lng", *_AXES).alias("site"))
    )
    spatial_index = materialize(_contents(sites, sites_per_cube))
    deepest_level = spatial_index.agg(F.zeroifnull(F.max("level"))).first()[0]

    def get_level_entries(level: int, alias: str) -> DataFrame:
        return spatial_index.where(F.col("level") == level).select(
            "cube", F.col("entry").alias(alias)
        )

    octants = [list(octant) for octant in product((-1, 0), repeat=3)]
    root_cube = F.explode(F.lit(octants).cast("array<array<long>>"))
    query_points = _with_unit_vector(points.select("lat", "lng").distinct()).withColumn(
        "cube", root_cube
    )
    candidates = _prune_candidates(
        pair_up(query_points, get_level_entries(0, "entry"), "cube")
    )
    for level in range(1, deepest_level + 1):
        # A leaf entry has no inner cube, so it has no match in this join and remains a candidate.
        expanded = lookup(
            candidates, get_level_entries(level, "inner"), {"entry.inner_cube": "cube"}
        )
        candidates = _prune_candidates(
            expanded.withColumn("entry", F.coalesce("inner", "entry"))
        )

    site = F.col("entry.site")
    distance = great_circle_km("lat", "lng", site["lat"], site["lng"]).alias(
        "distance_km"
    )
    best_match = F.min(F.struct(distance, site["id"].alias(site_id_col)))
    nearest = summarize(candidates, ["lat", "lng"], best=best_match)
    nearest = nearest.select("lat", "lng", f"best.{site_id_col}", "best.distance_km")
    return lookup(points, nearest, ["lat", "lng"])


def _with_unit_vector(df: DataFrame) -> DataFrame:
    return df.withColumns(dict(zip(_AXES, unit_vector("lat", "lng"), strict=True)))


def _cube_of_site(level: Column) -> Column:
    # Halving keeps a coordinate of exactly 1 inside the octants.
    return F.array(
        *[F.floor(F.col(f"site.{axis}") / 2 * F.pow(8.0, level)) for axis in _AXES]
    )


def _contents(sites: DataFrame, sites_per_cube: int) -> DataFrame:
    """Build the spatial index as ``level, cube, entry`` rows.

    A dense cube has one entry per child cube; any other cube has one leaf entry per site. Each
    entry holds a bounding box, a representative ``site`` and, unless it is a leaf, ``inner_cube``.
    """
    level = F.col("level")
    cube_keys = ["level", "cube"]
    site_cubes = sites.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(_MAX_LEVEL - 1)))
    )
    site_cubes = site_cubes.withColumn("cube", _cube_of_site(level))
    dense_cubes = summarize(site_cubes, cube_keys, n=F.count("*")).where(
        F.col("n") > sites_per_cube
    )

    child_sites = having_match(site_cubes, dense_cubes, cube_keys).select(
        "site", level + 1
    )
    indexed = sites.withColumn("level", F.lit(0)).union(child_sites)
    indexed = lookup(
        indexed.withColumn("cube", _cube_of_site(level)), dense_cubes, cube_keys
    )
    inner_cube = F.when(F.isnotnull("n"), _cube_of_site(level + 1)).alias("inner_cube")
    leaf_site = F.when(F.isnull("n"), F.col("site"))

    bbox = {f"low_{axis}": F.min(f"site.{axis}") for axis in _AXES}
    bbox |= {f"high_{axis}": F.max(f"site.{axis}") for axis in _AXES}
    entries = summarize(
        indexed, [*cube_keys, inner_cube, leaf_site], site=F.min("site"), **bbox
    )
    return entries.select(
        *cube_keys, F.struct("inner_cube", "site", *bbox).alias("entry")
    )


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """Keep only the index entries that could contain each point's nearest site."""
    entry = F.col("entry")

    def euclidean_norm(offsets: list[Column]) -> Column:
        return F.sqrt(sum(offset * offset for offset in offsets))

    def axis_distance_to_bbox(axis: str) -> Column:
        below = entry[f"low_{axis}"] - F.col(axis)
        above = F.col(axis) - entry[f"high_{axis}"]
        return F.greatest(below, above, F.lit(0.0))

    bbox_distance = euclidean_norm([axis_distance_to_bbox(axis) for axis in _AXES])
    site_distance = euclidean_norm(
        [entry["site"][axis] - F.col(axis) for axis in _AXES]
    )
    return (
        candidates.withColumn(
            "to_best", F.min(site_distance).over(Window.partitionBy("lat", "lng"))
        )
        .where(bbox_distance <= F.col("to_best") + _TOLERANCE)
        .select("lat", "lng", *_AXES, "entry")
    )
