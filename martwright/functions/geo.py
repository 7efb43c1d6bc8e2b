"""Geospatial distance expressions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column
from martwright.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371.0


def has_finite_coordinates(
    lat: ColumnOrName = "lat", lng: ColumnOrName = "lng"
) -> Column:
    """Check whether both coordinates are finite."""
    return is_finite(lat) & is_finite(lng)


def great_circle_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance in km, or null unless all four coordinates are finite."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(as_column(end) - as_column(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = haversine(lat_a, lat_b) + cos_lat_product * haversine(lng_a, lng_b)
    # Clamp to [0, 1]: floating-point error can push the value outside the domain of sqrt and asin.
    hav_angle = F.least(F.greatest(hav_angle, F.lit(0.0)), F.lit(1.0))
    return F.when(
        has_finite_coordinates(lat_a, lng_a) & has_finite_coordinates(lat_b, lng_b),
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(hav_angle)),
    )


def unit_vector(lat: ColumnOrName, lng: ColumnOrName) -> tuple[Column, Column, Column]:
    """Return (x, y, z) on the unit sphere, avoiding special cases at the poles and antimeridian."""
    lat, lng = F.radians(lat), F.radians(lng)
    return F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)
