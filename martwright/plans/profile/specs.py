"""Per-source profiling checks that run in addition to the default metrics."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from martwright.functions.numbers import volume
from martwright.sources import schemas


@dataclass(frozen=True)
class ProfileSpec:
    """Column-specific profiling checks for a table."""

    # Columns to check individually for uniqueness.
    unique: tuple[str, ...] = ()
    # Columns expected to form a unique key together.
    composite_key: tuple[str, ...] = ()
    # Columns to compute full value counts for.
    counts: tuple[str, ...] = ()
    # Subset of ``counts`` to sort by value instead of by frequency.
    counts_by_value: tuple[str, ...] = ()
    # Timestamp columns to report a combined min and max for.
    date_range: tuple[str, ...] = ()
    # Number of bins for each histogram column.
    histograms: Mapping[str, int] = field(default_factory=dict)
    # Derived columns that ``histograms`` can reference.
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)


_ITEM_ID_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id")
_GEOLOCATION_COLUMNS = tuple(schemas.SOURCE_SCHEMAS[schemas.GEOLOCATION].names)

SPECS = {
    schemas.ORDERS: ProfileSpec(
        unique=("order_id",),
        counts=("order_status",),
        date_range=(schemas.PURCHASED_AT, schemas.DELIVERED_AT),
    ),
    schemas.ORDER_ITEMS: ProfileSpec(
        unique=_ITEM_ID_COLUMNS,
        composite_key=_ITEM_ID_COLUMNS,
        histograms={"price": 50, "freight_value": 50},
    ),
    schemas.ORDER_PAYMENTS: ProfileSpec(
        unique=("order_id", "payment_sequential"),
        composite_key=("order_id", "payment_sequential"),
        counts=("payment_type",),
        histograms={"payment_installments": 30, "payment_value": 30},
    ),
    schemas.ORDER_REVIEWS: ProfileSpec(
        unique=("review_id", "order_id"),
        composite_key=("review_id", "order_id"),
        counts=("review_score",),
        counts_by_value=("review_score",),
        date_range=("review_creation_date", schemas.ANSWERED_AT),
    ),
    schemas.PRODUCTS: ProfileSpec(
        unique=("product_id",),
        counts=(schemas.CATEGORY,),
        histograms={
            "product_description_lenght": 50,
            "product_photos_qty": 30,
            "product_weight_g": 50,
            "volume": 50,
        },
        derived={"volume": lambda: volume(*schemas.PRODUCT_SIZE_COLUMNS)},
    ),
    schemas.SELLERS: ProfileSpec(
        unique=("seller_id",), counts=("seller_city", "seller_state")
    ),
    schemas.CUSTOMERS: ProfileSpec(
        unique=("customer_id", "customer_unique_id"),
        counts=("customer_city", "customer_state"),
    ),
    schemas.GEOLOCATION: ProfileSpec(
        unique=_GEOLOCATION_COLUMNS,
        composite_key=_GEOLOCATION_COLUMNS,
        counts=("geolocation_city", "geolocation_state"),
    ),
}
