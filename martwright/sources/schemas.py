"""Schema definitions for the marketplace exports and change feeds."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Added by the loader: unique per table and increasing in source order, but not consecutive.
ROW_SEQ = "row_seq"
# Added by a change feed: the order of first arrival and the event time of the change.
UPDATE_SEQ = "update_seq"
UPDATED_AT = "updated_at"

ORDERS = "raw_orders"
ORDER_ITEMS = "raw_order_items"
ORDER_PAYMENTS = "raw_order_payments"
ORDER_REVIEWS = "raw_order_reviews"
PRODUCTS = "raw_products"
SELLERS = "raw_sellers"
CUSTOMERS = "raw_customers"
GEOLOCATION = "raw_geolocation"
TRANSLATION = "raw_translation"
ORDER_UPDATES = "order_updates"
SELLER_UPDATES = "seller_updates"
CSV_RECORDS = "csv_records"

TEXT = StringType()
INTEGER = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The columns of each export, in file order.
SOURCE_SCHEMAS = {
    ORDERS: _schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIMESTAMP,
        order_approved_at=TIMESTAMP,
        order_delivered_carrier_date=TIMESTAMP,
        order_delivered_customer_date=TIMESTAMP,
        order_estimated_delivery_date=TIMESTAMP,
    ),
    ORDER_ITEMS: _schema(
        order_id=TEXT,
        order_item_id=INTEGER,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIMESTAMP,
        price=MONEY,
        freight_value=MONEY,
    ),
    ORDER_PAYMENTS: _schema(
        order_id=TEXT,
        payment_sequential=INTEGER,
        payment_type=TEXT,
        payment_installments=INTEGER,
        payment_value=MONEY,
    ),
    ORDER_REVIEWS: _schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INTEGER,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIMESTAMP,
        review_answer_timestamp=TIMESTAMP,
    ),
    # The misspelling "lenght" matches the source export.
    PRODUCTS: _schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INTEGER,
        product_description_lenght=INTEGER,
        product_photos_qty=INTEGER,
        product_weight_g=INTEGER,
        product_length_cm=INTEGER,
        product_height_cm=INTEGER,
        product_width_cm=INTEGER,
    ),
    SELLERS: _schema(
        seller_id=TEXT,
        seller_zip_code_prefix=INTEGER,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    CUSTOMERS: _schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=INTEGER,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    GEOLOCATION: _schema(
        geolocation_zip_code_prefix=INTEGER,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    TRANSLATION: _schema(
        product_category_name=TEXT, product_category_name_english=TEXT
    ),
}

# The exports that contain business records, excluding the translation lookup table.
RECORD_SOURCES = tuple(name for name in SOURCE_SCHEMAS if name != TRANSLATION)


def _with_row_seq_field(schema: StructType) -> StructType:
    return StructType([StructField(ROW_SEQ, INTEGER), *schema])


def _with_update_fields(schema: StructType) -> StructType:
    return StructType(
        [StructField(UPDATE_SEQ, INTEGER), StructField(UPDATED_AT, TIMESTAMP), *schema]
    )


# Schemas of the job input tables.
TABLE_SCHEMAS = {
    **{name: _with_row_seq_field(schema) for name, schema in SOURCE_SCHEMAS.items()},
    ORDER_UPDATES: _with_update_fields(SOURCE_SCHEMAS[ORDERS]),
    SELLER_UPDATES: _with_update_fields(SOURCE_SCHEMAS[SELLERS]),
    CSV_RECORDS: _with_row_seq_field(_schema(source_name=TEXT, record_text=TEXT)),
}

# Schema of the quarantine table for rejected CSV records.
QUARANTINE_SCHEMA = _with_row_seq_field(
    _schema(source_name=TEXT, reason=TEXT, column_name=TEXT, record_text=TEXT)
)

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ANSWERED_AT = "review_answer_timestamp"
CATEGORY = "product_category_name"

ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
)
PRODUCT_SIZE_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")
CUSTOMER_ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")
SELLER_ADDRESS = ("seller_zip_code_prefix", "seller_city", "seller_state")
