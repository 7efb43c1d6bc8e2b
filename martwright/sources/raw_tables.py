"""Access to the typed raw tables used as input by every job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet file or directory for table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def _table_property(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The table ``{name}``.")


class RawTables:
    """Raw tables, accessible by name (``raw["raw_orders"]``) or by attribute (``raw.orders``).

    ``read_table`` maps a table name to a DataFrame; for catalog tables, pass ``spark.table``.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        """Return the Parquet tables in ``data_dir``, read with their declared schemas."""

        def read_table(name: str) -> DataFrame:
            reader = spark.read.schema(schemas.TABLE_SCHEMAS[name])
            return reader.parquet(table_path(data_dir, name))

        return cls(read_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def source_rows(self, name: str) -> DataFrame:
        """Return the table ``name`` as exported, without the ``row_seq`` added by the loader."""
        return self[name].drop(schemas.ROW_SEQ)

    orders = _table_property(schemas.ORDERS)
    order_items = _table_property(schemas.ORDER_ITEMS)
    order_payments = _table_property(schemas.ORDER_PAYMENTS)
    order_reviews = _table_property(schemas.ORDER_REVIEWS)
    products = _table_property(schemas.PRODUCTS)
    sellers = _table_property(schemas.SELLERS)
    customers = _table_property(schemas.CUSTOMERS)
    geolocation = _table_property(schemas.GEOLOCATION)
    translation = _table_property(schemas.TRANSLATION)
    order_updates = _table_property(schemas.ORDER_UPDATES)
    seller_updates = _table_property(schemas.SELLER_UPDATES)
    csv_records = _table_property(schemas.CSV_RECORDS)
