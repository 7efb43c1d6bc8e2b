"""Column expressions for numbers, timestamps, coordinates, text and CSV records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def column_named(name: str) -> Column:
    """Reference a column by literal name, quoted so Spark does not parse dots as nested fields."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")
