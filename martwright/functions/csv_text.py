"""Validation and parsing of raw CSV records and fields in the export dialect.

Spark's CSV reader repairs malformed quoting and trims numbers, which hides invalid records. These
expressions detect them. A field either contains no quotes, commas or line breaks, or is enclosed
in double quotes with inner quotes doubled. Backslashes are literal and nothing is trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from martwright.functions import ColumnOrName, as_column

# Tokens treated as null when they match an entire field, quoted or not.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Validation regex for each declared non-string type.
VALUE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "decimal(18,2)": r"-?[0-9]{1,16}(\.[0-9]{1,2})?",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}",
}
# Typed tables can also contain 19-digit integers, infinities and fractional seconds.
_EXPORTED_PATTERNS = VALUE_PATTERNS | {
    **dict.fromkeys(["tinyint", "smallint", "int", "bigint"], r"-?[0-9]{1,19}"),
    **dict.fromkeys(["float", "double"], rf"{VALUE_PATTERNS['double']}|-?Infinity"),
    "timestamp_ntz": rf"{VALUE_PATTERNS['timestamp_ntz']}(\.[0-9]{{1,6}})?",
}

# Possessive quantifiers match fields of any length without deep recursion.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"


def split_record(record: ColumnOrName) -> Column:
    """Split ``record`` into unquoted fields, returning null if its quoting is malformed."""
    record = as_column(record)
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    unquoted = F.when(record.rlike(_RECORD), F.transform(fields, _unquote))
    has_special_chars = (
        record.contains('"') | record.contains("\r") | record.contains("\n")
    )
    return F.when(has_special_chars, unquoted).otherwise(F.split(record, ","))


def is_null_token(text: ColumnOrName) -> Column:
    """Check whether ``text`` is one of ``NULL_TOKENS``."""
    return as_column(text).isin(*NULL_TOKENS)


def token_as_null(text: ColumnOrName) -> Column:
    """Replace null tokens with null, leaving other values unchanged."""
    return F.when(~is_null_token(text), as_column(text))


def matches_type_pattern(text: ColumnOrName, data_type: DataType) -> Column:
    """Check whether ``text`` fully matches the validation regex for ``data_type``."""
    return as_column(text).rlike(rf"\A(?:{VALUE_PATTERNS[data_type.simpleString()]})\z")


def parse_value(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid.

    Nonexistent dates are invalid and never roll over into the next month.
    """
    text = as_column(text)
    if isinstance(data_type, StringType):
        return text
    return F.when(matches_type_pattern(text, data_type), text.try_cast(data_type))


def parse_exported(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse like ``parse_value``, but accept any value exported from a typed table.

    For types without a validation regex, ``text`` must exactly match Spark's string representation.
    """
    text = as_column(text)
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    pattern = _EXPORTED_PATTERNS.get(data_type.simpleString())
    is_valid = (
        text.rlike(rf"\A(?:{pattern})\z") if pattern else value.cast("string") == text
    )
    return F.when(is_valid, value)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
