"""Text normalization for case, accents and whitespace."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName

_WHITESPACE_PATTERN = r"[ \t\r\n]+"


def fold_case_and_accents(text: ColumnOrName) -> Column:
    """Lowercase ``text``, apply NFD normalization and strip nonspacing marks.

    Spark has no Unicode normalization, so this uses a pandas UDF; apply it to distinct values. The
    helpers are nested so they are serialized with the task and executors need not import this file.
    """

    def normalize(value: str) -> str:
        decomposed = unicodedata.normalize("NFD", value.lower())
        return "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )

    @F.pandas_udf("string")
    def normalize_batch(values: pd.Series) -> pd.Series:
        return values.map(normalize, na_action="ignore")

    return normalize_batch(text)


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of spaces, tabs and line breaks to one space, and trim the result."""
    return F.trim(F.regexp_replace(text, _WHITESPACE_PATTERN, " "))


def remove_whitespace(text: ColumnOrName) -> Column:
    """Remove all spaces, tabs and line breaks from ``text``."""
    return F.regexp_replace(text, _WHITESPACE_PATTERN, "")
