"""Small synthetic text corpora for tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, sample_data_dir

# Names that the operators use for their internal columns.
CLASHING_COLUMNS = (
    "key _key finding record found more draw cell plan number row Copies".split()
)
CLASHING_COLUMNS += ["data", "bucket", "fingerprint", "rules"]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame plus ``CLASHING_COLUMNS``, each set to its own name."""
    docs = make_df(spark, "doc_id long, text string", rows)
    return docs.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_columns_pass_through(
    result_df: DataFrame, replaced: Sequence[str] = ()
) -> None:
    preserved_columns = [name for name in CLASHING_COLUMNS if name not in replaced]
    assert {tuple(row) for row in result_df.select(*preserved_columns).collect()} == {
        tuple(preserved_columns)
    }


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words, some with accented characters."""
    rng = random.Random(seed)
    syllables = "an ber co dé el fu gi hö ja ke lo mi nu ñor pa qui ra se to vu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows(text: str) -> list[tuple]:
    """Return null, empty and blank texts, plus ``text`` with null IDs, duplicate rows and IDs."""
    blank_rows = [(900, None), (901, ""), (902, " \n\t"), (None, None)]
    return [
        *blank_rows,
        (None, text),
        (None, f"{text} 🙂"),
        (903, text),
        (903, text),
        (903, "other"),
    ]


def load_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
