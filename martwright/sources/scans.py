"""Control how Spark splits input files and assigns the splits to tasks."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martwright.functions import column_named

_OPEN_COST_CONF_KEY = "spark.sql.files.openCostInBytes"


def pin_file_splits(scan: DataFrame) -> DataFrame:
    """Make the tasks of a file ``scan`` read the same splits in every job, without persisting it.

    Spark recomputes file splits for each job from the current configuration and core count, whereas
    an RDD has fixed partitions. The RDD stays in the JVM, so no rows are serialized to Python.
    """

    def cast_string_columns(df: DataFrame, target_type: str) -> DataFrame:
        string_columns = [name for name, dtype in scan.dtypes if dtype == "string"]
        return df.withColumns(
            {name: column_named(name).cast(target_type) for name in string_columns}
        )

    # Round-trip strings as binary to preserve values that are not valid UTF-8.
    spark = scan.sparkSession
    scan_jdf = cast_string_columns(scan, "binary")._jdf
    pinned_jdf = spark._jsparkSession.createDataFrame(scan_jdf.rdd(), scan_jdf.schema())
    return cast_string_columns(DataFrame(pinned_jdf, spark), "string")


@contextmanager
def one_piece_per_task(spark: SparkSession) -> Iterator[None]:
    """Temporarily read one file split per task instead of packing small splits together."""
    original_open_cost = spark.conf.get(_OPEN_COST_CONF_KEY)
    spark.conf.set(
        _OPEN_COST_CONF_KEY, spark.conf.get("spark.sql.files.maxPartitionBytes")
    )
    try:
        yield
    finally:
        spark.conf.set(_OPEN_COST_CONF_KEY, original_open_cost)
