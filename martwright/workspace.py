"""Helpers for persisting intermediate results to shared storage so they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
# Unlike the default Snappy codec, zstd also compresses non-repetitive text such as IDs.
PARQUET_CODEC = "zstd"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

logger = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory configured for intermediate results.

    If none is configured, a local session falls back to a temporary directory. On a cluster this
    raises an error, because executors cannot access each other's local disks.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="martwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, chosen: str | None, label: str) -> str:
    """Return a job's output directory: ``chosen`` if set, otherwise a new scratch path."""
    output_dir = chosen or new_scratch_path(spark, label)
    logger.info("Storing %s in %s", label, output_dir)
    return output_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating lineage and preserving partitioning."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    Unlike a checkpoint, a table supports column pruning and gives the optimizer accurate size
    statistics. Iterative jobs need these because size estimates multiply with every join.

    The table is deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "table")
    rows.write.parquet(folder, partitionBy=partition_by, compression=PARQUET_CODEC)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    hadoop_path.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()
    ).deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action in the session.

    Otherwise Spark keeps shuffle files until garbage collection, so they accumulate on disk during
    a long job.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)
