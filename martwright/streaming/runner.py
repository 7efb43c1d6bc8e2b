"""Helpers for reading file streams and writing them to stored tables exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martwright.sources.schemas import TABLE_SCHEMAS
from martwright.sources.stored import KeyedTable

# Keyed state is never evicted, so keep it on disk and checkpoint only each batch's changelog.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and state partitioning options for a streaming job."""

    # Maximum number of files read from an inbox per micro-batch.
    files_per_batch: int = 1_000
    # Trigger interval, such as "1 minute". If None, process all available files and stop.
    interval: str | None = None
    # Number of state partitions, fixed on the first run. If None, the session's shuffle partitions.
    state_partitions: int | None = None


DEFAULT_OPTIONS = StreamOptions()


def read_file_stream(
    spark: SparkSession, inbox: str, table_name: str, options: StreamOptions
) -> DataFrame:
    """Stream the Parquet files in ``inbox`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", options.files_per_batch).parquet(inbox)


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate ``stream_df`` across its entire history, without a watermark.

    If ``keys`` are given, only they identify duplicates and are kept in state. Spark sends all
    duplicates of a row to one task, so each Arrow batch is deduplicated first to reduce skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys) or None
    )


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    options: StreamOptions,
) -> None:
    """Run the stream, passing each micro-batch's new or updated rows and ID to ``process_batch``.

    Progress is tracked in ``checkpoint_dir``. On restart, Spark replays the unfinished batch with
    the same ID, and any stored table that already committed it skips it.
    """
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    settings = dict(STATE_STORE_CONF)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    with _temporary_session_conf(stream_df.sparkSession, settings):
        query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    aggregate_df: DataFrame, table: KeyedTable, options: StreamOptions
) -> DataFrame:
    """Upsert a streaming aggregate's updated rows into ``table`` and return the table's rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds_batch(batch_id):
            # Spark commits state only when a batch is consumed, so consume replayed batches too.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    table.declare(aggregate_df.schema)
    run_stream(aggregate_df, process_batch, f"{table.path}/progress", options)
    return table.read()


@contextmanager
def _temporary_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` while a query starts and copies the session config."""
    with _query_start_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
