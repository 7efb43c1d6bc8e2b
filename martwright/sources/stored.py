"""Versioned Parquet tables with atomic commits.

Spark's ``overwrite`` deletes before it writes and its ``append`` duplicates rows when a job is
rerun. Here every write goes to a new folder under ``data/`` and then commits a small manifest under
``versions/`` that lists the active folders. A job that fails in between leaves the previous
version intact. Nothing is ever deleted; ``unused_folders`` lists what a retention job can remove.

A table supports one writer at a time. A concurrent writer fails instead of overwriting a commit.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.concurrency import map_concurrently
from martwright.operators.grouping import summarize
from martwright.operators.joins import having_match, lookup
from martwright.operators.reshape import empty_table, union_all
from martwright.sources.folders import HadoopFolder
from martwright.workspace import PARQUET_CODEC, materialize

# The value Spark uses in the folder name of the null partition.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_KEY_HASH = "_key_hash"


@dataclass(frozen=True)
class TableVersion:
    """Manifest of one committed table version."""

    number: int
    schema: dict
    # Metadata a subclass needs to read the table: its key columns or its partition column.
    layout: dict
    # Relative to the table's data folder. In a keyed table, later folders take precedence.
    folders: list[str]
    # ID of the last streaming micro-batch committed to the table.
    batch: int | None


@dataclass(frozen=True)
class KeyFilter:
    """A bounded-size bitmap of key hashes, reusable across indexed tables with the same keys."""

    # One row per non-zero word of the bitmap: its index (``_word``) and its value (``_bits``).
    words: DataFrame
    hash_filter: Column | None


class StoredTable:
    """A versioned table that supports full overwrites and appends."""

    # An append that leaves more folders than this triggers compaction.
    max_folders = 16

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = HadoopFolder(spark, f"{path}/versions")
        manifests = self._versions.names()
        self.version: TableVersion | None = None
        if manifests:
            self.version = TableVersion(
                **json.loads(self._versions.read_text(manifests[-1]))
            )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version is not None

    def holds_batch(self, batch: int | None) -> bool:
        """Return whether the micro-batch with ID ``batch`` is already committed."""
        last_batch = self.version.batch if self.version else None
        return batch is not None and last_batch is not None and batch <= last_batch

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        if self.version is None:
            raise FileNotFoundError(f"No table has been stored in {self.path}.")
        return (
            self._read(self._folders)
            if self._folders
            else empty_table(self.spark, self._schema)
        )

    def declare(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(schema, [])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._publish(df.schema, self._write(df))

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df``, skipping micro-batches that are already committed."""
        if not self.holds_batch(batch):
            df = self._conformed(df)
            self._publish(df.schema, [*self._folders, *self._write(df)], batch)
            if len(self._folders) > self.max_folders:
                self._compact()

    def unused_folders(self) -> list[str]:
        """List the data folders used only by earlier versions or uncommitted writes."""
        active_names = {folder.partition("/")[0] for folder in self._folders}
        all_names = HadoopFolder(self.spark, f"{self.path}/data").names()
        return [self._locate(name) for name in all_names if name not in active_names]

    @property
    def _layout(self) -> dict:
        return {}

    @property
    def _folders(self) -> list[str]:
        return self.version.folders if self.version else []

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self.version.schema)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Align ``df`` with the table's column order and types."""
        return df.select(*self._schema.names).to(self._schema) if self.version else df

    def _compact(self) -> None:
        """Compact the smaller half of the folders, so large ones are rarely rewritten."""
        by_size = sorted(self._folders, key=self._size)
        small = by_size[: len(by_size) // 2 + 1]
        large = by_size[len(by_size) // 2 + 1 :]
        self._publish(self._schema, [*large, *self._rewrite(small)])

    def _rewrite(self, folders: Sequence[str]) -> list[str]:
        return self._write(self._read(folders).hint("rebalance"))

    def _size(self, folder: str) -> int:
        return HadoopFolder(self.spark, self._locate(folder)).size()

    def _locate(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(*map(self._locate, folders))

    def _write(self, df: DataFrame) -> list[str]:
        folder = uuid.uuid4().hex
        df.write.parquet(self._locate(folder), compression=PARQUET_CODEC)
        return [folder]

    def _publish(
        self, schema: StructType, folders: list[str], batch: int | None = None
    ) -> None:
        previous = self.version or TableVersion(
            number=0, schema={}, layout={}, folders=[], batch=None
        )
        version = TableVersion(
            number=previous.number + 1,
            schema=schema.toNullable().jsonValue(),
            layout=self._layout,
            folders=folders,
            batch=previous.batch if batch is None else batch,
        )
        self._versions.publish_text(
            f"{version.number:010d}.json", json.dumps(asdict(version))
        )
        self.version = version


class IndexedTable(StoredTable):
    """A table that supports key lookups without a full scan.

    Rows are sorted by a hash of their keys, so Parquet statistics and dictionaries can prune every
    row group that contains none of the requested hashes.

    If ``gathered`` is false, new rows skip the shuffle and are only sorted within each file, using
    small pages. A key lookup then reads one page per file until compaction clusters the key's rows.
    """

    hash_bits = 16
    row_group_bytes = 8 << 20
    small_page_rows = 2048
    # A multiple of 2 ** hash_bits, so the key hash can be derived from the word index.
    selection_words = 1 << 19

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], gathered: bool = True
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.gathered = gathered
        if self.version and self.version.layout != self._layout:
            raise ValueError(
                f"{path} is laid out as {self.version.layout}, not as {self._layout}."
            )

    def rows_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows that match ``lookup_keys``, using null-safe equality."""
        if not self._folders:
            return self.read()
        keys_df = self._keys_in(lookup_keys)
        df = self._read(
            self._folders, self._hash_filter(keys_df.select(self._key_hash()))
        )
        return having_match(df, keys_df.distinct(), self.keys, match_nulls=True)

    def selection(self, lookup_keys: DataFrame) -> KeyFilter:
        """Build a filter for ``lookup_keys``, including nulls. False positives are possible."""
        word_index, bit_mask = self._key_bit()
        bitmap_df = summarize(
            self._keys_in(lookup_keys),
            [word_index.alias("_word")],
            _bits=F.bit_or(bit_mask),
        )
        bitmap_df = materialize(bitmap_df)
        return KeyFilter(
            bitmap_df,
            self._hash_filter(bitmap_df.select(F.col("_word") % 2**self.hash_bits)),
        )

    def rows_covering(self, lookup_keys: DataFrame | KeyFilter) -> DataFrame:
        """Return all current rows whose keys pass the ``selection`` filter for ``lookup_keys``.

        False-positive keys are returned with all their rows. Where that is acceptable, this avoids
        the shuffle that ``rows_for`` needs when there are too many keys to broadcast.
        """
        if not self._folders:
            return self.read()
        key_filter = (
            lookup_keys
            if isinstance(lookup_keys, KeyFilter)
            else self.selection(lookup_keys)
        )
        word_index, bit_mask = self._key_bit()
        is_bit_set = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(bit_mask) != 0
        )
        df = self._read(self._folders, key_filter.hash_filter)
        return df.join(F.broadcast(key_filter.words), is_bit_set, "left_semi")

    def _keys_in(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(key).cast(self._schema[key].dataType) for key in self.keys]
        )

    def _hash_filter(self, hashes_df: DataFrame) -> Column | None:
        # When most row groups would pass anyway, the filter costs more than it saves.
        hash_limit = 2**self.hash_bits // 16
        hash_values = hashes_df.distinct().limit(hash_limit).toArrow()[0].to_pylist()
        if len(hash_values) == hash_limit:
            return None
        return F.expr(f"{_KEY_HASH} IN ({', '.join(map(str, hash_values or [-1]))})")

    def _key_bit(self) -> tuple[Column, Column]:
        """Return the word index and bit mask of a row's key in a ``KeyFilter`` bitmap."""
        digest = F.xxhash64(*self.keys)
        bit_index = F.shiftrightunsigned(digest, 58).cast("int")
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        return F.pmod(digest, F.lit(self.selection_words)), bit_mask

    @property
    def _layout(self) -> dict:
        return {"hashed": self.keys}

    def _key_hash(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(2**self.hash_bits)).cast("int")

    def _read(
        self, folders: Sequence[str], hash_filter: Column | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(self._schema.add(_KEY_HASH, "integer"))
        df = reader.parquet(*map(self._locate, folders))
        return (df if hash_filter is None else df.where(hash_filter)).drop(_KEY_HASH)

    def _rewrite(self, folders: Sequence[str]) -> list[str]:
        return self._write(self._read(folders), gather=True)

    def _write(self, df: DataFrame, gather: bool = False) -> list[str]:
        folder = uuid.uuid4().hex
        hashed_df = df.withColumn(_KEY_HASH, self._key_hash())
        options = {"parquet.block.size": self.row_group_bytes}
        if gather or self.gathered:
            # Rebalancing clusters each hash in one file, but splits a skewed key across several.
            hashed_df = hashed_df.hint("rebalance", _KEY_HASH)
        else:
            options["parquet.page.row.count.limit"] = self.small_page_rows
        writer = hashed_df.sortWithinPartitions(_KEY_HASH).write.options(**options)
        writer.parquet(self._locate(folder), compression=PARQUET_CODEC)
        return [folder]


class KeyedTable(IndexedTable):
    """A merge-on-read table in which new rows replace all existing rows with the same key.

    An upsert writes only the changed rows as a delta, and reads merge the deltas with the base.
    """

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert ``df`` by key, skipping micro-batches that are already committed."""
        self.append(df, batch)

    @property
    def _layout(self) -> dict:
        return super()._layout | {"keys": self.keys}

    def _compact(self) -> None:
        """Compact the deltas into one, or into the base once they reach half its size."""
        base, *deltas = self._folders
        if 2 * sum(map(self._size, deltas)) >= self._size(base):
            self._publish(self._schema, self._rewrite(self._folders))
        else:
            self._publish(self._schema, [base, *self._rewrite(deltas)])

    def _read(
        self, folders: Sequence[str], hash_filter: Column | None = None
    ) -> DataFrame:
        read_unmerged = super()._read
        if len(folders) == 1:
            return read_unmerged(folders, hash_filter)
        layers = [
            read_unmerged([folder], hash_filter).withColumn(
                "_layer", F.lit(layer_index)
            )
            for layer_index, folder in enumerate(folders)
        ]
        updated_keys_df = summarize(
            union_all(layers[1:]), self.keys, _top_layer=F.max("_layer")
        )
        # Nothing supersedes the last layer, so it is excluded from the join.
        older_df = lookup(
            union_all(layers[:-1]), updated_keys_df, self.keys, match_nulls=True
        )
        current_df = older_df.where(F.col("_layer") >= F.zeroifnull("_top_layer"))
        return union_all([current_df, layers[-1]]).drop("_layer", "_top_layer")


class PartitionedTable(StoredTable):
    """A table partitioned by a date column, with a separate partition for nulls."""

    # Disable compaction: each folder is a partition and must stay separate.
    max_folders = math.inf

    def __init__(self, spark: SparkSession, path: str, column: str):
        super().__init__(spark, path)
        self.column = column

    def read_partitions(self, partition_values: Collection[date | None]) -> DataFrame:
        """Read the given partitions without listing any other folder."""
        folders = self._folders_of(partition_values)
        return self._read(folders) if folders else empty_table(self.spark, self._schema)

    def replace_partitions(
        self, df: DataFrame, partition_values: Collection[date | None]
    ) -> None:
        """Overwrite the given partitions with ``df``; other partitions keep their files.

        A listed partition with no rows in ``df`` is emptied.
        """
        replaced_folders = set(self._folders_of(partition_values))
        retained_folders = [
            folder for folder in self._folders if folder not in replaced_folders
        ]
        df = self._conformed(df)
        self._publish(df.schema, [*retained_folders, *self._write(df)])

    @property
    def _layout(self) -> dict:
        return {"column": self.column}

    def _folders_of(self, partition_values: Collection[date | None]) -> list[str]:
        names = {
            f"{self.column}={value or _NULL_PARTITION}" for value in partition_values
        }
        return [folder for folder in self._folders if folder.partition("/")[2] in names]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        paths_by_write_id = defaultdict(list)
        for folder in folders:
            paths_by_write_id[folder.partition("/")[0]].append(self._locate(folder))
        df = union_all(
            self.spark.read.schema(self._schema)
            .option("basePath", self._locate(write_id))
            .parquet(*partition_paths)
            for write_id, partition_paths in paths_by_write_id.items()
        )
        return df.select(*self._schema.names)

    def _write(self, df: DataFrame) -> list[str]:
        write_id = uuid.uuid4().hex
        # Rebalancing splits a skewed partition across files and writes a small one as one file.
        rebalanced_df = df.hint("rebalance", self.column)
        rebalanced_df.write.partitionBy(self.column).parquet(self._locate(write_id))
        return [
            f"{write_id}/{name}"
            for name in HadoopFolder(self.spark, self._locate(write_id)).names()
        ]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the table at ``path``, detecting its type from the manifest."""
    table = StoredTable(spark, path)
    layout = table.version.layout if table.version else {}
    if "keys" in layout:
        table = KeyedTable(spark, path, layout["keys"])
    elif "column" in layout:
        table = PartitionedTable(spark, path, **layout)
    return table.read()


def write_output_tables(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Overwrite the named tables in ``output_dir`` concurrently and return the written data.

    A table passed as a callable is also built concurrently, which helps if that triggers jobs.
    """

    def write_table(name: str) -> DataFrame:
        table = StoredTable(spark, f"{output_dir}/{name}")
        table.replace(tables[name]() if callable(tables[name]) else tables[name])
        return table.read()

    return dict(zip(tables, map_concurrently(spark, write_table, tables), strict=True))
