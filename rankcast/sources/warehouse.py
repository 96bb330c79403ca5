"""Parquet tables with atomic multi-table commits.

Every change is written to a new directory. A JSON commit file then lists the directories that make
up each table, and readers use the latest commit. A job that fails before committing has no visible
effect, each DataFrame stays pinned to the snapshot it was read from, and data is never overwritten
or deleted. A warehouse supports only one writer at a time.

    <location>/_commits/0000000007.json
    <location>/cutoffs/write=<tier>-<token>/year=2024/round=1/part-....parquet
"""

import re
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankcast.functions.joins import lookup_join
from rankcast.sources.filesystem import Location
from rankcast.sources.tables import create_local_df


@dataclass(frozen=True)
class Table:
    """A table's name, schema and partitioning.

    ``partition_by`` lists non-null integer columns. Within each partition, rows are hash-bucketed
    and sorted by ``bucket_by``, so point lookups don't need a full scan.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None

    @property
    def stored_schema(self) -> StructType:
        return self.schema

    def compacted(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows to retain in compaction. Must be correct for any subset of stored rows."""
        return stored_df

    def current(self, stored_df: DataFrame) -> DataFrame:
        """Return the view of the stored rows that is exposed to readers."""
        return stored_df


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables. The first commit creates it and fixes the number of ``buckets``."""

    spark: SparkSession
    location: str
    buckets: int = 1

    def begin(self) -> "Transaction":
        """Start a transaction at the latest version. As a context manager, it commits on success."""
        return Transaction(self)

    def read(self, table: Table) -> DataFrame:
        """Return the table's committed rows, or an empty DataFrame if it was never written."""
        return self.begin().read(table)

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the tables, such as the last completed batch ID."""
        return self.begin().marks.get(name, default)


class Transaction:
    """A set of changes to tables and metadata (``marks``) that becomes visible on ``commit``."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._location = warehouse.location
        commit_files = Location(self._spark, f"{self._location}/_commits").child_names()
        versions = [
            int(name.removesuffix(".json"))
            for name in commit_files
            if name.endswith(".json")
        ]
        self._version = max(versions, default=0)
        manifest = self._commit_file(self._version).read_json() if versions else {}
        self._buckets: int = manifest.get("buckets", warehouse.buckets)
        self._schemas: dict[str, str] = manifest.get("schemas", {})
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self.marks: dict[str, Any] = manifest.get("marks", {})

    def __enter__(self) -> "Transaction":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()

    def read(self, table: Table, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table with uncommitted changes, optionally pruned to ``keys_df``'s partitions."""
        return table.current(self.stored_rows(table, keys_df))

    def stored_rows(self, table: Table, keys_df: DataFrame | None = None) -> DataFrame:
        folders = (
            self._stored(table) if keys_df is None else self._holding(table, keys_df)
        )
        return self._scan(table, folders)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` without rewriting existing data."""
        self._swap(table, [], self._write(table, df))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._swap(table, self._stored(table), self._write(table, df))

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        new_folders = self._write(table, df)
        partitions = set(map(_parse_partition_path, new_folders))
        stale_folders = [
            folder
            for folder in self._stored(table)
            if _parse_partition_path(folder) in partitions
        ]
        self._swap(table, stale_folders, new_folders)

    def merge(self, table: Table, updates_df: DataFrame, keys_df: DataFrame) -> None:
        """Upsert by deleting all rows that match ``keys_df`` and inserting ``updates_df``.

        ``keys_df`` must contain only key columns. Keys with no rows in ``updates_df`` are deleted.
        """
        stale_folders = self._holding(table, keys_df)
        unchanged_df = lookup_join(
            self._scan(table, stale_folders), keys_df, keys_df.columns, "left_anti"
        )
        self._swap(
            table,
            stale_folders,
            self._write(table, unchanged_df.unionByName(updates_df.to(table.schema))),
        )

    def compact(self, table: Table, max_folders: int = 8) -> None:
        """Compact a partition's directories into the next tier when a tier exceeds ``max_folders``.

        Older tiers are left in place, so each row is rewritten only a logarithmic number of times.
        """
        for tier in sorted(set(map(_parse_tier, self._stored(table)))):
            tier_folders = [
                folder for folder in self._stored(table) if _parse_tier(folder) == tier
            ]
            counts = Counter(map(_parse_partition_path, tier_folders))
            if to_compact := [
                folder
                for folder in tier_folders
                if counts[_parse_partition_path(folder)] > max_folders
            ]:
                compacted_df = table.compacted(self._scan(table, to_compact))
                self._swap(
                    table, to_compact, self._write(table, compacted_df, tier + 1)
                )

    def folders_in_use(self) -> dict[str, list[str]]:
        """Map each table name to its referenced directories, relative to the table's root."""
        return dict(self._folders)

    def commit(self) -> None:
        """Commit all changes. Raises ``FileExistsError`` if another job committed concurrently."""
        layout = {
            "buckets": self._buckets,
            "schemas": self._schemas,
            "folders": self._folders,
        }
        self._commit_file(self._version + 1).write_json({**layout, "marks": self.marks})

    def _commit_file(self, version: int) -> Location:
        return Location(self._spark, f"{self._location}/_commits/{version:010d}.json")

    def _stored(self, table: Table) -> list[str]:
        stored_schema = self._schemas.get(table.name)
        if stored_schema not in (None, table.stored_schema.simpleString()):
            raise ValueError(
                f"table {table.name} was created with other columns: {stored_schema}"
            )
        return self._folders.get(table.name, [])

    def _swap(
        self, table: Table, stale_folders: Sequence[str], new_folders: Sequence[str]
    ) -> None:
        self._folders[table.name] = sorted(
            {*self._stored(table), *new_folders} - {*stale_folders}
        )
        self._schemas[table.name] = table.stored_schema.simpleString()

    def _partitioned(self, table: Table, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return ``df``, with a bucket column if derivable, and the partition columns it contains."""
        partition_cols = [name for name in table.partition_by if name in df.columns]
        if table.bucket_by not in df.columns:
            return df, partition_cols
        bucket = F.pmod(
            F.xxhash64(F.col(table.bucket_by).cast("string")), self._buckets
        )
        return df.withColumn("bucket", bucket), [*partition_cols, "bucket"]

    def _holding(self, table: Table, df: DataFrame) -> list[str]:
        """Prune the table's directories to those matching the partition values in ``df``."""
        folders = self._stored(table)
        df, partition_cols = self._partitioned(table, df)
        if not (folders and partition_cols):
            return folders
        target_partitions = {
            tuple(map(str, row))
            for row in df.select(*partition_cols).distinct().collect()
        }

        def parse_partition_values(folder: str) -> tuple[str, ...]:
            partition_spec = dict(segment.split("=") for segment in folder.split("/"))
            return tuple(partition_spec[column] for column in partition_cols)

        return [
            folder
            for folder in folders
            if parse_partition_values(folder) in target_partitions
        ]

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_df(self._spark, [], table.stored_schema)
        base_path = f"{self._location}/{table.name}"
        reader = self._spark.read.schema(table.stored_schema).option(
            "basePath", base_path
        )
        paths = [f"{base_path}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(*table.stored_schema.names)

    def _write(self, table: Table, df: DataFrame, tier: int = 0) -> list[str]:
        base_path = f"{self._location}/{table.name}"
        folders = [f"write={tier}-w{uuid.uuid4().hex}"]
        df, partition_cols = self._partitioned(table, df.to(table.stored_schema))
        # Rebalance to avoid small files and to split skewed partitions across tasks.
        df = df.hint("rebalance", *partition_cols)
        df = (
            df.sortWithinPartitions(*partition_cols, table.bucket_by)
            if table.bucket_by
            else df
        )
        df.write.partitionBy(*partition_cols).parquet(f"{base_path}/{folders[0]}")
        for column in partition_cols:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in Location(self._spark, f"{base_path}/{folder}").child_names()
                if name.startswith(f"{column}=")
            ]
        return folders


def _parse_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def _parse_tier(folder: str) -> int:
    return int(re.match(r"write=(\d*)", folder)[1] or 0)
