"""Versioned Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Each write goes to a new folder under the table's path and is committed by creating a numbered manifest that lists
the table's active folders. Files are never modified or deleted, so concurrent readers are unaffected. Each table
supports only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.operators.keyed import skew_safe_join
from platewise.schemas import TABLES
from platewise.session import run_concurrently
from platewise.sources.keyed_tables import REVISION_COLUMN, MERGE_RULES
from platewise.sources.storage import Folder, escape_glob, scratch_folder
from platewise.sources.tables import read_table, read_table_as_found

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _VersionManifest:
    """Metadata for one table version.

    `writes` maps each active write ID, oldest first, to its batch count. `replaced` is the folder of a small
    table that records the minimum valid version for each replaced group. Micro-batches with IDs below
    `next_batch` are already committed.
    """

    number: int = 0
    schema: dict | None = None
    writes: dict[str, int] = field(default_factory=dict)
    replaced: str | None = None
    needs_combining: bool = False
    next_batch: int = 0


class Table:
    """A versioned Parquet table.

    Pass `combine` to make it a keyed table. This merge rule reduces rows to one per key and must give the
    same result whether it is applied to all rows at once or to its own partial results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Transform | None = None,
        partition_by: Sequence[str] = (),
        compact_after: int = 8,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._combine = combine
        self._partition_by = list(partition_by)
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._has_version(1)

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Read the latest committed version, applying the optional `key_filter` before the merge rule."""
        return self._rows(self._current(), key_filter).drop(REVISION_COLUMN)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        version = self._current()
        self._commit(
            self._write(
                df, _VersionManifest(version.number, next_batch=version.next_batch)
            )
        )
        return self.read()

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. The write is idempotent when `batch_id` is given."""
        if version := self._admit(batch_id):
            self._commit(self._folded(self._write(df, version)))

    def replace_groups(self, df: DataFrame, groups: DataFrame) -> None:
        """Overwrite the rows matching `groups` on all of its columns with `df`, leaving other rows unchanged."""
        version = self._write(df, self._current())
        write_id = max(version.writes)
        # Use only the version number, since compaction may move these rows to another folder of the same version.
        min_versions = groups.withColumn("_from", F.lit(write_id.split("-")[0]))
        if version.replaced:
            min_versions = min_versions.unionByName(
                self._spark.read.parquet(self._path(version.replaced))
            )
        folder = f"replaced={write_id}"
        min_versions.groupBy(groups.columns).agg(
            F.max("_from").alias("_from")
        ).write.parquet(f"{self._folder.path}/{folder}")
        self._commit(self._folded(replace(version, replaced=folder)))

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert new keys and update existing ones. The write is idempotent when `batch_id` is given.

        Only the incoming batch is written. The full table is compacted every `compact_after` merges.
        """
        if version := self._admit(batch_id):
            self._commit(
                self._write(
                    self._combine(df),
                    replace(version, needs_combining=bool(version.writes)),
                )
            )
            if len(version.writes) >= self._compact_after:
                self.compact()

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Tag rows with a revision and merge them into a table with a last-write-wins merge rule."""
        self.merge(
            df.withColumn(REVISION_COLUMN, F.lit(self._current().number).cast("long")),
            batch_id,
        )

    def compact(self) -> DataFrame:
        """Compact all batches into one folder so that reads need no shuffle, and return the rows."""
        version = self._current()
        return (
            self.replace(self._rows(version))
            if len(version.writes) > 1
            else self.read()
        )

    def superseded(self) -> list[str]:
        """List the folders superseded by later writes, which a retention policy can expire."""
        version = self._current()
        active_folders = {
            version.replaced,
            *(f"_write={write_id}" for write_id in version.writes),
        }
        folder_versions = {
            name: int(name.split("=")[1].split("-")[0])
            for name in self._folder.names()
            if "=" in name
        }
        candidates = (
            name for name, number in folder_versions.items() if number <= version.number
        )
        return [
            f"{self._folder.path}/{name}"
            for name in candidates
            if name not in active_folders
        ]

    def _path(self, folder: str) -> str:
        return escape_glob(f"{self._folder.path}/{folder}")

    def _has_version(self, number: int) -> bool:
        return self._folder.exists(f"_versions/{number}.json")

    def _current(self) -> _VersionManifest:
        """Load the latest manifest. Version numbers are contiguous, so binary search avoids a directory listing."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._has_version(number),
        )
        return (
            _VersionManifest(
                **json.loads(self._folder.read_text(f"_versions/{latest}.json"))
            )
            if latest
            else _VersionManifest()
        )

    def _admit(self, batch_id: int | None) -> _VersionManifest | None:
        """Return the base version for a batch, or None if the batch is already committed."""
        version = self._current()
        if batch_id is None:
            return version
        return (
            replace(version, next_batch=batch_id + 1)
            if batch_id >= version.next_batch
            else None
        )

    def _rows(
        self, version: _VersionManifest, key_filter: Transform | None = None
    ) -> DataFrame:
        if not version.writes:
            raise FileNotFoundError(f"No table has been written at {self._folder.path}")
        if version.needs_combining and not self._combine:
            raise ValueError(
                f"{self._folder.path} holds merged batches; read it with the rule that merged them"
            )
        reader = self._spark.read.schema(
            StructType.fromJson(version.schema).add("_write", "string")
        )
        folders = (self._path(f"_write={write_id}") for write_id in version.writes)
        df = reader.option("basePath", self._folder.path).parquet(*folders)
        if version.replaced:
            min_versions = self._spark.read.parquet(self._path(version.replaced))
            df = skew_safe_join(
                df, min_versions, min_versions.drop("_from").columns, nulls_match=True
            )
            df = df.filter(F.isnull("_from") | (F.col("_write") >= F.col("_from")))
        df = df.drop("_write", "_from")
        df = key_filter(df) if key_filter else df
        return self._combine(df) if version.needs_combining else df

    def _write(
        self, df: DataFrame, version: _VersionManifest, batch_count: int = 1
    ) -> _VersionManifest:
        """Write `df` to a new folder and return an uncommitted manifest that includes it."""
        write_id = f"{version.number + 1:010d}-{uuid4().hex[:12]}"
        if self._partition_by or batch_count > 1:
            df = df.hint("rebalance", *self._partition_by)
        df.write.partitionBy(self._partition_by).parquet(
            f"{self._folder.path}/_write={write_id}"
        )
        return replace(
            version,
            schema=df.schema.jsonValue(),
            writes={**version.writes, write_id: batch_count},
        )

    def _folded(self, version: _VersionManifest) -> _VersionManifest:
        """Compact the newest folders into one whenever more than `compact_after` have the same batch count.

        This tiered compaction keeps both the folder count and rewrites per row logarithmic in the number of batches.
        """
        min_batch_count = min(version.writes.values())
        newest_writes = {
            write_id: count
            for write_id, count in version.writes.items()
            if count == min_batch_count
        }
        if len(newest_writes) <= self._compact_after:
            return version
        older_writes = {
            write_id: count
            for write_id, count in version.writes.items()
            if write_id not in newest_writes
        }
        df = self._rows(replace(version, writes=newest_writes))
        return self._folded(
            self._write(
                df, replace(version, writes=older_writes), sum(newest_writes.values())
            )
        )

    def _commit(self, version: _VersionManifest) -> None:
        version = replace(version, number=version.number + 1)
        self._folder.create_text(
            f"_versions/{version.number}.json", json.dumps(asdict(version))
        )


class Warehouse:
    """A folder of versioned tables and the checkpoints of the streaming queries that write to them.

    `root` defaults to a new folder in shared scratch space. If `data_dir` is set, input tables missing
    from the warehouse are read directly from there to avoid copying them.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, data_dir: str | None = None
    ):
        self.spark = spark
        self.root = (root or scratch_folder(spark, "warehouse")).rstrip("/")
        self._data_dir = data_dir

    def table(
        self,
        name: str,
        combine: Transform | None = None,
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Return the named table, which need not exist yet. Built-in keyed tables default to their merge rule."""
        return Table(
            self.spark,
            f"{self.root}/tables/{name}",
            combine or MERGE_RULES.get(name),
            partition_by,
        )

    def table_names(self) -> list[str]:
        """List the tables stored in the warehouse."""
        names = Folder(self.spark, f"{self.root}/tables").names()
        return [name for name in names if self.table(name).exists()]

    def input_names(self) -> list[str]:
        """List the input tables available in the data directory."""
        entries = Folder(self.spark, self._data_dir).names() if self._data_dir else []
        return [name for name in TABLES if f"{name}.parquet" in entries]

    def read(self, name: str, as_found: bool = False) -> DataFrame:
        """Read a table's current rows. Input tables use their declared schema, or the inferred one if `as_found`."""
        table = self.table(name)
        if self._data_dir and name in TABLES and not table.exists():
            return (read_table_as_found if as_found else read_table)(
                self.spark, self._data_dir, name
            )
        return table.read()

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return the stored rows."""
        return self.table(name, partition_by=partition_by).replace(df)

    def replace_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite multiple tables concurrently and return the stored rows by table name."""
        stored_dfs = run_concurrently(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )
        return dict(zip(tables, stored_dfs))

    def folder(self, name: str) -> str:
        """Return a path in the warehouse for non-table files."""
        return f"{self.root}/{name}"
