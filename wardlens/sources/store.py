"""Storage for result tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before it writes the new one, so a failure in between loses
both. Here every write goes to a new Parquet folder, and a small JSON manifest, published last,
lists the folders that make up each table::

    <store>/<table>/v000002-<random>/part-*.parquet
    <store>/_commits/000002.json

Files are never modified or deleted. A store supports one writer at a time and concurrent readers.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.operators.upserts import upsert_changes
from wardlens.scratch import new_result_path
from wardlens.session import run_concurrently
from wardlens.sizes import get_size_on_disk
from wardlens.sources import files

# Maximum number of folders in an append-only table before compaction.
MAX_FOLDERS = 16


class Snapshot:
    """A view of a store's tables as of a given commit."""

    def __init__(self, spark: SparkSession, root: str, version: int):
        self.spark = spark
        self.root = root
        self.version = version
        self._manifest = {"tables": {}, "keyed": {}, "artifacts": {}, "batches": []}
        if version:
            self._manifest = json.loads(
                files.read_text(spark, _commit_path(root, version))
            )

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def tables(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._manifest["tables"])

    def has_batch(self, batch_name: str | None) -> bool:
        """Return whether a batch with this name has been committed."""
        return batch_name in self._manifest["batches"]

    def folders(self, table: str) -> list[str]:
        """Return the table's Parquet folders, oldest first and relative to the store root."""
        return list(self._manifest["tables"][table]["folders"]) if table in self else []

    def artifact(self, name: str) -> str:
        """Return the path of an artifact stored alongside the tables, such as a fitted model."""
        if name not in self._manifest["artifacts"]:
            raise LookupError(f"no {name} has been committed to {self.root}")
        return f"{self.root}/{self._manifest['artifacts'][name]}"

    def read(self, table: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the table's current rows, or the unmerged rows in ``folders`` if given."""
        if table not in self:
            raise LookupError(f"no table {table!r} has been committed to {self.root}")
        if folders is None:
            folders = self.folders(table)
            if table in self._manifest["keyed"] and len(folders) > 1:
                base_df = self.read(table, folders[:1])
                changes_df = self.read(table, folders[1:])
                return upsert_changes(
                    base_df, changes_df, **self._manifest["keyed"][table]
                )
        schema = StructType.fromJson(self._manifest["tables"][table]["schema"])
        paths = [files.literal_path(f"{self.root}/{folder}") for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)


class Commit(Snapshot):
    """An in-progress snapshot. Changes are visible only to its writer until published."""

    def create(
        self, table: str, schema: StructType, folders: Sequence[str] = ()
    ) -> None:
        """Create an empty table, or one backed by the output folders of a streaming file sink."""
        self._define(table, schema, list(folders))

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written data."""
        self._define(table, df.schema, [self._write(table, df, partition_by)])
        return self.read(table)

    def replace_all(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, DataFrame]:
        """Build and overwrite several tables concurrently and return the written data."""

        def build_table(table: str) -> DataFrame:
            return self.replace(
                table, builders[table](), (partition_by or {}).get(table, ())
            )

        return run_concurrently(
            self.spark, {table: partial(build_table, table) for table in builders}
        )

    def append(
        self, table: str, df: DataFrame, in_place_of: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df``, replacing any folders in ``in_place_of``, and return the written data."""
        retained_folders = [
            folder for folder in self.folders(table) if folder not in in_place_of
        ]
        new_folder = self._write(table, df)
        self._define(table, df.schema, [*retained_folders, new_folder])
        return self.read(table, [new_folder])

    def extend(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the written data, compacting if ``MAX_FOLDERS`` is exceeded.

        A folder is compacted once newer ones add up to its size, so large ones are rarely rewritten.
        """
        appended_df = self.append(table, df)
        folders = self.folders(table)
        if len(folders) > MAX_FOLDERS:
            sizes = [get_size_on_disk(self.read(table, [folder])) for folder in folders]
            start_indices = (
                i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
            )
            folders_to_compact = folders[next(start_indices, -2) :]
            self.append(
                table,
                self.read(table, folders_to_compact),
                in_place_of=folders_to_compact,
            )
        return appended_df

    def forget_batches(self) -> None:
        """Clear the committed batch names. Call once their input is logged as processed."""
        self._manifest["batches"] = []

    def replace_partitions(
        self, table: str, df: DataFrame, partition_column: str
    ) -> None:
        """Overwrite only the partitions whose ``partition_column`` values occur in ``df``."""
        new_folder = self._write(
            table, df.withColumn("part", F.col(partition_column)), ["part"]
        )
        partitions = files.list_names(self.spark, f"{self.root}/{new_folder}")
        retained_folders = [
            folder
            for folder in self.folders(table)
            if basename(folder) not in partitions
        ]
        self._define(
            table,
            df.schema,
            retained_folders + [f"{new_folder}/{part}" for part in partitions],
        )

    def declare_key(
        self, table: str, keys: Sequence[str], version: Sequence[str]
    ) -> None:
        """Mark the table as keyed so readers apply later folders as upserts to the first."""
        self._manifest["keyed"][table] = {"keys": list(keys), "version": list(version)}

    def new_artifact(self, name: str) -> str:
        """Allocate a new artifact path, which replaces the previous one on publish."""
        self._manifest["artifacts"][name] = self._new_folder(name)
        return self.artifact(name)

    def publish(self, batch_name: str | None = None) -> None:
        """Write the manifest, making all changes visible atomically."""
        if batch_name is not None:
            self._manifest["batches"].append(batch_name)
        folder, name = _commit_path(self.root, self.version + 1).rsplit("/", 1)
        files.write_text_atomically(
            self.spark, folder, name, json.dumps(self._manifest)
        )

    def _new_folder(self, name: str) -> str:
        return f"{name}/v{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        folder = self._new_folder(table)
        df.write.parquet(
            f"{self.root}/{folder}", partitionBy=list(partition_by) or None
        )
        return folder

    def _define(self, table: str, schema: StructType, folders: list[str]) -> None:
        self._manifest["tables"][table] = {
            "schema": schema.jsonValue(),
            "folders": folders,
        }


class Store:
    """A folder of named Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Store":
        """Create a store in the shared checkpoint folder for a job with no output path."""
        return cls(spark, new_result_path(spark, purpose))

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return Snapshot(self.spark, self.folder, self._latest_version())

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest committed snapshot."""
        return self.snapshot().read(table)

    @contextmanager
    def commit(self, batch_name: str | None = None) -> Iterator[Commit]:
        """Yield a commit and publish it on success. ``batch_name`` identifies the input applied."""
        commit = Commit(self.spark, self.folder, self._latest_version())
        yield commit
        commit.publish(batch_name)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table in its own commit and return the written data."""
        with self.commit() as commit:
            return commit.replace(table, df, partition_by)

    def create_if_absent(
        self, table: str, schema: StructType, folders: Sequence[str] = ()
    ) -> None:
        """Create the table if it does not exist, so it can be read before it has any rows."""
        if table not in self.snapshot():
            with self.commit() as commit:
                commit.create(table, schema, folders)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, relying on consecutive commit numbers."""
        latest, step = 0, 1
        while step:
            if files.exists(self.spark, _commit_path(self.folder, latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def _commit_path(root: str, version: int) -> str:
    return f"{root}/_commits/{version:06d}.json"
