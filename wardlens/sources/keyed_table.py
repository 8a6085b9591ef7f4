"""Upserts into a stored table, at a cost that scales with batch size rather than table size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.cohorts import cohort
from wardlens.operators.dedup import latest_per_key
from wardlens.operators.upserts import compute_signed_deltas
from wardlens.sizes import get_size_on_disk
from wardlens.sources.store import Commit

MAX_CHANGE_FOLDERS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the latest row per key, ordered by the ``version`` columns.

    Corrections can be years late, so almost every batch touches every month, and rewriting the
    affected partitions would rewrite the table. Instead, the first folder is the base and each
    batch appends a change folder. ``Store.read`` merges the changes, which are compacted into the
    base once they reach half its size. Conflicts are resolved by version, so batches can be
    replayed or applied out of order.

    ``clustered_by`` can name a low-cardinality column that is constant per key, such as a month.
    Rows are sorted by it on write, so an upsert reads only the data matching its batch's values.
    """

    name: str
    keys: tuple[str, ...]
    version: tuple[str, ...]
    clustered_by: str | None = None

    def start(self, commit: Commit, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` (one row per key) and return the written data."""
        sorted_df = (
            df.orderBy(self.clustered_by, *self.keys) if self.clustered_by else df
        )
        return commit.replace(self.name, sorted_df)

    def upsert(self, commit: Commit, df: DataFrame) -> DataFrame:
        """Upsert ``df`` by key and version; return the lazy result of ``compute_signed_deltas``."""
        existing_folders = commit.folders(self.name)
        changes_df = commit.append(self.name, self._latest(df))
        commit.declare_key(self.name, self.keys, self.version)
        if not existing_folders:
            return changes_df.withColumn("sign", F.lit(1))
        self._fold_when_due(commit)
        history_df = commit.read(self.name, existing_folders)
        if self.clustered_by:
            cluster_values = [
                value
                for (value,) in changes_df.select(self.clustered_by)
                .distinct()
                .collect()
            ]
            history_df = cohort(history_df, {self.clustered_by: cluster_values})
        return compute_signed_deltas(history_df, changes_df, self.keys, self.version)

    def compact(self, commit: Commit) -> None:
        """Merge all changes into a single plain Parquet folder with one row per key."""
        if len(commit.folders(self.name)) > 1:
            self.start(commit, commit.read(self.name))

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(df, self.keys, self.version)
        if self.clustered_by:
            return latest_df.sortWithinPartitions(self.clustered_by, *self.keys)
        return latest_df

    def _fold_when_due(self, commit: Commit) -> None:
        base_folder, *change_folders = commit.folders(self.name)
        changes_df = commit.read(self.name, change_folders)
        if 2 * get_size_on_disk(changes_df) >= get_size_on_disk(
            commit.read(self.name, [base_folder])
        ):
            self.compact(commit)
        elif len(change_folders) > MAX_CHANGE_FOLDERS:
            commit.append(
                self.name, self._latest(changes_df), in_place_of=change_folders
            )
