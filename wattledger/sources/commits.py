"""Parquet tables with atomic commits, so that an interrupted job can safely be rerun.

Each write is one commit: a version folder managed by :mod:`wattledger.sources.versions`. A write may
carry a label as an idempotency key, and is skipped if that label is already committed. Each table
supports only one writer at a time.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.frames import empty_dataframe
from wattledger.scaling.ranking import get_latest_rows
from wattledger.scaling.sieve import BloomFilter
from wattledger.session import run_concurrently
from wattledger.sources.checkpoints import checkpoint_and_aggregate
from wattledger.sources.folders import (
    COMPRESSION,
    writer_with_success_marker,
    glob_paths,
)
from wattledger.sources.versions import (
    VERSION_GLOB,
    list_complete_versions,
    label_of,
    get_next_version_dir,
    number_of,
)

PARTITION_COLUMN = "part"

# Label prefix for commits that contain a full table snapshot.
SNAPSHOT_PREFIX = "whole-"

# Takes the existing rows of the affected partitions and their changes, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class CommitFolders:
    """Base class for tables stored as numbered commit folders under ``path``, with a DDL ``schema``."""

    spark: SparkSession
    path: str
    schema: str

    def commits(self, label: str | None = None) -> list[str]:
        """List the folder names of completed commits, oldest first, optionally filtered by ``label``."""
        return [
            name
            for name in list_complete_versions(self.spark, self.path)
            if not label or label_of(name) == label
        ]

    def has(self, label: str | None) -> bool:
        """Return whether a commit with this label exists."""
        return bool(label and self.commits(label))

    def last_label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        return next(map(label_of, reversed(self.commits())), None)

    def layout(self) -> str | None:
        """Return the partition layout recorded by the latest :meth:`MergeTable.replace`, if any."""
        labels = [
            label
            for label in map(label_of, self.commits())
            if label.startswith(SNAPSHOT_PREFIX)
        ]
        return labels[-1].removeprefix(SNAPSHOT_PREFIX) if labels else None

    def _copies(
        self, commits: Collection[str], partitions: Collection[str] | None = None
    ) -> list[str]:
        """List partition folders written by ``commits``, oldest first, optionally limited to ``partitions``."""
        commit_names = set(commits)
        selected_dirs = {f"{PARTITION_COLUMN}={value}" for value in partitions or ()}
        split_paths = (
            path.split("/")
            for path in glob_paths(
                self.spark, self.path, f"{VERSION_GLOB}/{PARTITION_COLUMN}=*"
            )
        )
        return [
            f"{name}/{subdir}"
            for name, subdir in split_paths
            if name in commit_names and (partitions is None or subdir in selected_dirs)
        ]

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths)


class AppendTable(CommitFolders):
    """An append-only table."""

    def read(self, commits: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only those written by ``commits``."""
        return self._scan(self.commits() if commits is None else commits)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        if not self.has(label):
            writer_with_success_marker(df).parquet(
                get_next_version_dir(self.spark, self.path, label)
            )

    def append_new(self, df: DataFrame, key: str) -> None:
        """Append the rows whose ``key`` is not already in the table.

        Only keys at or above the minimum incoming key are read, so sequential keys skip most history.
        """
        existing_df = self.read().filter(F.col(key) >= df.agg(F.min(key)).scalar())
        self.append(df.join(existing_df, key, "left_anti"))


@dataclass(frozen=True)
class PartitionedLog(CommitFolders):
    """An append-only table, partitioned by the expression ``part`` so that lookups can prune partitions."""

    part: Column

    def read(
        self,
        partitions: Collection[str] | None = None,
        commits: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table, optionally limited to the given ``partitions`` and ``commits``."""
        return self._scan(
            self._copies(self.commits() if commits is None else commits, partitions)
        )

    def append(self, df: DataFrame, label: str) -> None:
        if not self.has(label):
            partitioned_df = df.withColumn(PARTITION_COLUMN, self.part).hint(
                "rebalance", PARTITION_COLUMN
            )
            writer_with_success_marker(partitioned_df).partitionBy(
                PARTITION_COLUMN
            ).parquet(get_next_version_dir(self.spark, self.path, label))


@dataclass(frozen=True)
class MergeTable(CommitFolders):
    """A copy-on-write table that supports merges and upserts.

    It is partitioned by the expression ``part``: a non-null, low-cardinality date or number, such
    as a month. A merge rewrites only the affected partitions, sorted by ``order``, and the latest
    version of each partition is the current one. After :meth:`merge_by_key`, a partition consists
    of several sorted runs.
    """

    part: Column
    order: Sequence[str]

    def read(
        self,
        partitions: Collection[str] | None = None,
        commits: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current rows, or the rows as of ``commits``, optionally limited to ``partitions``."""
        return self._scan(
            self._current(self.commits() if commits is None else commits, partitions)
        )

    def superseded(self) -> list[str]:
        """List superseded partition folders, which can be deleted once no reader is using them."""
        commits = self.commits()
        current_dirs = set(self._current(commits))
        return [
            f"{self.path}/{folder}"
            for folder in self._copies(commits)
            if folder not in current_dirs
        ]

    def replace(self, df: DataFrame, layout: str = "") -> None:
        """Overwrite the table with ``df``. The partitioning may change, and ``layout`` can describe it."""
        self._commit(df, SNAPSHOT_PREFIX + layout)

    def load(
        self, df: DataFrame, label: str | None = None, latest_by: str | None = None
    ) -> None:
        """Write ``df`` as the initial load, unless the table already has commits.

        With ``latest_by``, each partition is deduplicated on ``order``, keeping the row with the highest
        ``latest_by`` value. Deduplication reuses the shuffle that sorts the table.
        """
        if not self.commits():
            self._commit(df, label, latest_by)

    def merge(
        self, changes_df: DataFrame, merge_fn: MergeFunction, label: str | None = None
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``merge_fn(existing rows, changes_df)``.

        ``merge_fn`` must return at least one row for each affected partition, and none for any other.
        """
        if not self.has(label):
            changes_df, affected_partitions = checkpoint_and_aggregate(
                changes_df, F.collect_set(self.part.cast("string"))
            )
            self._commit(merge_fn(self.read(affected_partitions), changes_df), label)

    def merge_by_key(
        self, changes_df: DataFrame, merge_fn: MergeFunction, keys: Sequence[str]
    ) -> None:
        """Like :meth:`merge`, for a ``merge_fn`` that preserves rows whose ``keys`` are not in ``changes_df``.

        Those rows are copied from file to file, without a shuffle or a sort. The merged rows are
        written last, and only that write completes the commit.
        """
        changes_df, affected_partitions = checkpoint_and_aggregate(
            changes_df, F.collect_set(self.part.cast("string"))
        )
        partition_dirs = self._current(self.commits(), affected_partitions)
        commit_dir = get_next_version_dir(self.spark, self.path)
        existing_df = self._scan(partition_dirs)
        bloom_filter = BloomFilter(
            changes_df.select(
                *[F.col(key).cast(existing_df.schema[key].dataType) for key in keys]
            ),
            keys,
        )

        def copy_unchanged_rows(partition_dir: str) -> None:
            unchanged_df = bloom_filter.held_back(self._scan([partition_dir]))
            unchanged_df.write.parquet(
                f"{commit_dir}/{partition_dir.partition('/')[2]}",
                compression=COMPRESSION,
            )

        run_concurrently(
            self.spark,
            *[
                partial(copy_unchanged_rows, partition_dir)
                for partition_dir in partition_dirs
            ],
        )
        self._write(
            merge_fn(bloom_filter.passed(existing_df), changes_df),
            commit_dir,
            mode="append",
        )

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], label: str | None = None
    ) -> None:
        """Upsert ``changes_df``, replacing all rows with the same ``keys``. Matching is null-safe."""

        def replace_matching_rows(
            existing_df: DataFrame, new_df: DataFrame
        ) -> DataFrame:
            join_condition = [existing_df[key].eqNullSafe(new_df[key]) for key in keys]
            return existing_df.join(new_df, join_condition, "left_anti").unionByName(
                new_df
            )

        self.merge(changes_df, replace_matching_rows, label)

    def _current(
        self, commits: Collection[str], partitions: Collection[str] | None = None
    ) -> list[str]:
        latest_snapshot = max(
            (name for name in commits if label_of(name).startswith(SNAPSHOT_PREFIX)),
            default="",
        )
        partition_dirs = self._copies(
            [name for name in commits if name >= latest_snapshot], partitions
        )
        return list(
            {folder.rpartition("=")[2]: folder for folder in partition_dirs}.values()
        )

    def _commit(
        self, df: DataFrame, label: str | None, latest_by: str | None = None
    ) -> None:
        self._write(df, get_next_version_dir(self.spark, self.path, label), latest_by)

    def _write(
        self,
        df: DataFrame,
        commit_dir: str,
        latest_by: str | None = None,
        mode: str = "error",
    ) -> None:
        sort_cols = (PARTITION_COLUMN, *self.order)
        partitioned_df = df.withColumn(PARTITION_COLUMN, self.part).repartitionByRange(
            *sort_cols
        )
        if latest_by:
            partitioned_df = get_latest_rows(partitioned_df, sort_cols, latest_by)
        writer_with_success_marker(
            partitioned_df.sortWithinPartitions(*sort_cols)
        ).parquet(commit_dir, mode, PARTITION_COLUMN, COMPRESSION)


@dataclass(frozen=True)
class BufferedTable:
    """A merge-on-read wrapper around :class:`MergeTable` for frequent writes, such as micro-batches.

    Each batch is appended to a change log, at a cost that depends only on the batch size. Reads apply
    the pending log entries, which are compacted into the table every ``capacity`` batches.
    """

    settled: MergeTable
    combine: MergeFunction
    capacity: int = 24

    @property
    def log(self) -> AppendTable:
        return AppendTable(
            self.settled.spark, f"{self.settled.path}/log", self.settled.schema
        )

    def add(self, changes_df: DataFrame, label: str) -> None:
        self.log.append(changes_df, label)
        if len(self._pending(self.settled.commits())) >= self.capacity:
            self.settle()

    def settle(self) -> None:
        """Compact pending log entries into the base table, so that the next read is a plain scan."""
        if pending := self._pending(self.settled.commits()):
            self.settled.merge(
                self.log.read(pending), self.combine, str(number_of(pending[-1]))
            )

    def read(self) -> DataFrame:
        commits = self.settled.commits()
        base_df = self.settled.read(commits=commits)
        pending = self._pending(commits)
        return self.combine(base_df, self.log.read(pending)) if pending else base_df

    def _pending(self, commits: Collection[str]) -> list[str]:
        """List unmerged log entries. Each merge is labelled with the last log version it included."""
        last_merged_version = max(
            (int(label) for label in map(label_of, commits) if label.isdigit()),
            default=0,
        )
        return [
            entry
            for entry in self.log.commits()
            if number_of(entry) > last_merged_version
        ]
