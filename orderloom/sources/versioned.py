"""Versioned Parquet tables with a commit history and time travel.

Each write goes to a new folder under ``<path>/data`` before it is committed to the history, so
readers never see partial writes, a failed write has no effect, and old versions are immutable.

Tables are single-writer. Only ``erase`` deletes data, and only data written by the same instance.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.mutations import (
    ACTION,
    DELETE,
    INSERT,
    KEEP,
    UNCHANGED,
    UPDATE,
    ChangeSet,
    Selection,
    insert_all,
)
from orderloom.sources.files import HadoopFolder, SubfolderManager
from orderloom.sources.history import Commit, TableHistory

ChangeBuilder = Callable[[DataFrame], ChangeSet]

# A partition's newest folders are compacted when a write would take it over this limit.
MAX_FOLDERS = 25

# Compaction includes an older folder once the newer ones reach this fraction of its row count.
# This produces size tiers, which keep write amplification low over the lifetime of the table.
MERGE_RATIO = 0.25

_DATA_DIR = "data"
_PARTITION = "_partition"


class VersionedTable(TableHistory):
    """A versioned Parquet table identified by its path.

    Each write method commits exactly one version and accepts this optional commit metadata:

    - ``at``: the commit timestamp, which must be later than the previous one. Defaults to now (UTC).
    - ``batch``: the ID of the input batch that the version completes; see ``has_batch``.
    - ``label``: a name for looking up the version with ``find``.
    """

    max_folders = MAX_FOLDERS

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._data = SubfolderManager(spark, f"{self.path}/{_DATA_DIR}")

    def read(
        self, version: int | None = None, partition: int | str | None = None
    ) -> DataFrame:
        """Read a snapshot of a version (default: latest). Later commits don't affect the result."""
        commit = self.readable(version)
        return self.read_folders(commit, _get_partition_folders(commit, partition))

    def read_as_of(self, timestamp: datetime | str) -> DataFrame:
        """Read the table as of the given timestamp."""
        return self.read(self.version_at(timestamp))

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the latest version, or an empty DataFrame with ``template_df``'s schema if there is none."""
        return self.read() if self.exists() else template_df.limit(0)

    def read_folders(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders using the commit's schema."""
        paths = [f"{self.path}/{f}" if _is_managed_folder(f) else f for f in folders]
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            *paths
        )

    def read_change(self, version: int | None = None) -> ChangeSet:
        """Read the change set of a version that was committed with ``keep_actions``."""
        commit = self.readable(version)
        if commit.actions_folder is None:
            raise LookupError(
                f"version {commit.version} of {self.path} did not keep its actions"
            )
        schema = StructType.fromJson(commit.schema).add(ACTION, "string")
        df = self.spark.read.schema(schema).parquet(
            f"{self.path}/{commit.actions_folder}"
        )
        if commit.unreached_folders:
            skipped_df = self.read_folders(commit, commit.unreached_folders)
            df = df.drop(_PARTITION).unionByName(
                skipped_df.withColumn(ACTION, F.lit(KEEP))
            )
        return ChangeSet(commit.operation, df.select(ACTION, *schema.names[:-1]))

    def uncommitted_folders(self) -> list[str]:
        """List data folders that no version references: staged, or orphaned by an interrupted write."""
        return self._folders_outside(self.commits())

    def _folders_outside(self, commits: list[Commit]) -> list[str]:
        referenced = _get_referenced_data_names(commits)
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in referenced
        ]

    def create(
        self, rows: DataFrame, partition_by: str | None = None, **metadata
    ) -> Commit:
        """Write rows as version 0. Fails if the table already exists.

        ``partition_by`` is a low-cardinality column or SQL expression, such as the month. Later
        changes rewrite only the affected partitions.
        """
        self.require_absent()
        draft = replace(self._draft(**metadata), partition_by=partition_by)
        return self.publish(self._write(draft, insert_all(rows, "WRITE")))

    def adopt(
        self, parquet_path: str, partition_by: str | None = None, **metadata
    ) -> Commit:
        """Register external Parquet data as version 0 without copying it. The files must not change.

        The first change that affects the data rewrites it partitioned by ``partition_by``.
        """
        self.require_absent()
        df = self.spark.read.parquet(parquet_path)
        row_count = df.count()
        return self.publish(
            replace(
                self._draft(**metadata),
                operation="ADOPT",
                num_rows=row_count,
                rows_inserted=row_count,
                schema=df.schema.jsonValue(),
                partition_by=partition_by,
                folders=[HadoopFolder(self.spark, parquet_path).full_path()],
            )
        )

    def overwrite(
        self, rows: DataFrame, operation: str = "WRITE", **metadata
    ) -> Commit:
        """Replace the table's contents with ``rows``, creating the table if needed."""
        return self.publish(self.stage_overwrite(rows, operation, **metadata))

    def append(self, rows: DataFrame, **metadata) -> Commit:
        """Append rows without rewriting existing data, creating the table if needed.

        ``rows`` must include every existing column. New columns are allowed and are null in older rows.
        """
        return self.publish(self.stage_append(rows, **metadata))

    def apply(
        self,
        build_change: ChangeBuilder,
        partition: int | str | None = None,
        keep_actions: bool = False,
        **metadata,
    ) -> Commit:
        """Commit an update, delete or merge.

        ``build_change`` receives the latest snapshot, optionally limited to one ``partition``. If the
        change defines a ``reach`` filter, a column-pruned scan finds the affected folders,
        ``build_change`` is called again on just those, and the rest are reused. With
        ``keep_actions``, row-level actions are written in the same pass for ``read_change``.
        """
        return self.publish(
            self.stage_change(build_change, partition, keep_actions, **metadata)
        )

    def restore(self, version: int, **metadata) -> Commit:
        """Restore an earlier version as a new commit, without copying data or losing history.

        Batches committed after that version are treated as unprocessed again.
        """
        target = self.readable(version)
        draft = self._draft(**metadata)
        return self.publish(
            replace(
                draft,
                operation="RESTORE",
                num_rows=target.num_rows,
                rows_inserted=target.num_rows,
                rows_deleted=draft.num_rows,
                batch=target.batch,
                schema=target.schema,
                folders=target.folders,
            )
        )

    def erase(self, build_change: ChangeBuilder, **metadata) -> list[str]:
        """Commit an irreversible change, disabling time travel to all earlier versions.

        Rewrites the whole table, unless the change affects no rows and no earlier version is
        readable, then deletes all other data folders written by this instance. Returns the paths
        that may still contain old rows and must be deleted by their owner: folders written by other
        runs, and external data registered with ``adopt``.
        """

        def build_full_rewrite(rows: DataFrame) -> ChangeSet:
            return replace(build_change(rows), operation="ERASE", reach=None)

        latest = self.describe()
        has_older_versions = latest.oldest_readable < latest.version
        if has_older_versions or not build_change(self.read()).touched().isEmpty():
            staged = self.stage_change(build_full_rewrite, **metadata)
            latest = self.publish(replace(staged, oldest_readable=staged.version))
        self._data.remove_own(keep=_get_referenced_data_names([latest]))
        external = [
            f
            for f in self.describe(0).folders
            if not (_is_managed_folder(f) or f in latest.folders)
        ]
        remaining_external = [
            path for path in external if HadoopFolder(self.spark, path).exists()
        ]
        return remaining_external + self._folders_outside([latest])

    def stage_overwrite(
        self, rows: DataFrame, operation: str = "WRITE", **metadata
    ) -> Commit:
        """Stage the data for ``overwrite``. Readers don't see it until ``publish``."""
        draft = self._draft(**metadata)
        staged = self._write(
            replace(draft, num_rows=0, folders=[]), insert_all(rows, operation)
        )
        return replace(staged, rows_deleted=draft.num_rows)

    def stage_append(self, rows: DataFrame, **metadata) -> Commit:
        """Stage the data for ``append``. Readers don't see it until ``publish``."""
        draft = self._draft(**metadata)
        table_schema = StructType.fromJson(draft.schema) if draft.schema else []
        missing_fields = {f.simpleString() for f in table_schema} - {
            f.simpleString() for f in rows.schema
        }
        if missing_fields:
            raise ValueError(
                f"rows for {self.path} lack {', '.join(sorted(missing_fields))}"
            )
        return self._tidied(self._write(draft, insert_all(rows, "APPEND")))

    def stage_change(
        self,
        build_change: ChangeBuilder,
        partition: int | str | None = None,
        keep_actions: bool = False,
        **metadata,
    ) -> Commit:
        """Stage the data for ``apply``. Readers don't see it until ``publish``."""
        self.require_present()
        draft = self._draft(**metadata)
        candidates = affected = _get_partition_folders(draft, partition)
        change = build_change(self.read_folders(draft, candidates))
        if change.reach:
            affected = self._folders_reached(draft, candidates, change.reach)
            if not (affected or change.may_insert or keep_actions):
                return replace(draft, operation=change.operation)
            if affected != candidates:
                change = build_change(self.read_folders(draft, affected))
        reused = [folder for folder in draft.folders if folder not in affected]
        skipped = [
            folder for folder in candidates if keep_actions and folder not in affected
        ]
        draft = replace(draft, folders=reused, unreached_folders=skipped)
        return self._tidied(self._write(draft, change, keep_actions))

    def _folders_reached(
        self, commit: Commit, folders: list[str], row_filter: Selection
    ) -> list[str]:
        if len(folders) <= 1:
            return (
                []
                if row_filter(self.read_folders(commit, folders)).isEmpty()
                else folders
            )
        counts = self._rows_per_folder(commit, folders, row_filter)
        return [folder for folder in folders if counts[folder]]

    def _rows_per_folder(
        self, commit: Commit, folders: list[str], row_filter: Selection
    ) -> Counter:
        """Count the matching rows in each folder, reading only the columns the filter needs."""
        df = self.read_folders(commit, folders).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        file_counts_df = row_filter(df).groupBy("_file").count()
        folder_counts_df = file_counts_df.groupBy(
            F.regexp_replace("_file", "/[^/]*$", "")
        ).sum("count")
        external_folder = next(
            (folder for folder in folders if not _is_managed_folder(folder)), None
        )
        counts = Counter()
        for path, count in folder_counts_df.collect():
            managed_folder = (
                f"{_DATA_DIR}/{unquote(path).rpartition(f'/{_DATA_DIR}/')[2]}"
            )
            counts[
                managed_folder if managed_folder in folders else external_folder
            ] += count
        return counts

    def _tidied(self, staged: Commit) -> Commit:
        """Compact each partition of the staged commit that has more than ``max_folders`` folders."""
        folders_by_partition = defaultdict(list)
        for folder in staged.folders:
            folders_by_partition[folder.partition(f"/{_PARTITION}=")[2]].append(folder)
        for folders in folders_by_partition.values():
            if len(folders) > self.max_folders:
                staged = self._merge_newest(staged, folders)
        return staged

    def _merge_newest(self, staged: Commit, folders: list[str]) -> Commit:
        """Compact two or more of a partition's newest folders into one."""
        counts = self._rows_per_folder(staged, folders, lambda rows: rows)
        sizes = [counts[folder] for folder in folders]
        eligible_indices = (
            i
            for i, size in enumerate(sizes)
            if sum(sizes[i + 1 :]) >= size * MERGE_RATIO
        )
        start_index = min(next(eligible_indices, len(sizes)), len(sizes) - 2)
        df = self._merged_rows(replace(staged, folders=folders), start_index)
        reused = [
            folder for folder in staged.folders if folder not in folders[start_index:]
        ]
        draft = replace(
            staged, folders=reused, num_rows=staged.num_rows - sum(sizes[start_index:])
        )
        compacted = self._write(draft, insert_all(df, staged.operation))
        return replace(staged, folders=compacted.folders, num_rows=compacted.num_rows)

    def _merged_rows(self, commit: Commit, start_index: int) -> DataFrame:
        """Return the compacted rows that replace the commit's folders from ``start_index`` onward."""
        return self.read_folders(commit, commit.folders[start_index:]).hint("rebalance")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _write(
        self, draft: Commit, change: ChangeSet, keep_actions: bool = False
    ) -> Commit:
        """Write a change set to a new folder and add it to the draft, counting actions in the same pass."""
        action, observation = F.col(ACTION), Observation()
        observed_df = change.rows.observe(
            observation,
            F.count_if(action == INSERT).alias("rows_inserted"),
            F.count_if(action.isin(UPDATE, UNCHANGED)).alias("rows_updated"),
            F.count_if(action == DELETE).alias("rows_deleted"),
        )
        result_df = ChangeSet(change.operation, observed_df).result()
        output_df, partition_cols = (
            (observed_df, [ACTION]) if keep_actions else (result_df, [])
        )
        if draft.partition_by:
            output_df = output_df.withColumn(_PARTITION, F.expr(draft.partition_by))
            partition_cols.append(_PARTITION)

        folder = f"{_DATA_DIR}/{self._data.new_name()}"
        self._writer(output_df).parquet(
            f"{self.path}/{folder}", partitionBy=partition_cols
        )
        live = [
            f
            for f in self._leaves(folder, len(partition_cols))
            if not _is_in_partition(f, ACTION, DELETE)
        ]
        metrics = observation.get
        return replace(
            draft,
            operation=change.operation,
            num_rows=draft.num_rows
            + metrics["rows_inserted"]
            - metrics["rows_deleted"],
            schema=result_df.schema.jsonValue(),
            folders=draft.folders + live,
            actions_folder=folder if keep_actions else None,
            **metrics,
        )

    def _leaves(self, folder: str, depth: int) -> list[str]:
        if depth == 0:
            return [folder]
        names = HadoopFolder(self.spark, f"{self.path}/{folder}").names()
        children = [f"{folder}/{name}" for name in names if "=" in name]
        return [leaf for child in children for leaf in self._leaves(child, depth - 1)]


def _is_managed_folder(folder: str) -> bool:
    """Return whether the folder was written by the table rather than registered with ``adopt``."""
    return folder.startswith(f"{_DATA_DIR}/")


def _get_referenced_data_names(commits: list[Commit]) -> set[str]:
    """Return the names of the top-level data folders referenced by the given commits."""
    referenced = [
        folder
        for commit in commits
        for folder in (*commit.folders, commit.actions_folder)
    ]
    return {
        folder.split("/")[1]
        for folder in referenced
        if folder and _is_managed_folder(folder)
    }


def _is_in_partition(folder: str, column: str, value: int | str) -> bool:
    return f"{column}={value}" in map(unquote, folder.split("/"))


def _get_partition_folders(commit: Commit, partition: int | str | None) -> list[str]:
    if partition is None:
        return commit.folders
    if commit.partition_by is None or not all(map(_is_managed_folder, commit.folders)):
        raise ValueError("the table has no partitions")
    return [
        folder
        for folder in commit.folders
        if _is_in_partition(folder, _PARTITION, partition)
    ]
