"""A merge-on-read table whose upsert and lookup costs scale with request size, not table size."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import prefilter_by_keys, with_keys_in
from orderloom.operators.ranking import get_top_n_per_group
from orderloom.sources.history import Commit
from orderloom.sources.versioned import MAX_FOLDERS, VersionedTable

MAX_PATCHES = MAX_FOLDERS - 1

# Rows per Parquet page. Files are sorted by key, so a point lookup reads one page per file.
ROWS_PER_PAGE = 256

# Maximum number of keys pushed down to the file scan. Larger lookups use a prefilter and a join.
MAX_SCAN_KEYS = 1_000

# The version a row belongs to in a multi-version read.
VERSION = "_version"

# Index of the patch that contains the row; 0 or null in the base layer.
_LAYER = "_layer"
# Index of the next patch that contains the row's key; null if there is none.
_REPLACED_BY = "_replaced_by"
# Tombstone flag: true if the row only marks its key as deleted.
_GONE = "_gone"


class UpsertTable:
    """A versioned table in which the latest rows for a key replace its earlier rows.

    Each upsert appends its rows as a patch, and reads merge the patches with the base layer.
    Exceeding ``max_patches`` compacts the newest patches, along with older patches or the base once
    the newer data outgrows them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_patches: int = MAX_PATCHES,
    ):
        self.keys = list(keys)
        # Use a subfolder so that a plain read of the path cannot treat superseded rows as current.
        self.versions = _Layers(spark, f"{path}/layers", self.keys, max_patches + 1)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.versions.exists()

    def has_batch(self, batch: int) -> bool:
        """Return whether this batch has been committed."""
        return self.versions.has_batch(batch)

    def upsert(
        self, rows: DataFrame, batch: int, gone: Column | bool = False
    ) -> Commit:
        """Replace all stored rows for the keys in ``rows`` in a single commit.

        Rows for which ``gone`` is true are tombstones that delete their key.
        """
        return self.versions.publish(self.stage_upsert(rows, batch, gone))

    def stage_upsert(
        self, rows: DataFrame, batch: int, gone: Column | bool = False
    ) -> Commit:
        """Write the data for an upsert without committing. Commit it with ``versions.publish``."""
        num_layers = len(self.versions.describe().folders) if self.exists() else 0
        metadata_cols = {_GONE: F.when(F.lit(gone), True), _LAYER: F.lit(num_layers)}
        return self.versions.stage_append(rows.withColumns(metadata_cols), batch=batch)

    def read(self, version: int | None = None, since: int | None = None) -> DataFrame:
        """Read the snapshot at a version, defaulting to the latest.

        With ``since``, return every snapshot from ``since`` through ``version``, identified by the
        ``_version`` column. Layers shared by these versions are read once for all of them.
        """
        last = self.versions.describe(version)
        if since is None:
            return _drop_tombstones(self.versions.overlay(last))
        if since > last.version:
            raise LookupError(f"there are no versions from {since} to {last.version}")
        commits = [self.versions.describe(v) for v in range(since, last.version + 1)]
        dfs = [
            self.versions.overlay_each(start, end)
            for start, end in _find_patch_ranges(commits)
        ]
        return _drop_tombstones(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        )

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the latest snapshot, or return an empty ``template_df`` before the first commit."""
        return self.read() if self.exists() else template_df.limit(0)

    def fetch(self, keys_df: DataFrame, exact: bool = True) -> DataFrame:
        """Look up the rows whose leading key, which must be numeric or a string, is in ``keys_df``.

        This method and ``fetch_range`` require one row per key and read only the Parquet pages that
        may contain matches. Before the first commit, the result is empty with ``keys_df``'s schema.

        Callers that join the result to ``keys_df`` anyway can pass ``exact=False`` to skip a join.
        The result still contains every match but may also include rows for other keys.
        """
        if not self.exists():
            return keys_df.limit(0)
        key = self.keys[0]
        stored_df = self.versions.read()
        key_values = [
            value for (value,) in keys_df.select(key).distinct().take(MAX_SCAN_KEYS + 1)
        ]
        if len(key_values) > MAX_SCAN_KEYS:
            return self._newest(self._with_many_keys(stored_df, keys_df, exact))
        predicate = F.col(key).isin(
            [value for value in key_values if value is not None]
        )
        if None in key_values:
            predicate |= F.col(key).isNull()
        return self._newest(stored_df.where(predicate))

    def fetch_range(self, start: int, end: int) -> DataFrame:
        """Return the rows whose leading key is in the half-open range ``[start, end)``."""
        key_col = F.col(self.keys[0])
        return self._newest(
            self.versions.read().where((key_col >= start) & (key_col < end))
        )

    def _with_many_keys(
        self, stored_df: DataFrame, keys_df: DataFrame, exact: bool
    ) -> DataFrame:
        """Look up rows by leading key, prefiltering so that few unmatched rows are shuffled."""
        key = self.keys[0]
        candidates, _ = prefilter_by_keys(stored_df, keys_df, [key])
        if not exact:
            # A layer has one row per key, so ranking before the shuffle would sort for little gain.
            return candidates.repartition(*self.keys)
        if len(self.keys) > 1:
            return with_keys_in(candidates, keys_df, [key])
        # The full key is never skewed, and a plain equi-join lets later steps reuse its shuffle.
        distinct_keys = keys_df.select(key).distinct()
        is_null = F.col(key).isNull()
        joined = candidates.join(
            distinct_keys.withColumn("_wanted", F.lit(True)), key, "left"
        )
        include_null = F.lit(not keys_df.where(is_null).isEmpty())
        return joined.where(F.col("_wanted") | (is_null & include_null)).select(
            stored_df.columns
        )

    def _newest(self, candidates: DataFrame) -> DataFrame:
        if _LAYER not in candidates.columns:
            return candidates
        latest_df = get_top_n_per_group(
            candidates, self.keys, [F.desc(_LAYER)], 1, name="_place"
        )
        return _drop_tombstones(latest_df.drop("_place"))


class _Layers(VersionedTable):
    """The base and patch layers of an upsert table, stored as one folder per layer."""

    def __init__(
        self, spark: SparkSession, path: str, keys: list[str], max_folders: int
    ):
        super().__init__(spark, path)
        self.keys, self.max_folders = keys, max_folders

    def overlay(
        self, commit: Commit, min_layer: int = 0, keep_replaced: bool = False
    ) -> DataFrame:
        """Merge the layers from ``min_layer`` on, keeping each key's rows from its latest layer.

        With ``keep_replaced``, superseded rows are retained, and ``_replaced_by`` holds the index
        of the patch that replaced them.
        """
        base, *patches = commit.folders[min_layer:]
        base_df = self.read_folders(commit, [base])
        if not patches:
            return base_df
        patches_df = self.read_folders(commit, patches)
        candidates, unchanged_df = prefilter_by_keys(base_df, patches_df, self.keys)
        combined = candidates.union(patches_df)
        key_window = Window.partitionBy(*self.keys).orderBy(F.desc(_LAYER))
        if keep_replaced:
            newer_layers = key_window.rangeBetween(Window.unboundedPreceding, -1)
            tagged = combined.fillna({_LAYER: 0}).withColumn(
                _REPLACED_BY, F.min(_LAYER).over(newer_layers)
            )
            return unchanged_df.unionByName(tagged, allowMissingColumns=True)
        ranked = combined.withColumn("_place", F.rank().over(key_window))
        return unchanged_df.union(ranked.where(F.col("_place") == 1).drop("_place"))

    def overlay_each(self, first: Commit, last: Commit) -> DataFrame:
        """Return every snapshot in a ``_find_patch_ranges`` range from one read of ``last``."""
        start, end = (F.lit(commit.version).cast("long") for commit in (first, last))
        if first == last:
            return self.overlay(last).withColumn(VERSION, end)
        # Each version in the range adds one layer, so their numbers differ by a constant offset.
        offset = last.version - (len(last.folders) - 1)
        valid_from = F.greatest(F.col(_LAYER) + offset, start)
        valid_to = F.coalesce(F.col(_REPLACED_BY) + offset - 1, end)
        df = self.overlay(last, keep_replaced=True).where(valid_from <= valid_to)
        return df.withColumn(VERSION, F.explode(F.sequence(valid_from, valid_to))).drop(
            _REPLACED_BY
        )

    def _merged_rows(self, commit: Commit, min_layer: int) -> DataFrame:
        df = self.overlay(commit, min_layer).withColumn(_LAYER, F.lit(min_layer))
        # Keep tombstones unless compacting the base. Range partitioning puts each key in one file.
        return (
            df if min_layer else df.where(F.col(_GONE).isNull())
        ).repartitionByRange(*self.keys)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.sortWithinPartitions(*self.keys).write
        return writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE)


def _find_patch_ranges(commits: list[Commit]) -> list[tuple[Commit, Commit]]:
    """Group commits into (first, last) ranges in which each later commit only appends a patch.

    A compaction or restore starts a new range.
    """
    ranges = []
    for commit in commits:
        extends_range = ranges and ranges[-1][1].folders == commit.folders[:-1]
        first = ranges.pop()[0] if extends_range else commit
        ranges.append((first, commit))
    return ranges


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    live_df = rows.where(F.col(_GONE).isNull()) if _GONE in rows.columns else rows
    return live_df.drop(_LAYER, _GONE)
