"""Update, delete and merge as DataFrame operators.

Each returns a ``ChangeSet``, which can be inspected row by row, applied to produce the table's next
snapshot, or committed to a versioned table.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.logic import all_of
from orderloom.operators.joins import lookup_join, with_keys_in

ACTION = "_action"

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "same"
KEEP = "keep"
DELETE = "delete"

# Maps each target column to an expression or to the name of the column to copy.
Assignments = Mapping[str, Column | str]

# A row filter that preserves all of a table's columns.
Selection = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ChangeSet:
    """All existing and new rows of a table, each tagged with its change type in ``_action``.

    ``keep`` marks a row that the operation skipped, and ``same`` one that a sync found up to date.
    Deleted rows hold their old values; all other rows hold their new values.

    ``reach`` is an optional filter for the stored rows that the operation must read. Running the
    operation on any subset that includes them gives the same change set, apart from ``keep`` rows.
    ``preview`` is an optional, cheaper query for the rows not marked ``keep``.
    """

    operation: str
    rows: DataFrame
    reach: Selection | None = None
    preview: DataFrame | None = None

    @property
    def may_insert(self) -> bool:
        """Whether the operation can change the table without matching any existing row."""
        return self.operation not in ("UPDATE", "DELETE")

    def result(self) -> DataFrame:
        """Return the table with the changes applied."""
        return self.rows.where(F.col(ACTION) != DELETE).drop(ACTION)

    def written(self) -> DataFrame:
        """Return only the inserted and updated rows."""
        return self.rows.where(F.col(ACTION).isin(INSERT, UPDATE)).drop(ACTION)

    def report(self) -> DataFrame:
        """Return all rows, with ``action`` as the first column."""
        return self.rows.withColumnRenamed(ACTION, "action")

    def touched(self) -> DataFrame:
        """Return the ``report`` excluding rows marked ``keep``."""
        affected_df = (
            self.rows.where(F.col(ACTION) != KEEP)
            if self.preview is None
            else self.preview
        )
        return affected_df.withColumnRenamed(ACTION, "action")


def insert_all(df: DataFrame, operation: str) -> ChangeSet:
    """Build a change set that inserts every row into an empty table."""
    return ChangeSet(operation, df.select(F.lit(INSERT).alias(ACTION), "*"))


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> ChangeSet:
    """Update rows where the condition is true, not null. All expressions use pre-update values."""
    _require_columns(df, assignments)
    columns = [
        (
            F.when(condition, assignments[field.name].cast(field.dataType))
            .otherwise(F.col(field.name))
            .alias(field.name)
            if field.name in assignments
            else field.name
        )
        for field in df.schema
    ]
    return _change_where(df, condition, UPDATE, columns)


def delete_where(df: DataFrame, condition: Column) -> ChangeSet:
    """Delete rows where the condition is true. Rows where it is null are kept."""
    return _change_where(df, condition, DELETE, ["*"])


def assign_from_source(columns: Sequence[str]) -> Assignments:
    """Build merge assignments that copy the given columns from the source."""
    return {column: f"source.{column}" for column in columns}


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    on_match: Assignments,
    on_insert: Assignments,
    condition: Column | None = None,
    *,
    delete_unmatched: bool = False,
    source_is_keyed: bool = False,
    target_keys_repeat: bool = False,
    mostly_matched: bool = False,
) -> ChangeSet:
    """Upsert a source into a target, matching on equal keys.

    Expressions refer to columns as ``target.x`` and ``source.x``. Matched rows are updated with
    ``on_match`` if the condition is true. Unmatched source rows are inserted with ``on_insert``;
    unassigned columns, including keys, are null. Unmatched target rows are kept unless
    ``delete_unmatched`` is set.

    Identical source rows are deduplicated, and conflicting rows for a key fail the job. Rows with a
    null key never match and are not deduplicated. Set ``source_is_keyed`` to skip this handling for
    a source that is already grouped by its non-null keys.

    Target rows with duplicate keys are processed independently. Set ``target_keys_repeat`` if the
    keys may be heavily skewed: it lets Spark split them across tasks at the cost of an extra source
    shuffle.

    Unless unmatched rows are deleted, target rows are not shuffled when the source is small. This
    requires a second scan of the target's keys. Set ``mostly_matched`` if the source covers most of
    the target, so that a single join finds both the matched and the new rows.
    """
    _require_columns(target, {**on_match, **on_insert})
    keys = list(keys)
    prefer_full_join = delete_unmatched or mostly_matched
    joined_df = _join_target_and_source(
        target, source, keys, source_is_keyed, target_keys_repeat, prefer_full_join
    )
    old_row = F.col("target")
    is_source_only = old_row.isNull()
    is_target_only = F.col("source").isNull()
    should_update = (
        ~is_target_only if condition is None else ~is_target_only & condition
    )

    def build_row(assignments: Assignments) -> Column:
        values = {c: assignments.get(c, f"target.{c}") for c in target.columns}
        fields = [v if isinstance(v, str) else v.alias(c) for c, v in values.items()]
        return F.struct(*fields).cast(target.schema.toNullable())

    if on_match is on_insert:
        new_row = F.when(is_source_only | should_update, build_row(on_match)).otherwise(
            old_row
        )
    else:
        new_row = (
            F.when(is_source_only, build_row(on_insert))
            .when(should_update, build_row(on_match))
            .otherwise(old_row)
        )
    action = (
        F.when(is_source_only, INSERT)
        .when(is_target_only, DELETE if delete_unmatched else KEEP)
        .when(should_update, UPDATE)
        .otherwise(KEEP)
    )
    merged_df = joined_df.withColumn("new", new_row).select(
        action.alias(ACTION), "new.*"
    )
    if delete_unmatched:
        return ChangeSet("MERGE", merged_df)
    return ChangeSet(
        "MERGE", merged_df, lambda stored_df: with_keys_in(stored_df, source, keys)
    )


def merge_sync(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> ChangeSet:
    """Sync the target to the source by updating, inserting and deleting in one merge."""
    assignments = assign_from_source(target.columns)
    source = source.select(target.columns)
    is_changed = F.col("source") != F.col("target")
    change_set = merge(
        target,
        source,
        keys,
        assignments,
        assignments,
        is_changed,
        delete_unmatched=True,
    )
    return ChangeSet(
        change_set.operation, change_set.rows.replace(KEEP, UNCHANGED, subset=[ACTION])
    )


def merge_sync_views(
    spark: SparkSession, target_view: str, source_view: str, keys: Sequence[str]
) -> ChangeSet:
    """Run ``merge_sync`` on two named views or catalog tables."""
    return merge_sync(spark.table(target_view), spark.table(source_view), keys)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove exact duplicates. The job fails if rows with the same key have conflicting values."""
    value_columns = [column for column in df.columns if column not in keys]
    # xxhash64 skips nulls, so include a null mask in the hash.
    row_hash = F.xxhash64(
        *value_columns, F.array(*[F.col(column).isNull() for column in value_columns])
    )
    deduplicated_df = df.groupBy(*keys).agg(
        *[F.max(column).alias(column) for column in value_columns],
        F.min(row_hash).alias("_least"),
        F.max(row_hash).alias("_greatest"),
    )
    error_message = F.concat(
        F.lit("source rows differ for key "), F.to_json(F.struct(*keys))
    )
    hashes_match = F.assert_true(
        F.col("_least") == F.col("_greatest"), error_message
    ).isNull()
    return deduplicated_df.where(hashes_match).select(*df.columns)


def _change_where(
    df: DataFrame, condition: Column, action: str, columns: Sequence[Column | str]
) -> ChangeSet:
    """Tag matching rows with an action, also exposing the condition for predicate pushdown."""
    projection = [F.when(condition, action).otherwise(KEEP).alias(ACTION), *columns]
    preview = df.where(condition).select(projection)
    return ChangeSet(
        action.upper(),
        df.select(projection),
        lambda stored_df: stored_df.where(condition),
        preview,
    )


def _join_target_and_source(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    source_is_keyed: bool,
    target_keys_repeat: bool,
    prefer_full_join: bool,
) -> DataFrame:
    """Full outer join both sides as ``target`` and ``source`` structs, null where unmatched."""

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*keys, F.struct("*").alias(alias))

    # Rows with null keys bypass the join, where they would all land in one partition.
    has_key = all_of(F.col(key).isNotNull() for key in keys)
    null_key_df = pack_as_struct(target.where(~has_key), "target")
    if not source_is_keyed:
        null_key_source_df = pack_as_struct(source.where(~has_key), "source")
        null_key_df = null_key_df.unionByName(
            null_key_source_df, allowMissingColumns=True
        )
        source = deduplicate_by_key(source.where(has_key), keys)

    packed_target = pack_as_struct(target.where(has_key), "target")
    packed_source = pack_as_struct(source, "source")
    if prefer_full_join and not target_keys_repeat:
        joined_df = packed_target.join(packed_source, keys, "full")
    else:
        # Spark can broadcast the source in a left join, but not in a full outer join.
        joined_df = (
            lookup_join(packed_target, packed_source, keys)
            if target_keys_repeat
            else packed_target.join(packed_source, keys, "left")
        )
        target_keys = (
            packed_target.select(*keys).distinct()
            if target_keys_repeat
            else packed_target.select(*keys)
        )
        joined_df = joined_df.unionByName(
            packed_source.join(target_keys, keys, "left_anti"), allowMissingColumns=True
        )
    return joined_df.unionByName(null_key_df, allowMissingColumns=True).drop(*keys)


def _require_columns(df: DataFrame, assignments: Assignments) -> None:
    unknown_columns = [column for column in assignments if column not in df.columns]
    if unknown_columns:
        raise ValueError(
            f"cannot assign to unknown columns: {', '.join(unknown_columns)}"
        )
