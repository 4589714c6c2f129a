"""Caching and temporary view helpers for tables that are queried repeatedly."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.mutations import merge_sync_views
from orderloom.sources.versioned import VersionedTable
from orderloom.sources.workspace import materialize

Relation = DataFrame | VersionedTable | str


def resolve_relation(relation: Relation) -> DataFrame:
    """Resolve a DataFrame, a table (latest version) or a view in the active session to a DataFrame."""
    if isinstance(relation, str):
        return SparkSession.active().table(relation)
    return relation.read() if isinstance(relation, VersionedTable) else relation


@contextmanager
def cached_scan(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def sql_view_scan(rows: DataFrame, view_name: str) -> DataFrame:
    """Create or replace a temporary view over ``rows`` and read it back through SQL."""
    rows.createOrReplaceTempView(view_name)
    return rows.sparkSession.sql(
        "SELECT * FROM IDENTIFIER(:name)", args={"name": view_name}
    )


def sync_view(
    spark: SparkSession, target: str, source: str, keys: Sequence[str]
) -> DataFrame:
    """Merge the ``source`` view into the ``target`` view, replacing it with the materialized result."""
    merged_df = merge_sync_views(spark, target, source, keys).result()
    return sql_view_scan(materialize(merged_df, "merged-view"), target)
