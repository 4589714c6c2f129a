"""Create versioned tables from tables in the data directory without modifying the source."""

from pyspark.sql import SparkSession

from orderloom.sources.parquet import load_table, table_path
from orderloom.sources.versioned import VersionedTable
from orderloom.sources.workspace import new_scratch_path


def create_versioned_table(
    spark: SparkSession, data_dir: str, name: str = "purchase_orders", **commit_options
) -> VersionedTable:
    """Create a versioned table whose version 0 is a copy of the source table."""
    table = VersionedTable(spark, new_scratch_path(spark, name))
    table.create(load_table(spark, data_dir, name), **commit_options)
    return table


def adopt_versioned_table(
    spark: SparkSession, data_dir: str, name: str = "purchase_orders", **commit_options
) -> VersionedTable:
    """Create a versioned table whose version 0 references the source table's files in place."""
    table = VersionedTable(spark, new_scratch_path(spark, name))
    table.adopt(table_path(data_dir, name), **commit_options)
    return table
