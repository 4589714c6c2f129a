"""History, time travel and comparisons between versions of the order table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.logic import sum_or_zero
from orderloom.jobs import maintenance
from orderloom.jobs.feed import CdcOrderTable, pending_batches
from orderloom.operators.differences import diff_columns, compute_restatement
from orderloom.plans import shared_sql as sql
from orderloom.plans.tables import adopt_versioned_table, create_versioned_table
from orderloom.rules import DELIVERED, ORDER_KEY
from orderloom.sources.parquet import load_table, table_path
from orderloom.sources.upserts import VERSION
from orderloom.sources.versioned import VersionedTable
from orderloom.sources.workspace import new_scratch_path


def _build_maintained_orders(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Build an order table with three versions: load (0), delivery notes (1) and pruning (2)."""
    table = create_versioned_table(spark, data_dir, at="2023-09-13 08:00")
    table.apply(maintenance.note_deliveries, at="2023-09-13 20:00")
    table.apply(maintenance.prune_orders, at="2023-09-14 09:00")
    return VersionedTable(spark, table.path)


def _build_reloaded_orders(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Build an order table (version 0) and overwrite it with the deduplicated extract (1)."""
    table = adopt_versioned_table(spark, data_dir)
    table.overwrite(load_table(spark, data_dir, "order_extract").distinct())
    return table


def _with_version(rows: DataFrame, version: int) -> DataFrame:
    return rows.select(F.lit(version).cast("long").alias("version"), "*")


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order table's commit history after a load, update, delete and merge.

    Versions are listed newest first, with their commit time, operation and affected row counts.
    """
    table = _build_maintained_orders(spark, data_dir)
    extract = load_table(spark, data_dir, "order_extract")
    table.apply(
        partial(maintenance.synchronise, extract=extract), at="2023-10-01 08:00"
    )
    return VersionedTable(spark, table.path).history().drop("batch", "label")


TABLE_HISTORY_SQL = f"""
    WITH kept AS {sql.prune_orders("purchase_orders")},
    counts AS (
        SELECT count(*) AS loaded, count(*) FILTER (status = 'delivered') AS delivered,
               (SELECT count(*) FROM kept) AS remaining,
               (SELECT count(*) FROM {sql.DEDUPLICATED_EXTRACT}) AS extracted,
               (SELECT count(*) FROM kept SEMI JOIN order_extract USING (purchase_order_id))
                   AS in_both
        FROM purchase_orders)
    SELECT unnest([3, 2, 1, 0])::BIGINT AS version,
           unnest(['2023-10-01 08:00', '2023-09-14 09:00', '2023-09-13 20:00',
                   '2023-09-13 08:00'])::TIMESTAMP AS committed_at,
           unnest(['MERGE', 'DELETE', 'UPDATE', 'WRITE']) AS operation,
           unnest([extracted, remaining, loaded, loaded]) AS num_rows,
           unnest([extracted - in_both, 0, 0, loaded]) AS rows_inserted,
           unnest([in_both, 0, delivered, 0]) AS rows_updated,
           unnest([remaining - in_both, loaded - remaining, 0, 0]) AS rows_deleted
    FROM counts"""


def read_as_of_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time travel by timestamp: read the orders as of 2023-09-14 00:00, before pruning."""
    table = _build_maintained_orders(spark, data_dir)
    version = table.version_at("2023-09-14")
    return _with_version(table.read(version), version)


READ_AS_OF_TIMESTAMP_SQL = (
    f"SELECT 1::BIGINT AS version, * FROM {sql.ORDERS_WITH_DELIVERY_NOTE}"
)


def read_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time travel by version: return the union of the initial and latest order snapshots."""
    table = _build_maintained_orders(spark, data_dir)
    return _with_version(table.read(0), 0).union(
        _with_version(table.read(), table.newest_version())
    )


READ_AS_OF_VERSION_SQL = f"""
    SELECT 0::BIGINT AS version, * FROM purchase_orders
    UNION ALL SELECT 2, * FROM {sql.prune_orders(sql.ORDERS_WITH_DELIVERY_NOTE)}"""


def restore_deleted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the order table to the version before pruning and flag the recovered rows.

    The restore commits a new version, so the pruned snapshot stays readable.
    """
    table = _build_maintained_orders(spark, data_dir)
    table.restore(1, at="2023-09-14 10:00")
    retained_keys = table.read(2).select(ORDER_KEY, F.lit(False).alias("restored"))
    return (
        table.read().join(retained_keys, ORDER_KEY, "left").fillna({"restored": True})
    )


RESTORE_DELETED_ORDERS_SQL = f"""
    SELECT *, purchase_order_id NOT IN (
        SELECT purchase_order_id FROM {sql.prune_orders("purchase_orders")}) AS restored
    FROM {sql.ORDERS_WITH_DELIVERY_NOTE}"""


def version_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every field changed by a reload from the extract.

    An inserted or deleted order produces a single row, for its key column.
    """
    table = _build_reloaded_orders(spark, data_dir)
    return diff_columns(table.read(0), table.read(1), ORDER_KEY)


VERSION_COLUMN_DIFF_SQL = f"""
    WITH states AS (
        SELECT 0 AS version, * FROM purchase_orders UNION ALL SELECT 1, * FROM {sql.DEDUPLICATED_EXTRACT}),
    texts AS (
        SELECT COLUMNS(*)::VARCHAR FROM (
            SELECT purchase_order_id AS id, * REPLACE (
                {sql.format_timestamp("created_at")} AS created_at,
                {sql.format_timestamp("updated_at")} AS updated_at,
                {sql.format_timestamp("delivered_date")} AS delivered_date) FROM states)),
    cells AS (
        FROM texts UNPIVOT INCLUDE NULLS (
            value FOR column_name IN (COLUMNS(* EXCLUDE (id, version)))))
    SELECT id AS purchase_order_id, column_name, max(value) FILTER (version = '0') AS old_value,
           max(value) FILTER (version = '1') AS new_value
    FROM cells GROUP BY id, column_name
    HAVING old_value IS DISTINCT FROM new_value
       AND (count(*) = 2 OR column_name = 'purchase_order_id')"""


def revenue_across_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each city's revenue change after a reload by added, removed and changed orders."""
    table = _build_reloaded_orders(spark, data_dir)
    return compute_restatement(
        table.read(0), table.read(1), ORDER_KEY, ["city"], "total_payment"
    )


REVENUE_ACROSS_VERSIONS_SQL = f"""
    WITH states AS (
        SELECT *, count(*) OVER (PARTITION BY purchase_order_id) = 1 AS alone
        FROM (SELECT false AS is_new, * FROM purchase_orders
              UNION ALL SELECT true, * FROM {sql.DEDUPLICATED_EXTRACT}))
    SELECT city, {sql.total("if(NOT is_new, total_payment, 0)")} AS old_total,
           {sql.total("if(is_new, total_payment, 0)")} AS new_total,
           {sql.total("if(is_new AND alone, total_payment, 0)")} AS added,
           {sql.total("if(NOT is_new AND alone, total_payment, 0)")} AS removed,
           new_total - old_total - added + removed AS changed
    FROM states GROUP BY city"""


def resume_batch_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit CDC batches, resume after a simulated failure and return metrics per version.

    The first run stops with the last batch staged but not committed. The second restarts from the
    beginning and must commit only that batch.
    """
    changes = load_table(spark, data_dir, "order_changes")
    open_table = partial(
        CdcOrderTable,
        spark,
        new_scratch_path(spark, "fed-orders"),
        table_path(data_dir, "purchase_orders"),
    )
    interrupted_table = open_table()
    batches = dict(pending_batches(interrupted_table.versions, changes))
    for batch_no, batch in batches.items():
        staged = interrupted_table.stage_batch(batch, batch_no)
        if batch_no < max(batches):
            interrupted_table.versions.publish(staged)

    table = open_table()
    table.catch_up(changes)
    batch_no_by_version = [commit.batch for commit in table.versions.commits()]
    snapshots = table.read(since=0).select(
        F.col(VERSION).alias("version"),
        "status",
        "total_payment",
        F.lit(True).alias("is_order"),
    )
    # Add a placeholder row per version so that empty versions still appear in the result.
    placeholders = spark.range(len(batch_no_by_version), numPartitions=1).toDF(
        "version"
    )
    return (
        snapshots.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("version")
        .agg(
            F.lit(batch_no_by_version)
            .cast("array<int>")[F.col("version")]
            .alias("batch_no"),
            F.count("is_order").alias("num_rows"),
            F.count_if(F.col("status") == DELIVERED).alias("delivered"),
            sum_or_zero("total_payment").alias("total"),
        )
    )


RESUME_BATCH_COMMITS_SQL = f"""
    WITH versions AS (
        SELECT row_number() OVER (ORDER BY batch_no NULLS FIRST) - 1 AS version, batch_no
        FROM (SELECT batch_no FROM order_changes UNION SELECT NULL)),
    states AS (
        SELECT 0 AS since, purchase_order_id, status, total_payment, NULL AS changed_at,
               NULL AS change_id
        FROM purchase_orders
        UNION ALL
        SELECT version, purchase_order_id, c.status, c.total_payment, changed_at, change_id
        FROM order_changes c JOIN versions USING (batch_no)
        LEFT JOIN purchase_orders o USING (purchase_order_id)
        WHERE purchase_order_id IS NOT NULL AND changed_at > coalesce(updated_at, '-infinity')),
    stored AS (
        SELECT * FROM versions LEFT JOIN states ON since <= version
        QUALIFY row_number() OVER (PARTITION BY version, purchase_order_id
                                   ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)
    SELECT version, batch_no, count(purchase_order_id) AS num_rows,
           count(*) FILTER (status = 'delivered') AS delivered,
           {sql.total("total_payment")} AS total
    FROM stored GROUP BY ALL"""
