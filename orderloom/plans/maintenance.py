"""Updates, deletes and merges, each committed as a new version of the order table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.jobs import maintenance
from orderloom.jobs.erasure import erase_inactive
from orderloom.jobs.requests import Delete, Query, Update, run_requests
from orderloom.operators.mutations import INSERT
from orderloom.operators.spellings import SpellingStandardizer
from orderloom.plans import shared_sql as sql
from orderloom.plans.tables import adopt_versioned_table, create_versioned_table
from orderloom.rules import ORDER_KEY, ORDER_YEAR, PII_COLUMNS, SPELLING_COLUMNS
from orderloom.sources.parquet import load_table
from orderloom.sources.versioned import ChangeBuilder
from orderloom.sources.workspace import new_scratch_path


def _commit_and_read_orders(
    spark: SparkSession, data_dir: str, make_change: ChangeBuilder
) -> DataFrame:
    """Commit a change to the order table and return the new version."""
    table = adopt_versioned_table(spark, data_dir, partition_by=ORDER_YEAR)
    table.apply(make_change)
    return table.read()


def _commit_and_get_actions(
    spark: SparkSession, data_dir: str, make_change: ChangeBuilder, **layout
) -> DataFrame:
    """Commit a change to the order table and return the action applied to each row."""
    table = adopt_versioned_table(spark, data_dir, **layout)
    table.apply(make_change, keep_actions=True)
    return table.read_change().report()


def update_delivered_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the success note on delivered orders and return the otherwise unchanged order table."""
    return _commit_and_read_orders(spark, data_dir, maintenance.note_deliveries)


UPDATE_DELIVERED_NOTE_SQL = f"SELECT * FROM {sql.ORDERS_WITH_DELIVERY_NOTE}"


def delete_old_or_undelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete orders that are undelivered or predate 2022, and return the order table.

    A null date or status alone does not cause an order to be deleted.
    """
    return _commit_and_read_orders(spark, data_dir, maintenance.prune_orders)


DELETE_OLD_OR_UNDELIVERED_SQL = f"SELECT * FROM {sql.prune_orders('purchase_orders')}"


def merge_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the order table with the extract and return every order with its merge action.

    The action is ``insert``, ``update``, ``same`` or ``delete``. Deleted orders show their last
    values.
    """
    extract = load_table(spark, data_dir, "order_extract")
    return _commit_and_get_actions(
        spark, data_dir, partial(maintenance.synchronise, extract=extract)
    )


MERGE_SYNC_SQL = """
    SELECT 'same' AS action, * FROM (FROM order_extract INTERSECT FROM purchase_orders)
    UNION ALL
    SELECT if(purchase_order_id IN (SELECT purchase_order_id FROM purchase_orders),
              'update', 'insert'), *
    FROM (FROM order_extract EXCEPT FROM purchase_orders)
    UNION ALL
    SELECT 'delete', * FROM purchase_orders ANTI JOIN order_extract USING (purchase_order_id)"""


def merge_refund_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark orders that match the extract as having no refund, and return the order table.

    Each unmatched extract order inserts a row that is null except for a placeholder refund status.
    """
    extract = load_table(spark, data_dir, "order_extract")
    return _commit_and_read_orders(
        spark, data_dir, partial(maintenance.mark_refunds, extract=extract)
    )


MERGE_REFUND_STATUS_SQL = f"""
    SELECT * REPLACE (if(purchase_order_id IN (SELECT purchase_order_id FROM order_extract),
                         'No refund', refund_status) AS refund_status)
    FROM purchase_orders
    UNION ALL BY NAME
    SELECT 'Loading...' AS refund_status
    FROM {sql.DEDUPLICATED_EXTRACT} ANTI JOIN purchase_orders USING (purchase_order_id)"""


def merge_delivered_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and delivered orders from the extract, and return the order table.

    Other updates are skipped, since only a delivered order's state is final.
    """
    extract = load_table(spark, data_dir, "order_extract")
    return _commit_and_read_orders(
        spark, data_dir, partial(maintenance.upsert_delivered, extract=extract)
    )


MERGE_DELIVERED_ONLY_SQL = f"""
    WITH taken AS (
        SELECT * FROM {sql.DEDUPLICATED_EXTRACT}
        WHERE status = 'delivered'
           OR purchase_order_id NOT IN (SELECT purchase_order_id FROM purchase_orders))
    SELECT * FROM taken
    UNION ALL
    SELECT * FROM purchase_orders ANTI JOIN taken USING (purchase_order_id)"""


def upsert_export_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new export into the order table and return every row with its merge action.

    An existing row is only replaced by more recently updated data, and keeps its surrogate key.
    """
    raw_lines = load_table(spark, data_dir, "order_lines")
    upsert = partial(maintenance.upsert_export, raw_lines=raw_lines)
    return _commit_and_get_actions(
        spark, data_dir, upsert, partition_by=ORDER_YEAR
    ).select(
        "source_order_id",
        F.when(F.col("action") != INSERT, F.col(ORDER_KEY)).alias("stored_order_id"),
        "action",
        "status",
        "city",
        "total_payment",
        "updated_at",
        "source_name",
    )


UPSERT_EXPORT_ORDERS_SQL = f"""
    SELECT source_order_id, o.purchase_order_id AS stored_order_id,
           CASE WHEN o.purchase_order_id IS NULL THEN 'insert'
                WHEN n.updated_at > coalesce(o.updated_at, '-infinity') THEN 'update'
                ELSE 'keep' END AS action,
           if(action = 'keep', o.status, n.status) AS status,
           if(action = 'keep', o.city, n.city) AS city,
           if(action = 'keep', o.total_payment, n.total_payment) AS total_payment,
           if(action = 'keep', o.updated_at, n.updated_at) AS updated_at, o.source_name
    FROM purchase_orders o FULL JOIN {sql.BUILT_ORDERS} n USING (source_order_id)"""


def remove_reloaded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders by order number, reporting each one's original row count as ``copies``.

    The most recently updated row is kept in full, so values from different loads are never mixed.
    """
    table = adopt_versioned_table(spark, data_dir, partition_by=ORDER_YEAR)
    duplicates = maintenance.find_duplicate_orders(table.read())
    table.apply(partial(maintenance.remove_double_loads, found=duplicates))
    deduplicated = table.read()
    return deduplicated.join(duplicates, "source_order_id", "left").select(
        *deduplicated.columns, F.coalesce("copies", F.lit(1)).alias("copies")
    )


REMOVE_RELOADED_ORDERS_SQL = """
    SELECT *, count(*) OVER (PARTITION BY source_order_id) AS copies FROM purchase_orders
    QUALIFY row_number() OVER (
        PARTITION BY source_order_id ORDER BY updated_at DESC NULLS LAST, purchase_order_id) = 1"""


def maintain_order_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all maintenance steps, one version each, and return the working copy of the orders.

    Delivery notes and refund statuses are set on the main table; the copy is then synced with it
    and pruned.
    """
    _, working_copy = maintenance.maintain_tables(
        load_table(spark, data_dir, "purchase_orders"),
        load_table(spark, data_dir, "order_extract"),
        new_scratch_path(spark, "maintained-orders"),
    )
    return working_copy.read().select(
        ORDER_KEY,
        "source_order_id",
        "status",
        "refund_status",
        "note",
        "total_payment",
        "date_key",
    )


MAINTAIN_ORDER_TABLES_SQL = f"""
    SELECT purchase_order_id, source_order_id, status, refund_status,
           if(status = 'delivered', 'Giao hàng thành công', note) AS note, total_payment, date_key
    FROM {sql.prune_orders(f"({MERGE_REFUND_STATUS_SQL})")}"""


def user_sql_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad hoc update, delete and SQL query on the order table, exporting the result as CSV.

    Large express orders get free shipping, canceled orders and those with invalid discounts are
    deleted, and the query compares the table before and after by payment method and year.
    """
    shipping_update = Update(
        "shipping_method = 'express' AND total_unit_price >= 300000",
        ["shipping_fee = 0", "total_payment = total_payment - shipping_fee"],
    )
    delete_request = Delete("status = 'canceled' OR total_discount > 0")
    views = {"old_orders": 0, "new_orders": None}
    output_dir = new_scratch_path(spark, "answer")
    requests = [
        shipping_update,
        delete_request,
        Query(_BEFORE_AND_AFTER, views, output_dir),
    ]
    table = create_versioned_table(spark, data_dir, partition_by=ORDER_YEAR)
    return run_requests(spark, table.path, requests)


_BEFORE_AND_AFTER = """
    SELECT payment_method, CAST(year(date_key) AS INT) AS order_year,
           count(*) FILTER (WHERE is_old) AS orders_before,
           count(*) FILTER (WHERE NOT is_old) AS orders_after,
           CAST(coalesce(sum(total_payment) FILTER (WHERE is_old), 0) AS BIGINT) AS total_before,
           CAST(coalesce(sum(total_payment) FILTER (WHERE NOT is_old), 0) AS BIGINT) AS total_after
    FROM (SELECT true AS is_old, * FROM old_orders UNION ALL SELECT false, * FROM new_orders)
    GROUP BY ALL"""

USER_SQL_SESSION_SQL = f"""
    WITH old_orders AS (FROM purchase_orders),
    new_orders AS (
        SELECT * REPLACE (if(shipping_method = 'express' AND total_unit_price >= 300000,
                             total_payment - shipping_fee, total_payment) AS total_payment)
        FROM purchase_orders WHERE (status = 'canceled' OR total_discount > 0) IS NOT TRUE)
    {_BEFORE_AND_AFTER}"""


def standardize_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the order table's names, places and categories to their most frequent spelling.

    This stops reports from splitting a city by case, leading or trailing spaces, or Unicode form.
    """
    table = adopt_versioned_table(spark, data_dir, partition_by=ORDER_YEAR)
    standardizer = SpellingStandardizer(table.read(), SPELLING_COLUMNS)
    change_counts = standardizer.count_changes(table.read(), ORDER_KEY)
    table.apply(standardizer.standardize)
    orders = table.read().select(ORDER_KEY, *SPELLING_COLUMNS)
    return orders.join(change_counts, ORDER_KEY, "left").fillna({"n_changed": 0})


_USUAL_SPELLING = """first({0}) OVER (
    PARTITION BY nfc_normalize(lower(trim({0}, ' '))) ORDER BY {0}_rows DESC, {0}) AS usual_{0}"""


def _format_spelling_columns(template: str, separator: str = ", ") -> str:
    return separator.join(map(template.format, SPELLING_COLUMNS))


STANDARDIZE_SPELLINGS_SQL = f"""
    WITH counted AS (
        SELECT *, {_format_spelling_columns("count(*) OVER (PARTITION BY {0}) AS {0}_rows")}
        FROM purchase_orders)
    SELECT purchase_order_id, {_format_spelling_columns("usual_{0} AS {0}")},
           {_format_spelling_columns("(usual_{0} IS DISTINCT FROM o.{0})::INT", " + ")} AS n_changed
    FROM (SELECT *, {_format_spelling_columns(_USUAL_SPELLING)} FROM counted) o"""


_ERASURE_COLUMNS = (
    ORDER_KEY,
    "status",
    "city",
    "created_at",
    "total_payment",
    *PII_COLUMNS,
)


def erase_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase PII from the order and history tables for customers with no orders from 2022 onward.

    Both tables are stored, the erasure is committed as one new version of each, and earlier data is
    purged. No rows are deleted, so counts and amounts are preserved. Older orders of returning
    customers are unchanged.
    """
    tables = [
        create_versioned_table(spark, data_dir, name)
        for name in ("purchase_orders", "order_history")
    ]
    erase_inactive(tables)
    orders, history = (
        table.read().select(F.lit(name).alias("table_name"), *_ERASURE_COLUMNS)
        for name, table in zip(("orders", "history"), tables)
    )
    return orders.union(history)


ERASE_INACTIVE_CUSTOMERS_SQL = f"""
    WITH stored AS (
        SELECT 'orders' AS table_name, {", ".join(_ERASURE_COLUMNS)} FROM purchase_orders
        UNION ALL SELECT 'history', {", ".join(_ERASURE_COLUMNS)} FROM order_history),
    recent AS (FROM stored WHERE created_at >= '2022-01-01'),
    erased AS (
        SELECT purchase_order_id AS id FROM stored WHERE created_at < '2022-01-01'
        EXCEPT SELECT purchase_order_id FROM recent
        EXCEPT SELECT purchase_order_id FROM stored SEMI JOIN recent USING (customer_unified_key))
    SELECT stored.* REPLACE (
        {", ".join(f"if(id IS NULL, {column}, NULL) AS {column}" for column in PII_COLUMNS)})
    FROM stored LEFT JOIN erased ON id = purchase_order_id"""
