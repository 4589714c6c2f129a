"""Individual job steps, run in isolation so that their output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import rules
from orderloom.jobs import maintenance
from orderloom.jobs.dimensions import build_initial_history
from orderloom.jobs.lines import clean_lines
from orderloom.jobs.orders import derive_export_orders, roll_up_lines
from orderloom.operators import cleaning, ranking, rollup, statistics
from orderloom.operators.scd import format_period_bounds
from orderloom.plans import shared_sql as sql
from orderloom.plans.tables import adopt_versioned_table, create_versioned_table
from orderloom.schemas import PURCHASE_ORDERS
from orderloom.sources import views
from orderloom.sources.parquet import load_table
from orderloom.sources.versioned import VersionedTable
from orderloom.sources.workspace import materialize


def _load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "order_lines")


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "purchase_orders")


def cached_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned lines by status and by delivery type, caching so cleaning runs only once."""
    columns = ["status", "delivery_type"]
    with views.cached_scan(
        clean_lines(_load_order_lines(spark, data_dir)).select(*columns)
    ) as lines:
        by_status, by_type = (
            lines.groupBy(c).count().select(F.lit(c), "*") for c in columns
        )
        counts = by_status.union(by_type).toDF("column_name", "value", "num")
        return materialize(counts, "line-counts")


CACHED_SCAN_SQL = f"""
    SELECT column_name, value, count(*) AS num
    FROM {sql.CLEAN_LINES} UNPIVOT (value FOR column_name IN (status, delivery_type))
    GROUP BY ALL"""


def sql_view_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw export as the SQL view ``raw_order_lines`` and query it."""
    return views.sql_view_scan(_load_order_lines(spark, data_dir), "raw_order_lines")


SQL_VIEW_SCAN_SQL = "SELECT * FROM order_lines"


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders to a new versioned table and return its commit history."""
    return (
        create_versioned_table(spark, data_dir)
        .history()
        .select("version", "operation", "num_rows")
    )


SNAPSHOT_WRITE_SQL = """
    SELECT 0::BIGINT AS version, 'WRITE' AS operation, count(*) AS num_rows FROM purchase_orders"""


def snapshot_read_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the extract's new orders to the order table and read its latest snapshot by path."""
    table = adopt_versioned_table(spark, data_dir)
    extract = load_table(spark, data_dir, "order_extract")
    table.append(extract.distinct().join(table.read(), rules.ORDER_KEY, "left_anti"))
    return VersionedTable(spark, table.path).read()


SNAPSHOT_READ_LATEST_SQL = f"""
    SELECT * FROM purchase_orders
    UNION ALL SELECT * FROM {sql.DEDUPLICATED_EXTRACT} ANTI JOIN purchase_orders USING (purchase_order_id)"""


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 21 export columns used to build orders."""
    return cleaning.select_columns(
        _load_order_lines(spark, data_dir), rules.LINE_COLUMNS
    )


SELECT_COLUMNS_SQL = (
    "SELECT * EXCLUDE (order_item_id, seller_sku, item_name) FROM order_lines"
)


def rows_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the export lines where ``create_time`` is null."""
    return cleaning.filter_missing_rows(
        _load_order_lines(spark, data_dir), "create_time"
    )


ROWS_MISSING_SQL = "SELECT * FROM order_lines WHERE create_time IS NULL"


def normalize_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the export's null tokens with null."""
    return cleaning.normalize_null_tokens(
        _load_order_lines(spark, data_dir), rules.NULL_TOKENS
    )


NORMALIZE_NULL_TOKENS_SQL = f"SELECT * FROM {sql.without_tokens('order_lines')}"


def drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop export lines with a null in any required column."""
    return cleaning.drop_missing_required(
        _load_order_lines(spark, data_dir), rules.REQUIRED_COLUMNS
    )


DROP_MISSING_REQUIRED_SQL = f"SELECT * FROM {sql.with_required('order_lines')}"


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the export's nulls with the default values."""
    return cleaning.fill_defaults(
        _load_order_lines(spark, data_dir), rules.LINE_DEFAULTS
    )


FILL_DEFAULTS_SQL = f"SELECT * FROM {sql.filled('order_lines')}"


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's three timestamp columns; invalid values become null."""
    raw_timestamps = _load_order_lines(spark, data_dir).select(
        "order_item_id", *rules.LINE_TIMESTAMP_COLUMNS
    )
    return cleaning.parse_timestamps(
        raw_timestamps, rules.LINE_TIMESTAMP_COLUMNS, rules.EXPORT_TIME_FORMAT
    )


PARSE_TIMESTAMPS_SQL = f"""
    SELECT order_item_id, {sql.parse_timestamp("create_time")} AS create_time,
           {sql.parse_timestamp("update_time")} AS update_time,
           {sql.parse_timestamp("delivered_date")} AS delivered_date
    FROM order_lines"""


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the export columns to match the order table."""
    return cleaning.rename_columns(
        _load_order_lines(spark, data_dir), rules.WAREHOUSE_COLUMN_MAPPING
    )


RENAME_COLUMNS_SQL = f"""
    SELECT * RENAME ({", ".join(f"{old} AS {new}" for old, new in rules.WAREHOUSE_COLUMN_MAPPING.items())})
    FROM order_lines"""


def rollup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned lines to one row per order, before adding derived columns."""
    return roll_up_lines(_load_order_lines(spark, data_dir))


ROLLUP_ORDERS_SQL = f"""
    SELECT source_order_id, n_lines, total_unit_price, total_discount, shipping_fee,
           shipping_method, created_at, updated_at, delivered_date, source_customer_id, email,
           customer_name, street, city, district, ward, customer_unified_key, payment_method,
           status, refund_status, cancellation_reason, note
    FROM {sql.BUILT_ORDERS}
    JOIN (SELECT order_number AS source_order_id, count(*) AS n_lines FROM {sql.VALID_LINES}
          GROUP BY ALL) USING (source_order_id)"""


def total_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exported order's total payment as unit prices plus shipping fees."""
    orders = rollup.total_payment(roll_up_lines(_load_order_lines(spark, data_dir)))
    return orders.select(
        "source_order_id", "total_unit_price", "shipping_fee", "total_payment"
    )


TOTAL_PAYMENT_SQL = f"""
    SELECT source_order_id, total_unit_price, shipping_fee, total_payment FROM {sql.BUILT_ORDERS}"""


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-pad each export line's phone number to restore its leading zero."""
    phones = _load_order_lines(spark, data_dir).select("order_item_id", "billing_phone")
    return rollup.normalize_phone(phones, "billing_phone", rules.PHONE_WIDTH)


NORMALIZE_PHONE_SQL = f"""
    SELECT order_item_id, billing_phone, {sql.pad_phone("billing_phone")} AS phone FROM order_lines"""


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each exported order's date key from its creation timestamp."""
    orders = roll_up_lines(_load_order_lines(spark, data_dir)).select(
        "source_order_id", "created_at"
    )
    return rollup.date_key(orders, "created_at")


DATE_KEY_SQL = f"SELECT source_order_id, created_at, date_key FROM {sql.BUILT_ORDERS}"


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a surrogate key for each exported order."""
    orders = roll_up_lines(_load_order_lines(spark, data_dir)).select("source_order_id")
    return rollup.surrogate_key(orders, ["source_order_id"])


SURROGATE_KEY_SQL = f"SELECT source_order_id, purchase_order_id FROM {sql.BUILT_ORDERS}"


def add_placeholder_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order ID with typed nulls for the eleven columns missing from exports."""
    orders = derive_export_orders(_load_order_lines(spark, data_dir))
    with_placeholders = cleaning.add_placeholder_columns(orders, PURCHASE_ORDERS)
    return with_placeholders.drop(
        *[column for column in orders.columns if column != "source_order_id"]
    )


ADD_PLACEHOLDER_COLUMNS_SQL = f"""
    SELECT source_order_id, state, shipping_description, shipping_code, shipping_provider, feedback,
           remote_ip, customer_note, year, month, day, source_name
    FROM {sql.BUILT_ORDERS}"""


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the SCD Type 2 history rows to the order table's 36-column schema."""
    return cleaning.conform_schema(
        load_table(spark, data_dir, "order_history"), PURCHASE_ORDERS
    )


CONFORM_SCHEMA_SQL = (
    "SELECT * EXCLUDE (is_current, effective_ts, expiry_ts) FROM order_history"
)


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that the delivery note update would write, without committing."""
    return maintenance.note_deliveries(_load_orders(spark, data_dir)).touched()


UPDATE_WHERE_SQL = f"""
    SELECT 'update' AS action, * FROM {sql.ORDERS_WITH_DELIVERY_NOTE} WHERE status = 'delivered'"""


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that pruning would delete, without committing."""
    return maintenance.prune_orders(_load_orders(spark, data_dir)).touched()


DELETE_WHERE_SQL = f"""
    SELECT 'delete' AS action, *
    FROM (FROM purchase_orders EXCEPT FROM {sql.prune_orders("purchase_orders")})"""


def merge_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that the refund merge would update, insert or leave unchanged."""
    extract = load_table(spark, data_dir, "order_extract")
    refund_merge = maintenance.mark_refunds(_load_orders(spark, data_dir), extract)
    return statistics.count_by(refund_merge.report(), "action", "n_orders")


MERGE_ASSIGN_SQL = f"""
    SELECT CASE WHEN o.purchase_order_id IS NULL THEN 'insert'
                WHEN e.purchase_order_id IS NULL THEN 'keep' ELSE 'update' END AS action,
           count(*) AS n_orders
    FROM purchase_orders o FULL JOIN {sql.DEDUPLICATED_EXTRACT} e USING (purchase_order_id) GROUP BY ALL"""


def merge_sync_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synchronise the view ``stored_orders`` with the view ``extracted_orders``."""
    _load_orders(spark, data_dir).createOrReplaceTempView("stored_orders")
    load_table(spark, data_dir, "order_extract").createOrReplaceTempView(
        "extracted_orders"
    )
    return views.sync_view(
        spark, "stored_orders", "extracted_orders", [rules.ORDER_KEY]
    )


MERGE_SYNC_SQL_SQL = f"SELECT * FROM {sql.DEDUPLICATED_EXTRACT}"


def scd2_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial load of the SCD Type 2 order dimension, without writing it."""
    return format_period_bounds(build_initial_history(_load_orders(spark, data_dir)))


SCD2_INIT_SQL = """
    SELECT *, 1 AS is_current, '2022-01-01 00:00:00.000000' AS effective_ts,
           '9999-12-31 23:59:59.999000' AS expiry_ts
    FROM purchase_orders"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines in the export."""
    return statistics.row_count(_load_order_lines(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM order_lines"


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the stored order amounts, with exact quartiles."""
    return statistics.summary_stats(
        _load_orders(spark, data_dir), rules.ORDER_AMOUNT_COLUMNS, exact=True
    )


SUMMARY_STATS_SQL = sql.summary("purchase_orders", rules.ORDER_AMOUNT_COLUMNS)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample two raw marketplace export records for inspection."""
    records = load_table(spark, data_dir, "export_records")
    return ranking.sample_rows(records, key="record_id", seed=0)
