"""Streaming jobs, each run until all available files in its source table are processed."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.scd import format_period_bounds
from orderloom.plans import shared_sql as sql
from orderloom.rules import CHANGED_COLUMNS, LINE_AMOUNT_COLUMNS, ORDER_KEY
from orderloom.schemas import EXPORT_RECORDS, ORDER_CHANGES, ORDER_LINES
from orderloom.sources.parquet import table_path
from orderloom.sources.workspace import new_scratch_path
from orderloom.streaming import changes, exports
from orderloom.streaming.runner import stream_files


def _read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, "order_changes"), ORDER_CHANGES)


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw CSV records into cleaned lines without duplicates, quarantining invalid ones."""
    records = stream_files(
        spark, table_path(data_dir, "export_records"), EXPORT_RECORDS
    )
    lines = exports.LineIngestionJob(
        spark, new_scratch_path(spark, "line-ingestion")
    ).catch_up(records)
    return lines.select(
        "record_id",
        "file_name",
        "order_number",
        "delivery_type",
        "create_time",
        "delivered_date",
        "status",
        "pay_method",
        *LINE_AMOUNT_COLUMNS,
    )


STREAM_CLEAN_LINES_SQL = f"""
    SELECT record_id, file_name, order_number, delivery_type, create_time, delivered_date, status,
           pay_method, unit_price, seller_discount_total, shipping_fee
    FROM {sql.CLEAN_RECORD_LINES}"""


def stream_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of lines into order totals, upserting each order as its lines arrive."""
    columns = [
        "source_order_id",
        "n_lines",
        "status",
        "city",
        "created_at",
        "updated_at",
        "total_payment",
        "total_discount",
    ]
    lines = stream_files(spark, table_path(data_dir, "order_lines"), ORDER_LINES)
    return exports.OrderRollupJob(
        spark, new_scratch_path(spark, "order-rollup"), columns
    ).catch_up(lines)


STREAM_ORDER_ROLLUP_SQL = f"""
    SELECT order_number AS source_order_id, count(*) AS n_lines, max(status) AS status,
           max(shipping_address3) AS city, max({sql.parse_timestamp("create_time")}) AS created_at,
           max({sql.parse_timestamp("update_time")}) AS updated_at,
           {sql.total("unit_price + shipping_fee")} AS total_payment,
           {sql.total("seller_discount_total")} AS total_discount
    FROM {sql.CLEAN_LINES} GROUP BY order_number"""


def stream_revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order, cancellation and payment totals by city from each order's latest state."""
    job = changes.CityRevenueJob(spark, new_scratch_path(spark, "city-revenue"))
    return job.catch_up(_read_change_stream(spark, data_dir))


STREAM_REVENUE_BY_CITY_SQL = f"""
    SELECT city, count(*) AS n_orders, count(*) FILTER (status = 'canceled') AS n_canceled,
           {sql.total("total_payment")} AS total
    FROM {sql.LATEST_CHANGES} GROUP BY city"""


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change events, and those arriving over 24 hours late, by hour and status.

    Events are deduplicated, and late events are assigned to their event-time hour.
    """
    job = changes.HourlyChangesJob(spark, new_scratch_path(spark, "hourly-changes"))
    return job.catch_up(_read_change_stream(spark, data_dir))


STREAM_HOURLY_CHANGES_SQL = f"""
    SELECT date_trunc('hour', changed_at) AS hour_start, status, count(*) AS n_changes,
           count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS n_late,
           {sql.total("total_payment")} AS total
    FROM (SELECT DISTINCT * FROM order_changes) WHERE changed_at IS NOT NULL GROUP BY ALL"""


def stream_scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change stream into the order table, committing one version per micro-batch.

    The final state matches ``scd1_apply`` regardless of event arrival order.
    """
    initial_path = table_path(data_dir, "purchase_orders")
    job = changes.OrderUpsertJob(
        spark, new_scratch_path(spark, "order-upserts"), initial_path
    )
    orders = job.catch_up(_read_change_stream(spark, data_dir))
    return orders.select(ORDER_KEY, "source_order_id", *CHANGED_COLUMNS, "updated_at")


STREAM_SCD1_UPSERT_SQL = sql.ORDERS_AFTER_CHANGES


def stream_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each order's SCD Type 2 status history; late events may split or shift periods."""
    job = changes.StatusHistoryJob(spark, new_scratch_path(spark, "status-history"))
    return format_period_bounds(job.catch_up(_read_change_stream(spark, data_dir)))


STREAM_SCD2_HISTORY_SQL = f"""
    SELECT purchase_order_id, status, {sql.build_period_columns("changed_at", "purchase_order_id")}
    FROM {sql.STATUS_RUNS}"""


def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for orders in the same open status for over 72 hours of event time."""
    job = changes.StalledOrdersJob(spark, new_scratch_path(spark, "stalled-orders"))
    return job.catch_up(_read_change_stream(spark, data_dir))


STREAM_STALLED_ORDERS_SQL = f"""
    SELECT purchase_order_id, status, since_ts, total_payment
    FROM {sql.LATEST_CHANGES}
    JOIN (SELECT purchase_order_id, max(changed_at) AS since_ts FROM {sql.STATUS_RUNS} GROUP BY ALL)
         USING (purchase_order_id)
    WHERE status IN ('pending', 'ready_to_ship', 'shipped')
      AND since_ts + INTERVAL 72 HOUR < (SELECT max(changed_at) FROM {sql.DEDUPLICATED_CHANGES})"""
