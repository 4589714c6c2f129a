"""Ingestion of raw exports into the order table."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs.lines import write_clean_lines
from orderloom.jobs.orders import (
    LEGACY_RULES,
    build_orders,
    load_decimal_records,
    load_orders,
    load_records,
)
from orderloom.jobs.report_pack import build_report_overview, write_report_pack
from orderloom.jobs.validation import drop_duplicate_files
from orderloom.jobs.warehouse import run_warehouse
from orderloom.plans import shared_sql as sql
from orderloom.rules import ORDER_AMOUNT_COLUMNS
from orderloom.sources.parquet import load_table
from orderloom.sources.workspace import new_scratch_path


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid export lines with missing values filled, one row per line.

    Rejected lines are written unchanged alongside the valid ones, so that missing fields can be
    reported to the data provider.
    """
    raw_lines = load_table(spark, data_dir, "order_lines")
    return write_clean_lines(raw_lines, new_scratch_path(spark, "clean-lines"))


CLEAN_ORDER_LINES_SQL = f"""
    SELECT * EXCLUDE (order_item_id, seller_sku, item_name) FROM {sql.CLEAN_LINES}"""


def build_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order table from raw lines, with one typed row per order number.

    It is stored as version 0 of a new table, with a pipe-delimited copy for systems that cannot
    read Parquet. All reports and dimensions are derived from this table.
    """
    raw_lines = load_table(spark, data_dir, "order_lines")
    return load_orders(raw_lines, new_scratch_path(spark, "built-orders")).read()


BUILD_PURCHASE_ORDERS_SQL = f"SELECT * FROM {sql.BUILT_ORDERS}"


def _build_orders_from_records(records: DataFrame) -> DataFrame:
    orders = load_records(
        records, new_scratch_path(records.sparkSession, "loaded-orders")
    ).read()
    amount_columns = ["total_payment", "total_discount"]
    return orders.select(
        "source_order_id", "status", "city", "phone", "created_at", *amount_columns
    )


_LOADED_ORDERS = f"""
    SELECT order_number AS source_order_id, max(status) AS status, max(shipping_address3) AS city,
           {sql.pad_phone("max(billing_phone)")} AS phone,
           max({sql.parse_timestamp("create_time")}) AS created_at,
           {sql.total("unit_price + shipping_fee")} AS total_payment,
           {sql.total("seller_discount_total")} AS total_discount
    FROM {sql.CLEAN_RECORD_LINES}"""


def load_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order table directly from raw CSV records and return its main columns.

    Malformed records and invalid lines are quarantined with a reason instead of failing the load.
    Duplicate files are counted twice.
    """
    return _build_orders_from_records(load_table(spark, data_dir, "export_records"))


LOAD_EXPORT_FILES_SQL = f"{_LOADED_ORDERS} GROUP BY order_number"


def load_distinct_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders like ``load_export_files``, but deduplicate the files by content first.

    Otherwise, a file resent under a new name would double the amounts of all its orders.
    """
    return _build_orders_from_records(
        drop_duplicate_files(load_table(spark, data_dir, "export_records"))
    )


LOAD_DISTINCT_EXPORT_FILES_SQL = f"""
    {_LOADED_ORDERS}
    WHERE file_name IN (
        SELECT min(file_name)
        FROM (SELECT file_name, list(record_text ORDER BY record_no, record_id) AS content
              FROM export_records WHERE record_no > 0 GROUP BY file_name)
        GROUP BY content)
    GROUP BY order_number"""


def load_decimal_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact decimal totals per order, with counts of defaulted and unparseable amounts.

    Missing amounts use their default. Unparseable amounts count as zero and are quarantined.
    """
    records = load_table(spark, data_dir, "export_records")
    table, issue_counts = load_decimal_records(
        records, new_scratch_path(spark, "exact-orders")
    )
    amounts = table.read().select("source_order_id", *ORDER_AMOUNT_COLUMNS)
    return amounts.join(issue_counts, "source_order_id", "left").fillna(
        0, issue_counts.columns[1:]
    )


LOAD_DECIMAL_AMOUNTS_SQL = rf"""
    WITH cells AS (
        SELECT order_number, unnest(['price', 'discount', 'fee']) AS kind,
               unnest(fields[16:18]) AS text, unnest([155000, -28000, 3500]) AS standard
        FROM {sql.CLEAN_RECORD_LINES} JOIN {sql.RECORD_FIELDS} USING (record_id)),
    amounts AS (
        SELECT *, {sql.nullify_tokens("text")} IS NULL AS is_missing,
               regexp_full_match(text, '-?[0-9]{{1,18}}(\.[0-9]{{1,6}})?') AS is_number,
               CASE WHEN is_missing THEN standard WHEN is_number THEN text::DECIMAL(38, 6)
                    ELSE 0 END AS amount FROM cells)
    SELECT order_number AS source_order_id, sum(amount) FILTER (kind = 'price') AS total_unit_price,
           sum(amount) FILTER (kind = 'fee') AS shipping_fee,
           sum(amount) FILTER (kind <> 'discount') AS total_payment,
           sum(amount) FILTER (kind = 'discount') AS total_discount,
           count(*) FILTER (is_missing) AS n_defaulted,
           count(*) FILTER (NOT is_missing AND NOT is_number) AS n_unreadable
    FROM amounts GROUP BY order_number"""


def build_orders_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build orders using the legacy rules, for reconciliation with previously published figures.

    Null tokens are treated as literal text, timestamps are compared as strings before parsing, and
    phone numbers are truncated to ten digits.
    """
    return build_orders(
        load_table(spark, data_dir, "order_lines"), LEGACY_RULES
    ).select(
        "source_order_id",
        "status",
        "note",
        "phone",
        "created_at",
        "updated_at",
        "delivered_date",
        "total_payment",
    )


BUILD_ORDERS_AS_WRITTEN_SQL = f"""
    SELECT order_number AS source_order_id, max(status) AS status, max(seller_note) AS note,
           lpad(max(billing_phone)::VARCHAR, 10, '0') AS phone,
           {sql.parse_timestamp("max(create_time)")} AS created_at,
           {sql.parse_timestamp("max(update_time)")} AS updated_at,
           {sql.parse_timestamp("max(delivered_date)")} AS delivered_date,
           {sql.total("unit_price + shipping_fee")} AS total_payment
    FROM {sql.filled(sql.with_required("order_lines"))} GROUP BY order_number"""


def order_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten standard reports from a raw export, returning one row per report and label.

    The orders are built only once, and each report is also stored as a table with its own schema.
    """
    raw_lines = load_table(spark, data_dir, "order_lines")
    return build_report_overview(
        write_report_pack(raw_lines, new_scratch_path(spark, "report-pack"))
    )


ORDER_REPORT_PACK_SQL = f"""
    WITH labelled AS (
        SELECT total_payment, unnest([
            {{report: 'reason', label: cancellation_reason}},
            {{report: 'customer', label: customer_name}},
            {{report: 'city', label: city}},
            {{report: 'year', label: year(date_key)::VARCHAR}},
            {{report: 'hour', label: hour(created_at)::VARCHAR}},
            {{report: 'payment', label: payment_method}},
            {{report: 'scatter', label: total_payment || ',' || total_discount}},
            {{report: 'refund', label: refund_status}},
            {{report: 'month_plus_year', label: (month(created_at) + year(created_at))::VARCHAR}},
            {{report: 'delivery_month', label: strftime(delivered_date, '%Y-%m')}}
        ], recursive := true) FROM {sql.BUILT_ORDERS})
    SELECT report, label, count(*) AS number,
           if(report = 'city', sum(total_payment), NULL)::BIGINT AS total
    FROM labelled WHERE report <> 'delivery_month' OR label BETWEEN '2020-01' AND '2022-12'
    GROUP BY report, label
    QUALIFY report NOT IN ('customer', 'payment')
         OR row_number() OVER (PARTITION BY report ORDER BY number DESC, label NULLS LAST)
            <= if(report = 'customer', 20, 10)"""


def order_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full warehouse build, stopping midway and resuming, and return per-stage metrics.

    Every stage except pruning must report the same total amount, which verifies that nothing was
    lost or double-counted.
    """
    raw_lines = load_table(spark, data_dir, "order_lines")
    output_dir = new_scratch_path(spark, "warehouse")
    run_warehouse(raw_lines, output_dir, stop_after="noted")
    return run_warehouse(raw_lines, output_dir)


ORDER_WAREHOUSE_RUN_SQL = f"""
    WITH built AS {sql.BUILT_ORDERS}
    SELECT 'lines' AS stage, count(*) AS row_count,
           {sql.total("unit_price + shipping_fee")} AS amount FROM {sql.CLEAN_LINES}
    UNION ALL
    SELECT unnest(['orders', 'noted', 'dimension']), count(*), {sql.total("total_payment")}
    FROM built
    UNION ALL
    SELECT 'city_report', count(*), {sql.total("paid")}
    FROM (SELECT sum(total_payment) AS paid FROM built GROUP BY city)
    UNION ALL
    SELECT 'pruned', count(*), {sql.total("total_payment")} FROM {sql.prune_orders("built")}"""
