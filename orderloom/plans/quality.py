"""Data quality queries that profile exports and validate stored orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from orderloom import rules
from orderloom.jobs.feed import audit_feed
from orderloom.jobs.lines import filter_valid_lines
from orderloom.jobs.validation import quarantine_orders, reconcile
from orderloom.operators.statistics import summary_stats, profile_table
from orderloom.plans import shared_sql as sql
from orderloom.plans.dimensions import EXTRACT_TAKEN_AT
from orderloom.reports import quality
from orderloom.schemas import PURCHASE_ORDERS, TIME
from orderloom.sources.parquet import load_table
from orderloom.sources.workspace import new_scratch_path


def lines_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing values by order line and column, with the null token found, if any.

    Checks the three required columns and, for lines that have all three, the failure reason.
    """
    return quality.find_missing_values(load_table(spark, data_dir, "order_lines"))


LINES_MISSING_VALUES_SQL = f"""
    SELECT 'delivery_type' AS missing_column, delivery_type AS found, order_item_id, order_number,
           status
    FROM order_lines WHERE {sql.nullify_tokens("delivery_type")} IS NULL
    UNION ALL
    SELECT 'create_time', create_time, order_item_id, order_number, status
    FROM order_lines WHERE {sql.nullify_tokens("create_time")} IS NULL
    UNION ALL
    SELECT 'order_number', NULL, order_item_id, order_number, status
    FROM order_lines WHERE order_number IS NULL
    UNION ALL
    SELECT 'buyer_failed_delivery_reason', buyer_failed_delivery_reason, order_item_id,
           order_number, status
    FROM order_lines
    WHERE {sql.nullify_tokens("delivery_type")} IS NOT NULL AND {sql.nullify_tokens("create_time")} IS NOT NULL
      AND order_number IS NOT NULL AND {sql.nullify_tokens("buyer_failed_delivery_reason")} IS NULL"""


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained and removed at each step from raw lines to orders."""
    return quality.cleaning_row_counts(load_table(spark, data_dir, "order_lines"))


CLEANING_ROW_COUNTS_SQL = f"""
    WITH lines AS {sql.without_tokens("order_lines")},
    steps AS (
        SELECT 1 AS step_no, 'raw' AS step, count(*) AS row_count FROM lines
        UNION ALL SELECT 2, 'has_delivery_type', count(delivery_type) FROM lines
        UNION ALL SELECT 3, 'has_create_time', count(delivery_type || create_time) FROM lines
        UNION ALL SELECT 4, 'has_order_number', count(*) FROM {sql.with_required("lines")}
        UNION ALL SELECT 5, 'orders', count(DISTINCT order_number)
                  FROM {sql.with_required("lines")})
    SELECT *, coalesce(lag(row_count) OVER (ORDER BY step_no) - row_count, 0) AS removed
    FROM steps"""


def lines_by_delivery_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines by delivery type, including nulls, null tokens and misspellings."""
    return quality.lines_by_delivery_type(load_table(spark, data_dir, "order_lines"))


LINES_BY_DELIVERY_TYPE_SQL = (
    "SELECT delivery_type, count(*) AS num FROM order_lines GROUP BY ALL"
)


def lines_by_pay_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines by payment method, grouping missing methods under the empty string."""
    return quality.lines_by_pay_method(load_table(spark, data_dir, "order_lines"))


LINES_BY_PAY_METHOD_SQL = (
    f"SELECT pay_method, count(*) AS num FROM {sql.CLEAN_LINES} GROUP BY ALL"
)


def line_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw export, with one row for each of the 21 columns used to build orders.

    Nulls, null tokens and empty strings are counted separately. Distinct counts and ranges
    are exact.
    """
    return quality.profile_columns(load_table(spark, data_dir, "order_lines"))


LINE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) - count(text) AS n_null,
           count(*) FILTER (text IN ('nan', 'NaN', 'NaT')) AS n_token,
           count(*) FILTER (text = '') AS n_empty, count(DISTINCT value) AS n_distinct,
           min(value)::VARCHAR AS min_value, max(value)::VARCHAR AS max_value,
           if({column in rules.LINE_TIMESTAMP_COLUMNS}, count(value) - count({sql.parse_timestamp("text")}), NULL)
               AS n_bad_time
    FROM (SELECT {column}::VARCHAR AS text,
                 CASE WHEN text NOT IN ('', 'nan', 'NaN', 'NaT') THEN {column} END AS value
          FROM order_lines)""" for column in rules.LINE_COLUMNS)


def line_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for prices, discounts and fees before defaults are applied.

    Quartiles are exact. Use this to check whether the defaults in ``rules`` still fit the data.
    """
    lines = filter_valid_lines(load_table(spark, data_dir, "order_lines"))
    return summary_stats(lines, rules.LINE_AMOUNT_COLUMNS, exact=True)


LINE_SUMMARY_STATS_SQL = sql.summary(sql.VALID_LINES, rules.LINE_AMOUNT_COLUMNS)


def order_line_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and column where the order's lines have conflicting values.

    The rollup silently takes the maximum value, so these orders may be inaccurate.
    """
    return quality.find_line_conflicts(load_table(spark, data_dir, "order_lines"))


ORDER_LINE_CONFLICTS_SQL = f"WITH lines AS {sql.VALID_LINES}" + " UNION ALL ".join(
    f"""
    SELECT order_number, '{column}' AS column_name, count(DISTINCT {column}) AS n_values,
           min({column}) AS min_value, max({column}) AS max_value, count(*) AS n_lines
    FROM lines GROUP BY order_number HAVING n_values > 1"""
    for column in quality.ORDER_LEVEL_COLUMNS
)


def default_fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each month's payments and discounts comes from default values."""
    return quality.default_fill_impact(load_table(spark, data_dir, "order_lines"))


DEFAULT_FILL_IMPACT_SQL = f"""
    SELECT strftime({sql.parse_timestamp("create_time")}, '%Y-%m') AS order_month, count(*) AS n_lines,
           count(*) - count(unit_price + shipping_fee + seller_discount_total) AS n_filled,
           {sql.total("coalesce(unit_price, 155000) + coalesce(shipping_fee, 3500)")}
               AS total_payment,
           {sql.total("if(unit_price IS NULL, 155000, 0) + if(shipping_fee IS NULL, 3500, 0)")}
               AS filled_payment,
           {sql.total("if(seller_discount_total IS NULL, -28000, 0)")} AS filled_discount,
           filled_payment / nullif(total_payment, 0) AS filled_share
    FROM {sql.VALID_LINES} GROUP BY order_month"""


def validate_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored order and violated rule, e.g. a wrong total or duplicate load.

    Invalid orders are quarantined and valid orders are written to a separate table.
    """
    orders = load_table(spark, data_dir, "purchase_orders")
    invalid_orders = quarantine_orders(
        orders, new_scratch_path(spark, "validated-orders")
    )
    violated_rule = F.explode("broken_rules").alias("rule")
    return invalid_orders.select(rules.ORDER_KEY, violated_rule, "source_order_id")


VALIDATE_STORED_ORDERS_SQL = f"""
    SELECT * FROM (
        SELECT purchase_order_id, unnest([
            CASE WHEN loads > 1 THEN 'repeated_order' END,
            CASE WHEN total_unit_price + shipping_fee + total_payment + total_discount IS NULL
                 THEN 'missing_amount' END,
            CASE WHEN total_payment <> total_unit_price + shipping_fee THEN 'wrong_total' END,
            CASE WHEN total_discount > 0 THEN 'positive_discount' END,
            CASE WHEN created_at IS NULL THEN 'missing_created_at' END,
            CASE WHEN date_key IS DISTINCT FROM created_at::DATE THEN 'wrong_date_key' END,
            CASE WHEN phone IS DISTINCT FROM {sql.pad_phone("customer_unified_key")}
                 THEN 'wrong_phone' END,
            CASE WHEN delivered_date < created_at AND delivered_date <> TIMESTAMP '2000-01-01'
                 THEN 'delivered_before_created' END]) AS rule, source_order_id
        FROM (SELECT *, count(*) OVER (PARTITION BY source_order_id) AS loads FROM purchase_orders))
    WHERE rule IS NOT NULL"""


def reconcile_export_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payment totals between the export and the stored table by order number.

    The ``verdict`` column also flags orders missing from either side or stored more than once.
    """
    raw_lines = load_table(spark, data_dir, "order_lines")
    return reconcile(raw_lines, load_table(spark, data_dir, "purchase_orders"))


RECONCILE_EXPORT_ORDERS_SQL = f"""
    WITH stored AS (
        SELECT source_order_id, count(*) AS loads, sum(total_payment)::BIGINT AS stored_total
        FROM purchase_orders GROUP BY ALL)
    SELECT source_order_id, total_payment AS export_total, coalesce(loads, 0) AS stored_rows,
           stored_total,
           CASE WHEN loads IS NULL THEN 'export_only' WHEN loads > 1 THEN 'stored_repeatedly'
                WHEN total_payment IS NULL THEN 'stored_only'
                WHEN total_payment = stored_total THEN 'equal' ELSE 'differs' END AS verdict
    FROM {sql.BUILT_ORDERS} FULL JOIN stored USING (source_order_id)"""


def order_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each order table column: counts, missing values, range and most frequent value."""
    return profile_table(load_table(spark, data_dir, "purchase_orders"))


def _column_summary_sql(field: StructField) -> str:
    def cast_to_string(expr: str) -> str:
        return (
            sql.format_timestamp(expr)
            if field.dataType == TIME
            else f"({expr})::VARCHAR"
        )

    return f"""
        SELECT '{field.name}' AS column_name, {sql.total("if(v IS NULL, 0, times)")} AS n,
               {sql.total("if(v IS NULL, times, 0)")} AS n_null,
               {sql.total("if(v::VARCHAR = '', times, 0)")} AS n_empty, count(v) AS n_distinct,
               {cast_to_string("min(v)")} AS min_value, {cast_to_string("max(v)")} AS max_value,
               {cast_to_string("first(v ORDER BY times DESC, v) FILTER (v IS NOT NULL)")} AS top_value,
               coalesce(max(times) FILTER (v IS NOT NULL), 0) AS top_count
        FROM (SELECT "{field.name}" AS v, count(*) AS times FROM purchase_orders GROUP BY v)"""


ORDER_TABLE_SUMMARY_SQL = " UNION ALL ".join(map(_column_summary_sql, PURCHASE_ORDERS))


def audit_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the change feed with a full extract to find orders with late or missing changes."""
    table_names = "purchase_orders", "order_changes", "order_extract"
    return audit_feed(
        *(load_table(spark, data_dir, name) for name in table_names), EXTRACT_TAKEN_AT
    )


def _order_states_sql(
    orders: str, name: str, timestamp_expr: str = "changed_at"
) -> str:
    """Build a subquery with each order's change feed columns as a struct, as of extract time."""
    changes_sql = f"(FROM order_changes WHERE {timestamp_expr} <= '{EXTRACT_TAKEN_AT}')"
    return f"""(SELECT purchase_order_id, struct_pack({", ".join(rules.CHANGED_COLUMNS)}) AS {name}
                FROM ({orders.replace("order_changes", changes_sql)}))"""


_DIFFERING = [
    f"if(c.{c} IS DISTINCT FROM e.{c}, '{c}', NULL)" for c in rules.CHANGED_COLUMNS
]

AUDIT_CHANGE_FEED_SQL = f"""
    SELECT purchase_order_id,
           CASE WHEN c IS NOT DISTINCT FROM e THEN 'late' WHEN c IS NULL THEN 'unreported_insert'
                WHEN e IS NULL THEN 'unreported_delete' ELSE 'unreported_update' END AS verdict,
           if(verdict = 'unreported_update', concat_ws(',', {", ".join(_DIFFERING)}), NULL)
               AS differing_columns,
           c.total_payment AS feed_total, e.total_payment AS extract_total
    FROM {_order_states_sql(sql.ORDERS_AFTER_CHANGES, "c")}
    FULL JOIN {_order_states_sql(sql.ORDERS_AFTER_CHANGES, "l", "greatest(changed_at, received_at)")}
         USING (purchase_order_id)
    FULL JOIN {_order_states_sql(sql.DEDUPLICATED_EXTRACT, "e")} USING (purchase_order_id)
    WHERE c IS DISTINCT FROM e OR l IS DISTINCT FROM e"""
