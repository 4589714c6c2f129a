"""DuckDB SQL fragments shared across queries. Table subqueries are wrapped in parentheses."""

from orderloom.schemas import LONG, ORDER_LINES, TEXT

OPEN_END = "TIMESTAMP '9999-12-31 23:59:59.999'"


def nullify_tokens(column: str) -> str:
    """Build an expression that replaces null tokens in a string column with null."""
    return f"CASE WHEN {column} NOT IN ('nan', 'NaN', 'NaT') THEN {column} END"


def parse_timestamp(expr: str) -> str:
    """Build an expression that parses an export timestamp string, yielding null if invalid."""
    pattern = r"\d\d [A-Za-z]{3} \d{4} \d\d:\d\d"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '% 0000 %'
               THEN try_strptime({expr}, '%d %b %Y %H:%M') END"""


def format_timestamp(expr: str) -> str:
    """Build an expression that formats a timestamp as a string with microsecond precision."""
    return f"strftime({expr}, '%Y-%m-%d %H:%M:%S.%f')"


def pad_phone(phone: str) -> str:
    """Build an expression that left-pads a phone number with zeros to at least ten characters."""
    return f"lpad({phone}::VARCHAR, greatest(10, length({phone}::VARCHAR))::INT, '0')"


def total(amount: str) -> str:
    """Build an expression that sums an amount, yielding 0 if there are no non-null values."""
    return f"coalesce(sum({amount}), 0)::BIGINT"


def build_period_columns(start_ts: str, key: str) -> str:
    """Build the three SCD Type 2 columns, with timestamps as strings. Each row starts a period."""
    end_ts = f"lead({start_ts}) OVER (PARTITION BY {key} ORDER BY {start_ts})"
    return f"""({end_ts} IS NULL)::INT AS is_current, {format_timestamp(start_ts)} AS effective_ts,
               {format_timestamp(f"coalesce({end_ts}, {OPEN_END})")} AS expiry_ts"""


def without_tokens(lines: str) -> str:
    """Build a subquery that replaces all null tokens in raw lines with null."""
    replacements = ", ".join(
        f"{nullify_tokens(f.name)} AS {f.name}"
        for f in ORDER_LINES
        if f.dataType == TEXT
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {lines})"


def with_required(lines: str) -> str:
    """Build a subquery that drops lines with a null in any required column."""
    return f"""(SELECT * FROM {lines}
        WHERE delivery_type IS NOT NULL AND create_time IS NOT NULL AND order_number IS NOT NULL)"""


def filled(lines: str) -> str:
    """Build a subquery that fills nulls in order lines with default values."""
    return f"""(SELECT * REPLACE (
        coalesce(delivered_date, '01 Jan 2000 00:00') AS delivered_date,
        coalesce(customer_name, '') AS customer_name,
        coalesce(customer_email, '') AS customer_email,
        coalesce(pay_method, '') AS pay_method,
        coalesce(unit_price, 155000) AS unit_price,
        coalesce(seller_discount_total, -28000) AS seller_discount_total,
        coalesce(shipping_fee, 3500) AS shipping_fee,
        coalesce(status, '') AS status,
        coalesce(buyer_failed_delivery_return_initiator, '')
            AS buyer_failed_delivery_return_initiator,
        coalesce(buyer_failed_delivery_reason, '') AS buyer_failed_delivery_reason,
        coalesce(seller_note, '') AS seller_note) FROM {lines})"""


def prune_orders(orders: str) -> str:
    """Build a subquery that drops orders that are undelivered or dated before 2022."""
    return f"""(SELECT * FROM {orders}
        WHERE coalesce(date_key >= DATE '2022-01-01', true)
          AND coalesce(status = 'delivered', true))"""


def summary(table: str, columns: tuple[str, ...]) -> str:
    """Build a query that computes exact summary statistics, one row per column."""
    return " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean,
               stddev_samp({c}) AS stddev, min({c}) AS min_value, quantile_disc({c}, 0.25) AS p25,
               quantile_disc({c}, 0.5) AS p50, quantile_disc({c}, 0.75) AS p75,
               max({c}) AS max_value FROM {table}""" for c in columns
    )


def _cast_field(position: int) -> str:
    field = ORDER_LINES[position]
    expr = f"fields[{position + 1}]"
    if field.dataType == LONG:
        expr = rf"nullif(regexp_extract({expr}, '^(-?[0-9]{{1,18}})(\.0)?$', 1), '')::BIGINT"
    return f"{expr} AS {field.name}"


RECORD_FIELDS = """(
    SELECT *, [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                      ELSE field END, '')
               FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
              AS fields
    FROM export_records)"""

RECORD_LINES = f"""(
    SELECT record_id, file_name, {", ".join(map(_cast_field, range(len(ORDER_LINES))))}
    FROM {RECORD_FIELDS} WHERE record_no > 0 AND len(fields) = 24)"""

CLEAN_RECORD_LINES = filled(with_required(without_tokens(RECORD_LINES)))
VALID_LINES = with_required(without_tokens("order_lines"))
CLEAN_LINES = filled(VALID_LINES)

BUILT_ORDERS = f"""(
    SELECT md5('order:' || order_number) AS purchase_order_id, order_number AS source_order_id,
           NULL::VARCHAR AS state, max(status) AS status,
           max(buyer_failed_delivery_return_initiator) AS refund_status,
           NULL::VARCHAR AS shipping_description, NULL::VARCHAR AS shipping_code,
           NULL::VARCHAR AS shipping_provider, max(delivery_type) AS shipping_method,
           max(buyer_failed_delivery_reason) AS cancellation_reason, NULL::VARCHAR AS feedback,
           max({parse_timestamp("delivered_date")}) AS delivered_date,
           {total("unit_price")} AS total_unit_price, max(pay_method) AS payment_method,
           {total("shipping_fee")} AS shipping_fee,
           {total("unit_price + shipping_fee")} AS total_payment,
           {total("seller_discount_total")} AS total_discount, max(shipping_address) AS street,
           max(shipping_address3) AS city, max(shipping_address4) AS district,
           max(shipping_address5) AS ward, max(customer_name) AS source_customer_id,
           max(customer_email) AS email, {pad_phone("max(billing_phone)")} AS phone,
           max(shipping_name) AS customer_name, NULL::VARCHAR AS remote_ip,
           NULL::VARCHAR AS customer_note, max({parse_timestamp("create_time")}) AS created_at,
           max({parse_timestamp("update_time")}) AS updated_at, max(seller_note) AS note,
           NULL::INT AS year, NULL::INT AS month, NULL::INT AS day, NULL::VARCHAR AS source_name,
           max(billing_phone) AS customer_unified_key,
           max({parse_timestamp("create_time")})::DATE AS date_key
    FROM {CLEAN_LINES} GROUP BY order_number)"""

DEDUPLICATED_EXTRACT = "(SELECT DISTINCT * FROM order_extract)"

ORDERS_WITH_DELIVERY_NOTE = """(
    SELECT * REPLACE (if(status = 'delivered', 'Giao hàng thành công', note) AS note)
    FROM purchase_orders)"""

# Changes with a non-null key and timestamp, keeping the highest change_id per order and timestamp.
DEDUPLICATED_CHANGES = """(
    SELECT * FROM order_changes WHERE purchase_order_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY purchase_order_id, changed_at ORDER BY change_id DESC) = 1)"""

LATEST_CHANGES = f"""(
    SELECT * FROM {DEDUPLICATED_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY purchase_order_id ORDER BY changed_at DESC) = 1)"""

# Per order, the first change in each run of consecutive changes with the same status.
STATUS_RUNS = f"""(
    SELECT * FROM {DEDUPLICATED_CHANGES}
    WINDOW w AS (PARTITION BY purchase_order_id ORDER BY changed_at)
    QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w)"""

ORDERS_AFTER_CHANGES = f"""
    WITH winners AS (
        SELECT purchase_order_id, o.source_order_id, c.status, c.refund_status, c.payment_method,
               c.city, c.total_payment, c.note, c.changed_at AS updated_at
        FROM {LATEST_CHANGES} c LEFT JOIN purchase_orders o USING (purchase_order_id)
        WHERE o.updated_at IS NULL OR c.changed_at > o.updated_at)
    SELECT * FROM winners
    UNION ALL
    SELECT purchase_order_id, source_order_id, status, refund_status, payment_method, city,
           total_payment, note, updated_at
    FROM purchase_orders ANTI JOIN winners USING (purchase_order_id)"""
