"""Business rule constants for the order warehouse."""

from datetime import date, datetime

from orderloom.schemas import ORDER_LINES

# Strings that represent null in the export. Matched case-sensitively against the whole value.
NULL_TOKENS = ("nan", "NaN", "NaT")

# Product-level export columns. Cleaning drops these and keeps the other 21.
PRODUCT_COLUMNS = ("order_item_id", "seller_sku", "item_name")
LINE_COLUMNS = tuple(name for name in ORDER_LINES.names if name not in PRODUCT_COLUMNS)

# An order line is invalid if any of these is missing.
REQUIRED_COLUMNS = ("delivery_type", "create_time", "order_number")

LINE_AMOUNT_COLUMNS = ("unit_price", "seller_discount_total", "shipping_fee")
LINE_TIMESTAMP_COLUMNS = ("create_time", "update_time", "delivered_date")
EXPORT_TIME_FORMAT = "dd MMM yyyy HH:mm"

# Defaults used to fill missing values in valid lines.
LINE_DEFAULTS = {
    "delivered_date": "01 Jan 2000 00:00",
    "customer_name": "",
    "customer_email": "",
    "pay_method": "",
    "unit_price": 155000,
    "seller_discount_total": -28000,
    "shipping_fee": 3500,
    "status": "",
    "buyer_failed_delivery_return_initiator": "",
    "buyer_failed_delivery_reason": "",
    "seller_note": "",
}

# The parsed default delivery date, which marks an order as not delivered.
NO_DELIVERY_SENTINEL = datetime(2000, 1, 1)

# Maps export column names to order table column names where they differ.
WAREHOUSE_COLUMN_MAPPING = {
    "delivery_type": "shipping_method",
    "create_time": "created_at",
    "update_time": "updated_at",
    "order_number": "source_order_id",
    "customer_name": "source_customer_id",
    "customer_email": "email",
    "shipping_name": "customer_name",
    "shipping_address": "street",
    "shipping_address3": "city",
    "shipping_address4": "district",
    "shipping_address5": "ward",
    "billing_phone": "customer_unified_key",
    "pay_method": "payment_method",
    "unit_price": "total_unit_price",
    "seller_discount_total": "total_discount",
    "buyer_failed_delivery_return_initiator": "refund_status",
    "buyer_failed_delivery_reason": "cancellation_reason",
    "seller_note": "note",
}

ORDER_KEY = "purchase_order_id"
CUSTOMER_KEY = "customer_unified_key"
ORDER_AMOUNT_COLUMNS = (
    "total_unit_price",
    "shipping_fee",
    "total_payment",
    "total_discount",
)
PHONE_WIDTH = 10

# Partition expressions for the order table. Most changes affect only recent orders.
ORDER_YEAR = "year(date_key)"
ORDER_MONTH = "trunc(date_key, 'month')"

# Name, location and category columns that need consistent spelling because reports group by them.
SPELLING_COLUMNS = (
    "status",
    "shipping_method",
    "payment_method",
    "city",
    "district",
    "ward",
    "customer_name",
)

# Order statuses referenced by business rules.
DELIVERED = "delivered"
CANCELED = "canceled"
OPEN_STATUSES = ("pending", "ready_to_ship", "shipped")

# Values written by maintenance jobs, and the retention cutoff before which orders are deleted.
DELIVERED_NOTE = "Giao hàng thành công"
NO_REFUND = "No refund"
REFUND_UNKNOWN = "Loading..."
ORDER_RETENTION_CUTOFF = date(2022, 1, 1)

# Years compared in the delivery report.
DELIVERY_YEARS = (2020, 2021, 2022)

# SCD Type 2: the effective timestamp of the initial load and the expiry timestamp of current rows.
DIMENSION_START = datetime(2022, 1, 1)
OPEN_END = datetime(9999, 12, 31, 23, 59, 59, 999000)
TRACKED_COLUMNS = ("status", "refund_status", "city")

# CDC events are applied in timestamp order, with the change ID as the tiebreaker.
CHANGE_SORT_COLUMNS = ("changed_at", "change_id")

# Order columns included in a CDC event.
CHANGED_COLUMNS = (
    "status",
    "refund_status",
    "payment_method",
    "city",
    "total_payment",
    "note",
)

# Columns that may contain PII, retained only for customers who have ordered since ACTIVE_SINCE.
PII_COLUMNS = (
    CUSTOMER_KEY,
    "customer_name",
    "source_customer_id",
    "email",
    "phone",
    "street",
    "remote_ip",
    "note",
    "customer_note",
    "feedback",
)
ACTIVE_SINCE = datetime(2022, 1, 1)
