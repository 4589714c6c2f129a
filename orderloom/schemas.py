"""Schema definitions for the order tables. Timestamps are local, with no time zone."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
TIME = TimestampNTZType()
DATE = DateType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per raw CSV record of an export file; record_no 0 is the header.
EXPORT_RECORDS = _build_schema(
    record_id=LONG, file_name=TEXT, record_no=INT, record_text=TEXT
)

# One row per unit sold, in the field order of the export files.
ORDER_LINES = _build_schema(
    order_item_id=LONG,
    delivery_type=TEXT,
    create_time=TEXT,
    update_time=TEXT,
    order_number=LONG,
    delivered_date=TEXT,
    customer_name=TEXT,
    customer_email=TEXT,
    shipping_name=TEXT,
    shipping_address=TEXT,
    shipping_address3=TEXT,
    shipping_address4=TEXT,
    shipping_address5=TEXT,
    billing_phone=LONG,
    pay_method=TEXT,
    unit_price=LONG,
    seller_discount_total=LONG,
    shipping_fee=LONG,
    status=TEXT,
    buyer_failed_delivery_return_initiator=TEXT,
    buyer_failed_delivery_reason=TEXT,
    seller_note=TEXT,
    seller_sku=TEXT,
    item_name=TEXT,
)

# One row per order, in the column order of the warehouse table.
PURCHASE_ORDERS = _build_schema(
    purchase_order_id=TEXT,
    source_order_id=LONG,
    state=TEXT,
    status=TEXT,
    refund_status=TEXT,
    shipping_description=TEXT,
    shipping_code=TEXT,
    shipping_provider=TEXT,
    shipping_method=TEXT,
    cancellation_reason=TEXT,
    feedback=TEXT,
    delivered_date=TIME,
    total_unit_price=LONG,
    payment_method=TEXT,
    shipping_fee=LONG,
    total_payment=LONG,
    total_discount=LONG,
    street=TEXT,
    city=TEXT,
    district=TEXT,
    ward=TEXT,
    source_customer_id=TEXT,
    email=TEXT,
    phone=TEXT,
    customer_name=TEXT,
    remote_ip=TEXT,
    customer_note=TEXT,
    created_at=TIME,
    updated_at=TIME,
    note=TEXT,
    year=INT,
    month=INT,
    day=INT,
    source_name=TEXT,
    customer_unified_key=LONG,
    date_key=DATE,
)

# Variant of PURCHASE_ORDERS for shops with decimal amounts.
_AMOUNT_COLUMNS = (
    "total_unit_price",
    "shipping_fee",
    "total_payment",
    "total_discount",
)
DECIMAL_ORDERS = _build_schema(
    **{field.name: field.dataType for field in PURCHASE_ORDERS}
    | dict.fromkeys(_AMOUNT_COLUMNS, DecimalType(38, 6))
)

# One row per CDC event, holding the order's state after the change.
ORDER_CHANGES = _build_schema(
    change_id=LONG,
    purchase_order_id=TEXT,
    changed_at=TIME,
    received_at=TIME,
    batch_no=INT,
    status=TEXT,
    refund_status=TEXT,
    payment_method=TEXT,
    city=TEXT,
    total_payment=LONG,
    note=TEXT,
)
