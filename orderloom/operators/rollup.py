"""Aggregate order lines into orders and add derived columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from orderloom.functions.text import pad_phone


def rollup_orders(
    order_lines: DataFrame,
    key: str,
    sum_columns: Sequence[str],
    max_columns: Sequence[str],
) -> DataFrame:
    """Aggregate to one row per key with ``n_lines``, sums and maxima, preserving column names.

    Each maximum is computed independently, so a row can combine values from different lines. With
    partial aggregation, even a very large order shuffles only one row per task.
    """
    return order_lines.groupBy(key).agg(
        F.count("*").alias("n_lines"),
        *[F.sum(column).alias(column) for column in sum_columns],
        *[F.max(column).alias(column) for column in max_columns],
    )


def total_payment(
    orders: DataFrame, price: str = "total_unit_price", fee: str = "shipping_fee"
) -> DataFrame:
    """Add ``total_payment``: price plus shipping. Discounts are reported separately, not applied."""
    return orders.withColumn("total_payment", F.col(price) + F.col(fee))


def normalize_phone(
    rows: DataFrame, column: str, width: int = 10, truncate: bool = False
) -> DataFrame:
    """Add ``phone``: a numeric or string column as a string with its leading zeros restored."""
    phone = F.col(column)
    if isinstance(rows.schema[column].dataType, FractionalType):
        phone = phone.try_cast("long")
    return rows.withColumn("phone", pad_phone(phone, width, truncate))


def date_key(rows: DataFrame, column: str) -> DataFrame:
    """Add ``date_key``: the date part of a timestamp column."""
    return rows.withColumn("date_key", F.col(column).cast("date"))


def surrogate_key(
    rows: DataFrame,
    keys: Sequence[str],
    mode: str = "hash",
    name: str = "purchase_order_id",
) -> DataFrame:
    """Add a surrogate key.

    A ``hash`` key is the MD5 of the natural key, stable across outputs, reruns and task retries.
    A ``random`` key is a UUID; materialize the rows before using these keys elsewhere.
    """
    if mode == "random":
        return rows.withColumn(name, F.uuid())
    if mode != "hash":
        raise ValueError(f"mode must be 'hash' or 'random', not {mode!r}")
    key_parts = [F.col(key).cast("string") for key in keys]
    natural_key = (
        key_parts[0] if len(key_parts) == 1 else F.to_json(F.array(*key_parts))
    )
    return rows.withColumn(name, F.md5(F.concat(F.lit("order:"), natural_key)))
