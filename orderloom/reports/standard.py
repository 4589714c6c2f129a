"""Standard reports on the order table.

Each row counts as one order. Strings are compared exactly, and null and '' form separate groups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import month_start, format_month
from orderloom.operators.statistics import count_by
from orderloom.rules import DELIVERY_YEARS


def _top_n_by_count(
    orders: DataFrame, column: str, count_alias: str, n: int
) -> DataFrame:
    return (
        count_by(orders, column, count_alias)
        .orderBy(F.desc(count_alias), F.asc_nulls_last(column))
        .limit(n)
    )


def orders_by_cancellation_reason(orders: DataFrame) -> DataFrame:
    """Count orders per cancellation reason, including orders with no reason."""
    return count_by(orders, "cancellation_reason", "number")


def top_customers(orders: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` recipients by order count, grouping and breaking ties by name only."""
    return _top_n_by_count(orders, "customer_name", "number", n)


def revenue_by_city(orders: DataFrame) -> DataFrame:
    """Return each city's order count (``summarize``) and total payment, largest total first."""
    return (
        orders.groupBy("city")
        .agg(F.count("*").alias("summarize"), F.sum("total_payment").alias("total"))
        .orderBy(F.desc("total"))
    )


def orders_by_year(orders: DataFrame) -> DataFrame:
    """Count orders per year, newest first."""
    year = F.year("date_key").alias("order_by_year")
    return count_by(orders, year, "total").orderBy(F.desc("order_by_year"))


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Count orders by the hour of day they were placed."""
    hour = F.hour("created_at").alias("hour_order")
    return count_by(orders, hour, "number_order").orderBy("hour_order")


def top_payment_methods(orders: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` payment methods by order count, breaking ties by name."""
    return _top_n_by_count(orders, "payment_method", "total", n)


def payment_vs_discount(orders: DataFrame) -> DataFrame:
    """Select each order's payment and discount for a scatter plot."""
    return orders.select("total_payment", "total_discount")


def orders_by_refund_initiator(orders: DataFrame, share: bool = False) -> DataFrame:
    """Count orders by cancellation or refund initiator, optionally with the share of the total."""
    counts = count_by(orders, "refund_status", "number")
    if not share:
        return counts
    return counts.withColumn(
        "share", F.col("number") / counts.agg(F.sum("number")).scalar()
    )


def monthly_deliveries_by_year(
    orders: DataFrame, years: Sequence[int] = DELIVERY_YEARS
) -> DataFrame:
    """Count deliveries per calendar month, pivoted to one column per year in ``years``."""
    delivered_at = F.col("delivered_date")
    return orders.groupBy(F.month(delivered_at).alias("month")).agg(
        *[
            F.count_if(F.year(delivered_at) == year).alias(f"sum_order_{year}")
            for year in years
        ]
    )


def orders_by_month_year_sum(orders: DataFrame) -> DataFrame:
    """Count orders by the sum of month and year. Retained to reproduce published figures.

    Keys collide, e.g. February 2020 and January 2021. Use ``orders_by_calendar_month`` in new code.
    """
    group_key = (
        (F.month("created_at") + F.year("created_at"))
        .cast("string")
        .alias("month_order")
    )
    return count_by(orders, group_key, "number_order").orderBy("month_order")


def orders_by_calendar_month(orders: DataFrame) -> DataFrame:
    """Count orders per creation month, oldest first."""
    return (
        count_by(orders, month_start(F.col("created_at")).alias("start"), "number")
        .select(format_month(F.col("start")).alias("orders_per_month"), "number")
        .orderBy("orders_per_month")
    )
