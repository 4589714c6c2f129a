"""Standard reports on the stored orders."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.reports import standard
from orderloom.sources.parquet import load_table


def orders_by_cancellation_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by cancellation reason, including orders without one."""
    return standard.orders_by_cancellation_reason(
        load_table(spark, data_dir, "purchase_orders")
    )


ORDERS_BY_CANCELLATION_REASON_SQL = """
    SELECT cancellation_reason, count(*) AS number FROM purchase_orders GROUP BY ALL"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 recipient names and their order counts, highest first."""
    return standard.top_customers(load_table(spark, data_dir, "purchase_orders"))


TOP_CUSTOMERS_SQL = """
    SELECT customer_name, count(*) AS number FROM purchase_orders GROUP BY ALL
    ORDER BY number DESC, customer_name NULLS LAST LIMIT 20"""


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and payments by city, highest total payment first."""
    return standard.revenue_by_city(load_table(spark, data_dir, "purchase_orders"))


REVENUE_BY_CITY_SQL = """
    SELECT city, count(*) AS summarize, sum(total_payment)::BIGINT AS total
    FROM purchase_orders GROUP BY ALL ORDER BY total DESC NULLS LAST"""


def orders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by year, most recent first."""
    return standard.orders_by_year(load_table(spark, data_dir, "purchase_orders"))


ORDERS_BY_YEAR_SQL = """
    SELECT year(date_key)::INT AS order_by_year, count(*) AS total
    FROM purchase_orders GROUP BY ALL ORDER BY 1 DESC NULLS LAST"""


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by the hour of day they were created."""
    return standard.orders_by_hour(load_table(spark, data_dir, "purchase_orders"))


ORDERS_BY_HOUR_SQL = """
    SELECT hour(created_at)::INT AS hour_order, count(*) AS number_order
    FROM purchase_orders GROUP BY ALL ORDER BY 1 NULLS FIRST"""


def top_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 payment methods by order count, highest first."""
    return standard.top_payment_methods(load_table(spark, data_dir, "purchase_orders"))


TOP_PAYMENT_METHODS_SQL = """
    SELECT payment_method, count(*) AS total FROM purchase_orders GROUP BY ALL
    ORDER BY total DESC, payment_method NULLS LAST LIMIT 10"""


def payment_vs_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order's payment and discount, unfiltered, for a scatter plot."""
    return standard.payment_vs_discount(load_table(spark, data_dir, "purchase_orders"))


PAYMENT_VS_DISCOUNT_SQL = "SELECT total_payment, total_discount FROM purchase_orders"


def orders_by_refund_initiator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by refund initiator, with each initiator's share of all orders."""
    orders = load_table(spark, data_dir, "purchase_orders")
    return standard.orders_by_refund_initiator(orders, share=True)


ORDERS_BY_REFUND_INITIATOR_SQL = """
    SELECT refund_status, count(*) AS number, count(*) / sum(count(*)) OVER () AS share
    FROM purchase_orders GROUP BY refund_status"""


def monthly_deliveries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by month, pivoted into columns for 2020, 2021 and 2022."""
    return standard.monthly_deliveries_by_year(
        load_table(spark, data_dir, "purchase_orders")
    )


MONTHLY_DELIVERIES_BY_YEAR_SQL = """
    SELECT month, count(*) FILTER (year = 2020) AS sum_order_2020,
           count(*) FILTER (year = 2021) AS sum_order_2021,
           count(*) FILTER (year = 2022) AS sum_order_2022
    FROM (SELECT month(delivered_date)::INT AS month, year(delivered_date) AS year
          FROM purchase_orders)
    GROUP BY ALL"""


def orders_by_month_year_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by the sum of month and year, a legacy key on which different months collide."""
    return standard.orders_by_month_year_sum(
        load_table(spark, data_dir, "purchase_orders")
    )


ORDERS_BY_MONTH_YEAR_SUM_SQL = """
    SELECT (month(created_at) + year(created_at))::VARCHAR AS month_order, count(*) AS number_order
    FROM purchase_orders GROUP BY ALL ORDER BY 1 NULLS FIRST"""


def orders_by_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders created in each calendar month, oldest first."""
    return standard.orders_by_calendar_month(
        load_table(spark, data_dir, "purchase_orders")
    )


ORDERS_BY_CALENDAR_MONTH_SQL = """
    SELECT strftime(created_at, '%Y-%m') AS orders_per_month, count(*) AS number
    FROM purchase_orders GROUP BY ALL ORDER BY 1 NULLS FIRST"""
