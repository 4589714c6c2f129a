"""Customer reports: rankings, distinct counts and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.logic import sum_or_zero
from orderloom.functions.times import month_index, month_start, format_month
from orderloom.operators.ranking import get_top_n_per_group
from orderloom.operators.statistics import find_frequent_values, expand_grouping_sets
from orderloom.rules import CUSTOMER_KEY

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a 0.8% standard error.
_HLL_PRECISION = 14


def _filter_known_customers(orders: DataFrame) -> DataFrame:
    return orders.where(F.col(CUSTOMER_KEY).isNotNull())


def top_customers_by_city(orders: DataFrame, n: int = 20) -> DataFrame:
    """Return each city's top ``n`` customers by order count, grouping by customer key, not name."""
    totals = (
        _filter_known_customers(orders)
        .groupBy("city", CUSTOMER_KEY)
        .agg(
            F.count("*").alias("n_orders"), sum_or_zero("total_payment").alias("total")
        )
    )
    sort_order = [F.desc("n_orders"), F.desc("total"), F.asc(CUSTOMER_KEY)]
    return get_top_n_per_group(totals, ["city"], sort_order, n).select(
        "city", "place", CUSTOMER_KEY, "n_orders", "total"
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Orders are pre-aggregated by customer and month, so window partitions hold one row per month.
    """
    monthly_activity = (
        _filter_known_customers(orders)
        .where(F.col("created_at").isNotNull())
        .groupBy(CUSTOMER_KEY, month_start(F.col("created_at")).alias("start"))
        .agg(F.sum("total_payment").alias("total"))
        .withColumn("cohort", F.min("start").over(Window.partitionBy(CUSTOMER_KEY)))
    )
    cohorts = monthly_activity.groupBy("cohort", "start").agg(
        F.count("*").alias("n_customers"), sum_or_zero("total").alias("total")
    )
    cohort_size = F.first("n_customers").over(
        Window.partitionBy("cohort").orderBy("start")
    )
    return cohorts.select(
        format_month(F.col("cohort")).alias("cohort_month"),
        (month_index(F.col("start")) - month_index(F.col("cohort"))).alias(
            "months_since"
        ),
        "n_customers",
        "total",
        (F.col("n_customers") / cohort_size).alias("retention"),
    )


def distinct_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customer counts by city and year, by city and overall.

    A single scan builds one HyperLogLog sketch per city and year; the rollups merge those sketches.
    """
    sketches = (
        _filter_known_customers(orders)
        .groupBy("city", F.year("date_key").alias("order_year"))
        .agg(
            F.count("*").alias("n_orders"),
            F.hll_sketch_agg(CUSTOMER_KEY, _HLL_PRECISION).alias("sketch"),
        )
    )
    grouping_sets = {"city_year": ("city", "order_year"), "city": ("city",), "all": ()}
    return (
        expand_grouping_sets(sketches, "group_level", grouping_sets)
        .groupBy("group_level", "city", "order_year")
        .agg(
            sum_or_zero("n_orders").alias("n_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("n_customers"),
        )
    )


def frequent_customers(orders: DataFrame, min_share: float = 1 / 500) -> DataFrame:
    """Estimate order counts for recipients with over ``min_share`` of orders that have a name."""
    return find_frequent_values(
        orders.where(F.col("customer_name") != ""), "customer_name", min_share
    )
