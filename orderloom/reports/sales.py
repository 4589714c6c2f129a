"""Detailed sales reports on revenue, cancellations, deliveries and discounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom import rules
from orderloom.functions.logic import floor_to, sum_or_zero
from orderloom.functions.text import null_if_empty
from orderloom.functions.times import (
    MICROS_PER_MINUTE,
    local_time,
    micros_between,
    month_start,
    format_month,
)
from orderloom.operators.statistics import exact_summary_stats, expand_grouping_sets

AREA_COLUMNS = ("city", "district", "ward")


def revenue_by_area_levels(orders: DataFrame) -> DataFrame:
    """Roll up orders, exact customer counts and amounts by ward, district, city and overall."""
    customer_totals = orders.groupBy(*AREA_COLUMNS, rules.CUSTOMER_KEY).agg(
        F.count("*").alias("n_orders"),
        F.sum("total_payment").alias("total"),
        F.sum("total_discount").alias("discount"),
    )
    grouping_sets = {
        "ward": AREA_COLUMNS,
        "district": AREA_COLUMNS[:2],
        "city": AREA_COLUMNS[:1],
        "all": (),
    }
    return (
        expand_grouping_sets(customer_totals, "area_level", grouping_sets)
        .groupBy("area_level", *AREA_COLUMNS)
        .agg(
            sum_or_zero("n_orders").alias("n_orders"),
            F.count_distinct(rules.CUSTOMER_KEY).alias("n_customers"),
            sum_or_zero("total").alias("total"),
            sum_or_zero("discount").alias("discount"),
        )
    )


def monthly_revenue_growth(orders: DataFrame) -> DataFrame:
    """Compute each city's gap-filled monthly revenue, year-to-date total and year-over-year ratio.

    Window partitions hold one row per month, regardless of a city's order volume.
    """
    city_window = Window.partitionBy("city").orderBy("month_start")
    monthly_totals = (
        orders.where(F.col("date_key").isNotNull())
        .groupBy("city", month_start(F.col("date_key")).alias("month_start"))
        .agg(
            F.count("*").alias("n_orders"), sum_or_zero("total_payment").alias("total")
        )
        .withColumn("until", F.add_months(F.lead("month_start").over(city_window), -1))
    )
    end_month = F.coalesce("until", "month_start")
    month_range = F.sequence("month_start", end_month, F.expr("INTERVAL 1 MONTH"))
    has_orders = F.col("offset") == 0
    gap_filled = monthly_totals.select(
        "*", F.posexplode(month_range).alias("offset", "month")
    ).select(
        "city",
        F.col("month").alias("month_start"),
        *[
            F.when(has_orders, F.col(c)).otherwise(0).alias(c)
            for c in ("n_orders", "total")
        ],
    )
    ytd_window = Window.partitionBy("city", F.year("month_start")).orderBy(
        "month_start"
    )
    return gap_filled.withColumns(
        {
            "year_to_date": F.sum("total").over(ytd_window),
            "year_ratio": F.try_divide("total", F.lag("total", 12).over(city_window)),
        }
    )


def cancellation_rates(orders: DataFrame) -> DataFrame:
    """Compute the cancellation rate, lost revenue and top reason per month and payment method."""
    is_canceled = F.col("status") == rules.CANCELED
    reason_totals = orders.groupBy(
        month_start(F.col("created_at")).alias("start"),
        "payment_method",
        F.when(is_canceled, null_if_empty(F.col("cancellation_reason"))).alias(
            "reason"
        ),
    ).agg(
        F.count("*").alias("n_orders"),
        F.count_if(is_canceled).alias("n_canceled"),
        F.sum(F.when(is_canceled, F.col("total_payment"))).alias("lost"),
    )
    sort_key = F.when(
        F.col("reason").isNotNull(), F.struct(-F.col("n_canceled"), "reason")
    )
    return reason_totals.groupBy(
        format_month(F.col("start")).alias("order_month"), "payment_method"
    ).agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("n_canceled").alias("n_canceled"),
        (F.sum("n_canceled") / F.sum("n_orders")).alias("rate"),
        sum_or_zero("lost").alias("lost_payment"),
        F.min_by("reason", sort_key).alias("top_reason"),
    )


def delivery_time_by_city(orders: DataFrame) -> DataFrame:
    """Summarize whole minutes to delivery by city and shipping method, with exact percentiles."""
    created_at = F.col("created_at")
    delivered_at = F.col("delivered_date")
    has_valid_delivery = (delivered_at >= created_at) & (
        delivered_at != local_time(rules.NO_DELIVERY_SENTINEL)
    )
    minutes = F.call_function(
        "div", micros_between(created_at, delivered_at), F.lit(MICROS_PER_MINUTE)
    )
    group_columns = ["city", "shipping_method"]
    durations = orders.where(
        (F.col("status") == rules.DELIVERED) & has_valid_delivery
    ).select(*group_columns, minutes.alias("minutes"))
    return exact_summary_stats(durations, group_columns, "minutes", [50, 90]).select(
        *group_columns,
        F.col("n").alias("n_orders"),
        *[F.col(stat).alias(f"{stat}_minutes") for stat in ("mean", "p50", "p90")],
    )


def payment_discount_grid(
    orders: DataFrame, payment_bin_width: int = 50_000, discount_bin_width: int = 10_000
) -> DataFrame:
    """Build a 2D histogram of payment and discount that can be plotted at any order volume."""
    return (
        orders.dropna(subset=["total_payment", "total_discount"])
        .groupBy(
            floor_to(F.col("total_payment"), payment_bin_width).alias("payment_from"),
            floor_to(F.col("total_discount"), discount_bin_width).alias(
                "discount_from"
            ),
        )
        .agg(F.count("*").alias("n_orders"))
    )


def payment_discount_fit(orders: DataFrame) -> DataFrame:
    """Fit a least-squares regression of discount on payment per year and report the correlation."""
    x, y = "total_payment", "total_discount"
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        orders.dropna(subset=[x, y, "date_key"])
        .groupBy(F.year("date_key").alias("order_year"))
        .agg(
            F.count("*").alias("n_orders"),
            F.when(x_varies, F.regr_slope(y, x)).alias("slope"),
            F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
            F.when(x_varies & y_varies, correlation).alias("correlation"),
        )
    )
