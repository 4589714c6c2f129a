"""Forecast monthly orders per city as level * growth * seasonality.

Most cities have too few orders to estimate their own trend or seasonality. Both are therefore
pooled across all cities, and each city's estimates are shrunk toward the pooled values according to
its order volume. All months contribute, with weights that decay exponentially with age.
"""

from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.logic import sum_or_zero
from orderloom.functions.times import month_index
from orderloom.sources.workspace import materialize

# Half-life of the exponential decay used to weight past months.
HALF_LIFE_MONTHS = 12

# Gaps up to this length count as months with zero orders. Longer gaps are excluded, as they are
# assumed to come from a pause in trading or a mistyped date.
MAX_GAP_MONTHS = 12

# Order count at which a city's own estimate and the pooled estimate get equal weight.
SMOOTHING_PRIOR_ORDERS = 500

# Equivalent prior strength for a calendar month's deviation from the yearly average.
SEASON_PRIOR_ORDERS = 15


def count_monthly_orders(orders: DataFrame, start: date) -> DataFrame:
    """Return ``n_orders`` per city and ``month`` offset from ``start`` (-1 is the prior month)."""
    month = month_index(F.col("date_key")) - month_index(F.lit(start))
    return (
        orders.where(F.col("city").isNotNull() & F.col("date_key").isNotNull())
        .groupBy("city", month.alias("month"))
        .agg(F.count("*").alias("n_orders"))
    )


def forecast_orders(history: DataFrame, months: int) -> DataFrame:
    """Return a ``forecast`` per city and ``month``, starting at 0, from earlier monthly counts."""
    month = F.col("month")
    totals = dict(history.groupBy("month").agg(F.sum("n_orders")).collect())
    active_months = _get_active_months(totals)
    total_forecasts = _forecast_total_orders(
        {m: totals.get(m, 0) for m in active_months}, months
    )

    def weighted_city_orders(period: list[int]) -> Column:
        return sum_or_zero(
            F.when(month.isin(period), _decay_weight(month) * F.col("n_orders"))
        )

    def weighted_total_orders(period: list[int]) -> float:
        return sum(_decay_weight(m) * totals.get(m, 0) for m in period)

    share = weighted_city_orders(active_months) / (
        weighted_total_orders(active_months) or 1
    )

    def city_lift(period: list[int]) -> Column:
        """Return the smoothed ratio of a city's orders in ``period`` to its expected orders."""
        return (weighted_city_orders(period) + SMOOTHING_PRIOR_ORDERS) / (
            share * weighted_total_orders(period) + SMOOTHING_PRIOR_ORDERS
        )

    level = share * city_lift(active_months[-12:])
    forecasts = [
        F.round(
            level
            * city_lift([m for m in active_months if m % 12 == step % 12])
            * expected,
            6,
        )
        for step, expected in enumerate(total_forecasts)
    ]
    per_city = history.groupBy("city").agg(F.array(*forecasts).alias("forecasts"))
    return per_city.select("city", F.posexplode("forecasts").alias("month", "forecast"))


def _decay_weight(month: int | Column) -> float | Column:
    return 2.0 ** (month / HALF_LIFE_MONTHS)


def _get_active_months(totals: Mapping[int, int]) -> list[int]:
    """Return the sorted months with orders, filling subsequent gaps of up to ``MAX_GAP_MONTHS``."""
    months_with_orders = sorted(totals)
    return [
        month
        for start, end in zip(months_with_orders, [*months_with_orders[1:], 0])
        for month in range(
            start, end if end - start <= MAX_GAP_MONTHS + 1 else start + 1
        )
    ]


def _forecast_total_orders(totals: Mapping[int, int], months: int) -> list[float]:
    """Forecast total orders across all cities from historical monthly totals."""

    def weighted_sum(get_value: Callable[[int], float], period: Iterable[int]) -> float:
        return sum(_decay_weight(month) * get_value(month) for month in period)

    def smoothed_ratio(
        get_expected: Callable[[int], float], period: list[int]
    ) -> float:
        actual = weighted_sum(totals.get, period)
        return (actual + SEASON_PRIOR_ORDERS) / (
            weighted_sum(get_expected, period) + SEASON_PRIOR_ORDERS
        )

    yoy_months = [month for month in totals if month - 12 in totals]
    yoy_growth = smoothed_ratio(lambda month: totals[month - 12], yoy_months)
    # Don't extrapolate growth backward beyond the months used to estimate it.
    trend_start = min(yoy_months, default=0) - 12

    def growth_factor(month: int) -> float:
        return yoy_growth ** (max(month, trend_start) / 12)

    level = weighted_sum(totals.get, totals) / (
        weighted_sum(growth_factor, totals) or 1
    )

    def seasonal_factor(month: int) -> float:
        return smoothed_ratio(
            lambda m: level * growth_factor(m),
            [m for m in totals if m % 12 == month % 12],
        )

    return [
        level * growth_factor(month) * seasonal_factor(month) for month in range(months)
    ]


def backtest(orders: DataFrame, start: date, months: int) -> DataFrame:
    """Forecast from ``start`` using only earlier orders, and join actual and prior-year counts."""
    counts = materialize(count_monthly_orders(orders, start), "monthly-orders")
    month = F.col("month")
    actual = counts.withColumnRenamed("n_orders", "actual")
    last_year = counts.withColumnRenamed("n_orders", "last_year").withColumn(
        "month", month + 12
    )
    return (
        forecast_orders(counts.where(month < 0), months)
        .join(actual, ["city", "month"], "left")
        .join(last_year, ["city", "month"], "left")
        .fillna(0, ["actual", "last_year"])
        .withColumn("month_start", F.add_months(F.lit(start.replace(day=1)), month))
        .select("city", "month_start", "actual", "last_year", "forecast")
    )
