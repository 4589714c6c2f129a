"""Generate the ten standard reports from a raw export in one run."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.jobs.orders import build_orders
from orderloom.operators.statistics import count_by
from orderloom.reports import standard
from orderloom.rules import DELIVERY_YEARS
from orderloom.session import run_concurrently
from orderloom.sources.parquet import store
from orderloom.sources.views import sql_view_scan

LINES_VIEW = "raw_order_lines"
ORDERS_VIEW = "built_orders"

REPORTS = {
    "reason": standard.orders_by_cancellation_reason,
    "customer": standard.top_customers,
    "city": standard.revenue_by_city,
    "year": standard.orders_by_year,
    "hour": standard.orders_by_hour,
    "payment": standard.top_payment_methods,
    "scatter": standard.payment_vs_discount,
    "refund": standard.orders_by_refund_initiator,
    "month_plus_year": standard.orders_by_month_year_sum,
    "delivery_month": standard.monthly_deliveries_by_year,
}


def write_report_pack(raw: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write ``orders`` and one table per report under a folder, and return the stored reports.

    The orders are built once and written as Parquet, so each report reads only the columns it needs.
    Raw lines and orders remain registered as the views ``raw_order_lines`` and ``built_orders``.
    """
    built_orders = build_orders(sql_view_scan(raw, LINES_VIEW))
    orders = sql_view_scan(store(built_orders, f"{folder}/orders"), ORDERS_VIEW)
    writes = [
        partial(store, report(orders), f"{folder}/reports/{name}")
        for name, report in REPORTS.items()
    ]
    return dict(zip(REPORTS, run_concurrently(raw.sparkSession, writes)))


def build_report_overview(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union all reports into one table of ``report``, ``label``, ``number`` of orders and ``total``."""
    point = F.concat_ws(",", "total_payment", "total_discount")
    counts = {
        **reports,
        "scatter": count_by(reports["scatter"], point.alias("point"), "number"),
        "delivery_month": _unpivot_months(reports["delivery_month"]),
    }
    return reduce(
        DataFrame.union, [_normalise_report(name, df) for name, df in counts.items()]
    )


def _unpivot_months(deliveries: DataFrame) -> DataFrame:
    months = [
        F.struct(
            F.format_string(f"{year}-%02d", "month").alias("label"),
            F.col(f"sum_order_{year}").alias("number"),
        )
        for year in DELIVERY_YEARS
    ]
    return deliveries.select(F.inline(F.array(*months))).where(F.col("number") > 0)


def _normalise_report(name: str, df: DataFrame) -> DataFrame:
    """Conform a report with a label, a count and an optional sum to the overview schema."""
    label_col, count_col, *total_cols = df.columns
    return df.select(
        F.lit(name).alias("report"),
        F.col(label_col).cast("string").alias("label"),
        F.col(count_col).alias("number"),
        (F.col(*total_cols) if total_cols else F.lit(None)).cast("long").alias("total"),
    )
