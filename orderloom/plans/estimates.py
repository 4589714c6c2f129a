"""Sampling, approximate aggregations with bounded error, and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.times import local_time
from orderloom.jobs.lines import filter_valid_lines
from orderloom.models.cancellation import CancellationModel, is_canceled
from orderloom.models.forecast import backtest
from orderloom.models.prices import PriceModel, parse_order_time
from orderloom.models.segments import segment_customers
from orderloom.operators.ranking import sample_rows
from orderloom.operators.statistics import summary_stats
from orderloom.reports import customers
from orderloom.rules import ORDER_AMOUNT_COLUMNS, ORDER_KEY
from orderloom.sources.parquet import load_table

# Models are trained on data before this date and evaluated on the rest.
HELD_OUT_FROM = date(2023, 1, 1)


def sample_orders(
    spark: SparkSession, data_dir: str, n: int = 2, seed: int = 0
) -> DataFrame:
    """Sample ``n`` random orders for inspection or merge testing, reproducibly for a given seed."""
    return sample_rows(
        load_table(spark, data_dir, "purchase_orders"), n, ORDER_KEY, seed
    )


def order_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the four order amount columns in one pass; only the quartiles are approximate."""
    return summary_stats(
        load_table(spark, data_dir, "purchase_orders"), ORDER_AMOUNT_COLUMNS
    )


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer counts by city and year, by city, and overall."""
    return customers.distinct_customers(load_table(spark, data_dir, "purchase_orders"))


def frequent_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer names on more than 0.2% of orders, such as resellers, using a small sketch."""
    return customers.frequent_customers(load_table(spark, data_dir, "purchase_orders"))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cancellation risk for orders from 2023 onward with a model trained on earlier orders.

    ``canceled`` holds the actual outcome for model evaluation.
    """
    orders = load_table(spark, data_dir, "purchase_orders")
    is_training = F.col("created_at") < local_time(HELD_OUT_FROM)
    model = CancellationModel.fit(orders.where(is_training))
    scored = model.score(orders.where(~is_training))
    return scored.select(ORDER_KEY, is_canceled().alias("canceled"), "risk")


def learned_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for every valid order line outside the training set.

    The model is trained on priced lines before 2023. Later lines keep their actual price alongside
    the prediction, so the model's accuracy can be compared with that of the constant default.
    """
    lines = filter_valid_lines(load_table(spark, data_dir, "order_lines"))
    is_training = F.col("unit_price").isNotNull() & (
        parse_order_time() < local_time(HELD_OUT_FROM)
    )
    predictions = PriceModel.fit(lines.where(is_training)).predict(
        lines.where(~is_training.eqNullSafe(True))
    )
    return predictions.select(
        "order_item_id", "order_number", "seller_sku", "unit_price", "predicted_price"
    )


def monthly_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly orders per city for January to August 2023, using only earlier data.

    Actual counts and the 2022 counts are included for comparison.
    """
    return backtest(
        load_table(spark, data_dir, "purchase_orders"), HELD_OUT_FROM, months=8
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency, spend and segment, from 0 (lowest spend) to 4."""
    return segment_customers(load_table(spark, data_dir, "purchase_orders"))
