"""Order lifecycle reports: status history, transitions and daily backlog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import MICROS_PER_HOUR, micros_between
from orderloom.operators.periods import compute_daily_balance
from orderloom.operators.scd import EFFECTIVE_TS, EXPIRY_TS, IS_CURRENT, scd2_build
from orderloom.rules import CHANGE_SORT_COLUMNS, ORDER_KEY


def build_status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per order, collapsing consecutive rows with the same status."""
    return scd2_build(changes, [ORDER_KEY], ["status"], CHANGE_SORT_COLUMNS)


def status_transitions(changes: DataFrame) -> DataFrame:
    """Count transitions between statuses and summarize the time spent in the source status."""
    hours_in_status = (
        micros_between(F.col(EFFECTIVE_TS), F.col(EXPIRY_TS)) / MICROS_PER_HOUR
    )
    return (
        build_status_history(changes)
        .where(F.col(IS_CURRENT) == 0)
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("next_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("n_transitions"),
            F.count_distinct(ORDER_KEY).alias("n_orders"),
            F.avg(hours_in_status).alias("mean_hours"),
            F.max(hours_in_status).alias("max_hours"),
        )
    )


def daily_status_backlog(history: DataFrame) -> DataFrame:
    """Return the order count and total payment per status at the start of each day."""
    return compute_daily_balance(
        history, ["status"], "total_payment"
    ).withColumnsRenamed({"day": "backlog_date", "n_rows": "n_orders"})
