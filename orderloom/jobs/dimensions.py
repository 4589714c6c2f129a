"""Build and maintain the order and customer dimensions."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.logic import sum_or_zero
from orderloom.functions.text import null_if_empty
from orderloom.jobs.feed import pending_batches
from orderloom.operators import scd
from orderloom.operators.mutations import ChangeSet
from orderloom.operators.ranking import get_top_n_per_group
from orderloom.rules import (
    CHANGE_SORT_COLUMNS,
    CUSTOMER_KEY,
    DIMENSION_START,
    ORDER_KEY,
    TRACKED_COLUMNS,
)
from orderloom.session import run_concurrently
from orderloom.sources.files import HadoopFolder
from orderloom.sources.versioned import VersionedTable

ADDRESS_COLUMNS = ("street", "ward", "district", "city")

_PUBLISHED_TABLES = ("current", "history")


def build_initial_history(orders: DataFrame) -> DataFrame:
    """Build the SCD Type 2 initial load, with every order current from ``DIMENSION_START``."""
    return scd.scd2_init(orders, DIMENSION_START)


def extend_history(history: DataFrame, changes: DataFrame) -> ChangeSet:
    """Apply status, refund status and city changes to the SCD Type 2 order history."""
    return scd.scd2_apply(
        history, changes, [ORDER_KEY], TRACKED_COLUMNS, CHANGE_SORT_COLUMNS
    )


def build_status_dimension(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 3 dimension of each order's status, previous status and change time."""
    return scd.scd3_apply(
        orders.select(ORDER_KEY, "status", "updated_at"),
        changes.withColumnRenamed("changed_at", "updated_at"),
        [ORDER_KEY],
        ["status"],
        ["updated_at", "change_id"],
    )


def publish_dimension(
    dimension: VersionedTable, folder: str, version: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write ``current`` and ``history`` under a folder, both from one version of the dimension.

    If an interrupted run wrote only one, write the other. Raise ``FileExistsError`` if both exist.
    """
    spark = dimension.spark
    target = HadoopFolder(dimension.spark, folder)
    tables = dict(zip(_PUBLISHED_TABLES, scd.scd2_split(dimension.read(version))))
    if all(map(target.has, tables)):
        raise FileExistsError(f"a dimension is published at {folder} already")
    jobs = [
        partial(target.publish_folder, name, df.write.parquet)
        for name, df in tables.items()
    ]
    current_path, history_path = run_concurrently(spark, jobs)
    reader = spark.read.schema(tables["history"].schema)
    return reader.parquet(current_path), reader.parquet(history_path)


def load_dimension(
    orders: VersionedTable, folder: str, version: int = 0
) -> VersionedTable:
    """Create the ``dimension`` table from one version of the orders and publish it.

    Rerunning resumes an interrupted load. Rerunning a completed load fails, since overwriting
    the dimension would lose its history.
    """
    dimension = VersionedTable(orders.spark, f"{folder}/dimension")
    if dimension.version_count() != 1:
        dimension.create(
            build_initial_history(orders.read(version)), partition_by=scd.IS_CURRENT
        )
    publish_dimension(dimension, folder, version=0)
    return dimension


class BatchedHistory:
    """Incrementally maintained SCD Type 2 order history, with one table version per batch.

    ``dimension`` is partitioned by its current flag, so a batch neither reads nor rewrites closed
    rows. Late-arriving changes that cannot be applied are appended to ``late_changes``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.dimension = VersionedTable(spark, f"{folder}/dimension")
        self.late_changes = VersionedTable(spark, f"{folder}/late_changes")

    def start(self, orders: DataFrame) -> None:
        """Run the initial load if the dimension does not exist yet."""
        if not self.dimension.exists():
            self.dimension.create(
                build_initial_history(orders), partition_by=scd.IS_CURRENT
            )

    def catch_up(self, changes: DataFrame) -> None:
        """Apply all batches after the last committed one."""
        for batch_no, batch in pending_batches(self.dimension, changes):
            apply_batch = partial(extend_history, changes=batch)
            # Publish the dimension last, so an interrupted run retries the whole batch.
            staged, _ = run_concurrently(
                changes.sparkSession,
                [
                    partial(
                        self.dimension.stage_change,
                        apply_batch,
                        partition=1,
                        batch=batch_no,
                    ),
                    partial(self._set_late_aside, batch, batch_no),
                ],
            )
            self.dimension.publish(staged)

    def _set_late_aside(self, batch: DataFrame, batch_no: int) -> None:
        if not self.late_changes.has_batch(batch_no):
            current = self.dimension.read(partition=1)
            late_changes = scd.scd2_late_changes(
                current, batch, [ORDER_KEY], "changed_at"
            )
            self.late_changes.append(late_changes, batch=batch_no)


def filter_customer_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null customer key and creation time."""
    return orders.where(
        F.col(CUSTOMER_KEY).isNotNull() & F.col("created_at").isNotNull()
    )


def build_customer_dimension(orders: DataFrame) -> DataFrame:
    """Build one row per customer with the latest name, email and city, previous city, and totals.

    Orders are pre-aggregated by customer and city before ranking to avoid skew: a reseller's
    orders are never all shuffled to one task.
    """
    sort_columns = ["created_at", ORDER_KEY]

    def latest_non_empty(column: str) -> Column:
        return F.max(
            F.when(F.col(column) != "", F.struct(*sort_columns, column))
        ).alias(column)

    by_city = (
        filter_customer_orders(orders)
        .groupBy(CUSTOMER_KEY, null_if_empty(F.col("city")).alias("city"))
        .agg(
            latest_non_empty("customer_name"),
            latest_non_empty("email"),
            F.min("created_at").alias("first_order_at"),
            F.max(F.struct(*sort_columns)).alias("last_order"),
            F.count("*").alias("n_orders"),
            sum_or_zero("total_payment").alias("total"),
        )
    )
    has_city = F.col("city").isNotNull()
    customers = by_city.groupBy(CUSTOMER_KEY).agg(
        F.max("customer_name")["customer_name"].alias("customer_name"),
        F.max("email")["email"].alias("email"),
        F.max_by("city", F.when(has_city, F.col("last_order"))).alias("city"),
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order.created_at").alias("last_order_at"),
        F.sum("n_orders").alias("n_orders"),
        F.sum("total").alias("total"),
    )
    recent_cities = get_top_n_per_group(
        by_city.where(has_city), [CUSTOMER_KEY], [F.desc("last_order")], 2
    )
    previous_cities = recent_cities.where(F.col("place") == 2).select(
        CUSTOMER_KEY, F.col("city").alias("previous_city")
    )
    return customers.join(previous_cities, CUSTOMER_KEY, "left").select(
        CUSTOMER_KEY,
        "customer_name",
        "email",
        "city",
        "previous_city",
        "first_order_at",
        "last_order_at",
        "n_orders",
        "total",
    )


def build_address_history(orders: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 shipping address history, with order counts per period."""
    periods = scd.scd2_build(
        orders, [CUSTOMER_KEY], ADDRESS_COLUMNS, ["created_at", ORDER_KEY]
    )
    return periods.select(
        CUSTOMER_KEY,
        *ADDRESS_COLUMNS,
        F.col("n_changes").alias("n_orders"),
        *scd.PERIOD_COLUMNS,
    )
