"""Streaming jobs that consume the order change data capture (CDC) feed.

The feed contains duplicates and some events arrive years late, so these jobs cannot expire their
state. State lives in Spark's state store or in upsert tables. In both cases a micro-batch reads and
writes only the state for its own keys.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.logic import sum_or_zero
from orderloom.functions.times import hour_start, local_time, micros_between
from orderloom.jobs.feed import CdcOrderTable
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import get_latest_per_key
from orderloom.operators.scd import (
    EFFECTIVE_TS,
    EXPIRY_TS,
    IS_CURRENT,
    PERIOD_COLUMNS,
    filter_valid_changes,
)
from orderloom.operators.timeline import Timeline, lag_value
from orderloom.reports.lifecycle import build_status_history
from orderloom.rules import CANCELED, CHANGE_SORT_COLUMNS, OPEN_STATUSES, ORDER_KEY
from orderloom.schemas import ORDER_CHANGES
from orderloom.sources.upserts import UpsertTable
from orderloom.sources.versioned import VersionedTable
from orderloom.sources.views import cached_scan
from orderloom.streaming.runner import ROCKSDB_STATE_SETTINGS, StreamJob

LATE_AFTER = timedelta(hours=24)
STALLED_AFTER = timedelta(hours=72)


def _select_valid_changes(stream_df: DataFrame, *value_cols: str) -> DataFrame:
    return filter_valid_changes(stream_df, [ORDER_KEY], "changed_at").select(
        ORDER_KEY, *CHANGE_SORT_COLUMNS, *value_cols
    )


def _compact_partitions(cached_df: DataFrame) -> DataFrame:
    """Rebalance to avoid small files, since a cached DataFrame retains all its shuffle partitions."""
    return cached_df.hint("rebalance")


def _to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01, a numeric key usable for file skipping."""
    return micros_between(local_time("0001-01-01"), timestamp)


class CityRevenueJob(StreamJob):
    """Maintains order counts, cancellation counts and payment totals per city in ``report``.

    Only the latest change to each order counts. A newer change retracts the order's previous
    contribution and adds the new one, so the report never needs a full recompute.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.report = UpsertTable(spark, f"{folder}/report", ["city"])
        self.orders = self.last_table = UpsertTable(
            spark, f"{folder}/latest_changes", [ORDER_KEY]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _select_valid_changes(stream_df, "city", "status", "total_payment")

    def commit_batch(self, batch_df: DataFrame, batch: int) -> None:
        latest_df = get_latest_per_key(batch_df, [ORDER_KEY], CHANGE_SORT_COLUMNS)
        existing_df = self.orders.fetch(batch_df).select(
            ORDER_KEY, F.struct("*").alias("old")
        )
        old = F.col("old")
        # Nulls sort first, so a change always compares as newer when the order has no existing row.
        is_newer = F.struct(*CHANGE_SORT_COLUMNS) > F.struct(
            *[old[c].alias(c) for c in CHANGE_SORT_COLUMNS]
        )
        with cached_scan(
            lookup_join(latest_df, existing_df, [ORDER_KEY]).where(is_newer)
        ) as updates_df:
            # Commit the report first: the orders upsert overwrites the values needed for retractions.
            if not self.report.has_batch(batch):
                retractions_df = self._contribution(
                    updates_df.where(old.isNotNull()).select("old.*"), -1
                )
                deltas_df = self._contribution(updates_df, 1).union(retractions_df)
                by_city = (
                    self.report.fetch(deltas_df).unionByName(deltas_df).groupBy("city")
                )
                sums = [sum_or_zero(name).alias(name) for name in deltas_df.columns[1:]]
                self.report.upsert(
                    by_city.agg(*sums), batch, gone=F.col("n_orders") == 0
                )
            self.orders.upsert(_compact_partitions(updates_df.drop("old")), batch)

    def read(self) -> DataFrame:
        schema = "city string, n_orders long, n_canceled long, total long"
        return self.report.read_or_empty(self._no_rows(schema))

    @staticmethod
    def _contribution(orders_df: DataFrame, sign: int) -> DataFrame:
        return orders_df.select(
            "city",
            F.lit(sign).alias("n_orders"),
            F.when(F.col("status") == CANCELED, sign).alias("n_canceled"),
            (sign * F.col("total_payment")).alias("total"),
        )


class HourlyChangesJob(StreamJob):
    """Maintains change metrics per hour and status in ``figures``, deduplicated by ``change_id``.

    Deduplication and aggregation state live in Spark's state store; only updated hours are written.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = ["hour_start", "status"]
        self.figures = self.last_table = UpsertTable(spark, f"{folder}/figures", keys)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        changed_at = F.col("changed_at")
        events_df = stream_df.where(changed_at.isNotNull()).select(
            "change_id",
            hour_start(changed_at).alias("hour_start"),
            "status",
            (F.col("received_at") - changed_at > F.lit(LATE_AFTER)).alias("is_late"),
            "total_payment",
        )
        by_hour_and_status = events_df.dropDuplicates(["change_id"]).groupBy(
            *self.figures.keys
        )
        return by_hour_and_status.agg(
            F.count("*").alias("n_changes"),
            F.count_if("is_late").alias("n_late"),
            sum_or_zero("total_payment").alias("total"),
        )

    def commit_batch(self, batch_df: DataFrame, batch: int) -> None:
        # The output is tiny (one row per updated hour and status), so avoid a file per state partition.
        self.figures.upsert(batch_df.repartition(1), batch)

    def read(self) -> DataFrame:
        return self.figures.read_or_empty(self.prepare(self._no_rows(ORDER_CHANGES)))


class OrderUpsertJob(StreamJob):
    """Merges changes into ``orders``, which is initialized from the Parquet table at ``initial_orders``."""

    def __init__(self, spark: SparkSession, folder: str, initial_orders: str):
        super().__init__(spark, folder)
        self.orders = self.last_table = CdcOrderTable(
            spark, f"{folder}/orders", initial_orders
        )

    def commit_batch(self, batch_df: DataFrame, batch: int) -> None:
        self.orders.versions.publish(self.orders.stage_batch(batch_df, batch))

    def read(self) -> DataFrame:
        return self.orders.read()


class _ChangeLogJob(StreamJob):
    """Base class for jobs that persist every change to ``log``.

    Changes that repeat the previous status must be retained too: a late-arriving change may fall
    between the two, making the repeat the start of a new status period.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = UpsertTable(spark, f"{folder}/change_log", [ORDER_KEY, "change_id"])

    def _remember(self, batch_df: DataFrame, batch: int) -> None:
        if not self.log.has_batch(batch):
            self.log.upsert(batch_df, batch)


class StatusHistoryJob(_ChangeLogJob):
    """Maintains ``history`` as an SCD Type 2 table with one row per order and status period.

    Each order's periods are recomputed from its earliest new change and replaced atomically, so
    late-arriving changes correct the history and every version has one current row per order.
    """

    _SCHEMA = f"""{ORDER_KEY} string, status string, {IS_CURRENT} int, {EFFECTIVE_TS} timestamp_ntz,
        {EXPIRY_TS} timestamp_ntz"""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = [ORDER_KEY, EFFECTIVE_TS]
        self.history = self.last_table = UpsertTable(spark, f"{folder}/history", keys)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _select_valid_changes(stream_df, "status")

    def commit_batch(self, batch_df: DataFrame, batch: int) -> None:
        self._remember(batch_df, batch)
        if not self.history.exists():
            self.history.upsert(self._periods(batch_df), batch)
            return

        cutoff_df = batch_df.groupBy(ORDER_KEY).agg(F.min("changed_at").alias("since"))
        since = F.col("since")
        changed_at = F.col("changed_at")
        existing_df = lookup_join(self.history.fetch(batch_df), cutoff_df, [ORDER_KEY])
        stale_df = existing_df.where(F.col(EXPIRY_TS) >= since)
        # The period in effect at the cutoff summarizes all earlier changes, so they need no replay.
        seed_df = stale_df.withColumnRenamed(EFFECTIVE_TS, "changed_at").where(
            changed_at < since
        )
        log_df = lookup_join(
            self.log.fetch(batch_df),
            cutoff_df,
            [ORDER_KEY],
            "left_semi",
            changed_at >= since,
        )
        replay_df = log_df.unionByName(
            seed_df.select(ORDER_KEY, changed_at, "status"), True
        )
        with cached_scan(replay_df), cached_scan(
            self._periods(replay_df)
        ) as periods_df:
            keys = self.history.keys
            deleted_df = stale_df.select(keys).join(periods_df, keys, "left_anti")
            updates_df = _compact_partitions(
                periods_df.unionByName(deleted_df, allowMissingColumns=True)
            )
            self.history.upsert(updates_df, batch, gone=F.col(IS_CURRENT).isNull())

    def read(self) -> DataFrame:
        return self.history.read_or_empty(self._no_rows(self._SCHEMA))

    @staticmethod
    def _periods(changes: DataFrame) -> DataFrame:
        return build_status_history(changes).select(
            ORDER_KEY, "status", *PERIOD_COLUMNS
        )


class StalledOrdersJob(_ChangeLogJob):
    """Maintains ``stalled``, the open orders whose status hasn't changed for more than three days.

    The current time is the feed's maximum event time, never the wall clock, and is stored in ``clock``.
    ``deadlines`` records when each open order must be re-evaluated, so an order is marked as stalled
    when its deadline passes, even if it receives no further changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.deadlines = UpsertTable(
            spark, f"{folder}/deadlines", ["deadline", ORDER_KEY]
        )
        self.stalled = UpsertTable(spark, f"{folder}/stalled", [ORDER_KEY])
        self.clock = self.last_table = VersionedTable(spark, f"{folder}/clock")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _select_valid_changes(stream_df, "status", "total_payment")

    def commit_batch(self, batch_df: DataFrame, batch: int) -> None:
        self._remember(batch_df, batch)
        previous_time = self.clock.read().first().now if self.clock.exists() else 0
        current_time = max(
            previous_time, batch_df.agg(_to_micros(F.max("changed_at"))).first()[0] or 0
        )
        changes_df = batch_df
        if self.clock.exists():
            due_df = self.deadlines.fetch_range(previous_time, current_time)
            changes_df = self.log.fetch(
                batch_df.select(ORDER_KEY).union(due_df.select(ORDER_KEY))
            )

        deadline = _to_micros(F.col("since_ts")) + STALLED_AFTER // timedelta(
            microseconds=1
        )
        is_open = F.col("status").isin(*OPEN_STATUSES).eqNullSafe(True)
        with cached_scan(changes_df), cached_scan(
            self._standing(changes_df)
        ) as order_state_df:
            if not self.deadlines.has_batch(batch):
                pending_df = order_state_df.where(is_open & (deadline >= current_time))
                pending_df = pending_df.select(deadline.alias("deadline"), ORDER_KEY)
                self.deadlines.upsert(_compact_partitions(pending_df), batch)
            if not self.stalled.has_batch(batch):
                is_not_stalled = ~is_open | (deadline >= current_time)
                self.stalled.upsert(
                    _compact_partitions(order_state_df), batch, gone=is_not_stalled
                )
        self.clock.overwrite(
            self.spark.range(current_time, current_time + 1, 1, 1).toDF("now"),
            batch=batch,
        )

    def read(self) -> DataFrame:
        schema = f"{ORDER_KEY} string, status string, since_ts timestamp_ntz, total_payment long"
        return self.stalled.read_or_empty(self._no_rows(schema))

    @staticmethod
    def _standing(changes: DataFrame) -> DataFrame:
        """Return each order's latest status and payment, and the time it entered that status."""
        status = F.struct("status")
        changed_at = F.col("changed_at")
        timeline = Timeline.of(changes, [ORDER_KEY], ["changed_at"]).break_ties(
            "change_id"
        )
        return timeline.scan(before=lag_value(status)).per_key(
            F.max_by("status", changed_at).alias("status"),
            F.max(F.when(~status.eqNullSafe(F.col("before")), changed_at)).alias(
                "since_ts"
            ),
            F.max_by("total_payment", changed_at).alias("total_payment"),
        )
