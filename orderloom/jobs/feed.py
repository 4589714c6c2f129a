"""Apply the order change feed (CDC) to the order table, in one pass or incrementally."""

from collections.abc import Iterator
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.logic import true_condition_names
from orderloom.functions.times import local_time
from orderloom.operators.mutations import ChangeSet
from orderloom.operators.scd import scd1_apply
from orderloom.rules import CHANGED_COLUMNS, ORDER_KEY
from orderloom.sources.history import Commit, TableHistory
from orderloom.sources.upserts import UpsertTable

# Added to incrementally updated tables to break ties between changes with the same timestamp.
LAST_CHANGE_COLUMN = "last_change_id"


def apply_changes(
    orders: DataFrame, changes: DataFrame, mostly_matched: bool = False
) -> ChangeSet:
    """Overwrite each order with its latest change, if newer than the stored row (SCD Type 1)."""
    feed = changes.withColumnsRenamed(
        {"changed_at": "updated_at", "change_id": LAST_CHANGE_COLUMN}
    )
    return scd1_apply(
        orders, feed, [ORDER_KEY], ["updated_at", LAST_CHANGE_COLUMN], mostly_matched
    )


def audit_feed(
    orders: DataFrame, changes: DataFrame, extract: DataFrame, at: datetime | str
) -> DataFrame:
    """Reconcile the replayed feed with a full extract as of ``at`` and return mismatched orders.

    The ``verdict`` is ``late`` if changes that arrived after the extract explain the difference.
    Otherwise it names the insert, delete or update missing from the feed.
    """
    columns = [ORDER_KEY, *CHANGED_COLUMNS]
    extract_time = local_time(at)
    prior_changes = changes.where(F.col("changed_at") <= extract_time)
    stored = orders.select(*columns, "updated_at")
    snapshots = {
        "complete": apply_changes(stored, prior_changes).result(),
        "live": apply_changes(
            stored, prior_changes.where(F.col("received_at") <= extract_time)
        ).result(),
        "extract": extract,
    }
    # A single aggregation replaces two full outer joins and also deduplicates the extract.
    state = F.struct(*CHANGED_COLUMNS)
    projections = [
        df.select(ORDER_KEY, state.alias(name)) for name, df in snapshots.items()
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), projections
    )
    states = unioned.groupBy(ORDER_KEY).agg(
        *[F.max(name).alias(name) for name in snapshots]
    )

    complete, live, extracted = map(F.col, snapshots)
    diff_columns = true_condition_names(
        {c: ~complete[c].eqNullSafe(extracted[c]) for c in CHANGED_COLUMNS}
    )
    verdict = (
        F.when(complete.eqNullSafe(extracted), "late")
        .when(complete.isNull(), "unreported_insert")
        .when(extracted.isNull(), "unreported_delete")
        .otherwise("unreported_update")
    )
    return states.where(
        ~(complete.eqNullSafe(extracted) & live.eqNullSafe(extracted))
    ).select(
        ORDER_KEY,
        verdict.alias("verdict"),
        F.when(complete != extracted, F.array_join(diff_columns, ",")).alias(
            "differing_columns"
        ),
        complete["total_payment"].alias("feed_total"),
        extracted["total_payment"].alias("extract_total"),
    )


def pending_batches(
    table: TableHistory, changes: DataFrame
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the batch number and changes of each uncommitted batch, in ascending order."""
    for (batch_no,) in sorted(changes.select("batch_no").distinct().collect()):
        if not table.has_batch(batch_no):
            yield batch_no, changes.where(F.col("batch_no") == batch_no)


class CdcOrderTable(UpsertTable):
    """An order table maintained from the change feed, with one version per batch.

    It starts as a copy of the Parquet table at ``initial_orders``, range-partitioned by key. A batch
    reads and writes only the orders that it changes, and the result doesn't depend on how the
    changes are split into batches.
    """

    def __init__(self, spark: SparkSession, path: str, initial_orders: str):
        super().__init__(spark, path, [ORDER_KEY])
        if not self.exists():
            self.versions.create(
                spark.read.parquet(initial_orders).repartitionByRange(ORDER_KEY)
            )

    def stage_batch(self, changes: DataFrame, batch: int) -> Commit:
        """Stage one batch's upserts; ``versions.publish`` makes them visible."""
        orders = self.fetch(changes, exact=False)
        if LAST_CHANGE_COLUMN not in orders.columns:
            orders = orders.withColumn(LAST_CHANGE_COLUMN, F.lit(None).cast("long"))
        change_set = apply_changes(orders, changes, mostly_matched=True)
        return self.stage_upsert(change_set.written(), batch)

    def catch_up(self, changes: DataFrame) -> None:
        """Commit each batch of the feed exactly once, even across interruptions and reruns."""
        for batch_no, batch in pending_batches(self.versions, changes):
            self.versions.publish(self.stage_batch(batch, batch_no))
