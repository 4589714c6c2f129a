"""Maintenance operations on the order table. Pass any of them to ``VersionedTable.apply``."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import rules
from orderloom.functions.times import local_time
from orderloom.jobs.orders import derive_export_orders
from orderloom.operators.joins import lookup_join
from orderloom.operators.mutations import (
    ChangeSet,
    delete_where,
    assign_from_source,
    merge,
    merge_sync,
    merge_sync_views,
    update_where,
)
from orderloom.operators.scd import source_is_newer
from orderloom.rules import ORDER_KEY
from orderloom.session import run_concurrently
from orderloom.sources.versioned import VersionedTable
from orderloom.sources.views import Relation, resolve_relation
from orderloom.sources.workspace import materialize


def note_deliveries(orders: DataFrame) -> ChangeSet:
    """Set the success note on every delivered order."""
    is_delivered = F.col("status") == rules.DELIVERED
    return update_where(orders, is_delivered, {"note": F.lit(rules.DELIVERED_NOTE)})


def prune_orders(orders: DataFrame) -> ChangeSet:
    """Delete orders that are past retention or undelivered. A null alone doesn't trigger a delete."""
    is_expired = F.col("date_key") < F.lit(rules.ORDER_RETENTION_CUTOFF)
    return delete_where(orders, is_expired | (F.col("status") != rules.DELIVERED))


def synchronise(orders: Relation, extract: Relation) -> ChangeSet:
    """Sync the orders to match a full extract. Each is a DataFrame, a table or a view name."""
    return merge_sync(resolve_relation(orders), resolve_relation(extract), [ORDER_KEY])


def mark_refunds(orders: DataFrame, extract: DataFrame) -> ChangeSet:
    """Mark the extract's orders as not refunded, and insert a placeholder for each unmatched one."""
    return merge(
        orders,
        extract,
        [ORDER_KEY],
        on_match={"refund_status": F.lit(rules.NO_REFUND)},
        on_insert={"refund_status": F.lit(rules.REFUND_UNKNOWN)},
    )


def upsert_delivered(orders: DataFrame, extract: DataFrame) -> ChangeSet:
    """Insert new orders, and update an existing one only if the extract shows it as delivered."""
    assignments = assign_from_source(orders.columns)
    is_delivered = F.col("source.status") == rules.DELIVERED
    return merge(orders, extract, [ORDER_KEY], assignments, assignments, is_delivered)


def upsert_export(orders: DataFrame, raw_lines: DataFrame) -> ChangeSet:
    """Upsert an incremental export, never replacing newer data with older.

    An updated order keeps its surrogate key and any columns not present in exports.
    """
    incoming = derive_export_orders(raw_lines).drop("n_lines")
    return merge(
        orders,
        incoming,
        ["source_order_id"],
        on_match=assign_from_source(
            [column for column in incoming.columns if column != ORDER_KEY]
        ),
        on_insert=assign_from_source(incoming.columns),
        condition=source_is_newer(["updated_at"]),
        source_is_keyed=True,
        target_keys_repeat=True,
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return duplicated order numbers with their row count (``copies``) and ``survivor`` key.

    The survivor is the most recently updated row, with ties broken by the smallest key. The result
    is materialized so that Spark knows its size and can avoid shuffling the orders when it is small.
    """
    updated_at = F.col("updated_at")
    sort_key = F.struct(
        updated_at.isNull(), local_time(rules.OPEN_END) - updated_at, ORDER_KEY
    )
    order_counts = orders.groupBy("source_order_id").agg(
        F.count("*").alias("copies"), F.min(sort_key)[ORDER_KEY].alias("survivor")
    )
    return materialize(order_counts.where(F.col("copies") > 1), "double-loads")


def remove_double_loads(orders: DataFrame, found: DataFrame) -> ChangeSet:
    """Deduplicate the orders returned by ``find_duplicate_orders``, keeping only each survivor."""
    keys = ["source_order_id"]
    is_duplicate = F.col(ORDER_KEY) != F.col("survivor")
    rows = delete_where(lookup_join(orders, found, keys), is_duplicate).rows.drop(
        "copies", "survivor"
    )
    return ChangeSet(
        "DELETE",
        rows,
        lambda df: lookup_join(df, found, keys, "left_semi", is_duplicate),
    )


def maintain_tables(
    orders: DataFrame, extract: DataFrame, folder: str
) -> tuple[VersionedTable, VersionedTable]:
    """Store the orders as ``main`` and the extract as ``copy``, and run all maintenance on them.

    ``main`` is updated with delivery notes and with refund statuses based on ``copy``. ``copy`` is
    then synced to ``main``, through the views ``orders_main`` and ``orders_copy``, and pruned.
    """
    spark = orders.sparkSession
    main = VersionedTable(spark, f"{folder}/main")
    copy = VersionedTable(spark, f"{folder}/copy")

    def initialize_main() -> None:
        main.create(orders)
        main.apply(note_deliveries)

    def sync_from_main(df: DataFrame) -> ChangeSet:
        df.createOrReplaceTempView("orders_copy")
        main.read().createOrReplaceTempView("orders_main")
        return merge_sync_views(spark, "orders_copy", "orders_main", [ORDER_KEY])

    run_concurrently(spark, [initialize_main, lambda: copy.create(extract.distinct())])
    main.apply(partial(mark_refunds, extract=copy.read()))
    copy.apply(sync_from_main)
    copy.apply(prune_orders)
    return main, copy
