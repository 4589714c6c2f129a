"""Erase inactive customers' personal data (PII) while preserving all sales figures."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.logic import all_of
from orderloom.functions.times import local_time
from orderloom.operators.joins import lookup_join
from orderloom.operators.mutations import ChangeSet, update_where
from orderloom.rules import ACTIVE_SINCE, CUSTOMER_KEY, ORDER_KEY, PII_COLUMNS
from orderloom.session import run_concurrently
from orderloom.sources.versioned import VersionedTable
from orderloom.sources.workspace import materialize


def erase_inactive(
    tables: Sequence[VersionedTable], active_since: datetime | str = ACTIVE_SINCE
) -> list[str]:
    """Null out the PII of orders from ``find_inactive_orders`` so time travel cannot recover it.

    Erasure does not change which orders are inactive, so it is idempotent: a run interrupted between
    tables can be retried, and further runs commit nothing. Returns the paths that may still contain
    unerased rows (see ``VersionedTable.erase``). The erasure is complete only once none remain.
    """
    inactive = find_inactive_orders([table.read() for table in tables], active_since)
    erase_pii = partial(
        _nullify_personal_data, inactive=materialize(inactive, "inactive-orders")
    )
    unerased_paths = run_concurrently(
        tables[0].spark, [partial(table.erase, erase_pii) for table in tables]
    )
    return [path for paths in unerased_paths for path in paths]


def find_inactive_orders(
    tables: Sequence[DataFrame], active_since: datetime | str
) -> DataFrame:
    """Return the keys of orders that, across all tables, are old and have no active customer.

    A row is recent if it was created at or after ``active_since``, old if before, and neither if
    ``created_at`` is null. A customer with a recent row is active. An order is excluded if any of
    its rows is recent or belongs to an active customer.
    """
    is_recent = (F.col("created_at") >= local_time(active_since)).alias("recent")
    projections = [table.select(ORDER_KEY, CUSTOMER_KEY, is_recent) for table in tables]
    rows = reduce(DataFrame.union, projections)
    active_customers = rows.where("recent").select(CUSTOMER_KEY).dropna().distinct()
    flagged = lookup_join(
        rows, active_customers.withColumn("active", F.lit(True)), [CUSTOMER_KEY]
    )
    is_inactive = ~F.max("recent") & F.max("active").isNull()
    order_flags = flagged.groupBy(ORDER_KEY).agg(is_inactive.alias("inactive"))
    return order_flags.where("inactive").select(ORDER_KEY)


def _nullify_personal_data(rows: DataFrame, inactive: DataFrame) -> ChangeSet:
    flagged = lookup_join(
        rows, inactive.withColumn("_inactive", F.lit(True)), [ORDER_KEY]
    )
    all_pii_null = all_of(F.col(column).isNull() for column in PII_COLUMNS)
    null_assignments = dict.fromkeys(PII_COLUMNS, F.lit(None))
    change_set = update_where(
        flagged, F.col("_inactive") & ~all_pii_null, null_assignments
    )
    return ChangeSet(change_set.operation, change_set.rows.drop("_inactive"))
