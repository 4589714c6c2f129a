"""Publish the order table as a star schema with date, customer and address dimensions."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import format_time
from orderloom.jobs.dimensions import build_address_history, build_customer_dimension
from orderloom.operators.joins import lookup_join
from orderloom.operators.periods import point_in_time_lookup
from orderloom.operators.scd import EFFECTIVE_TS
from orderloom.rules import CUSTOMER_KEY, ORDER_AMOUNT_COLUMNS, ORDER_KEY
from orderloom.session import run_concurrently
from orderloom.sources.parquet import store
from orderloom.sources.versioned import VersionedTable

# Key of each dimension's unknown member, used for facts with no matching dimension row.
UNKNOWN = "unknown"

_KEYS = ("day_id", "customer_id", "address_id")


class StarSchema(NamedTuple):
    """The stored fact and dimension tables. Each dimension's first column is its key."""

    facts: DataFrame
    calendar: DataFrame
    customers: DataFrame
    addresses: DataFrame


def publish_star_schema(
    table: VersionedTable, folder: str, version: int | None = None
) -> StarSchema:
    """Write the four tables under a folder from one version of the orders, and validate their keys.

    Each fact row holds an order's amounts and three foreign keys. Its address is the customer's
    address as of the time the order was placed.
    """
    orders = table.read(version)
    customer_id = F.col(CUSTOMER_KEY).cast("string")
    address_id = F.concat(customer_id, F.lit(" "), format_time(F.col(EFFECTIVE_TS)))
    dimensions = {
        "calendar": _add_key_and_unknown_member(
            _build_date_dimension(orders),
            "day_id",
            F.col("calendar_date").cast("string"),
        ),
        "customers": _add_key_and_unknown_member(
            build_customer_dimension(orders), "customer_id", customer_id
        ),
        "addresses": _add_key_and_unknown_member(
            build_address_history(orders), "address_id", address_id
        ),
    }
    writes = [partial(store, df, f"{folder}/{name}") for name, df in dimensions.items()]
    calendar, customers, addresses = run_concurrently(table.spark, writes)

    as_of_addresses = point_in_time_lookup(
        orders, addresses, [CUSTOMER_KEY], ORDER_KEY, "created_at", ["address_id"]
    )
    facts = lookup_join(
        orders, customers.select(CUSTOMER_KEY, "customer_id"), [CUSTOMER_KEY]
    )
    facts = facts.join(as_of_addresses, ORDER_KEY, "left").withColumn(
        "day_id", F.col("date_key")
    )
    foreign_keys = [
        F.coalesce(F.col(key).cast("string"), F.lit(UNKNOWN)).alias(key)
        for key in _KEYS
    ]
    facts = store(
        facts.select(ORDER_KEY, *foreign_keys, *ORDER_AMOUNT_COLUMNS), f"{folder}/facts"
    )

    star = StarSchema(facts, calendar, customers, addresses)
    run_concurrently(
        table.spark, [partial(check_keys, facts, dimension) for dimension in star[1:]]
    )
    return star


def check_keys(facts: DataFrame, dimension: DataFrame) -> None:
    """Check referential integrity: raise unless every fact matches exactly one dimension row."""
    key = dimension.columns[0]
    unique_keys = dimension.groupBy(key).count().where(F.col("count") == 1)
    if (
        unmatched := facts.select(key)
        .distinct()
        .join(unique_keys, key, "left_anti")
        .first()
    ):
        raise RuntimeError(f"{key} {unmatched[0]} does not find exactly one row")


def _build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build one row per day from the earliest to the latest order date. Monday is weekday 1."""
    date_range = orders.agg(
        F.sequence(F.min("date_key"), F.max("date_key")).alias("days")
    )
    return date_range.select(F.explode("days").alias("calendar_date")).withColumns(
        {
            "quarter": F.quarter("calendar_date"),
            "weekday": F.weekday("calendar_date") + 1,
        }
    )


def _add_key_and_unknown_member(
    df: DataFrame, key_name: str, key_expr: Column
) -> DataFrame:
    unknown_member = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(UNKNOWN).alias(key_name)
    )
    return df.select(key_expr.alias(key_name), "*").unionByName(
        unknown_member, allowMissingColumns=True
    )
