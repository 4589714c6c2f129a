"""Build the order table from export lines and load it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from orderloom import rules
from orderloom.functions.text import pad_phone
from orderloom.jobs.lines import (
    clean_lines,
    validate_decimal_records,
    validate_records,
    unreadable_amounts,
)
from orderloom.operators.cleaning import (
    add_placeholder_columns,
    conform_schema,
    parse_timestamps,
    rename_columns,
)
from orderloom.operators.mutations import ChangeSet, assign_from_source, merge
from orderloom.operators.rollup import (
    date_key,
    normalize_phone,
    rollup_orders,
    surrogate_key,
    total_payment,
)
from orderloom.schemas import DECIMAL_ORDERS, PURCHASE_ORDERS
from orderloom.sources.csv_files import csv_export_delimited
from orderloom.sources.csv_records import filter_valid_records, filter_rejected_records
from orderloom.sources.files import HadoopFolder
from orderloom.sources.versioned import VersionedTable
from orderloom.sources.workspace import materialize

_TEXT_COPY = "orders_text"
_LINE_KEY = "order_number"
_MAX_AGG_COLUMNS = [
    c for c in rules.LINE_COLUMNS if c not in (_LINE_KEY, *rules.LINE_AMOUNT_COLUMNS)
]


@dataclass(frozen=True)
class BuildRules:
    """Options for building orders from lines."""

    null_tokens: Sequence[str] = rules.NULL_TOKENS
    defaults: Mapping[str, str | int] = field(default_factory=rules.LINE_DEFAULTS.copy)
    compare_times_as_text: bool = False
    truncate_phones: bool = False
    key_mode: str = "hash"


STANDARD_RULES = BuildRules()

# Reproduces results published before the rules were fixed: 'nan' is not treated as null, timestamps
# compare as strings (31 January sorts after 1 February), and long phone numbers are truncated.
LEGACY_RULES = BuildRules(
    null_tokens=(), compare_times_as_text=True, truncate_phones=True
)


def roll_up_lines(raw: DataFrame, build: BuildRules = STANDARD_RULES) -> DataFrame:
    """Aggregate lines to one row per order, with ``n_lines`` and warehouse column names."""

    def parse(df: DataFrame) -> DataFrame:
        return parse_timestamps(
            df, rules.LINE_TIMESTAMP_COLUMNS, rules.EXPORT_TIME_FORMAT
        )

    def roll_up(df: DataFrame) -> DataFrame:
        return rollup_orders(df, _LINE_KEY, rules.LINE_AMOUNT_COLUMNS, _MAX_AGG_COLUMNS)

    lines = clean_lines(raw, build.null_tokens, build.defaults)
    orders = (
        parse(roll_up(lines)) if build.compare_times_as_text else roll_up(parse(lines))
    )
    return rename_columns(orders, rules.WAREHOUSE_COLUMN_MAPPING)


def derive_export_orders(
    raw: DataFrame, build: BuildRules = STANDARD_RULES
) -> DataFrame:
    """Aggregate export lines into orders and add the derived columns."""
    return (
        roll_up_lines(raw, build)
        .transform(total_payment)
        .transform(
            normalize_phone,
            rules.CUSTOMER_KEY,
            rules.PHONE_WIDTH,
            build.truncate_phones,
        )
        .transform(date_key, "created_at")
        .transform(surrogate_key, ["source_order_id"], build.key_mode)
    )


def build_orders(raw: DataFrame, build: BuildRules = STANDARD_RULES) -> DataFrame:
    """Build the 36-column order table from raw lines, in one lazy plan with a single shuffle.

    If the line amounts have a fractional type, the order amounts keep their decimals.
    """
    orders = derive_export_orders(raw, build)
    schema = DECIMAL_ORDERS if has_decimals(orders) else PURCHASE_ORDERS
    return conform_schema(add_placeholder_columns(orders, schema), schema)


def has_decimals(orders: DataFrame) -> bool:
    """Return whether any order amount column has a fractional type."""
    return any(
        isinstance(orders.schema[c].dataType, FractionalType)
        for c in rules.ORDER_AMOUNT_COLUMNS
    )


def complete_orders(orders: DataFrame, raw: DataFrame) -> ChangeSet:
    """Merge late-arriving lines into existing orders, as if all lines had arrived in one batch."""

    def target_and_source(column: str) -> tuple[Column, Column]:
        return F.col(f"target.{column}"), F.col(f"source.{column}")

    on_match = {
        column: F.greatest(*target_and_source(column)) for column in orders.columns
    }
    on_match |= {
        column: add(*target_and_source(column)) for column in rules.ORDER_AMOUNT_COLUMNS
    }
    on_match["phone"] = pad_phone(on_match[rules.CUSTOMER_KEY], rules.PHONE_WIDTH)
    on_insert = assign_from_source(orders.columns)
    keys = ["source_order_id"]
    return merge(
        orders, build_orders(raw), keys, on_match, on_insert, source_is_keyed=True
    )


def load_orders(
    raw: DataFrame,
    folder: str,
    build: BuildRules = STANDARD_RULES,
    partition_by: str | None = None,
) -> VersionedTable:
    """Create the table ``orders`` under a folder, and a pipe-delimited copy in ``orders_text``.

    The copy is exported from the stored table, so both have the same surrogate keys. Rerunning
    resumes an interrupted load, and raises ``FileExistsError`` for a completed one.
    """
    table = _require_unloaded_table(raw.sparkSession, folder)
    if not table.exists():
        orders = build_orders(raw, build)
        if partition_by:
            # Repartition so that every task doesn't write a small file into every partition.
            orders = orders.repartitionByRange(F.expr(partition_by), "source_order_id")
        table.create(orders, partition_by)
    write_text = partial(csv_export_delimited, table.read(0))
    HadoopFolder(table.spark, folder).publish_folder(_TEXT_COPY, write_text)
    return table


def load_records(records: DataFrame, folder: str) -> VersionedTable:
    """Run ``load_orders`` on raw CSV records, writing rejected records to ``quarantine``."""
    validated = validate_records(records)
    _write_side_table(filter_rejected_records(validated), folder, "quarantine")
    return load_orders(filter_valid_records(validated), folder)


def load_decimal_records(
    records: DataFrame, folder: str
) -> tuple[VersionedTable, DataFrame]:
    """Like ``load_records``, but for decimal amounts. Unparseable ones go to ``unreadable_amounts``.

    Also returns ``n_defaulted`` and ``n_unreadable`` for orders with missing or unparseable amounts.
    """
    validated = materialize(validate_decimal_records(records), "screened-records")
    lines = filter_valid_records(validated)
    _write_side_table(filter_rejected_records(validated), folder, "quarantine")
    _write_side_table(unreadable_amounts(lines), folder, "unreadable_amounts")
    flagged_lines = lines.where(F.col("n_defaulted") + F.size("unreadable") > 0)
    issue_counts = flagged_lines.groupBy(F.col(_LINE_KEY).alias("source_order_id")).agg(
        F.sum("n_defaulted").alias("n_defaulted"),
        F.sum(F.size("unreadable")).alias("n_unreadable"),
    )
    return load_orders(lines, folder), issue_counts


def _require_unloaded_table(spark: SparkSession, folder: str) -> VersionedTable:
    table = VersionedTable(spark, f"{folder}/orders")
    if table.version_count() > 1 or HadoopFolder(spark, folder).has(_TEXT_COPY):
        raise FileExistsError(f"orders have been loaded into {folder} already")
    return table


def _write_side_table(df: DataFrame, folder: str, name: str) -> None:
    """Write a side table before the orders, so that it is complete once the order table exists."""
    if not _require_unloaded_table(df.sparkSession, folder).exists():
        VersionedTable(df.sparkSession, f"{folder}/{name}").overwrite(df)
