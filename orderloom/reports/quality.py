"""Data quality reports on raw exports and the impact of cleaning."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderloom import rules
from orderloom.functions.logic import any_of, sum_or_zero
from orderloom.functions.text import is_decimal, is_integer
from orderloom.functions.times import month_start, format_month, parse_time
from orderloom.jobs.lines import clean_lines, missing_required, filter_valid_lines
from orderloom.operators.cleaning import drop_missing_required, is_missing
from orderloom.operators.joins import lookup_join
from orderloom.operators.statistics import column_names, count_by
from orderloom.operators.timeline import (
    HOT_KEY_ROWS_SETTING,
    DEFAULT_HOT_KEY_ROWS,
    MAX_HOT_KEYS,
)
from orderloom.schemas import ORDER_LINES
from orderloom.sources.csv_records import filter_valid_records, split_records
from orderloom.sources.views import sql_view_scan

STEP_VIEW = "cleaning_step"

# Columns that should have the same value on every line of an order.
ORDER_LEVEL_COLUMNS = (
    "status",
    "delivery_type",
    "pay_method",
    "create_time",
    "delivered_date",
    "shipping_name",
    "shipping_address3",
)


def lines_by_delivery_type(raw: DataFrame) -> DataFrame:
    """Count raw lines per delivery type. Null and each null token form separate groups."""
    return count_by(raw, "delivery_type", "num")


def lines_by_pay_method(raw: DataFrame) -> DataFrame:
    """Count cleaned lines per payment method. Missing methods are grouped under ''."""
    return count_by(clean_lines(raw), "pay_method", "num")


def find_missing_values(raw: DataFrame) -> DataFrame:
    """Return one row per line and missing required column, with any null token in ``found``.

    A missing delivery failure reason is reported only for lines that have all required values.
    """
    missing_conditions = missing_required(raw)
    reason_column = "buyer_failed_delivery_reason"
    missing_conditions[reason_column] = ~any_of(
        missing_conditions.values()
    ) & is_missing(raw, reason_column, rules.NULL_TOKENS)
    findings = [
        F.when(
            condition,
            F.struct(
                F.lit(c).alias("missing_column"), F.col(c).cast("string").alias("found")
            ),
        )
        for c, condition in missing_conditions.items()
    ]
    return (
        raw.withColumn("finding", F.explode(F.array(*findings)))
        .where(F.col("finding").isNotNull())
        .select("finding.*", "order_item_id", "order_number", "status")
    )


def iter_cleaning_steps(raw: DataFrame) -> Iterator[str]:
    """Apply the cleaning steps in order, yielding the name of each.

    At each yield, that step's output can be queried through the ``cleaning_step`` SQL view.
    """
    lines = sql_view_scan(raw, STEP_VIEW)
    yield "raw"
    for column in rules.REQUIRED_COLUMNS:
        lines = drop_missing_required(lines, [column], rules.NULL_TOKENS)
        sql_view_scan(lines, STEP_VIEW)
        yield f"has_{column}"
    sql_view_scan(count_by(lines, "order_number", "n_lines"), STEP_VIEW)
    yield "orders"


def cleaning_row_counts(raw: DataFrame) -> DataFrame:
    """Count the rows remaining and removed at each step of ``iter_cleaning_steps`` in one pass."""
    missing_conditions = list(missing_required(raw).values())
    step_filters = [
        ~any_of(missing_conditions[:n_filters])
        for n_filters in range(len(missing_conditions) + 1)
    ]
    *line_steps, order_step = steps = list(iter_cleaning_steps(raw))
    counts = (
        raw.groupBy(F.when(step_filters[-1], F.col("order_number")).alias("order"))
        .agg(
            *[
                F.count_if(condition).alias(step)
                for step, condition in zip(line_steps, step_filters)
            ]
        )
        .agg(
            *[sum_or_zero(s).alias(s) for s in line_steps],
            F.count("order").alias(order_step),
        )
    )
    step_metrics = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step"),
            F.col(step).alias("row_count"),
            (F.col(previous_step) - F.col(step)).alias("removed"),
        )
        for step_no, (previous_step, step) in enumerate(
            zip(steps[:1] + steps, steps), start=1
        )
    ]
    return counts.select(F.inline(F.array(*step_metrics)))


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each retained column: missing values by type, cardinality, range and bad timestamps.

    One pass computes value counts for all columns; every metric is derived from those counts.
    """

    def to_value_struct(column: str) -> Column:
        is_string = isinstance(raw.schema[column].dataType, StringType)
        return F.struct(
            F.lit(column).alias("column_name"),
            (F.col(column) if is_string else F.lit(None)).cast("string").alias("text"),
            (F.lit(None) if is_string else F.col(column)).cast("long").alias("number"),
        )

    value_counts = (
        raw.select(F.inline(F.array(*map(to_value_struct, rules.LINE_COLUMNS))))
        .groupBy("column_name", "text", "number")
        .count()
        .unionByName(
            column_names(raw.sparkSession, rules.LINE_COLUMNS), allowMissingColumns=True
        )
    )
    text, number = F.col("text"), F.col("number")
    non_missing_text = F.when(~text.isin("", *rules.NULL_TOKENS), text)
    is_timestamp = F.col("column_name").isin(*rules.LINE_TIMESTAMP_COLUMNS)
    is_unparseable = F.when(is_timestamp, parse_time(non_missing_text).isNull())

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    return value_counts.groupBy("column_name").agg(
        count_rows_where(text.isNull() & number.isNull()).alias("n_null"),
        count_rows_where(text.isin(*rules.NULL_TOKENS)).alias("n_token"),
        count_rows_where(text == "").alias("n_empty"),
        (F.count(non_missing_text) + F.count(number)).alias("n_distinct"),
        F.coalesce(F.min(non_missing_text), F.min(number).cast("string")).alias(
            "min_value"
        ),
        F.coalesce(F.max(non_missing_text), F.max(number).cast("string")).alias(
            "max_value"
        ),
        F.when(
            is_timestamp,
            count_rows_where(non_missing_text.isNotNull() & is_unparseable),
        ).alias("n_bad_time"),
    )


def find_line_conflicts(raw: DataFrame) -> DataFrame:
    """Find orders whose lines have conflicting values that the rollup's ``max`` would hide.

    Lines are shuffled once by order, and only each order's conflicting columns are counted. Skewed
    orders too large for one task bypass that shuffle and have all their values counted.
    """
    keys = ["order_number"]
    columns = list(ORDER_LEVEL_COLUMNS)
    lines = filter_valid_lines(raw).select(*keys, *columns)
    hot_keys = F.broadcast(_find_skewed_orders(lines))
    value_counts = (
        _find_conflicting_lines(lookup_join(lines, hot_keys, keys, "left_anti"))
        .unionByName(
            lookup_join(lines, hot_keys, keys, "left_semi").withColumn(
                "suspects", F.lit(columns)
            )
        )
        .unpivot([*keys, "suspects"], columns, "column_name", "value")
        .where(F.array_contains("suspects", F.col("column_name")))
        .groupBy("order_number", "column_name", "value")
        .agg(F.count("*").alias("n_lines"))
    )
    return (
        value_counts.groupBy("order_number", "column_name")
        .agg(
            F.count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("n_lines").alias("n_lines"),
        )
        .where(F.col("n_values") > 1)
    )


def _find_skewed_orders(lines: DataFrame) -> DataFrame:
    """Find orders with too many lines for one task. The selection only affects performance."""
    hot_key_threshold = int(
        lines.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    hot_keys = (
        lines.groupBy("order_number").count().where(F.col("count") > hot_key_threshold)
    )
    return (
        hot_keys.orderBy(F.desc("count"), "order_number")
        .limit(MAX_HOT_KEYS)
        .drop("count")
    )


def _find_conflicting_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of orders with conflicts, listing the affected columns in ``suspects``."""
    order_window = Window.partitionBy("order_number")
    conflicting_columns = [
        F.when(F.min(c).over(order_window) != F.max(c).over(order_window), c)
        for c in ORDER_LEVEL_COLUMNS
    ]
    # An order's lines compress well but are sorted uncompressed, so keep partitions small.
    num_partitions = 2 * int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        lines.repartition(num_partitions, "order_number")
        .withColumn("suspects", F.array(*conflicting_columns))
        .where(F.array_max("suspects").isNotNull())
    )


def default_fill_impact(raw: DataFrame) -> DataFrame:
    """Measure how much of each month's payments and discounts comes from imputed defaults."""

    def sum_imputed(column: str) -> Column:
        return F.count_if(F.col(column).isNull()) * rules.LINE_DEFAULTS[column]

    imputed_payment = sum_imputed("unit_price") + sum_imputed("shipping_fee")
    total_payment = (
        sum_or_zero("unit_price") + sum_or_zero("shipping_fee") + imputed_payment
    )
    created_at = parse_time(F.col("create_time"))
    return (
        filter_valid_lines(raw)
        .groupBy(month_start(created_at).alias("order_month"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(
                any_of(F.col(c).isNull() for c in rules.LINE_AMOUNT_COLUMNS)
            ).alias("n_filled"),
            total_payment.alias("total_payment"),
            imputed_payment.alias("filled_payment"),
            sum_imputed("seller_discount_total").alias("filled_discount"),
            F.try_divide(imputed_payment, total_payment).alias("filled_share"),
        )
        .withColumn("order_month", format_month(F.col("order_month")))
    )


def infer_field_types(records: DataFrame) -> DataFrame:
    """Infer each export field's type from all its values and report the value counts by type."""
    value = F.col("value")
    field_names = ORDER_LINES.names
    categories = ("n_missing", "n_integer", "n_decimal", "n_other")
    category = (
        F.when(value.isNull() | value.isin(*rules.NULL_TOKENS), "n_missing")
        .when(is_integer(value), "n_integer")
        .when(is_decimal(value), "n_decimal")
        .otherwise("n_other")
    )
    counts = (
        filter_valid_records(split_records(records, ORDER_LINES))
        .unpivot([], field_names, "column_name", "value")
        .select("column_name", category.alias("kind"))
        .unionByName(
            column_names(records.sparkSession, field_names), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(*[F.count_if(F.col("kind") == name).alias(name) for name in categories])
    )
    inferred_type = (
        F.when(F.col("n_other") > 0, "string")
        .when(F.col("n_decimal") > 0, "double")
        .when(F.col("n_integer") > 0, "bigint")
        .otherwise("string")
    )
    position = F.array_position(F.lit(field_names), F.col("column_name")).cast("int")
    return counts.select(
        position.alias("field_no"),
        "column_name",
        inferred_type.alias("inferred_type"),
        *categories,
    )
