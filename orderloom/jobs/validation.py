"""Checks on what arrives and on what is stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom import rules
from orderloom.functions.logic import any_of, true_condition_names
from orderloom.functions.text import csv_field_count, pad_phone
from orderloom.functions.times import local_time
from orderloom.jobs.lines import clean_lines
from orderloom.operators.joins import lookup_join
from orderloom.operators.timeline import Timeline, sum_before
from orderloom.schemas import ORDER_LINES
from orderloom.session import run_concurrently
from orderloom.sources.parquet import store
from orderloom.sources.workspace import materialize


def order_violation_conditions() -> dict[str, Column]:
    """Each rule that a stored order can break on its own, with the condition that it does."""
    created = F.col("created_at")
    delivered = F.col("delivered_date")
    phone = pad_phone(F.col(rules.CUSTOMER_KEY), rules.PHONE_WIDTH)
    payable = F.col("total_unit_price").cast("decimal(20,0)") + F.col("shipping_fee")
    arrived = delivered != local_time(rules.NO_DELIVERY_SENTINEL)
    return {
        "missing_amount": any_of(
            F.col(amount).isNull() for amount in rules.ORDER_AMOUNT_COLUMNS
        ),
        "wrong_total": F.col("total_payment") != payable,
        "positive_discount": F.col("total_discount") > 0,
        "missing_created_at": created.isNull(),
        "wrong_date_key": ~F.col("date_key").eqNullSafe(created.cast("date")),
        "wrong_phone": ~F.col("phone").eqNullSafe(phone),
        "delivered_before_created": arrived & (delivered < created),
    }


def validate_orders(orders: DataFrame) -> DataFrame:
    """The orders with ``broken_rules``, an array that is empty for a sound order."""
    # Written out, a short list of repeats is known to be short, and the orders need no shuffle.
    loads = orders.groupBy("source_order_id").count()
    repeated = materialize(loads.where(F.col("count") > 1), "repeated-orders")
    faults = {
        "repeated_order": F.col("count").isNotNull(),
        **order_violation_conditions(),
    }
    return lookup_join(orders, repeated, ["source_order_id"]).select(
        *orders.columns, true_condition_names(faults).alias("broken_rules")
    )


def quarantine_orders(orders: DataFrame, folder: str) -> DataFrame:
    """Split the orders into ``quarantine`` and ``passed`` under a folder; returns the former."""
    checked = validate_orders(orders)
    fails = F.size("broken_rules") > 0
    failed, _ = run_concurrently(
        orders.sparkSession,
        [
            lambda: store(checked.where(fails), f"{folder}/quarantine"),
            lambda: store(
                checked.where(~fails).drop("broken_rules"), f"{folder}/passed"
            ),
        ],
    )
    return failed


def reconcile(raw_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare an export with the stored table, one row and ``verdict`` per order number.

    Both sides are summed in one grouping, so there is one shuffle and no join.
    """
    exported = clean_lines(raw_lines).select(
        F.col("order_number").alias("source_order_id"),
        (F.col("unit_price") + F.col("shipping_fee")).alias("exported"),
    )
    stored = orders.select(
        "source_order_id", F.lit(1).alias("is_stored"), "total_payment"
    )
    totals = (
        exported.unionByName(stored, allowMissingColumns=True)
        .groupBy("source_order_id")
        .agg(
            F.sum("exported").alias("export_total"),
            F.count("is_stored").alias("stored_rows"),
            F.sum("total_payment").alias("stored_total"),
        )
    )
    verdict = (
        F.when(F.col("stored_rows") == 0, "export_only")
        .when(F.col("stored_rows") > 1, "stored_repeatedly")
        .when(F.col("export_total").isNull(), "stored_only")
        .when(F.col("export_total") == F.col("stored_total"), "equal")
        .otherwise("differs")
    )
    return totals.withColumn("verdict", verdict)


def validate_files(records: DataFrame) -> DataFrame:
    """Per export file: whether its header is right, its records by shape, and whose copy it is.

    A record with broken quoting counts as short.
    """
    text = F.col("record_text")
    width = len(ORDER_LINES)
    is_data = F.col("record_no") > 0
    shapes = records.select(
        "file_name",
        "record_no",
        "record_id",
        ((F.col("record_no") == 0) & (text == ",".join(ORDER_LINES.names))).alias(
            "header_ok"
        ),
        F.when(is_data, F.when(text == "", 0).otherwise(csv_field_count(text))).alias(
            "fields"
        ),
        F.when(is_data, F.unhex(F.sha2(text, 256))).alias("digest"),
    )
    # Record numbers may have gaps, so a record's place is counted.
    timeline = Timeline.of(shapes, ["file_name"], ["record_no", "record_id"])
    fields = F.col("fields")
    files = timeline.scan(place=sum_before(is_data.cast("int"))).per_key(
        F.max("header_ok").alias("header_ok"),
        F.count_if(fields == 0).alias("n_blank"),
        F.count_if(F.coalesce(fields.between(1, width - 1), is_data)).alias("n_short"),
        F.count_if(fields == width).alias("n_good"),
        F.count_if(fields > width).alias("n_long"),
        _sequence_fingerprint(F.col("digest"), F.col("place")).alias("content"),
    )
    files = materialize(files, "export-files")
    originals = files.groupBy("content").agg(F.min("file_name").alias("original"))
    is_copy = F.col("content")[0].isNotNull() & (
        F.col("original") != F.col("file_name")
    )
    return (
        lookup_join(files, originals, ["content"])
        .withColumn("copy_of", F.when(is_copy, F.col("original")))
        .drop("content", "original")
    )


def drop_duplicate_files(records: DataFrame) -> DataFrame:
    """The records of all files but those that ``check_files`` finds to be copies of another."""
    resent = (
        validate_files(records).where(F.col("copy_of").isNotNull()).select("file_name")
    )
    return lookup_join(
        records, materialize(resent, "resent-files"), ["file_name"], "left_anti"
    )


def _sequence_fingerprint(digest: Column, place: Column) -> Column:
    """A 240-bit aggregate of which digest stands at which place, that tasks can sum in parts."""
    placed = F.sha2(F.concat(digest, place.cast("string").cast("binary")), 256)
    lanes = [
        F.conv(F.substring(placed, start, 15), 16, 10) for start in (1, 16, 31, 46)
    ]
    return F.array(*[F.sum(lane.cast("decimal(28,0)")) for lane in lanes])
