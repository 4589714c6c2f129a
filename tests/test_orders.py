"""Test each rule for cleaning lines and building orders. Names and phone numbers are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from orderloom import rules
from orderloom.jobs.lines import clean_lines, write_clean_lines
from orderloom.jobs.orders import (
    LEGACY_RULES,
    BuildRules,
    build_orders,
    load_orders,
    load_records,
)
from orderloom.operators import cleaning, rollup
from orderloom.schemas import ORDER_LINES, PURCHASE_ORDERS
from orderloom.session import session_settings
from orderloom.sources.csv_files import read_export
from orderloom.sources.parquet import load_table
from orderloom.sources.versioned import VersionedTable
from tests.support import crash_before_commit, collect_sorted_rows, table

VALID_ORDER_FIELDS = {
    "delivery_type": "standard",
    "create_time": "31 Jan 2021 10:00",
    "order_number": 1,
}


def lines(spark, *rows):
    return table(spark, ORDER_LINES, [VALID_ORDER_FIELDS | row for row in rows])


def test_missing_amounts_are_filled_with_defaults(spark):
    orders = build_orders(lines(spark, {}))
    order = orders.first()
    assert orders.schema.toNullable() == PURCHASE_ORDERS
    assert (order.total_payment, order.total_discount) == (158500, -28000)
    assert (order.delivered_date, order.date_key) == (
        rules.NO_DELIVERY_SENTINEL,
        date(2021, 1, 31),
    )
    assert (order.status, order.city, order.phone, order.year) == ("", None, None, None)


def test_legacy_rules_preserve_note_timestamp_and_phone_quirks(spark):
    raw = lines(
        spark,
        {"seller_note": "Zed", "billing_phone": 84912345678},
        {"seller_note": "nan", "create_time": "01 Feb 2021 09:00"},
    )
    columns = ("note", "created_at", "phone")
    assert collect_sorted_rows(build_orders(raw), *columns) == [
        ("Zed", datetime(2021, 2, 1, 9), "84912345678")
    ]
    assert collect_sorted_rows(build_orders(raw, LEGACY_RULES), *columns) == [
        ("nan", datetime(2021, 1, 31, 10), "8491234567")
    ]


def test_null_tokens_and_defaults_are_configurable(spark):
    build_rules = BuildRules(
        null_tokens=["null"], defaults={"status": "0", "unit_price": 5}
    )
    order = build_orders(
        lines(spark, {"status": "null", "seller_note": "nan"}), build_rules
    ).first()
    assert (order.status, order.note, order.total_unit_price) == ("0", "nan", 5)


def test_build_orders_rejects_input_missing_required_columns(spark):
    with pytest.raises(ValueError, match="pay_method, status"):
        build_orders(lines(spark, {}).drop("status", "pay_method", "item_name"))


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_timestamps_require_exact_format_and_are_timezone_naive(spark, policy):
    expected = {
        "14 Mar 2021 02:30": datetime(2021, 3, 14, 2, 30),
        "29 FEB 2020 23:59": datetime(2020, 2, 29, 23, 59),
        "31 Feb 2019 10:15": None,
        "7 Mar 2019 10:15": None,
        "07 March 2019 10:15": None,
        "07 Mar 2019 10:15 Z": None,
        "": None,
    }
    df = table(spark, "text string, time string", [(text, text) for text in expected])
    parsed = cleaning.parse_timestamps(df, ["time"], rules.EXPORT_TIME_FORMAT)
    with session_settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        assert dict(parsed.collect()) == expected
    with pytest.raises(SparkRuntimeException, match="not a time of the form"):
        cleaning.parse_timestamps(
            df, ["time"], rules.EXPORT_TIME_FORMAT, strict=True
        ).collect()


def test_parse_timestamps_accepts_custom_format(spark):
    df = table(spark, "day string", [("07 March 2019",)])
    assert collect_sorted_rows(
        cleaning.parse_timestamps(df, ["day"], "dd MMMM yyyy")
    ) == [(datetime(2019, 3, 7),)]


@pytest.mark.parametrize(
    "kind, value, phone",
    [
        ("long", 912345678, "0912345678"),
        ("long", None, None),
        ("double", 912345678.0, "0912345678"),
        ("string", "84912345678", "84912345678"),
        ("string", "", ""),
    ],
)
def test_normalize_phone_restores_leading_zero(spark, kind, value, phone):
    assert (
        rollup.normalize_phone(table(spark, f"x {kind}", [(value,)]), "x").first().phone
        == phone
    )


def test_surrogate_keys_are_unique_per_natural_key(spark):
    df = table(
        spark, "a string, b string", [("x", None), (None, "x"), ("x", ""), ("", "x")]
    )
    for mode in ("hash", "random"):
        keyed = rollup.surrogate_key(df, ["a", "b"], mode)
        assert len(set(collect_sorted_rows(keyed, rules.ORDER_KEY)) - {(None,)}) == 4
    with pytest.raises(ValueError, match="mode"):
        rollup.surrogate_key(df, ["a"], "serial")


def test_rename_columns_can_swap_names(spark):
    swapped = cleaning.rename_columns(
        table(spark, "a int, b int", [(1, 2)]), {"a": "b", "b": "a"}
    )
    assert swapped.first().asDict() == {"b": 1, "a": 2}


def test_valid_and_rejected_counts_reconcile_and_cleaning_is_idempotent(
    spark, awkward_dir, tmp_path
):
    raw = load_table(spark, awkward_dir, "order_lines")
    valid_df = write_clean_lines(raw, str(tmp_path))
    rejected = spark.read.parquet(f"{tmp_path}/rejected").collect()

    assert valid_df.count() + len(rejected) == raw.count()
    assert {row[:-1] for row in rejected} <= set(collect_sorted_rows(raw))
    for row in rejected:
        expected_missing = [
            c for c in rules.REQUIRED_COLUMNS if row[c] in (None, *rules.NULL_TOKENS)
        ]
        assert row.missing_columns == expected_missing != []
    assert collect_sorted_rows(clean_lines(valid_df)) == collect_sorted_rows(valid_df)


def test_table_and_text_export_match_with_random_keys(spark, awkward_dir, tmp_path):
    raw = load_table(spark, awkward_dir, "order_lines")
    orders_table = load_orders(raw, str(tmp_path), BuildRules(key_mode="random"))
    export_df = read_export(spark, f"{tmp_path}/orders_text", PURCHASE_ORDERS, sep="|")
    assert collect_sorted_rows(export_df) == collect_sorted_rows(orders_table.read(0))


def test_load_records_reports_quarantine_reasons_and_never_overwrites(
    spark, awkward_dir, tmp_path
):
    records = load_table(spark, awkward_dir, "export_records")
    with crash_before_commit("orders"):
        load_records(records, str(tmp_path))
    orders_table = load_records(records, str(tmp_path))
    quarantine = VersionedTable(spark, f"{tmp_path}/quarantine").read().collect()
    assert len(set(quarantine)) == len(quarantine)
    assert {row.reason for row in quarantine} >= {
        "blank record",
        "not 24 fields",
        "missing delivery_type",
        "missing create_time",
    }
    with pytest.raises(FileExistsError):
        load_records(records, str(tmp_path))
    assert orders_table.version_count() == 1


def test_conform_schema_reorders_casts_and_drops_columns(spark):
    target_schema = StructType.fromDDL("number long, day date, name string")
    source_schema = "name int, extra int, day string, number string"
    df = table(spark, source_schema, [(7, 0, "2022-01-05", "12")])
    conformed = cleaning.conform_schema(df, target_schema)
    assert conformed.schema == target_schema
    assert collect_sorted_rows(conformed) == [(12, date(2022, 1, 5), "7")]
    with pytest.raises(ValueError, match="day"):
        cleaning.conform_schema(df.drop("day"), target_schema)
