"""Tests for erasing inactive customers' personal data. All names and addresses are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.cli import main
from orderloom.jobs.erasure import erase_inactive
from orderloom.schemas import PURCHASE_ORDERS
from orderloom.sources.versioned import VersionedTable
from tests.support import crash_before_commit, collect_sorted_rows, table

OLD = datetime(2021, 12, 31, 23, 59)
CUT_OFF = datetime(2022, 1, 1)

# (order ID, customer key, creation time, email). Emails set to "gone" must be erased; no others.
ROWS = {
    "orders": [
        ("inactive", 1, OLD, "gone"),
        ("came back", 2, OLD, "stays"),
        ("no key", None, OLD, "gone"),
        ("no time", 3, None, "stays"),
        ("borrowed phone", 4, OLD, "stays"),
    ],
    "history": [
        ("inactive", 1, None, "gone"),
        ("recent", 2, CUT_OFF, "stays"),
        ("recent without key", None, CUT_OFF, "stays"),
        ("borrowed phone", 2, OLD, "stays"),
    ],
}


def create_orders_df(spark, table_name):
    columns = ("purchase_order_id", "customer_unified_key", "created_at", "email")
    return table(
        spark, PURCHASE_ORDERS, [dict(zip(columns, row)) for row in ROWS[table_name]]
    )


@pytest.fixture
def tables(spark, tmp_path):
    versioned_tables = [VersionedTable(spark, tmp_path / name) for name in ROWS]
    for versioned_table, name in zip(versioned_tables, ROWS):
        versioned_table.create(
            create_orders_df(spark, name), partition_by="year(created_at)"
        )
    return versioned_tables


def assert_erased(tables):
    for versioned_table, rows in zip(tables, ROWS.values()):
        expected = {
            (order_id, None if email == "gone" else email)
            for order_id, _, _, email in rows
        }
        assert (
            set(
                collect_sorted_rows(
                    versioned_table.read(), "purchase_order_id", "email"
                )
            )
            == expected
        )
        assert versioned_table.newest_version() == 1
        for access_version in (
            versioned_table.read,
            versioned_table.restore,
            versioned_table.read_change,
        ):
            with pytest.raises(LookupError, match="was erased"):
                access_version(0)


def test_erasure_purges_all_copies_and_is_idempotent(tables, tmp_path):
    for _ in range(2):
        assert erase_inactive(tables) == []
        assert_erased(tables)
    arrow_tables = [
        pq.ParquetFile(path).read(["email"]) for path in tmp_path.rglob("*.parquet")
    ]
    assert {
        email
        for arrow_table in arrow_tables
        for email in arrow_table["email"].to_pylist()
    } == {"stays", None}


def test_interrupted_erasure_completes_in_both_tables_on_retry(tables):
    with crash_before_commit("history"):
        erase_inactive(tables)
    assert erase_inactive(tables) == []
    assert_erased(tables)


def test_data_from_other_runs_is_invalidated_and_reported_but_not_deleted(
    tables, capsys
):
    existing_dirs = [
        data_dir
        for versioned_table in tables
        for data_dir in Path(versioned_table.path, "data").iterdir()
    ]
    main(
        [
            "erase",
            *(versioned_table.path for versioned_table in tables),
            "--inactive-since",
            "2022-01-01",
        ]
    )
    assert_erased(tables)
    stdout = capsys.readouterr().out
    assert all(
        data_dir.exists() and str(data_dir) in stdout for data_dir in existing_dirs
    )


def test_adopted_external_data_is_reported_but_not_deleted(spark, tmp_path):
    create_orders_df(spark, "orders").write.parquet(f"{tmp_path}/input")
    orders = VersionedTable(spark, tmp_path / "orders")
    orders.adopt(f"{tmp_path}/input")
    assert erase_inactive([orders]) == [f"file:{tmp_path}/input"]
    assert spark.read.parquet(f"{tmp_path}/input").count() == len(ROWS["orders"])
