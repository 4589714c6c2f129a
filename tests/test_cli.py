"""Tests for the command-line interface."""

import pytest

from orderloom.cli import main
from orderloom.plans.catalog import get_all_queries
from orderloom.plans.loading import BUILD_PURCHASE_ORDERS_SQL
from orderloom.plans.streams import STREAM_SCD1_UPSERT_SQL
from orderloom.schemas import ORDER_LINES
from orderloom.sources.parquet import table_path
from orderloom.sources.versioned import VersionedTable
from tests.awkward import csv_record
from tests.support import assert_matches_sql, collect_sorted_rows, table


def test_list_describes_every_query_in_one_line(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_prints_result(spark, awkward_dir, capsys):
    main(["query", "revenue_by_city", awkward_dir])
    assert "Alpha" in capsys.readouterr().out


def test_warehouse_output_supports_time_travel(spark, awkward_dir, tmp_path, capsys):
    lines_path = table_path(awkward_dir, "order_lines")
    output_dir = f"{tmp_path}/warehouse"
    main(["warehouse", lines_path, output_dir, "--stop-after", "noted"])
    main(["history", f"{output_dir}/orders"])
    assert "UPDATE" in capsys.readouterr().out

    main(
        [
            "read",
            f"{output_dir}/orders",
            "--version",
            "0",
            "--save",
            f"{tmp_path}/first",
        ]
    )
    first_version_df = spark.read.parquet(f"{tmp_path}/first")
    assert_matches_sql(first_version_df, awkward_dir, BUILD_PURCHASE_ORDERS_SQL)


def test_prunes_restores_and_syncs_versioned_table(spark, awkward_dir, tmp_path):
    target_table = VersionedTable(spark, str(tmp_path))
    target_table.adopt(table_path(awkward_dir, "purchase_orders"))
    main(["update", target_table.path, "prune"])
    main(["restore", target_table.path, "0"])
    main(["merge", target_table.path, "sync", table_path(awkward_dir, "order_extract")])
    assert [commit.operation for commit in target_table.commits()[1:]] == [
        "DELETE",
        "RESTORE",
        "MERGE",
    ]
    assert_matches_sql(
        target_table.read(), awkward_dir, "SELECT DISTINCT * FROM order_extract"
    )


def test_upsert_stream_processes_all_available_input(spark, awkward_dir, tmp_path):
    command = [
        "stream",
        "upserts",
        table_path(awkward_dir, "order_changes"),
        f"{tmp_path}/job",
    ]
    with pytest.raises(SystemExit):
        main(command)
    initial_orders_path = table_path(awkward_dir, "purchase_orders")
    main(
        [
            *command,
            "--initial-orders",
            initial_orders_path,
            "--save",
            f"{tmp_path}/orders",
        ]
    )
    saved_df = spark.read.parquet(f"{tmp_path}/orders").select(
        "purchase_order_id", "status"
    )
    expected_sql = f"SELECT purchase_order_id, status FROM ({STREAM_SCD1_UPSERT_SQL})"
    assert_matches_sql(saved_df, awkward_dir, expected_sql)


def test_update_delete_sql_export_and_summary_commands(spark, tmp_path, capsys):
    target_table = VersionedTable(spark, f"{tmp_path}/table")
    target_table.create(
        table(spark, "key int, name string", [(1, "a"), (2, "b"), (3, "")])
    )
    main(
        [
            "update",
            target_table.path,
            "--where",
            "key = 1",
            "--set",
            "name = 'x=' || key",
        ]
    )
    main(["delete", target_table.path, "--where", "name = 'b'"])
    assert collect_sorted_rows(target_table.read()) == [(1, "x=1"), (3, "")]

    deleted_keys_sql = "SELECT key FROM first EXCEPT SELECT key FROM orders;"
    main(
        [
            "sql",
            target_table.path,
            deleted_keys_sql,
            "--view",
            "first",
            "0",
            "--export",
            f"{tmp_path}/gone",
        ]
    )
    main(
        [
            "export",
            target_table.path,
            f"{tmp_path}/first",
            "--version",
            "0",
            "--sep",
            ";",
        ]
    )
    for dir_name, expected_lines in (
        ("gone", {"key", "2"}),
        ("first", {"key;name", "1;a", "2;b", '3;""'}),
    ):
        files = (tmp_path / dir_name).glob("part-*")
        assert {
            line for file in files for line in file.read_text().splitlines()
        } == expected_lines

    capsys.readouterr()
    main(["summary", target_table.path])
    assert "x=1" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["update", target_table.path, "--set", "name = 'everywhere'"])


def test_csv_exports_are_loaded_merged_and_streamed(spark, tmp_path):
    def write_export(name, price, update_day):
        line = dict(
            order_number=1, delivery_type="standard", unit_price=price, shipping_fee=0
        )
        line |= dict(
            create_time="01 Jan 2022 10:00", update_time=f"{update_day} Jan 2022 10:00"
        )
        records = [
            ORDER_LINES.names,
            [line.get(name) for name in ORDER_LINES.names],
            ["short"],
        ]
        (tmp_path / name).mkdir()
        (tmp_path / name / "export.csv").write_text("\n".join(map(csv_record, records)))
        return f"{tmp_path}/{name}"

    def read_column(path, column):
        return [
            str(value)
            for (value,) in collect_sorted_rows(
                VersionedTable(spark, path).read(), column
            )
        ]

    first_export = write_export("first", "12.50", 10)
    second_export = write_export("second", "13.75", 11)
    decimal_csv_flags = ["--csv", "--decimals"]
    main(["load", first_export, f"{tmp_path}/load", *decimal_csv_flags])
    main(
        [
            "warehouse",
            first_export,
            f"{tmp_path}/warehouse",
            *decimal_csv_flags,
            "--stop-after",
            "noted",
        ]
    )
    main(["stream", "lines", first_export, f"{tmp_path}/stream", "--csv"])
    for job in ("load", "warehouse", "stream"):
        assert read_column(tmp_path / job / "orders", "total_payment") == ["12.500000"]
        assert read_column(tmp_path / job / "quarantine", "record_text") == ["short"]
    main(["merge", f"{tmp_path}/load/orders", "export", second_export, "--csv"])
    assert read_column(tmp_path / "load/orders", "total_payment") == ["13.750000"]
    assert read_column(tmp_path / "load/orders/quarantine", "record_text") == ["short"]
