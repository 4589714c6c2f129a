"""Test batch job outputs, crash recovery and rerun behaviour."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orderloom.jobs import dimensions, feed, maintenance, report_pack, validation
from orderloom.jobs.orders import load_orders
from orderloom.jobs.requests import Delete, Query, Update, run_requests
from orderloom.jobs.star import check_keys
from orderloom.jobs.warehouse import run_warehouse
from orderloom.operators import joins, scd
from orderloom.plans.dimensions import SCD2_APPLY_BATCHES_SQL
from orderloom.plans.loading import ORDER_WAREHOUSE_RUN_SQL
from orderloom.plans.versions import resume_batch_commits
from orderloom.reports import quality
from orderloom.rules import ORDER_KEY, ORDER_MONTH, TRACKED_COLUMNS
from orderloom.schemas import ORDER_CHANGES, ORDER_LINES, PURCHASE_ORDERS
from orderloom.sources import upserts
from orderloom.sources.csv_files import read_export
from orderloom.sources.parquet import load_table, table_path
from orderloom.sources.versioned import VersionedTable
from orderloom.sources.views import sync_view
from tests import support
from tests.support import (
    assert_matches_sql,
    crash_before_commit,
    crash_while_publishing,
    collect_sorted_rows,
)


@pytest.fixture
def load(spark, awkward_dir):
    return partial(load_table, spark, awkward_dir)


def get_file_mtimes(directory: Path):
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def test_warehouse_resumes_after_crash_and_is_idempotent(
    spark, load, awkward_dir, tmp_path
):
    run = partial(run_warehouse, load("order_lines"), str(tmp_path))
    with crash_before_commit("orders", version=2):
        run()
    mtimes_before_restart = get_file_mtimes(tmp_path)

    assert_matches_sql(run(), awkward_dir, ORDER_WAREHOUSE_RUN_SQL)
    valid, rejected = (
        VersionedTable(spark, tmp_path / name) for name in ("lines", "rejected")
    )
    assert (
        0
        < rejected.read().count()
        == load("order_lines").count() - valid.read().count()
    )
    final_mtimes = get_file_mtimes(tmp_path)
    assert mtimes_before_restart.items() < final_mtimes.items()
    run()
    assert get_file_mtimes(tmp_path) == final_mtimes
    with pytest.raises(ValueError, match="stop_after"):
        run(stop_after="lunch")


def test_resumed_warehouse_run_reads_each_stage_output_once(spark, load, tmp_path):
    run = partial(run_warehouse, load("order_lines"), str(tmp_path))
    metrics = []
    run(stop_after="noted")
    rows_read, _ = support.count_io_rows(spark, lambda: metrics.extend(run().collect()))
    assert rows_read <= sum(stage.row_count for stage in metrics) + len(metrics)


def test_table_change_between_runs_preserves_completed_stage_metrics(
    spark, load, tmp_path
):
    run = partial(run_warehouse, load("order_lines"), str(tmp_path))
    partial_metrics = collect_sorted_rows(run(stop_after="noted"))
    VersionedTable(spark, tmp_path / "orders").apply(maintenance.prune_orders)
    assert set(partial_metrics) < set(collect_sorted_rows(run()))


@pytest.mark.parametrize("price_type", ["long", "decimal(12,2)"])
def test_warehouse_metrics_for_edge_case_lines_are_stable_across_runs(
    spark, tmp_path, price_type
):
    def make_line(order_number, **overrides):
        defaults = dict(
            delivery_type="standard",
            create_time="05 May 2022 10:00",
            status="delivered",
        )
        return (
            defaults
            | dict(order_number=order_number, unit_price=100, shipping_fee=1)
            | overrides
        )

    # Synthetic lines with duplicates, nulls, null tokens and a malformed timestamp.
    edge_case_lines = [
        *[make_line(1, seller_note="NaN", delivered_date="NaT")] * 2,
        make_line(2, status="nan", unit_price=None, shipping_address3="nan"),
        make_line(3, create_time="never"),
        make_line(4, create_time="05 May 2020 10:00"),
        make_line(5, delivery_type="nan"),
        make_line(None),
        {},
    ]
    raw = support.table(spark, ORDER_LINES, edge_case_lines)
    raw = raw.withColumn("unit_price", F.col("unit_price").cast(price_type))
    first, second = (run_warehouse(raw, str(tmp_path)) for _ in range(2))
    assert first.dtypes == second.dtypes and collect_sorted_rows(
        first
    ) == collect_sorted_rows(second)
    assert collect_sorted_rows(first) == [
        ("city_report", 1, 155_405),
        ("dimension", 4, 155_405),
        ("lines", 5, 155_405),
        ("noted", 4, 155_405),
        ("orders", 4, 155_405),
        ("pruned", 2, 303),
    ]


def test_load_orders_resumes_partial_write_and_rejects_reload(spark, load, tmp_path):
    run = partial(
        load_orders, load("order_lines"), str(tmp_path), partition_by=ORDER_MONTH
    )
    with crash_while_publishing("orders_text"):
        run()
    table = run()
    export_df = read_export(spark, f"{tmp_path}/orders_text", PURCHASE_ORDERS, sep="|")
    assert (
        collect_sorted_rows(export_df) == collect_sorted_rows(table.read())
        and table.version_count() == 1
    )
    with pytest.raises(FileExistsError):
        run()


def test_sync_view_updates_target_to_match_source(spark, load):
    load("purchase_orders").createOrReplaceTempView("mine")
    load("order_extract").createOrReplaceTempView("theirs")
    for _ in range(2):
        sync_view(spark, "mine", "theirs", [ORDER_KEY])
        assert collect_sorted_rows(spark.table("mine")) == collect_sorted_rows(
            load("order_extract").distinct()
        )


@pytest.mark.parametrize(
    "faulty",
    [
        Update("true", ["typo = 1"]),
        Update("true", ["note"]),
        Update("true", ["note = typo"]),
        Delete("typo > 0"),
        Query("SELECT typo FROM orders"),
        Query("SELECT * FROM later", {"later": 2}),
        Query("DROP VIEW orders"),
    ],
)
def test_no_requests_run_if_any_is_invalid(spark, awkward_dir, tmp_path, faulty):
    table = VersionedTable(spark, str(tmp_path))
    table.adopt(table_path(awkward_dir, "purchase_orders"))
    with pytest.raises((AnalysisException, LookupError, ValueError)):
        run_requests(spark, table.path, [Delete("true"), faulty])
    assert table.version_count() == 1


def test_report_pack_writes_ten_tables_and_registers_two_views(spark, load, tmp_path):
    raw = load("order_lines")
    reports = report_pack.write_report_pack(raw, str(tmp_path))
    assert len(list((tmp_path / "reports").glob("*/_SUCCESS"))) == 10
    assert spark.table(report_pack.LINES_VIEW).count() == raw.count()
    assert spark.table(report_pack.ORDERS_VIEW).count() == reports["scatter"].count()


def test_step_view_matches_cleaning_row_counts(spark, load):
    raw = load("order_lines")
    view_counts = {
        step: spark.table(quality.STEP_VIEW).count()
        for step in quality.iter_cleaning_steps(raw)
    }
    assert view_counts == dict(
        collect_sorted_rows(quality.cleaning_row_counts(raw), "step", "row_count")
    )


def test_every_order_is_either_passed_or_quarantined(spark, load, tmp_path):
    valid_order = (
        load("purchase_orders")
        .limit(1)
        .withColumns(
            {
                ORDER_KEY: F.lit("sound"),
                "source_order_id": F.lit(-1),
                **dict.fromkeys(["total_unit_price", "shipping_fee"], F.lit(0)),
                **dict.fromkeys(["total_payment", "total_discount"], F.lit(0)),
                **dict.fromkeys(
                    ["phone", "customer_unified_key", "delivered_date"], F.lit(None)
                ),
                "created_at": F.lit("2022-05-06 07:08").cast("timestamp_ntz"),
                "date_key": F.lit("2022-05-06").cast("date"),
            }
        )
    )
    orders = load("purchase_orders").union(valid_order)
    failed = validation.quarantine_orders(orders, str(tmp_path))
    passed = spark.read.parquet(f"{tmp_path}/passed")
    assert ("sound",) in collect_sorted_rows(passed, ORDER_KEY)
    assert collect_sorted_rows(
        passed.union(failed.drop("broken_rules"))
    ) == collect_sorted_rows(orders)


def test_maintenance_commits_one_version_per_change(load, tmp_path):
    orders = load("purchase_orders")
    main, copy = maintenance.maintain_tables(
        orders, load("order_extract"), str(tmp_path)
    )
    assert [commit.operation for commit in main.commits()] == [
        "WRITE",
        "UPDATE",
        "MERGE",
    ]
    assert [commit.operation for commit in copy.commits()] == [
        "WRITE",
        "MERGE",
        "DELETE",
    ]
    assert collect_sorted_rows(main.read(0)) == collect_sorted_rows(orders)
    assert copy.read().schema == PURCHASE_ORDERS
    assert copy.read().count() == copy.describe().num_rows


def test_synchronise_accepts_versioned_tables_and_view_names(spark, load, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    extract = load("order_extract").distinct()
    table.create(load("purchase_orders"))
    extract.createOrReplaceTempView("extract")
    assert collect_sorted_rows(
        maintenance.synchronise(table, "extract").result()
    ) == collect_sorted_rows(extract)
    assert collect_sorted_rows(
        maintenance.synchronise("extract", table).result()
    ) == collect_sorted_rows(table.read())


def test_upsert_export_is_idempotent_and_keeps_keys_unique(spark, load, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.create(load("purchase_orders"))
    upsert = partial(maintenance.upsert_export, raw_lines=load("order_lines"))
    first = table.apply(upsert)
    second = table.apply(upsert)
    assert first.rows_inserted > 0 and first.rows_updated > 0
    assert (second.rows_inserted, second.rows_updated) == (0, 0)
    assert (
        len(set(collect_sorted_rows(table.read(), ORDER_KEY)) - {(None,)})
        == second.num_rows
    )


def test_cdc_batches_commit_exactly_once_and_match_full_feed_result(
    spark, load, awkward_dir, tmp_path
):
    changes = load("order_changes")
    orders = feed.CdcOrderTable(
        spark, f"{tmp_path}/orders", table_path(awkward_dir, "purchase_orders")
    )
    with crash_before_commit("orders", version=2):
        orders.catch_up(changes)
    assert (
        orders.versions.version_count(),
        len(orders.versions.uncommitted_folders()),
    ) == (2, 1)

    orders.catch_up(changes)
    orders.catch_up(changes)
    assert [commit.batch for commit in orders.versions.commits()] == [None, 0, 2, 7]
    expected = feed.apply_changes(load("purchase_orders"), changes).result()
    assert collect_sorted_rows(
        orders.read().drop(feed.LAST_CHANGE_COLUMN)
    ) == collect_sorted_rows(expected)

    orders.versions.restore(0)
    orders.catch_up(changes)
    assert collect_sorted_rows(
        orders.read().drop(feed.LAST_CHANGE_COLUMN)
    ) == collect_sorted_rows(expected)


def make_order_change(change_id, key, batch, day, **values):
    changed_at = day and support.january_day(day)
    return {
        ORDER_KEY: key,
        "change_id": change_id,
        "batch_no": batch,
        "changed_at": changed_at,
        **values,
    }


def write_change_feed(spark, data_dir, orders, changes):
    get_path = partial(table_path, data_dir)
    support.table(spark, PURCHASE_ORDERS, orders).write.parquet(
        get_path("purchase_orders")
    )
    support.table(spark, ORDER_CHANGES, changes).write.parquet(
        get_path("order_changes")
    )


def test_large_batch_scans_existing_orders_once(spark, tmp_path):
    existing_orders = [{ORDER_KEY: str(n)} for n in range(20_000)]
    changes = [make_order_change(n, str(n), 1, 2) for n in range(0, 21_000, 10)]
    write_change_feed(spark, tmp_path, existing_orders, changes)
    orders = feed.CdcOrderTable(
        spark, f"{tmp_path}/orders", table_path(tmp_path, "purchase_orders")
    )
    stage_batch = partial(
        orders.stage_batch, load_table(spark, tmp_path, "order_changes"), 1
    )
    rows_read, rows_written = support.count_io_rows(spark, stage_batch)
    assert rows_read <= len(existing_orders) + 3 * len(changes) and rows_written == len(
        changes
    )


def test_key_filter_false_positives_are_left_unchanged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    monkeypatch.setattr(upserts, "MAX_SCAN_KEYS", 0)
    keys = [None, "twice", "twice", "idle", "idle", *map(str, range(300))]
    existing_orders = [
        {ORDER_KEY: key, "updated_at": support.january_day(5), "total_payment": 1}
        for key in keys
    ]
    stale_changes = [
        make_order_change(100 + n, str(n), 1 + n % 3, 5, total_payment=9)
        for n in range(270)
    ]
    changes = [
        make_order_change(1, None, 1, 6, total_payment=9),
        make_order_change(2, "299", 1, None, total_payment=9),
        make_order_change(3, "twice", 1, 6, status="delivered", total_payment=11),
        *[make_order_change(4, "new", 2, 6, status="delivered", total_payment=1000)]
        * 2,
        make_order_change(5, "298", 2, 6),
    ]
    write_change_feed(spark, tmp_path, existing_orders, changes + stale_changes)
    assert collect_sorted_rows(resume_batch_commits(spark, str(tmp_path))) == [
        (0, None, 305, 0, 305),
        (1, 1, 305, 2, 325),
        (2, 2, 306, 3, 1324),
        (3, 3, 306, 3, 1324),
    ]


def test_load_dimension_publishes_current_and_history_and_rejects_reload(
    spark, load, tmp_path
):
    orders = VersionedTable(spark, f"{tmp_path}/orders")
    orders.create(load("purchase_orders"))
    with crash_while_publishing("history"):
        dimensions.load_dimension(orders, str(tmp_path))
    dimension_df = dimensions.load_dimension(orders, str(tmp_path)).read()
    assert dict(dimension_df.dtypes)[scd.EXPIRY_TS] == "timestamp_ntz"
    for name in ("current", "history"):
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{name}")
        ) == collect_sorted_rows(dimension_df)
    with pytest.raises(FileExistsError):
        dimensions.load_dimension(orders, str(tmp_path))


def test_batched_history_resumes_and_never_rewrites_closed_rows(
    spark, load, awkward_dir, tmp_path
):
    changes = load("order_changes")

    def run():
        history = dimensions.BatchedHistory(spark, str(tmp_path))
        history.start(load("purchase_orders").select(ORDER_KEY, *TRACKED_COLUMNS))
        history.catch_up(changes)
        return history

    with crash_before_commit("dimension", version=2):
        run()
    history = run()

    dimension = history.dimension
    assert_matches_sql(
        scd.format_period_bounds(dimension.read()), awkward_dir, SCD2_APPLY_BATCHES_SQL
    )
    closed_row_files = [
        set(dimension.read(version, partition=0).inputFiles()) for version in (1, 2, 3)
    ]
    assert closed_row_files[0] < closed_row_files[1] < closed_row_files[2]

    late_change_ids = []
    for version, batch in enumerate([0, 2, 7]):
        effective_ts_by_key = dict(
            collect_sorted_rows(
                dimension.read(version, partition=1), ORDER_KEY, scd.EFFECTIVE_TS
            )
        )
        for change in changes.where(F.col("batch_no") == batch).collect():
            effective_ts = effective_ts_by_key.get(change.purchase_order_id)
            if effective_ts and change.changed_at and change.changed_at <= effective_ts:
                late_change_ids.append((change.change_id,))
    assert collect_sorted_rows(history.late_changes.read(), "change_id") == sorted(
        late_change_ids
    )


@pytest.mark.parametrize("keys", [["a"], ["a", "b", "b"]])
def test_each_fact_must_match_exactly_one_dimension_row(spark, keys):
    facts = support.table(spark, "day_id string", [("a",), ("b",), ("b",)])
    check_keys(facts, facts.distinct())
    with pytest.raises(RuntimeError, match="day_id b"):
        check_keys(
            facts, support.table(spark, "day_id string", [(key,) for key in keys])
        )
