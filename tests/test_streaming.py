"""Tests for the streaming jobs with randomly ordered input batches and injected crashes."""

import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.cli import STREAMS
from orderloom.operators.cleaning import add_placeholder_columns
from orderloom.operators.scd import format_period_bounds
from orderloom.plans import streams
from orderloom.schemas import ORDER_CHANGES, ORDER_LINES
from orderloom.sources.parquet import table_path
from orderloom.streaming import changes, exports
from orderloom.streaming.runner import stream_files
from tests.awkward import TABLE_SCHEMAS, csv_record
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    crash_before_commit,
    january_day,
    count_io_rows,
    collect_sorted_rows,
    run_sql,
)


def run_stream_with_crash(
    spark, make_job, data_dir, table_name, inbox: Path, last_table: str
):
    """Stream a table in three batches, creating a new job instance for each run.

    The second run crashes just before its last commit. The third completes, but its checkpoint
    commit marker is deleted, so Spark replays a batch that was already written to the tables.
    """
    records = pq.read_table(table_path(data_dir, table_name))
    shuffled_indices = random.Random(0).sample(range(len(records)), len(records))
    inbox.mkdir()

    def write_batch(batch_index):
        pq.write_table(
            records.take(shuffled_indices[batch_index::3]),
            inbox / f"{batch_index}.parquet",
        )

    def run_job():
        job = make_job()
        job.catch_up(stream_files(spark, str(inbox), TABLE_SCHEMAS[table_name]))
        return job

    write_batch(0)
    run_job()
    write_batch(1)
    with crash_before_commit(last_table):
        run_job()
    write_batch(2)
    for commit_marker in Path(run_job().folder, "checkpoint", "commits").glob("*2*"):
        commit_marker.unlink()
    return run_job()


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    def run_job(job_class, table_name, last_table, *job_args):
        def make_job():
            return job_class(spark, f"{tmp_path}/job", *job_args)

        return run_stream_with_crash(
            spark, make_job, awkward_dir, table_name, tmp_path / "inbox", last_table
        )

    return run_job


def assert_columns_match_sql(result, data_dir, sql):
    assert_matches_sql(result.select(run_sql(data_dir, sql).columns), data_dir, sql)


def test_line_ingestion(feed, awkward_dir):
    job = feed(exports.LineIngestionJob, "export_records", "lines")
    assert_columns_match_sql(job.read(), awkward_dir, streams.STREAM_CLEAN_LINES_SQL)
    all_record_ids = (
        job.read().select("record_id").union(job.quarantine.read().select("record_id"))
    )
    assert_columns_match_sql(
        all_record_ids,
        awkward_dir,
        "SELECT record_id FROM export_records WHERE record_no > 0",
    )


def test_order_rollup(spark, feed, awkward_dir):
    job = feed(exports.OrderRollupJob, "order_lines", "orders")
    assert_columns_match_sql(job.read(), awkward_dir, streams.STREAM_ORDER_ROLLUP_SQL)
    assert (
        "RocksDBStateStoreProvider"
        in Path(job.folder, "checkpoint/offsets/0").read_text()
    )
    assert not any(spark.conf.get(setting, None) for setting in job.settings)


def test_city_revenue(feed, awkward_dir):
    job = feed(changes.CityRevenueJob, "order_changes", "latest_changes")
    assert_columns_match_sql(
        job.read(), awkward_dir, streams.STREAM_REVENUE_BY_CITY_SQL
    )
    assert len(job.orders.versions.read().inputFiles()) == 3


def test_hourly_changes(feed, awkward_dir):
    job = feed(changes.HourlyChangesJob, "order_changes", "figures")
    assert_columns_match_sql(job.read(), awkward_dir, streams.STREAM_HOURLY_CHANGES_SQL)
    assert len(job.figures.versions.read().inputFiles()) == 3


def test_order_upserts(feed, awkward_dir):
    initial_path = table_path(awkward_dir, "purchase_orders")
    job = feed(changes.OrderUpsertJob, "order_changes", "orders", initial_path)
    assert_columns_match_sql(job.read(), awkward_dir, streams.STREAM_SCD1_UPSERT_SQL)
    assert [commit.batch for commit in job.orders.versions.commits()] == [None, 0, 1, 2]


def test_status_history(feed, awkward_dir):
    job = feed(changes.StatusHistoryJob, "order_changes", "history")
    assert_columns_match_sql(
        format_period_bounds(job.read()), awkward_dir, streams.STREAM_SCD2_HISTORY_SQL
    )
    for version in range(3):
        current_row_counts = (
            job.history.read(version)
            .groupBy("purchase_order_id")
            .agg(F.sum("is_current"))
        )
        assert {count for _, count in current_row_counts.collect()} == {1}


def test_stalled_orders(feed, awkward_dir):
    job = feed(changes.StalledOrdersJob, "order_changes", "stalled")
    assert_columns_match_sql(job.read(), awkward_dir, streams.STREAM_STALLED_ORDERS_SQL)


def test_stalled_order_is_flagged_as_event_time_advances_and_cleared_on_delivery(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = changes.StalledOrdersJob(spark, f"{tmp_path}/job")

    def process_change(change_id, order_id, changed_at, status):
        change = dict(
            change_id=change_id,
            purchase_order_id=order_id,
            changed_at=changed_at,
            status=status,
        )
        pq.write_table(
            create_arrow_table(ORDER_CHANGES, [change]), inbox / f"{change_id}.parquet"
        )
        stalled_orders = job.catch_up(stream_files(spark, str(inbox), ORDER_CHANGES))
        return collect_sorted_rows(stalled_orders, "purchase_order_id", "since_ts")

    assert process_change(1, "a", january_day(1), "pending") == []
    assert process_change(2, "b", january_day(4), "pending") == []
    assert process_change(3, "b", january_day(5), "shipped") == [("a", january_day(1))]
    assert process_change(4, "a", january_day(2), "delivered") == []


def test_job_with_existing_output_and_no_checkpoint_fails_to_start(
    spark, awkward_dir, tmp_path
):
    job = changes.HourlyChangesJob(spark, str(tmp_path))
    job.figures.upsert(job.read(), batch=0)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        job.start(
            stream_files(spark, table_path(awkward_dir, "order_changes"), ORDER_CHANGES)
        )


@pytest.mark.parametrize("name", sorted(STREAMS.keys() - {"upserts"}))
def test_empty_inbox_returns_empty_result(spark, tmp_path, name):
    (tmp_path / "inbox").mkdir()
    make_job, schema = STREAMS[name]
    input_stream = stream_files(spark, f"{tmp_path}/inbox", schema)
    result = make_job(spark, f"{tmp_path}/job").catch_up(input_stream)
    assert result.isEmpty() and len(result.columns) >= 4


@pytest.mark.parametrize("name", ["upserts", "revenue", "hourly", "history", "stalled"])
def test_single_message_io_is_bounded_regardless_of_table_size(spark, tmp_path, name):
    def create_messages(start, end):
        change_id = F.col("id")
        timestamp = F.timestamp_add(
            "MINUTE", change_id, F.lit("2022-01-01").cast("timestamp_ntz")
        )
        df = spark.range(start, end, numPartitions=1).select(
            change_id.alias("change_id"),
            F.md5(F.floor(change_id / 3).cast("string")).alias("purchase_order_id"),
            *[
                timestamp.alias(column)
                for column in ("changed_at", "received_at", "updated_at")
            ],
            F.lit(["pending", "shipped"])[(change_id % 2).cast("int")].alias("status"),
            (change_id % 50).cast("string").alias("city"),
        )
        return add_placeholder_columns(df, ORDER_CHANGES)

    def measure_incremental_io(initial_count):
        inbox = f"{tmp_path}/inbox{initial_count}"
        create_messages(0, initial_count).write.parquet(inbox)
        job = STREAMS[name][0](
            spark, f"{tmp_path}/job{initial_count}", *[inbox] * (name == "upserts")
        )
        job.catch_up(stream_files(spark, inbox, ORDER_CHANGES))
        create_messages(initial_count, initial_count + 1).write.parquet(
            inbox, mode="append"
        )
        return count_io_rows(
            spark, lambda: job.catch_up(stream_files(spark, inbox, ORDER_CHANGES))
        )

    for rows_read, rows_written in map(measure_incremental_io, (10_000, 100_000)):
        assert 0 < rows_read < 2_000 and 0 < rows_written < 10


def test_stream_fails_to_resume_after_table_restore(spark, awkward_dir, tmp_path):
    records = pq.read_table(table_path(awkward_dir, "export_records"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = exports.LineIngestionJob(spark, f"{tmp_path}/job")

    def ingest_batch(batch_index):
        pq.write_table(records[batch_index::3], inbox / f"{batch_index}.parquet")
        job.catch_up(stream_files(spark, str(inbox), TABLE_SCHEMAS["export_records"]))

    ingest_batch(0)
    ingest_batch(1)
    job.lines.restore(0)
    with pytest.raises(Exception, match="restored"):
        ingest_batch(2)


def test_csv_ingestion_is_exactly_once_and_merges_orders_across_files(spark, tmp_path):
    def make_csv_line(order_number, price, phone=None):
        values = dict(
            order_number=order_number,
            unit_price=price,
            billing_phone=phone,
            shipping_fee=0,
        )
        values |= dict(
            delivery_type="standard", create_time=f"01 Jan {2019 + order_number} 10:00"
        )
        return csv_record([values.get(name) for name in ORDER_LINES.names])

    def ingest():
        return exports.ingest_folder(spark, str(inbox), f"{tmp_path}/job")

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    assert ingest().read().isEmpty()
    (inbox / "a.csv").write_text(
        "\n".join(
            ["header", make_csv_line(1, "12.50", 7), '"open', make_csv_line(2, "")]
        )
    )
    ingest()
    (inbox / "b[1].csv").write_text(
        "\n".join(["", make_csv_line(1, "0.25", 8), make_csv_line(3, "free"), ""])
    )
    with crash_before_commit("orders"):
        ingest()
    ingest()
    job = ingest()

    assert collect_sorted_rows(
        job.read(), "source_order_id", "total_payment", "phone"
    ) == [
        (1, Decimal("12.75"), "0000000008"),
        (2, 155000, None),
        (3, 0, None),
    ]
    assert job.orders.version_count() == 2 and job.lines.read().count() == 4
    assert collect_sorted_rows(job.quarantine.read(), "file_name", "line_no") == [
        ("a.csv", 3)
    ]
    assert collect_sorted_rows(
        job.unreadable_amounts.read(), "file_name", "raw_text"
    ) == [("b[1].csv", "free")]
