"""Streaming jobs that consume the marketplace export."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.jobs.lines import (
    clean_lines,
    validate_decimal_records,
    validate_records,
    unreadable_amounts,
)
from orderloom.jobs.orders import build_orders, complete_orders, derive_export_orders
from orderloom.rules import ORDER_YEAR
from orderloom.schemas import DECIMAL_ORDERS, EXPORT_RECORDS, ORDER_LINES
from orderloom.sources.csv_lines import read_records
from orderloom.sources.csv_records import filter_valid_records, filter_rejected_records
from orderloom.sources.upserts import UpsertTable
from orderloom.sources.versioned import VersionedTable
from orderloom.sources.views import cached_scan
from orderloom.streaming.runner import ROCKSDB_STATE_SETTINGS, StreamJob, stream_paths


class LineIngestionJob(StreamJob):
    """Appends cleaned export records to ``lines`` and rejected ones, with a reason, to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = self.last_table = VersionedTable(spark, f"{folder}/lines")
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return validate_records(stream_df)

    def commit_batch(self, batch_df: DataFrame, batch: int) -> None:
        with cached_scan(batch_df) as validated_df:
            if not self.quarantine.has_batch(batch):
                self.quarantine.append(
                    filter_rejected_records(validated_df), batch=batch
                )
            self.lines.append(self._cleaned(validated_df), batch=batch)

    def read(self) -> DataFrame:
        if self.lines.exists():
            return self.lines.read()
        return self._cleaned(self.prepare(self._no_rows(EXPORT_RECORDS)))

    @staticmethod
    def _cleaned(validated_df: DataFrame) -> DataFrame:
        return clean_lines(
            filter_valid_records(validated_df), also_keep=["record_id", "file_name"]
        )


class FileIngestionJob(StreamJob):
    """Ingests CSV files from a stream of file paths without dropping any records.

    Each record goes to ``lines`` or ``quarantine`` with its source file and line. Fields are mapped by
    position, amounts keep their decimals, and unparseable ones are logged in ``unreadable_amounts``.
    ``orders`` holds the orders from all ingested files, including orders that span multiple files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = VersionedTable(spark, f"{folder}/lines")
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")
        self.unreadable_amounts = VersionedTable(spark, f"{folder}/unreadable_amounts")
        self.orders = self.last_table = VersionedTable(spark, f"{folder}/orders")

    def commit_batch(self, batch_df: DataFrame, batch: int) -> None:
        # Escape glob metacharacters so that Spark treats the paths as literals.
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in batch_df.collect()
        ]
        with cached_scan(
            validate_decimal_records(read_records(self.spark, paths))
        ) as validated_df:
            lines_df = validated_df.where(F.col("reason").isNull()).drop("reason")
            for table, output_df in (
                (self.quarantine, filter_rejected_records(validated_df)),
                (self.unreadable_amounts, unreadable_amounts(lines_df)),
                (self.lines, lines_df.drop("unreadable")),
            ):
                if not table.has_batch(batch):
                    table.append(output_df, batch=batch)
            if self.orders.exists():
                self.orders.apply(partial(complete_orders, raw=lines_df), batch=batch)
            else:
                self.orders.create(build_orders(lines_df), ORDER_YEAR, batch=batch)

    def read(self) -> DataFrame:
        return self.orders.read_or_empty(self._no_rows(DECIMAL_ORDERS))


def ingest_folder(spark: SparkSession, input_dir: str, folder: str) -> FileIngestionJob:
    """Ingest CSV files from ``input_dir`` into ``folder``, skipping file names seen in earlier runs."""
    job = FileIngestionJob(spark, folder)
    job.catch_up(stream_paths(spark, input_dir))
    return job


class OrderRollupJob(StreamJob):
    """Incrementally aggregates order lines into one row per order in ``orders``.

    Sums and maxima live in Spark's state store, so a micro-batch updates only its own orders. The
    state is limited to the requested ``columns`` but covers every order, so it is kept on disk.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str] = ("*",)
    ):
        super().__init__(spark, folder)
        self.columns = columns
        self.orders = self.last_table = UpsertTable(
            spark, f"{folder}/orders", ["source_order_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return derive_export_orders(stream_df).select(*self.columns)

    def commit_batch(self, batch_df: DataFrame, batch: int) -> None:
        self.orders.upsert(batch_df, batch)

    def read(self) -> DataFrame:
        if self.orders.exists():
            return self.orders.read()
        return self.prepare(self._no_rows(ORDER_LINES))
