"""Resumable end-to-end warehouse pipeline, from raw lines to the dimension table."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderloom.functions.logic import sum_or_zero
from orderloom.jobs.dimensions import build_initial_history
from orderloom.jobs.lines import clean_lines, find_rejected_lines
from orderloom.jobs.maintenance import note_deliveries, prune_orders
from orderloom.jobs.orders import build_orders
from orderloom.operators.mutations import ChangeSet
from orderloom.reports.standard import revenue_by_city
from orderloom.rules import ORDER_YEAR
from orderloom.sources.history import Commit
from orderloom.sources.versioned import ChangeBuilder, VersionedTable


class _Stage(NamedTuple):
    table: VersionedTable
    commit: Callable[[str], Commit]
    amount: str = "total_payment"

    def figures(self) -> list[Column]:
        return [
            F.count("*").alias("row_count"),
            sum_or_zero(F.expr(self.amount)).alias("amount"),
        ]


def run_warehouse(
    raw: DataFrame, folder: str, stop_after: str | None = None
) -> DataFrame:
    """Run the stages not yet committed in the output folder, and return metrics for each stage.

    The stages are ``lines``, ``orders``, ``city_report``, ``noted``, ``pruned`` and ``dimension``.
    Each is a single commit labelled with its name, so its output and completion marker are written
    atomically. Rerunning a finished pipeline is a no-op. The lines that cleaning drops are written
    to the table ``rejected``.

    All metrics are computed from the stored output. Where pruning or the dimension load already
    scans a whole version, the metrics are observed during that scan.
    """
    observations: dict[str, Observation] = {}
    stages = _build_stages(raw, folder, observations)
    if stop_after not in (None, *stages):
        raise ValueError(f"stop_after must be one of {', '.join(stages)}")

    commits = {}
    for name, stage in stages.items():
        commits[name] = stage.table.find(name) or stage.commit(name)
        if name == stop_after:
            break

    def get_stage_metrics(name: str) -> DataFrame:
        if name in observations:
            values = [
                F.lit(value).alias(column)
                for column, value in observations[name].get.items()
            ]
            metrics = raw.sparkSession.range(1, numPartitions=1).select(values)
        else:
            stage = stages[name]
            metrics = stage.table.read(commits[name].version).agg(*stage.figures())
        return metrics.select(F.lit(name).alias("stage"), "row_count", "amount")

    return reduce(DataFrame.union, map(get_stage_metrics, commits))


def _build_stages(
    raw: DataFrame, folder: str, observations: dict[str, Observation]
) -> dict[str, _Stage]:
    """Build the stages in order. Running one may add an earlier stage's metrics to ``observations``."""
    lines, rejected, orders, report, dimension = (
        VersionedTable(raw.sparkSession, f"{folder}/{name}")
        for name in ("lines", "rejected", "orders", "city_report", "dimension")
    )

    def observe_metrics(name: str, df: DataFrame) -> DataFrame:
        # Must not be followed by a shuffle: a recomputed map task would double-count its rows.
        observations[name] = Observation()
        return df.observe(observations[name], *stages[name].figures())

    def store_lines(name: str) -> Commit:
        rejected.overwrite(find_rejected_lines(raw))
        return lines.create(clean_lines(raw), label=name)

    def apply_order_change(build_change: ChangeBuilder, name: str) -> Commit:
        # Status-based changes touch nearly every year, so skip the scan for affected partitions.
        return orders.apply(
            lambda df: replace(build_change(df), reach=None), label=name
        )

    def prune(latest_orders: DataFrame) -> ChangeSet:
        # The table may have been modified while the pipeline was stopped.
        is_noted_version = orders.describe() == orders.find("noted")
        return prune_orders(
            observe_metrics("noted", latest_orders)
            if is_noted_version
            else latest_orders
        )

    def store_dimension(name: str) -> Commit:
        return dimension.create(
            build_initial_history(observe_metrics("orders", orders.read(0))), label=name
        )

    stages = {
        "lines": _Stage(lines, store_lines, amount="unit_price + shipping_fee"),
        "orders": _Stage(
            orders,
            lambda name: orders.create(
                build_orders(lines.read(0)), ORDER_YEAR, label=name
            ),
        ),
        "city_report": _Stage(
            report,
            lambda name: report.create(revenue_by_city(orders.read(0)), label=name),
            amount="total",
        ),
        "noted": _Stage(orders, partial(apply_order_change, note_deliveries)),
        "pruned": _Stage(orders, partial(apply_order_change, prune)),
        "dimension": _Stage(dimension, store_dimension),
    }
    return stages
