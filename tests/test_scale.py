"""Query plan properties that determine scalability on a large cluster."""

import random
import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderloom.jobs.dimensions import build_address_history
from orderloom.jobs.orders import build_orders
from orderloom.operators import mutations, timeline
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join
from orderloom.plans import analytics, quality, reports, steps
from orderloom.reports.quality import ORDER_LEVEL_COLUMNS, find_line_conflicts
from orderloom.schemas import ORDER_LINES
from orderloom.session import session_settings
from orderloom.sources import workspace
from orderloom.sources.parquet import load_table
from orderloom.sources.views import cached_scan
from tests.support import (
    get_executed_plan,
    collect_sorted_rows,
    count_shuffled_rows,
    table,
)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame where a third of the keys are null and the rest are unique."""
    return spark.range(num_rows).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"), "id"
    )


def test_build_orders_shuffles_once_with_pushdown_and_column_pruning(
    spark, awkward_dir
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            build_orders(load_table(spark, awkward_dir, "order_lines"))
        )
    assert count_shuffles(plan) == 1
    assert "IsNotNull(order_number)" in plan
    assert "item_name" not in plan and "Python" not in plan


def test_address_history_without_hot_keys_shuffles_once(spark, awkward_dir):
    orders = load_table(spark, awkward_dir, "purchase_orders")
    assert count_shuffles(get_executed_plan(build_address_history(orders))) == 1


@pytest.mark.parametrize(
    "query, pushed",
    [
        (steps.update_where, "EqualTo(status,delivered)"),
        (steps.delete_where, "LessThan(date_key"),
    ],
)
def test_mutation_predicate_is_pushed_down(spark, awkward_dir, query, pushed):
    assert (
        pushed
        in get_executed_plan(query(spark, awkward_dir)).partition("PushedFilters")[2]
    )


def test_small_upsert_shuffles_only_target_keys(spark):
    target = spark.range(100_000).select(
        "id", F.md5(F.col("id").cast("string")).alias("heavy")
    )
    source = table(spark, "id long, heavy string", [(1, "new"), (-1, "new")])
    target, source = (workspace.materialize(df, "side") for df in (target, source))
    assignments = mutations.assign_from_source(target.columns)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        plan = get_executed_plan(
            mutations.merge(target, source, ["id"], assignments, assignments).written()
        )
    assert re.search("BroadcastHashJoin .* LeftOuter", plan) and "FullOuter" not in plan
    assert not re.search(r"- Exchange .*\n.* AS target", plan)


def test_cached_scan_caches_only_within_context(spark):
    df = spark.range(7, 70)
    with cached_scan(df) as cached:
        assert "InMemoryTableScan" in get_executed_plan(cached.where("id > 8"))
    assert "InMemoryTableScan" not in get_executed_plan(df.where("id > 8"))


def test_top_n_queries_apply_limit_before_shuffle(spark, awkward_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        reports.top_customers(spark, awkward_dir)
    )
    per_city_plan = get_executed_plan(
        analytics.top_customers_by_city(spark, awkward_dir)
    )
    assert re.search(r"WindowGroupLimit .* Partial", per_city_plan)


@pytest.mark.parametrize(
    "query",
    [
        analytics.cancellation_rates,
        analytics.delivery_time_by_city,
        analytics.revenue_by_area_levels,
        quality.cleaning_row_counts,
        quality.line_column_profile,
        quality.line_summary_stats,
        reports.orders_by_refund_initiator,
    ],
)
def test_multi_step_reports_scan_source_once(spark, awkward_dir, query):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def create_near_duplicate_lines(spark, num_lines: int, order_number_expr):
    """Create lines with identical order-level values, except for the first line's status."""
    lines = spark.range(num_lines, numPartitions=4).withColumn(
        "order_number", order_number_expr
    )
    status = F.when(F.col("id") == 0, "b").otherwise("a")
    return lines.withColumns(
        dict.fromkeys(ORDER_LEVEL_COLUMNS, F.lit("a")) | {"status": status}
    )


def test_conflict_detection_shuffles_consistent_lines_once(spark):
    conflicts = find_line_conflicts(
        create_near_duplicate_lines(spark, 2000, F.floor(F.col("id") / 2))
    )
    assert count_shuffled_rows(spark, conflicts.collect) < 2000 + 1000 + 10
    assert collect_sorted_rows(conflicts) == [(0, "status", 2, "a", "b", 2)]


def test_conflict_detection_counts_only_conflicting_columns(spark):
    lines = create_near_duplicate_lines(spark, 2000, F.floor(F.col("id") / 2))
    conflicts = find_line_conflicts(
        lines.withColumn("status", F.col("id").cast("string"))
    )
    assert count_shuffled_rows(spark, conflicts.collect) <= 1000 + 3 * 2000
    assert (
        collect_sorted_rows(conflicts, "column_name", "n_values", "n_lines")
        == [("status", 2, 2)] * 1000
    )


def test_conflict_detection_aggregates_hot_keys_before_shuffle(spark):
    with session_settings(spark, {timeline.HOT_KEY_ROWS_SETTING: "100"}):
        conflicts = find_line_conflicts(
            create_near_duplicate_lines(spark, 2000, F.col("id") % 2)
        )
    assert count_shuffled_rows(spark, conflicts.collect) < 100
    assert collect_sorted_rows(conflicts) == [(0, "status", 2, "a", "b", 1000)]


def test_conflict_detection_counts_duplicate_lines_and_ignores_missing_values(
    spark, slicing
):
    def make_line(order_number, **overrides):
        return (
            dict(
                order_number=order_number, delivery_type="standard", create_time="noon"
            )
            | overrides
        )

    # Synthetic lines with nulls, missing-value tokens, duplicates and near-duplicates.
    lines = [
        *[make_line(1, status=status) for status in ("a", "A", "a ", "", None, "nan")]
        * 2,
        *[
            make_line(2, status="a"),
            make_line(2, pay_method="a"),
            make_line(2, status="NaT"),
        ],
        *[make_line(3, status="a"), make_line(3, status="b", delivery_type="NaN")],
        *[make_line(None, status="a"), make_line(None, status="b"), {}],
    ]
    conflicts = find_line_conflicts(table(spark, ORDER_LINES, lines))
    assert collect_sorted_rows(conflicts) == [(1, "status", 4, "", "a ", 12)]


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(spark):
    df = create_skewed_df(spark, 90_000).withColumn(
        "padding", F.md5(F.col("id").cast("string"))
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
    }
    with session_settings(spark, skew_join_settings):
        joined = lookup_join(df, df.groupBy("key").count(), ["key"])
        regrouped = joined.groupBy("key").agg(
            F.max("padding"), F.max("count").alias("n")
        )
        assert "skew=true" in get_executed_plan(regrouped.where("n > 1"))


def test_timeline_splits_hot_key_with_clustered_timestamps(spark):
    clustered_time = F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(
        F.col("id") * 10**9
    )
    df = create_skewed_df(spark, 90_000).withColumn("time", clustered_time)
    with session_settings(spark, {timeline.HOT_KEY_ROWS_SETTING: "4000"}):
        skewed_timeline = timeline.Timeline.of(df, ["key"], ["time"])
    scanned = skewed_timeline.scan(place=timeline.sum_before(F.lit(1)))
    assert scanned.busy.groupBy("_slice").count().agg(F.max("count")).first()[0] < 4000
    assert scanned.ordinary.where("key IS NULL").isEmpty()
    assert collect_sorted_rows(scanned.rows().where("key IS NULL"), "place") == [
        (n,) for n in range(30_000)
    ]


def test_timeline_scans_match_python_reference(spark, slicing):
    rng = random.Random(0)
    series = {size: rng.choices(range(-50, 50), k=size) for size in (1, 2, 90, 400)}
    rows = [
        (k, *divmod(n, 50), v)
        for k, values in series.items()
        for n, v in enumerate(values)
    ]
    df = table(
        spark, "key int, page int, line int, value long", rng.sample(rows, len(rows))
    )

    value = F.col("value")
    scans = {
        "previous": timeline.lag_value(value),
        "following": timeline.lead_value(value),
        "max_before": timeline.max_before(value),
        "sum_before": timeline.sum_before(value),
        "sum_after": timeline.sum_after(value),
        "sum_of_all": timeline.sum_of_all(value),
    }
    expected = [
        row
        for values in series.values()
        for row in zip(
            [None, *values],
            [*values[1:], None],
            [None, *accumulate(values, max)],
            [0, *accumulate(values)],
            [sum(values) - running_total for running_total in accumulate(values)],
            [sum(values)] * len(values),
        )
    ]
    scanned = timeline.Timeline.of(df, ["key"], ["page", "line"]).scan(**scans).rows()
    assert [
        row[3:] for row in collect_sorted_rows(scanned, "key", "page", "line", *scans)
    ] == expected


def test_connected_components_with_few_edges_per_task(spark):
    nodes = random.Random(0).sample(range(-(10**6), 10**6), 1200)
    chain = nodes[:800]
    star = nodes[800:1198]
    pair = nodes[1198:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        pair,
        pair[::-1],
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        labels = connected_components(
            table(spark, "a long, b long", edges), edges_per_portion=100
        )
    components = labels.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in components.collect()) == sorted(
        map(sorted, [chain, star, pair])
    )


def test_materialize_writes_under_checkpoint_root(spark):
    files = workspace.materialize(spark.range(1), "numbers").inputFiles()
    assert all(
        workspace.get_checkpoint_root(spark).removeprefix("file:") in file
        for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
