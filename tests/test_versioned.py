"""Tests for versioned tables: commits, history, time travel and state after failed writes."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from orderloom.operators import joins
from orderloom.operators.mutations import (
    delete_where,
    assign_from_source,
    merge,
    merge_sync,
    update_where,
)
from orderloom.session import session_settings
from orderloom.sources import upserts
from orderloom.sources.upserts import UpsertTable
from orderloom.sources.versioned import VersionedTable
from tests.support import (
    sort_rows,
    count_io_rows,
    collect_sorted_rows,
    count_shuffled_rows,
    table,
)

SCHEMA = "key int, state string"
ROWS = [(1, "new"), (2, "new"), (3, "a/b c")]


def finish(rows):
    return update_where(rows, F.col("key") == 1, {"state": F.lit("done")})


def drop_new(rows):
    return delete_where(rows, F.col("state") == "new")


@pytest.fixture
def blank(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/table")


@pytest.fixture
def stored(spark, blank):
    blank.create(table(spark, SCHEMA, ROWS), at="2023-09-13 08:00")
    return blank


def test_reopened_table_supports_history_and_time_travel(spark, stored):
    stored.apply(finish, at="2023-09-14")
    stored.apply(drop_new, at=datetime(2023, 9, 14, 9))
    stored.restore(1, at="2023-09-15T07:00+07:00")
    reopened = VersionedTable(spark, stored.path)

    assert [row[:7] for row in reopened.history().collect()] == [
        (3, datetime(2023, 9, 15), "RESTORE", 3, 3, 0, 2),
        (2, datetime(2023, 9, 14, 9), "DELETE", 2, 0, 0, 1),
        (1, datetime(2023, 9, 14), "UPDATE", 3, 0, 1, 0),
        (0, datetime(2023, 9, 13, 8), "WRITE", 3, 3, 0, 0),
    ]
    timestamps = [
        "2023-09-13 08:00",
        "2023-09-13 23:59:59.999999",
        "2023-09-14",
        "2030-01-01",
    ]
    assert [reopened.version_at(timestamp) for timestamp in timestamps] == [0, 0, 1, 3]
    assert collect_sorted_rows(reopened.read(0)) == ROWS
    assert collect_sorted_rows(reopened.read_as_of("2023-09-14 12:00")) == [
        (1, "done"),
        (3, "a/b c"),
    ]
    assert collect_sorted_rows(reopened.read()) == collect_sorted_rows(reopened.read(1))


def test_invalid_operations_raise_without_side_effects(spark, stored):
    for version in (-1, 1):
        with pytest.raises(LookupError):
            stored.read(version)
    with pytest.raises(LookupError):
        stored.read_as_of("2023-09-13")
    with pytest.raises(LookupError):
        stored.read_change()
    with pytest.raises(FileExistsError):
        stored.create(stored.read())
    with pytest.raises(ValueError, match="not later"):
        stored.apply(finish, at="2023-09-13 08:00")
    with pytest.raises(ValueError, match="key:int"):
        stored.append(table(spark, "key long, state string", []))
    with pytest.raises(ValueError, match="no partitions"):
        stored.read(partition="new")
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, f"{stored.path}-missing").apply(finish)
    assert stored.version_count() == 1
    assert stored.uncommitted_folders() == []


def test_failed_write_leaves_table_unchanged(spark, stored):
    conflicting_source = table(spark, SCHEMA, [(1, "x"), (1, "y")])
    with pytest.raises(Exception, match="source rows differ"):
        stored.apply(partial(merge_sync, source=conflicting_source, keys=["key"]))
    assert collect_sorted_rows(stored.read()) == ROWS
    assert stored.apply(finish).version == 1


def test_staged_change_is_invisible_and_conflicts_with_concurrent_commit(spark, stored):
    staged = stored.stage_change(finish)
    assert collect_sorted_rows(stored.read()) == ROWS
    VersionedTable(spark, stored.path).apply(drop_new)
    with pytest.raises(FileExistsError):
        stored.publish(staged)
    assert collect_sorted_rows(stored.read()) == [(3, "a/b c")]
    assert stored.uncommitted_folders() == [f"{stored.path}/{staged.folders[0]}"]


def test_reads_have_snapshot_isolation(stored):
    snapshot = stored.read()
    stored.apply(drop_new)
    assert collect_sorted_rows(snapshot) == ROWS


def test_append_preserves_existing_files_and_allows_new_columns(spark, stored):
    commit = stored.append(
        table(spark, f"{SCHEMA}, extra int", [(4, "new", 9)]), batch=5
    )
    assert commit.folders[:1] == stored.describe(0).folders
    assert commit.num_rows == 4
    assert collect_sorted_rows(stored.read()) == [
        *[(*row, None) for row in ROWS],
        (4, "new", 9),
    ]
    stored.apply(finish)
    assert [stored.has_batch(batch_id) for batch_id in (4, 5, 6)] == [True, True, False]


def test_adopted_source_files_are_not_modified(spark, blank, tmp_path):
    source_dir = tmp_path / "source"
    table(spark, SCHEMA, ROWS).write.parquet(str(source_dir))
    original_files = sorted(source_dir.iterdir())
    blank.adopt(str(source_dir))
    assert blank.apply(drop_new).num_rows == 1
    assert collect_sorted_rows(blank.read(0)) == ROWS
    assert sorted(source_dir.iterdir()) == original_files


def test_partition_update_does_not_rewrite_other_partitions(spark, blank):
    blank.create(table(spark, SCHEMA, ROWS), partition_by="state")
    other_files = blank.read(partition="a/b c").inputFiles()
    commit = blank.apply(finish, partition="new", keep_actions=True)

    assert blank.read(partition="a/b c").inputFiles() == other_files != []
    assert collect_sorted_rows(blank.read(partition="done")) == [(1, "done")]
    assert collect_sorted_rows(blank.read()) == [(1, "done"), *ROWS[1:]]
    assert collect_sorted_rows(blank.read_change().report()) == [
        ("keep", 2, "new"),
        ("update", 1, "done"),
    ]
    assert commit.num_rows == 3


def test_mutation_with_no_matches_writes_no_data(spark, stored):
    stored.apply(drop_new)
    for mutation in (finish, drop_new):
        assert count_io_rows(spark, partial(stored.apply, mutation))[1] == 0
    assert [commit.operation for commit in stored.commits()[2:]] == ["UPDATE", "DELETE"]
    assert stored.describe().folders == stored.describe(1).folders
    assert stored.describe().num_rows == 1


def test_mutations_rewrite_only_affected_partitions(spark, blank):
    rows = [*[(key, "new") for key in range(100)], (None, "new")]
    blank.create(table(spark, SCHEMA, rows), partition_by="concat('a/ %+', key div 10)")
    source = table(spark, SCHEMA, [(55, "merged"), (200, "merged")])
    insert_assignments = assign_from_source(["key"])
    expected_writes = {
        finish: 10,
        lambda rows: delete_where(
            rows, F.col("key").isNull() | (F.col("key") == 20)
        ): 9,
        lambda rows: merge(
            rows, source, ["key"], assign_from_source(["state"]), insert_assignments
        ): 11,
    }
    for mutation, rows_written in expected_writes.items():
        apply_mutation = partial(blank.apply, mutation, keep_actions=rows_written == 11)
        assert count_io_rows(spark, apply_mutation)[1] == rows_written

    expected = dict(rows[:20] + rows[21:100]) | {1: "done", 55: "merged", 200: None}
    assert collect_sorted_rows(blank.read()) == sorted(expected.items())
    assert blank.describe().num_rows == 100
    action_counts = blank.read_change().report().groupBy("action").count()
    assert collect_sorted_rows(action_counts) == [
        ("insert", 1),
        ("keep", 98),
        ("update", 1),
    ]


def test_adopted_data_is_partitioned_on_first_mutation(spark, blank, tmp_path):
    table(spark, SCHEMA, ROWS).write.parquet(f"{tmp_path}/data/source")
    blank.adopt(f"{tmp_path}/data/source", partition_by="key")
    blank.append(table(spark, SCHEMA, [(4, "new")]))
    assert [
        count_io_rows(spark, partial(blank.apply, finish))[1] for _ in range(2)
    ] == [3, 1]
    assert collect_sorted_rows(blank.read(partition=1)) == [(1, "done")]


@pytest.mark.parametrize("partition_by", [None, "id div 1000"])
def test_small_appends_are_compacted_without_rewriting_large_base(
    spark, blank, partition_by
):
    blank.max_folders = 3
    base_folder = blank.create(spark.range(100), partition_by).folders[0]
    for row_id in range(100, 106):
        commit = blank.append(spark.range(row_id, row_id + 1))
        assert commit.folders[0] == base_folder and len(commit.folders) <= 3
        assert (commit.num_rows, commit.rows_inserted) == (row_id + 1, 1)
    assert collect_sorted_rows(blank.read()) == [(row_id,) for row_id in range(106)]


def test_deleted_rows_appear_in_change_report_but_not_in_table(stored):
    stored.apply(lambda rows: delete_where(rows, F.lit(True)), keep_actions=True)
    assert collect_sorted_rows(stored.read_change().report()) == [
        ("delete", *row) for row in ROWS
    ]
    assert stored.read().isEmpty()
    assert stored.uncommitted_folders() == []


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), ["key"], max_patches=2)
    batches = [
        [(1, 0), (1, 1), (2, 0), (None, 0)],
        [(1, 2)],
        [(1, 3), (1, 4), (3, 0)],
        [(None, 1)],
    ]
    for batch_id, rows in enumerate(batches):
        target.upsert(table(spark, "key int, value int", rows), batch_id)
    assert collect_sorted_rows(target.read(2)) == [
        (None, 0),
        (1, 3),
        (1, 4),
        (2, 0),
        (3, 0),
    ]
    assert collect_sorted_rows(target.read()) == [
        (None, 1),
        (1, 3),
        (1, 4),
        (2, 0),
        (3, 0),
    ]
    assert [len(commit.folders) for commit in target.versions.commits()] == [1, 2, 3, 1]


def test_small_patches_are_compacted_without_rewriting_large_base(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), ["key"], max_patches=2)
    expected = {}
    batches = [range(100), [1, 2], [2, 3], [3, 200], [1], [200, 201]]
    for batch_id, keys in enumerate(batches):
        batch_df = table(spark, "key int, value int", [(key, batch_id) for key in keys])
        commit = target.upsert(batch_df, batch_id)
        expected |= dict.fromkeys(keys, batch_id)
        assert collect_sorted_rows(target.read()) == sorted(expected.items())
        assert commit.folders[0] == target.versions.describe(0).folders[0]
        assert (
            len(commit.folders) <= 3
            and commit.num_rows == target.versions.read().count()
        )
    lookup_keys = table(spark, "key int", [(0,), (1,), (1,), (200,), (999,)])
    assert collect_sorted_rows(target.fetch(lookup_keys)) == [(0, 0), (1, 4), (200, 5)]


@pytest.mark.parametrize("scan_keys", [0, 1000])
def test_deleted_keys_stay_deleted_across_compactions(
    spark, tmp_path, monkeypatch, scan_keys
):
    monkeypatch.setattr(upserts, "MAX_SCAN_KEYS", scan_keys)
    target, expected = UpsertTable(spark, str(tmp_path), ["key"], max_patches=1), {}
    lookup_keys = table(spark, "key int", [(None,), (1,), (2,), (3,)])
    first_batch = dict.fromkeys([None, *range(20)], 0)
    last_batch = dict.fromkeys([1, 7, 8, 9, 30], 5)
    for batch_id, batch in enumerate([first_batch, {1: None}, {2: None}, last_batch]):
        batch_df = table(spark, "key int, value int", list(batch.items()))
        target.upsert(batch_df, batch_id, gone=F.col("value").isNull())
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert dict(target.read().collect()) == expected
        assert dict(target.fetch(lookup_keys).collect()) == {
            key: expected[key] for key in (None, 1, 2, 3) if key in expected
        }
    assert target.versions.describe().num_rows == len(expected)


@pytest.mark.parametrize("keys", [["key"], ["key", "part"]])
def test_unmatched_rows_skip_shuffle_when_keys_cannot_be_broadcast(
    spark, tmp_path, keys
):
    def create_batch(step, value):
        return spark.range(0, 100_000, step).selectExpr(
            "id AS key", "0 AS part", f"{value} AS n"
        )

    target = UpsertTable(spark, str(tmp_path), keys)
    patch = create_batch(50, 1)
    target.upsert(create_batch(1, 0), 0)
    target.upsert(patch, 1)

    def fetch_and_read():
        assert collect_sorted_rows(target.fetch(patch)) == collect_sorted_rows(patch)
        assert collect_sorted_rows(target.read().groupBy("n").count()) == [
            (0, 98_000),
            (1, 2_000),
        ]

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(spark, fetch_and_read) < 30_000


def test_key_filter_false_positives_do_not_affect_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    monkeypatch.setattr(upserts, "MAX_SCAN_KEYS", 0)
    target, expected = UpsertTable(spark, str(tmp_path), ["key"]), {}
    for batch_id, keys in enumerate([[None, *range(300)], range(0, 400, 10)]):
        target.upsert(
            table(spark, "key long, value int", [(key, batch_id) for key in keys]),
            batch_id,
        )
        expected |= dict.fromkeys(keys, batch_id)
    assert collect_sorted_rows(target.read()) == sort_rows(expected.items())
    for keys in (range(30), [None, *range(30)]):
        lookup_keys = table(spark, "key int", [(key,) for key in keys] * 2)
        assert collect_sorted_rows(target.fetch(lookup_keys)) == [
            (key, expected[key]) for key in keys
        ]


def test_version_range_read_matches_individual_reads(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), ["key"], max_patches=3)
    base_rows = [(None, 0), (1, 0), *[(key, 0) for key in range(100)]]
    target.versions.create(table(spark, "key int, value int", base_rows))
    batches = [
        [(1, 1), (1, 2), (2, None)],
        [],
        [(1, 3), (None, 3)],
        [(2, 4), (-1, 4)],
        [(1, None)],
    ]
    for batch_id, rows in enumerate([*batches, [(2, 6), (None, None)]]):
        if batch_id == len(batches):
            target.versions.restore(1)
        target.upsert(
            table(spark, "key int, value int", rows), batch_id, F.col("value").isNull()
        )
    assert [len(commit.folders) for commit in target.versions.commits()] == [
        1,
        2,
        3,
        4,
        2,
        3,
        2,
        3,
    ]

    per_version_rows = [
        (version, *row)
        for version in range(8)
        for row in collect_sorted_rows(target.read(version))
    ]
    for start_version, end_version in [(0, 7), (2, 4), (0, 0)]:
        range_rows = collect_sorted_rows(
            target.read(end_version, start_version), upserts.VERSION, "key", "value"
        )
        assert range_rows == [
            row for row in per_version_rows if start_version <= row[0] <= end_version
        ]
    for start_version in (-1, 8):
        with pytest.raises(LookupError):
            target.read(since=start_version)


def test_reading_all_versions_has_same_io_as_reading_latest(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), ["id"])
    for batch_id, step in enumerate([1, 7, 11, 13]):
        target.upsert(spark.range(0, 1000, step), batch_id)
    latest_io, all_versions_io = (
        count_io_rows(spark, target.read(since=since).collect) for since in (None, 0)
    )
    assert all_versions_io == latest_io


def test_finds_latest_version_for_any_history_length(spark, stored):
    for version in range(1, 20):
        stored.restore(0)
        assert VersionedTable(spark, stored.path).newest_version() == version
