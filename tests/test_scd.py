"""Tests for the slowly changing dimension (SCD) operators using hand-written cases."""

import random
from datetime import timedelta

from orderloom.operators import periods, scd
from orderloom.rules import OPEN_END
from orderloom.sources.parquet import load_table
from tests.support import january_day, sort_rows, collect_sorted_rows, table

CHANGES_SCHEMA = "key int, at timestamp_ntz, number int, colour string, size int"
ORDER_BY_COLUMNS = ["at", "number"]


def test_scd1_applies_latest_change_only_if_newer(spark):
    dimension = table(
        spark,
        "key int, colour string, owner string, at timestamp_ntz",
        [
            (1, "red", "a", january_day(5)),
            (2, "red", "b", january_day(5)),
            (3, "red", "c", None),
        ],
    )
    changes = table(
        spark,
        CHANGES_SCHEMA,
        [
            (1, january_day(6), 1, "blue", 0),
            (1, january_day(6), 2, None, 0),
            (2, january_day(5), 3, "blue", 0),
            (3, january_day(1), 4, "blue", 0),
            (4, january_day(1), 5, "new", 0),
            (5, None, 6, "never", 0),
        ],
    )
    assert collect_sorted_rows(
        scd.scd1_apply(dimension, changes, ["key"], ORDER_BY_COLUMNS).result()
    ) == [
        (1, None, "a", january_day(6)),
        (2, "red", "b", january_day(5)),
        (3, "blue", "c", january_day(1)),
        (4, "new", None, january_day(1)),
    ]
    result_without_timestamp = scd.scd1_apply(
        dimension.drop("at"), changes, ["key"], ORDER_BY_COLUMNS
    ).result()
    assert (2, "blue", "b") in collect_sorted_rows(result_without_timestamp)


def test_scd2_inserts_versions_for_tracked_changes_and_is_idempotent(spark):
    initial_df = table(
        spark, "key int, colour string, size int, owner string", [(1, "red", 1, "a")]
    )
    changes = table(
        spark,
        CHANGES_SCHEMA,
        [
            (1, january_day(2), 1, "late", 2),
            (1, january_day(5), 2, "late too", 3),
            (1, january_day(6), 3, "red", 4),
            (1, january_day(7), 4, "loses the tie", 5),
            (1, january_day(7), 5, None, 6),
            (1, january_day(8), 6, None, 7),
            (1, january_day(9), 7, "red", 8),
            (2, january_day(1), 8, "new", 9),
        ],
    )
    dimension = scd.scd2_init(initial_df, january_day(5))
    mutation = scd.scd2_apply(dimension, changes, ["key"], ["colour"], ORDER_BY_COLUMNS)
    assert collect_sorted_rows(mutation.report()) == [
        ("insert", 1, None, 6, "a", 0, january_day(7), january_day(9)),
        ("insert", 1, "red", 8, "a", 1, january_day(9), OPEN_END),
        ("insert", 2, "new", 9, None, 1, january_day(1), OPEN_END),
        ("update", 1, "red", 1, "a", 0, january_day(5), january_day(7)),
    ]
    replay = scd.scd2_apply(
        mutation.result(), changes, ["key"], ["colour"], ORDER_BY_COLUMNS
    )
    assert collect_sorted_rows(replay.result()) == collect_sorted_rows(
        mutation.result()
    )
    assert periods.audit_periods(mutation.result(), ["key"]).isEmpty()
    late_changes = scd.scd2_late_changes(dimension, changes, ["key"], "at")
    assert collect_sorted_rows(late_changes, "number") == [(1,), (2,)]


def test_scd2_snapshot_expires_changed_rows_and_is_idempotent(spark):
    schema = "key int, colour string, size int"
    dimension = scd.scd2_init(
        table(spark, schema, [(n, "red", 0) for n in (1, 2, 3)]), january_day(1)
    )
    snapshot = table(
        spark, schema, [(1, "red", 9), (2, None, 9), (2, None, 9), (4, "new", 9)]
    )
    result = scd.scd2_apply_snapshot(
        dimension, snapshot, ["key"], ["colour"], january_day(5)
    ).result()
    assert collect_sorted_rows(result) == [
        (1, "red", 0, 1, january_day(1), OPEN_END),
        (2, None, 9, 1, january_day(5), OPEN_END),
        (2, "red", 0, 0, january_day(1), january_day(5)),
        (3, "red", 0, 1, january_day(1), OPEN_END),
        (4, "new", 9, 1, january_day(5), OPEN_END),
    ]
    assert (
        scd.scd2_apply_snapshot(result, snapshot, ["key"], ["colour"], january_day(5))
        .written()
        .isEmpty()
    )


def test_scd3_tracks_previous_value_per_column_across_batches(spark):
    dimension = table(
        spark, "key int, colour string, size int, owner string", [(1, "red", 1, "a")]
    )
    batches = [
        [
            (1, january_day(2), 1, "blue", 1),
            (1, january_day(3), 2, "blue", 2),
            (2, january_day(2), 3, "new", 1),
        ],
        [
            (1, january_day(4), 4, "blue", 3),
            (1, january_day(1), 5, "late", 0),
            (2, january_day(5), 6, "new", 1),
        ],
    ]
    for batch in batches:
        changes = table(spark, CHANGES_SCHEMA, batch)
        dimension = scd.scd3_apply(
            dimension, changes, ["key"], ["colour", "size"], ORDER_BY_COLUMNS
        )
    assert collect_sorted_rows(
        dimension, "key", "owner", "colour", "previous_colour", "colour_changed_ts"
    ) == [
        (1, "a", "blue", "red", january_day(2)),
        (2, None, "new", None, None),
    ]
    assert collect_sorted_rows(
        dimension, "key", "size", "previous_size", "size_changed_ts"
    ) == [
        (1, 3, 2, january_day(4)),
        (2, 1, None, None),
    ]


def test_repaired_history_passes_audit(spark, awkward_dir):
    history = load_table(spark, awkward_dir, "order_history")
    keys = ["purchase_order_id"]
    assert not periods.audit_periods(history, keys).isEmpty()
    repaired = periods.repair_history(history, keys).result()
    assert periods.audit_periods(repaired, keys).isEmpty()
    assert set(collect_sorted_rows(repaired, *keys)) == set(
        collect_sorted_rows(history, *keys)
    )


def test_repair_reopens_key_with_only_empty_periods(spark):
    schema = "key int, colour string, is_current int, effective_ts timestamp_ntz"
    rows = [
        (1, "only", 1, january_day(3), january_day(3)),
        (2, "earlier", 0, january_day(2), january_day(1)),
        (2, "later", 0, january_day(4), january_day(4)),
        (3, "lasting", 0, january_day(1), january_day(2)),
        (3, "empty", 1, january_day(5), january_day(5)),
    ]
    history = table(spark, f"{schema}, expiry_ts timestamp_ntz", rows)
    assert collect_sorted_rows(periods.repair_history(history, ["key"]).result()) == [
        (1, "only", 1, january_day(3), OPEN_END),
        (2, "later", 1, january_day(4), OPEN_END),
        (3, "lasting", 1, january_day(1), OPEN_END),
    ]


def test_point_in_time_lookup_on_long_overlapping_history_matches_brute_force(
    spark, slicing
):
    rng = random.Random(0)

    def random_offset():
        return timedelta(microseconds=rng.randrange(10 ** rng.randrange(1, 14)))

    history = []
    for _ in range(900):
        start = january_day(1) + random_offset()
        end = rng.choice([OPEN_END, start, *[start + random_offset()] * 12])
        key = rng.choice([1, 1, 2, rng.randrange(99), None])
        history.append((key, start, end, rng.random()))
    boundaries = [time for _, start, end, _ in history for time in (start, end)]
    requests = [
        (
            n,
            rng.choice([1, 1, 2, 3, None]),
            rng.choice([rng.choice(boundaries), january_day(1) + random_offset()]),
        )
        for n in range(600)
    ]

    expected = []
    for request_id, key, time in requests:
        matches = [
            (s, v)
            for k, s, e, v in history
            if key is not None and k == key and s <= time < e
        ]
        expected.append((request_id, len(matches), *max(matches, default=(None, None))))
    schema = "key int, effective_ts timestamp_ntz, expiry_ts timestamp_ntz, v double"
    result = periods.point_in_time_lookup(
        table(spark, "number int, key int, time timestamp_ntz", requests),
        table(spark, schema, history),
        ["key"],
        "number",
        "time",
        ["v"],
    )
    assert collect_sorted_rows(result) == sort_rows(expected)
