"""Test the update, delete and merge operators."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from orderloom.operators import mutations
from orderloom.operators.spellings import SpellingStandardizer
from tests.support import collect_sorted_rows, table

SCHEMA = "key int, a string, b string"


def test_update_uses_original_values_and_skips_null_conditions(spark):
    df = table(spark, SCHEMA, [(1, "x", "y"), (2, "x", "y"), (None, "x", "y")])
    swap = mutations.update_where(
        df, F.col("key") == 1, {"a": F.col("b"), "b": F.col("a")}
    )
    assert collect_sorted_rows(swap.result()) == [
        (None, "x", "y"),
        (1, "y", "x"),
        (2, "x", "y"),
    ]


def test_delete_skips_null_conditions(spark):
    df = table(spark, "key int", [(1,), (2,), (None,)])
    assert collect_sorted_rows(
        mutations.delete_where(df, F.col("key") == 1).result()
    ) == [(None,), (2,)]


def test_update_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="typo"):
        mutations.update_where(
            table(spark, SCHEMA, []), F.lit(True), {"typo": F.lit(1)}
        )


def test_merge_sync_reports_every_action_and_is_idempotent(spark):
    target = table(spark, SCHEMA, [(1, "x", None), (2, "x", "y"), (3, "gone", None)])
    source = table(
        spark, SCHEMA, [(1, "x", None), (2, None, "y"), (4, "z", ""), (4, "z", "")]
    )
    change = mutations.merge_sync(target, source, ["key"])
    assert collect_sorted_rows(change.report()) == [
        ("delete", 3, "gone", None),
        ("insert", 4, "z", ""),
        ("same", 1, "x", None),
        ("update", 2, None, "y"),
    ]
    rerun = mutations.merge_sync(change.result(), source, ["key"])
    assert collect_sorted_rows(rerun.report(), "action") == [("same",)] * 3
    assert mutations.merge_sync(target, source.limit(0), ["key"]).result().isEmpty()


def test_null_keys_never_match_and_are_not_deduplicated(spark):
    target = table(spark, SCHEMA, [(None, None, None)])
    source = table(spark, SCHEMA, [(None, None, None)] * 2)
    actions = collect_sorted_rows(
        mutations.merge_sync(target, source, ["key"]).report(), "action"
    )
    assert actions == [("delete",), ("insert",), ("insert",)]


def test_merge_rejects_conflicting_source_rows_even_if_values_are_unused(spark):
    target = table(spark, SCHEMA, [(1, "x", "y")])
    source = table(spark, SCHEMA, [(1, "x", None), (1, None, "x")])
    change = mutations.merge(target, source, ["key"], {"a": F.lit("seen")}, {})
    with pytest.raises(
        SparkRuntimeException, match='source rows differ for key {"key":1}'
    ):
        change.result().count()


def test_conditional_merge_applies_assignments(spark):
    target = table(spark, SCHEMA, [(n, "old", "kept") for n in (1, 2, 3, 4)])
    source = table(
        spark, "key long, ok boolean", [(1, True), (2, False), (3, None), (5, False)]
    )
    change = mutations.merge(
        target,
        source,
        ["key"],
        on_match={"a": F.upper("target.a")},
        on_insert={"a": F.lit(0)},
        condition=F.col("source.ok"),
    )
    assert change.result().dtypes == target.dtypes
    assert collect_sorted_rows(change.result()) == [
        (None, "0", None),
        (1, "OLD", "kept"),
        *[(n, "old", "kept") for n in (2, 3, 4)],
    ]


def test_standardize_uses_most_frequent_spelling_and_is_idempotent(spark):
    corrections = {"HU\u00c9 ": "Hu\u00e9", "Hue\u0301": "Hu\u00e9", "b": "B", " ": ""}
    names = [*corrections, *corrections.values(), "Hue", "\tB", None]
    df = table(spark, "key int, city string", list(enumerate(names)))
    standardized = SpellingStandardizer(df, ["city"]).standardize(df).result()
    assert collect_sorted_rows(standardized) == [
        (key, corrections.get(name, name)) for key, name in enumerate(names)
    ]
    assert SpellingStandardizer(standardized, ["city"]).variants.isEmpty()
