"""Compare two snapshots of a table with a unique key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.logic import sum_or_zero
from orderloom.functions.text import format_value


def _join_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Full outer join the snapshots as ``old`` and ``new`` structs, null where a key is missing."""
    return old_df.select(key, F.struct("*").alias("old")).join(
        new_df.select(key, F.struct(*old_df.columns).alias("new")), key, "full"
    )


def diff_columns(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key and changed column, with the old and new values as strings.

    A key present in only one snapshot produces a single row, for the key column itself.
    """

    def format_row(row: Column) -> Column:
        return F.array(
            *[format_value(row[field.name], field.dataType) for field in old_df.schema]
        )

    changed_df = (
        _join_snapshots(old_df, new_df, key)
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            key,
            (F.col("old").isNotNull() & F.col("new").isNotNull()).alias("in_both"),
            F.transform(F.array("old", "new"), format_row).alias("texts"),
        )
    )
    column_values = F.arrays_zip(
        F.lit(old_df.columns).alias("column_name"),
        F.col("texts")[0].alias("old_value"),
        F.col("texts")[1].alias("new_value"),
    )
    return (
        changed_df.select(key, "in_both", F.inline(column_values))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .where(F.col("in_both") | (F.col("column_name") == key))
        .drop("in_both")
    )


def compute_restatement(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    group_columns: Sequence[str],
    amount_column: str,
) -> DataFrame:
    """Break down the difference between ``old_total`` and ``new_total`` for each group.

    ``added`` comes from inserted keys and ``removed`` from deleted keys. ``changed`` is the
    remainder: the net effect of rows whose amount or group changed.
    """
    joined_df = _join_snapshots(
        old_df.select(key, *group_columns, amount_column), new_df, key
    )
    exploded_df = joined_df.select(
        (F.col("old").isNull() | F.col("new").isNull()).alias("alone"),
        F.posexplode(F.array("old", "new")).alias("side", "row"),
    ).where(F.col("row").isNotNull())
    is_old = F.col("side") == 0
    is_new = F.col("side") == 1
    is_unmatched = F.col("alone")

    def sum_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("row")[amount_column]))

    return exploded_df.groupBy(
        *[F.col("row")[column].alias(column) for column in group_columns]
    ).agg(
        sum_where(is_old).alias("old_total"),
        sum_where(is_new).alias("new_total"),
        sum_where(is_new & is_unmatched).alias("added"),
        sum_where(is_old & is_unmatched).alias("removed"),
        (sum_where(is_new & ~is_unmatched) - sum_where(is_old & ~is_unmatched)).alias(
            "changed"
        ),
    )
