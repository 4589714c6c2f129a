"""Row selection: latest record per key, top N per group and random sampling."""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    count_column: str | None = None,
) -> DataFrame:
    """Return the last full row for each key, sorted by ``order_by`` ascending with nulls first.

    Uses an aggregate instead of a window, so each task shuffles only one row per key.
    ``count_column`` names an optional extra column holding each key's input row count.
    """
    value_columns = [column for column in df.columns if column not in keys]
    extra_columns = [count_column] if count_column else []
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest"),
        *[F.count("*").alias(name) for name in extra_columns],
    )
    return latest_df.select(*keys, "_latest.*", *extra_columns).select(
        *df.columns, *extra_columns
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in the ``name`` column.

    For ``n`` up to 1000, Spark applies the limit in each task before the shuffle, so a large group
    shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).where(F.col(name) <= n)


def sample_rows(
    df: DataFrame, n: int = 2, key: str | None = None, seed: int | None = None
) -> DataFrame:
    """Sample ``n`` rows uniformly at random, in one pass and without a full sort.

    With a unique ``key`` and a ``seed``, the sample is independent of row order and partitioning.
    """
    seed = random.getrandbits(63) if seed is None else seed
    random_value = F.xxhash64(F.lit(seed), key) if key else F.rand(seed)
    sort_columns = ["_lot", key] if key else ["_lot"]
    return (
        df.withColumn("_lot", random_value).orderBy(*sort_columns).limit(n).drop("_lot")
    )
