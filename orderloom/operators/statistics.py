"""Counts, summary statistics, quantiles and frequent values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from orderloom.functions.logic import any_of, sum_or_zero
from orderloom.functions.text import format_value
from orderloom.operators.timeline import Timeline, sum_before, sum_of_all
from orderloom.sources.workspace import materialize

QUARTILES = (25, 50, 75)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

# Number of tasks that partially merge frequent-items sketches before the final single-task merge.
_SKETCH_MERGE_PARTITIONS = 256


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias("row_count"))


def count_by(df: DataFrame, group_col: Column | str, count_col: str) -> DataFrame:
    """Count the rows in each group as ``count_col``. Nulls form their own group."""
    return df.groupBy(group_col).agg(F.count("*").alias(count_col))


def column_names(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name``. Union before grouping to keep groups on empty input."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit([*columns])).alias("column_name")
    )


def expand_grouping_sets(
    df: DataFrame, level_col: str, grouping_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replicate rows once per grouping set, so that one aggregation covers all sets.

    ``level_col`` holds the set's name, and grouping columns outside the set are null. An empty
    grouping set also gets one row of nulls, so the grand total exists even for empty input.
    """
    columns = dict.fromkeys(
        column for group_cols in grouping_sets.values() for column in group_cols
    )
    grouping_conditions = {
        column: F.col(level_col).isin(
            [
                level
                for level, group_cols in grouping_sets.items()
                if column in group_cols
            ]
        )
        for column in columns
    }
    expanded_df = df.withColumn(
        level_col, F.explode(F.lit([*grouping_sets]))
    ).withColumns(
        {
            column: F.when(is_grouped, F.col(column))
            for column, is_grouped in grouping_conditions.items()
        }
    )
    total_levels = [
        level for level, group_cols in grouping_sets.items() if not group_cols
    ]
    return expanded_df.unionByName(
        column_names(df.sparkSession, total_levels).toDF(level_col),
        allowMissingColumns=True,
    )


def summary_stats(
    df: DataFrame, columns: Sequence[str] | None = None, exact: bool = False
) -> DataFrame:
    """Return one row per numeric column with count, mean, sample stddev, min, max and quartiles.

    Nulls are ignored. Quartiles are not interpolated, and are approximate unless ``exact`` is set.
    """
    columns = columns or [
        f.name for f in df.schema if isinstance(f.dataType, NumericType)
    ]
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    names_df = column_names(df.sparkSession, columns)
    if exact:
        summary_df = exact_summary_stats(
            unpivoted_df, ["column_name"], "value", QUARTILES
        )
        return names_df.join(summary_df, "column_name", "left").fillna({"n": 0})

    approx_quartiles = F.percentile_approx(
        "value", [p / 100 for p in QUARTILES], QUANTILE_ACCURACY
    )
    return (
        unpivoted_df.unionByName(names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("min_value"),
            *[
                approx_quartiles[index].alias(f"p{p}")
                for index, p in enumerate(QUARTILES)
            ],
            F.max("value").alias("max_value"),
        )
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Profile each column, returning its counts and its min, max and mode as strings.

    Supports any orderable type. The distinct values of all columns are counted in a single pass.
    Ties for the mode go to the smallest value.
    """
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))

    def to_typed_struct(field: StructField) -> Column:
        """Wrap a value in a struct with one field per data type, preserving its type."""
        slots = [
            F.col(field.name) if dtype == field.dataType else F.lit(None).cast(dtype)
            for dtype in data_types
        ]
        aliased_slots = [slot.alias(f"slot{index}") for index, slot in enumerate(slots)]
        return F.struct(F.lit(field.name).alias("column_name"), *aliased_slots)

    def to_string(value: Column) -> Column:
        return F.coalesce(
            *[
                format_value(value[f"slot{n}"], dtype)
                for n, dtype in enumerate(data_types)
            ]
        )

    unpivoted_df = df.select(F.inline(F.array(*map(to_typed_struct, df.schema))))
    counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    counts_df = counts_df.unionByName(column_names(df.sparkSession, df.columns), True)
    slots = F.struct(*unpivoted_df.columns[1:])
    count = F.col("count")
    value = F.when(
        any_of(F.col(slot).isNotNull() for slot in unpivoted_df.columns[1:]), slots
    )
    most_frequent = F.min(
        F.when(
            value.isNotNull(), F.struct((-count).alias("rank"), slots.alias("value"))
        )
    )
    return counts_df.groupBy("column_name").agg(
        sum_or_zero(F.when(value.isNotNull(), count)).alias("n"),
        sum_or_zero(F.when(value.isNull(), count)).alias("n_null"),
        sum_or_zero(F.when(to_string(slots) == "", count)).alias("n_empty"),
        F.count(value).alias("n_distinct"),
        to_string(F.min(value)).alias("min_value"),
        to_string(F.max(value)).alias("max_value"),
        to_string(most_frequent["value"]).alias("top_value"),
        F.coalesce(-most_frequent["rank"], F.lit(0)).alias("top_count"),
    )


def exact_summary_stats(
    df: DataFrame, group_cols: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``summary_stats`` metrics with exact percentiles for each group with non-null values.

    ``p50`` is the smallest value greater than or equal to at least 50 percent of the values. Ranks
    come from cumulative counts of distinct values, so no task has to hold all of a group's values.
    """
    value, count = F.col(column), F.col("count")
    counts_df = materialize(
        df.where(value.isNotNull()).groupBy(*group_cols, column).count(), "counts"
    )
    ranked = Timeline.of(counts_df, group_cols, [column]).scan(
        below=sum_before(count),
        n=sum_of_all(count),
        sum=sum_of_all(value.cast("double") * count),
    )
    scaled_rank = (F.col("below") + count) * 100
    mean = F.col("sum") / F.col("n")
    sum_squared_deviations = F.sum(F.pow(value - mean, 2) * count)
    return ranked.per_key(
        F.sum(count).alias("n"),
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(sum_squared_deviations, F.sum(count) - 1)).alias("stddev"),
        F.min(value).alias("min_value"),
        *[
            F.min(F.when(scaled_rank >= F.col("n") * p, value)).alias(f"p{p}")
            for p in percentiles
        ],
        F.max(value).alias("max_value"),
    )


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find non-null values with a frequency above ``min_support``, with counts in ``number``.

    Uses a single-pass frequent-items sketch whose size depends only on ``min_support``. Values
    below half that fraction of rows are never reported, and count error is at most a quarter of it.
    """
    # The sketch's error is at most 3.5 / `max_items_tracked` of the row count.
    max_items_tracked = int(16 / min_support)
    top_k = int(2 / min_support)
    partial_sketches_df = (
        df.where(F.col(column).isNotNull())
        .groupBy((F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS).alias("merger"))
        .agg(
            F.count("*").alias("n"),
            F.call_function(
                "approx_top_k_accumulate", F.col(column), F.lit(max_items_tracked)
            ).alias("part"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged_sketch_df = partial_sketches_df.groupBy(F.lit("all")).agg(
        F.sum("n").alias("n"),
        F.call_function(
            "approx_top_k_combine", F.col("part"), F.lit(max_items_tracked)
        ).alias("sketch"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return (
        merged_sketch_df.select("n", F.inline(top_items))
        .where(F.col("count") > F.col("n") * min_support * 0.75)
        .select(F.col("item").alias(column), F.col("count").alias("number"))
    )
