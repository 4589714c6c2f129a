"""Row-level cleaning operators. None of them shuffles, and all support streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from orderloom.functions.logic import any_of
from orderloom.functions.times import parse_time


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns, raising a ``ValueError`` that lists any that are missing."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise ValueError(f"the input lacks these columns: {', '.join(missing_columns)}")
    return df.select(*columns)


def is_missing(df: DataFrame, column: str, null_tokens: Sequence[str] = ()) -> Column:
    """Check whether a column is null or, for strings, equals a null token. Never returns null."""
    value = F.col(column)
    if null_tokens and _is_string_column(df, column):
        return value.isNull() | value.isin(*null_tokens)
    return value.isNull()


def filter_missing_rows(
    df: DataFrame, column: str, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with a missing value in the given column."""
    return df.where(is_missing(df, column, null_tokens))


def drop_missing_required(
    df: DataFrame, columns: Sequence[str], null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a missing value in any given column. The filter is pushed down to the scan."""
    return df.where(~any_of(is_missing(df, column, null_tokens) for column in columns))


def normalize_null_tokens(
    df: DataFrame, null_tokens: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace strings that exactly match a null token with null, in all columns by default."""
    string_columns = {
        column: F.col(column)
        for column in columns or df.columns
        if _is_string_column(df, column)
    }
    if not null_tokens:
        return df
    token_array = F.lit(list(null_tokens))
    return df.withColumns(
        {
            c: F.when(~F.array_contains(token_array, v), v)
            for c, v in string_columns.items()
        }
    )


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, str | int | float]
) -> DataFrame:
    """Replace nulls with each column's default. Defaults for missing columns are ignored."""
    fill_values = {
        column: value for column, value in defaults.items() if column in df.columns
    }
    return df.fillna(fill_values) if fill_values else df


def parse_timestamps(
    df: DataFrame, columns: Sequence[str], pattern: str, strict: bool = False
) -> DataFrame:
    """Parse strings as local timestamps. Invalid values become null, or fail if ``strict``."""
    return df.withColumns({c: parse_time(F.col(c), pattern, strict) for c in columns})


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single step, so names can be swapped or reused."""
    return df.toDF(*[column_mapping.get(column, column) for column in df.columns])


def add_placeholder_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any schema columns missing from the DataFrame as typed nulls."""
    missing_fields = [field for field in schema if field.name not in df.columns]
    return df.select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing_fields]
    )


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match the schema."""
    selected_df = select_columns(df, schema.names)
    return selected_df.withColumns(
        {
            expected.name: F.col(expected.name).cast(expected.dataType)
            for expected, actual in zip(schema, selected_df.schema)
            if expected.dataType != actual.dataType
        }
    )
