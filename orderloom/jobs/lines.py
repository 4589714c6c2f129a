"""Clean the order-line export: validate lines and fill missing values with defaults."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.logic import any_of, true_condition_names
from orderloom.functions.text import parse_decimal
from orderloom.operators.cleaning import (
    drop_missing_required,
    fill_defaults,
    is_missing,
    normalize_null_tokens,
    select_columns,
)
from orderloom.rules import (
    LINE_AMOUNT_COLUMNS,
    LINE_COLUMNS,
    LINE_DEFAULTS,
    NULL_TOKENS,
    REQUIRED_COLUMNS,
)
from orderloom.schemas import ORDER_LINES
from orderloom.session import run_concurrently
from orderloom.sources.csv_files import snake_case_columns
from orderloom.sources.csv_lines import read_records
from orderloom.sources.csv_records import (
    infer_header_schema,
    parse_records,
    cast_numeric_fields,
    extract_valid_fields,
    split_records,
)
from orderloom.sources.parquet import store

_SCHEMA_WITHOUT_AMOUNTS = StructType(
    [f for f in ORDER_LINES if f.name not in LINE_AMOUNT_COLUMNS]
)


def read_line_files(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    decimals: bool = False,
) -> DataFrame:
    """Read raw order lines from marketplace CSV files with camel-case headers.

    Columns are matched by name. Numbers are cast explicitly, because a single ``nan`` would make
    schema inference treat a whole column as a string. Amounts are integers unless ``decimals`` is set.

    A malformed record, or one with an amount that can't be cast losslessly, raises an error. If
    ``quarantine_path`` is set, it is written to that table instead, along with the lines that
    cleaning would drop.
    """
    records = read_records(spark, path)
    fields = snake_case_columns(split_records(records, infer_header_schema(records)))
    amounts = {
        c: parse_decimal(F.col(c)) for c in LINE_AMOUNT_COLUMNS if c in fields.columns
    }
    if not decimals:
        amounts = {
            c: F.when(value % 1 == 0, value.cast("long"))
            for c, value in amounts.items()
        }
    amount_errors = [
        F.when(value.isNull() & ~is_missing(fields, c, NULL_TOKENS), f"unreadable {c}")
        for c, value in amounts.items()
    ]
    fields = fields.withColumns(
        {**amounts, "reason": F.coalesce("reason", *amount_errors)}
    )
    parsed = cast_numeric_fields(fields, _SCHEMA_WITHOUT_AMOUNTS)
    return extract_valid_fields(
        _add_rejection_reason(parsed) if quarantine_path else parsed, quarantine_path
    )


def filter_valid_lines(
    raw: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Keep lines that have all required values and normalize null tokens, without filling defaults."""
    return normalize_null_tokens(
        drop_missing_required(raw, REQUIRED_COLUMNS, null_tokens), null_tokens
    )


def clean_lines(
    raw: DataFrame,
    null_tokens: Sequence[str] = NULL_TOKENS,
    defaults: Mapping[str, str | int] = LINE_DEFAULTS,
    also_keep: Sequence[str] = (),
) -> DataFrame:
    """Select the 21 needed columns of valid lines and fill defaults. Timestamps remain strings."""
    valid_lines = filter_valid_lines(
        select_columns(raw, [*also_keep, *LINE_COLUMNS]), null_tokens
    )
    return fill_defaults(valid_lines, defaults)


def missing_required(raw: DataFrame) -> dict[str, Column]:
    """Map each required column to a condition that is true when its value is missing."""
    return {column: is_missing(raw, column, NULL_TOKENS) for column in REQUIRED_COLUMNS}


def find_rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the raw lines that cleaning drops, listing their missing fields in ``missing_columns``."""
    missing = missing_required(raw)
    return raw.where(any_of(missing.values())).withColumn(
        "missing_columns", true_condition_names(missing)
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Parse export records into raw lines, setting ``reason`` on malformed or invalid ones."""
    return _add_rejection_reason(parse_records(records, ORDER_LINES))


def validate_decimal_records(records: DataFrame) -> DataFrame:
    """Like ``validate_records``, but for exports with decimal amounts.

    An amount that is present but unparseable becomes 0, never its default, and is listed in
    ``unreadable``. ``n_defaulted`` counts the missing amounts.
    """
    fields = split_records(records, ORDER_LINES)
    missing = {c: is_missing(fields, c, NULL_TOKENS) for c in LINE_AMOUNT_COLUMNS}
    amounts = {c: parse_decimal(F.col(c)) for c in LINE_AMOUNT_COLUMNS}
    error_details = {
        c: F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text"))
        for c in amounts
    }
    parse_errors = [
        F.when(~missing[c] & amounts[c].isNull(), error_details[c]) for c in amounts
    ]
    fields = fields.withColumns(
        {
            **{
                c: F.when(~missing[c], F.coalesce(amounts[c], F.lit(0)))
                for c in amounts
            },
            "n_defaulted": sum(condition.cast("int") for condition in missing.values()),
            "unreadable": F.array_compact(F.array(parse_errors)),
        }
    )
    return _add_rejection_reason(cast_numeric_fields(fields, _SCHEMA_WITHOUT_AMOUNTS))


def unreadable_amounts(lines: DataFrame) -> DataFrame:
    """Return one row per amount that ``validate_decimal_records`` couldn't parse, with its location."""
    return lines.select("file_name", "record_id", "record_no", F.inline("unreadable"))


def _add_rejection_reason(parsed: DataFrame) -> DataFrame:
    missing = missing_required(parsed)
    missing_names = F.concat_ws(
        ", ", *[F.when(condition, column) for column, condition in missing.items()]
    )
    missing_reason = F.when(
        any_of(missing.values()), F.concat(F.lit("missing "), missing_names)
    )
    return parsed.withColumn("reason", F.coalesce("reason", missing_reason))


def write_clean_lines(raw: DataFrame, folder: str) -> DataFrame:
    """Write ``lines`` and ``rejected`` under a folder, then validate and return the stored lines."""
    cleaned = clean_lines(raw)
    rejected = find_rejected_lines(raw)
    stored, _ = run_concurrently(
        raw.sparkSession,
        [
            lambda: store(cleaned, f"{folder}/lines"),
            lambda: store(rejected, f"{folder}/rejected"),
        ],
    )
    if not stored.where(any_of(F.col(c).isNull() for c in REQUIRED_COLUMNS)).isEmpty():
        raise RuntimeError(f"{folder}/lines holds a line that lacks a required value")
    return stored
