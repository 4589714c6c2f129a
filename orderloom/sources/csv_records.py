"""Parsing and validation of raw CSV text in a table or stream with one row per record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderloom.functions.text import (
    csv_token_count,
    csv_tokens,
    csv_value,
    parse_integer,
)
from orderloom.schemas import TEXT
from orderloom.sources.versioned import VersionedTable

BROKEN_QUOTING = "broken quoting"

# Columns that identify a record's source. Not every input has all of them.
_LINEAGE_COLUMNS = ("record_id", "file_name", "record_no", "line_no")


def infer_header_schema(records: DataFrame) -> StructType:
    """Build an all-string schema from the header. Fails if headers differ between files."""
    tokens = csv_tokens(F.col("record_text"))
    names = F.slice(F.transform(tokens, csv_value), 1, csv_token_count(tokens))
    headers = records.where(F.col("record_no") == 0).select(names).distinct().take(2)
    if len(headers) != 1 or not all(headers[0][0] or [None]):
        raise ValueError(
            f"need one header that names each column, not {[h[0] for h in headers]}"
        )
    return StructType([StructField(name, TEXT) for name in headers[0][0]])


def split_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Split each data record into string columns, matched to the schema by position.

    Header records are dropped. ``reason`` holds the parse error, or null if the quoting and field
    count are valid. Records are parsed independently, so a malformed one cannot affect the others,
    and the same grammar applies regardless of record length.
    """

    def parse_tokens(tokens: Column) -> Column:
        values = F.transform(tokens, csv_value)
        return F.struct(
            values.alias("_values"), csv_token_count(tokens).alias("_count")
        )

    text = F.col("record_text")
    field_count = F.col("_count")
    reason = (
        F.when(text == "", "blank record")
        .when(field_count.isNull(), BROKEN_QUOTING)
        .when(field_count != len(schema), f"not {len(schema)} fields")
    )
    fields = [F.get("_values", i).alias(name) for i, name in enumerate(schema.names)]
    # Inline a single-element array so each record is parsed once. With a plain projection, each
    # downstream filter on a field would be pushed down and parse the record again.
    return (
        records.where(F.col("record_no") > 0)
        .select("*", F.inline(F.transform(F.array(csv_tokens(text)), parse_tokens)))
        .select(*records.columns, *fields, reason.alias("reason"))
    )


def cast_numeric_fields(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the string columns that the schema declares as bigint. Invalid values become null."""
    bigint_cols = [
        field.name for field in schema if isinstance(field.dataType, LongType)
    ]
    return df.withColumns(
        {c: parse_integer(F.col(c)) for c in bigint_cols if c in df.columns}
    )


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Apply ``split_records`` and cast the bigint columns."""
    return cast_numeric_fields(split_records(records, schema), schema)


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed records that have no rejection reason."""
    return parsed.where(F.col("reason").isNull()).drop("reason", "record_text")


def filter_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected records with their lineage columns, raw text and rejection reason."""
    lineage_cols = [column for column in _LINEAGE_COLUMNS if column in parsed.columns]
    return parsed.where(F.col("reason").isNotNull()).select(
        *lineage_cols, "record_text", "reason"
    )


def extract_valid_fields(parsed: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Return the data columns of the valid records.

    Rejected records overwrite the table at ``quarantine`` as a new version. Without a quarantine
    table, any rejected record raises an error, so records are never dropped silently.
    """
    if quarantine:
        VersionedTable(parsed.sparkSession, quarantine).overwrite(
            filter_rejected_records(parsed)
        )
    elif (
        rejected := filter_rejected_records(parsed)
        .drop("record_id", "record_text")
        .first()
    ):
        raise ValueError(
            f"a malformed record, and no quarantine to put it in: {rejected.asDict()}"
        )
    return filter_valid_records(parsed).drop(*_LINEAGE_COLUMNS)
