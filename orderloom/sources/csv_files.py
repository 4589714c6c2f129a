"""Ingestion of marketplace CSV files and lossless CSV export."""

import re
import uuid

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orderloom.functions.text import is_integer
from orderloom.schemas import TEXT
from orderloom.sources.csv_lines import read_records
from orderloom.sources.csv_records import (
    infer_header_schema,
    extract_valid_fields,
    split_records,
)
from orderloom.sources.workspace import materialize

# RFC 4180 quoting: quotes are escaped by doubling and backslashes are literal. Without the second
# option, the parser drops NUL characters inside quoted fields.
QUOTING_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_LOSSLESS_OPTIONS = {
    **QUOTING_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Cap the file size because most readers cannot split a multiline CSV file across tasks.
ROWS_PER_FILE = 500_000

_TYPE_PATTERNS = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "decimal(38,0)": r"-?\d+",
    "double": r"-?\d+(\.\d+)?([eE][-+]?\d+)?",
    "boolean": "(?i:true|false)",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?",
}
# All possible first characters of a value that matches one of the patterns above.
_PATTERN_START_CHARS = "-0123456789TtFf"
_TYPE_BITS = {dtype: 1 << index for index, dtype in enumerate(_TYPE_PATTERNS)}
_INTEGER_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    infer_types: bool = True,
    quarantine: str | None = None,
) -> DataFrame:
    """Read CSV files with a header, splitting large files even if they have multiline records.

    ``schema`` is applied by position, and values that cannot be cast become null. Without a schema,
    all files must have the same header, and types are inferred from all values, which materializes
    the data. Disable ``infer_types`` to read strings instead. Records with malformed quoting or the
    wrong field count are written to the ``quarantine`` table, or raise an error if none is given.
    """
    records = read_records(spark, path)
    columns = schema or infer_header_schema(records)
    # Use positional column names because header names may contain dots.
    positional_schema = StructType(
        [StructField(str(i), TEXT) for i in range(len(columns))]
    )
    parsed = split_records(records, positional_schema)
    if infer_types and not schema:
        # Materialize so that validation, type inference and the result share a single parse.
        parsed = parsed.withColumn(
            "record_text", F.when(~F.isnull("reason"), F.col("record_text"))
        )
        fields = extract_valid_fields(materialize(parsed, "csv-fields"), quarantine)
        types = _infer_types(fields)
    else:
        fields, types = extract_valid_fields(parsed, quarantine), [
            field.dataType for field in columns
        ]
    typed_cols = [
        F.col(name).try_cast(dtype) for name, dtype in zip(fields.columns, types)
    ]
    return fields.select(typed_cols).toDF(*columns.names)


def _infer_types(df: DataFrame) -> list[str]:
    """For each string column, return the first type whose pattern and range fit all its values."""
    values = df.select(F.posexplode(F.array(*df.columns)).alias("at", "text")).dropna()
    masks = dict(
        values.groupBy("at")
        .agg(F.bit_and(_compatible_type_mask(F.col("text"))))
        .collect()
    )
    return [
        next(
            (dtype for dtype, bit in _TYPE_BITS.items() if masks.get(i, 0) & bit),
            "string",
        )
        for i in range(len(df.columns))
    ]


def _compatible_type_mask(text: Column) -> Column:
    """Return the ``_TYPE_BITS`` mask of compatible types, with fast paths for integers and text."""

    def matches_type(dtype: str) -> Column:
        matches_pattern = text.rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z")
        # Use a range check: an overflowing cast throws and catches an exception, which is slow.
        if dtype in _INTEGER_RANGES:
            return matches_pattern & text.try_cast("decimal(38,0)").between(
                *_INTEGER_RANGES[dtype]
            )
        return matches_pattern & text.try_cast(dtype).isNotNull()

    def type_bit(dtype: str, condition: Column) -> Column:
        return F.when(condition, _TYPE_BITS[dtype]).otherwise(0)

    int_bit = type_bit("int", text.try_cast("bigint").between(*_INTEGER_RANGES["int"]))
    wider_type_bits = sum(
        _TYPE_BITS[dtype] for dtype in ("bigint", "decimal(38,0)", "double")
    )
    matches_any = text.rlike(
        rf"\A(?:{'|'.join(dict.fromkeys(_TYPE_PATTERNS.values()))})\z"
    )
    return (
        F.when(~F.lit(_PATTERN_START_CHARS).contains(text.substr(1, 1)), 0)
        .when(is_integer(text), int_bit + wider_type_bits)
        .when(
            matches_any,
            sum(type_bit(dtype, matches_type(dtype)) for dtype in _TYPE_PATTERNS),
        )
        .otherwise(0)
    )


def snake_case_columns(rows: DataFrame) -> DataFrame:
    """Convert column names to snake case, e.g. ``orderNumber`` to ``order_number``."""
    return rows.toDF(
        *[re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", c).lower() for c in rows.columns]
    )


def csv_writer(
    rows: DataFrame, *, sep: str = ",", header: bool = True
) -> DataFrameWriter:
    """Return a CSV writer whose output round-trips losslessly through ``read_export``.

    Null is written as an empty field and the empty string as ``""``, so no null sentinel is needed.
    The caller sets the save mode; by default the write fails if the path exists.
    """
    return rows.write.format("csv").options(
        sep=sep, header=header, maxRecordsPerFile=ROWS_PER_FILE, **_LOSSLESS_OPTIONS
    )


def csv_export_delimited(rows: DataFrame, path: str, sep: str = "|") -> None:
    """Write delimited text with a header in each file. Fails if the path exists."""
    csv_writer(rows, sep=sep).save(path)


def csv_export_header(rows: DataFrame, path: str) -> None:
    """Write comma-separated text with a header in each file. Fails if the path exists."""
    csv_writer(rows).save(path)


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read files written by ``csv_writer`` using the given schema."""
    # The reader substitutes nullValue for an unquoted empty field, then converts it to null. A
    # random sentinel that appears in no file keeps quoted empty strings from becoming null too.
    reader = spark.read.schema(schema).options(**_LOSSLESS_OPTIONS)
    return reader.csv(
        path, sep=sep, header=header, multiLine=True, nullValue=uuid.uuid4().hex
    )
