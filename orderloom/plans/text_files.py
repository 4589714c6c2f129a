"""Query plans for CSV ingestion, validation and export."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs.maintenance import note_deliveries
from orderloom.jobs.validation import validate_files
from orderloom.plans import shared_sql as sql
from orderloom.plans.tables import adopt_versioned_table, create_versioned_table
from orderloom.reports.quality import infer_field_types
from orderloom.schemas import ORDER_LINES, PURCHASE_ORDERS
from orderloom.sources import csv_files
from orderloom.sources.csv_records import (
    filter_valid_records,
    parse_records,
    filter_rejected_records,
)
from orderloom.sources.parquet import load_table
from orderloom.sources.versioned import VersionedTable
from orderloom.sources.workspace import new_scratch_path


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV records into typed order lines without cleaning them.

    Fields are mapped by position, so misspelled headers have no effect. Unparseable numbers become
    null, and records with the wrong field count are quarantined.
    """
    parsed = parse_records(load_table(spark, data_dir, "export_records"), ORDER_LINES)
    filter_rejected_records(parsed).write.parquet(new_scratch_path(spark, "quarantine"))
    return filter_valid_records(parsed).select(*ORDER_LINES.names)


CSV_SCAN_TYPED_SQL = f"SELECT * EXCLUDE (record_id, file_name) FROM {sql.RECORD_LINES}"


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV field and report its value counts by type.

    A single non-numeric value makes the column a string; ``n_other`` counts those values.
    """
    return infer_field_types(load_table(spark, data_dir, "export_records"))


CSV_INFER_SCHEMA_SQL = rf"""
    WITH cells AS (
        SELECT unnest(fields) AS value, unnest(range(1, 25)) AS field_no
        FROM {sql.RECORD_FIELDS} WHERE record_no > 0 AND len(fields) = 24),
    kinds AS (
        SELECT field_no, CASE WHEN {sql.nullify_tokens("value")} IS NULL THEN 'missing'
                    WHEN regexp_full_match(value, '-?[0-9]{{1,18}}') THEN 'integer'
                    WHEN regexp_full_match(value, '-?[0-9]{{1,18}}\.[0-9]+') THEN 'decimal'
                    ELSE 'other' END AS kind FROM cells),
    counts AS (
        SELECT field_no, count(*) FILTER (kind = 'missing') AS n_missing,
               count(*) FILTER (kind = 'integer') AS n_integer,
               count(*) FILTER (kind = 'decimal') AS n_decimal,
               count(*) FILTER (kind = 'other') AS n_other
        FROM range(1, 25) AS positions(field_no) LEFT JOIN kinds USING (field_no) GROUP BY field_no)
    SELECT field_no::INT AS field_no, {ORDER_LINES.names}[field_no] AS column_name,
           CASE WHEN n_other > 0 OR n_integer + n_decimal = 0 THEN 'string'
                WHEN n_decimal > 0 THEN 'double' ELSE 'bigint' END AS inferred_type,
           n_missing, n_integer, n_decimal, n_other
    FROM counts"""


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate input files before loading, returning one row per file.

    Each row reports whether the header matches the schema, the counts of blank, short, valid and
    long records, and which other file it duplicates, if any.
    """
    return validate_files(load_table(spark, data_dir, "export_records"))


CSV_FILE_VALIDATION_SQL = f"""
    WITH files AS (
        SELECT file_name,
               bool_or(record_no = 0 AND record_text = '{",".join(ORDER_LINES.names)}')
                   AS header_ok,
               count(*) FILTER (record_no > 0 AND record_text = '') AS n_blank,
               count(*) FILTER (record_no > 0 AND record_text <> '' AND len(fields) < 24)
                   AS n_short,
               count(*) FILTER (record_no > 0 AND len(fields) = 24) AS n_good,
               count(*) FILTER (record_no > 0 AND len(fields) > 24) AS n_long,
               list(record_text ORDER BY record_no, record_id) FILTER (record_no > 0) AS content
        FROM {sql.RECORD_FIELDS} GROUP BY file_name)
    SELECT * EXCLUDE (content),
           CASE WHEN len(content) > 0
                THEN nullif(min(file_name) OVER (PARTITION BY content), file_name) END AS copy_of
    FROM files"""


def csv_export_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the orders through pipe-delimited files. All values must be preserved."""
    export_dir = new_scratch_path(spark, "delimited-export")
    csv_files.csv_export_delimited(
        load_table(spark, data_dir, "purchase_orders"), export_dir
    )
    return csv_files.read_export(spark, export_dir, PURCHASE_ORDERS, sep="|")


CSV_EXPORT_DELIMITED_SQL = "SELECT * FROM purchase_orders"


def csv_export_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the table from the extract, overwrite its headerless CSV export and read it back.

    The export is written before and after the reload; the second write must replace the first.
    """
    table = adopt_versioned_table(spark, data_dir)
    export_dir = new_scratch_path(spark, "refreshed-export")

    def overwrite_export() -> None:
        csv_files.csv_writer(table.read(), header=False).mode("overwrite").save(
            export_dir
        )

    overwrite_export()
    table.overwrite(load_table(spark, data_dir, "order_extract").distinct())
    overwrite_export()
    return csv_files.read_export(spark, export_dir, PURCHASE_ORDERS, header=False)


CSV_EXPORT_OVERWRITE_SQL = f"SELECT * FROM {sql.DEDUPLICATED_EXTRACT}"


def csv_export_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add delivery notes to the orders, export them as CSV with a header and read them back.

    The export always uses the latest table version and fails if the output directory exists.
    """
    table = create_versioned_table(spark, data_dir)
    export_dir = new_scratch_path(spark, "published-export")
    table.apply(note_deliveries)
    csv_files.csv_export_header(VersionedTable(spark, table.path).read(), export_dir)
    return csv_files.read_export(spark, export_dir, PURCHASE_ORDERS)


CSV_EXPORT_HEADER_SQL = f"SELECT * FROM {sql.ORDERS_WITH_DELIVERY_NOTE}"
