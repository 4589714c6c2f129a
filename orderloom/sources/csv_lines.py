"""Parallel, lossless splitting of CSV files into records.

Quoted values may contain line breaks, so a record boundary depends on all preceding lines. Spark
therefore reads such a file in a single task, and an unclosed quote consumes the rest of the file.
This module flags each line independently: whether it would open a multiline record, and whether it
would continue or close one that is already open. Only those flags need to be sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.text import (
    ends_inside_quotes,
    has_unpaired_quote,
    is_csv_record,
)
from orderloom.operators.joins import prefilter_by_keys
from orderloom.operators.timeline import (
    Timeline,
    lead_value,
    max_before,
    lag_value,
    sum_before,
)
from orderloom.sources.workspace import materialize

# Lines per window partition when comparing adjacent lines. Each chunk is processed by one task.
_LINES_PER_STRETCH = 10_000


def read_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read UTF-8 CSV files as one row per record, with its 1-based starting ``line_no``.

    The other columns match ``EXPORT_RECORDS``; ``record_no`` is 0 for a header and may have gaps.
    A record ends at an unquoted LF or CRLF. A line that does not start a correctly quoted record
    becomes its own record, which ``split_records`` rejects, and reading resumes on the next line.
    """
    lines = _read_numbered_lines(spark, paths)
    multiline_spans = _find_multiline_records(lines)
    candidates, single_line_records = prefilter_by_keys(
        lines, multiline_spans, ["path", "line_no"]
    )
    parts = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    assembled_records = (
        candidates.join(multiline_spans, ["path", "line_no"], "left")
        .groupBy("path", F.coalesce("first_line", "line_no").alias("first_line"))
        .agg(
            F.min("record_id").alias("record_id"),
            F.array_join(parts, "\n").alias("text"),
        )
        .withColumnRenamed("first_line", "line_no")
    )
    records = single_line_records.select(assembled_records.columns).union(
        assembled_records
    )
    escaped_name = F.replace(
        F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return records.select(
        "record_id",
        F.url_decode(escaped_name).alias("file_name"),
        (F.col("line_no") - 1).alias("record_no"),
        "line_no",
        _strip_carriage_return(F.col("text")).alias("record_text"),
    )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _read_numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read lines with their line numbers and quote flags, materialized to keep their IDs stable."""
    text = _strip_carriage_return(F.col("value"))
    continuation = F.concat(F.lit('"'), text)
    has_unpaired = has_unpaired_quote(F.col("value"))
    lines = spark.read.text(
        paths if isinstance(paths, str) else list(paths), lineSep="\n"
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("record_id"),
        F.col("value").alias("text"),
        (has_unpaired & ends_inside_quotes(text)).alias("opens"),
        ends_inside_quotes(continuation).alias("continues"),
        (has_unpaired & is_csv_record(continuation)).alias("closes"),
    )
    lines = materialize(lines, "csv-lines")

    blocks = lines.groupBy("path", "block").agg(
        F.count("*").alias("n"), F.max("record_id")
    )
    last_line = F.sum("n").over(Window.partitionBy("path").orderBy("block"))
    offsets = blocks.select(
        "path", "block", (last_line - F.col("max(record_id)")).alias("shift")
    )
    lines_with_offsets = lines.join(
        materialize(offsets, "csv-blocks"), ["path", "block"]
    )
    return lines_with_offsets.withColumn("line_no", F.col("record_id") + F.col("shift"))


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record to that record's ``first_line``.

    An opening line is paired with the next non-continuation line if that line closes the record.
    A line can be flagged as both opening and closing; in a chain of these, every other one opens.
    """
    chain_start = F.when(
        ~(F.col("closes") & F.col("after_open").eqNullSafe(True)), F.col("place")
    )
    boundary_pairs = (
        Timeline.of(_find_boundary_lines(lines), ["path"], ["line_no"])
        .scan(
            place=sum_before(F.lit(1)),
            after_open=lag_value(F.col("opens")),
            next=lead_value(F.struct("line_no", "closes")),
        )
        .where(F.col("opens") & F.col("next.closes"))
        .scan(earlier_start=max_before(chain_start))
        .rows()
        .where((F.col("place") - F.coalesce(chain_start, "earlier_start")) % 2 == 0)
    )
    line_no = F.explode(F.sequence("line_no", "next.line_no"))
    spans = boundary_pairs.select(
        "path", F.col("line_no").alias("first_line"), line_no.alias("line_no")
    )
    return materialize(spans, "continued-records")


def _find_boundary_lines(lines: DataFrame) -> DataFrame:
    """Return the quote flags of lines that may start or end a multiline record."""
    flags = lines.where(~F.col("continues")).select(
        "path", "line_no", "opens", "closes"
    )
    chunk_window = Window.partitionBy(
        F.floor(F.col("line_no") / _LINES_PER_STRETCH), "path"
    )
    # Keep the first row of each chunk, since a record may still be open from the previous chunk.
    is_boundary = F.col("opens") | F.lag("opens", 1, True).over(
        chunk_window.orderBy("line_no")
    )
    boundary_lines = (
        flags.withColumn("decides", is_boundary).where("decides").drop("decides")
    )
    return materialize(boundary_lines, "csv-marks")
