"""Test helpers for creating DataFrames, comparing results with SQL and inspecting query plans."""

import math
import re
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources.files import HadoopFolder
from orderloom.sources.history import TableHistory

SQL_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "decimal(38,6)": "DECIMAL(38,6)",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def january_day(day: int) -> datetime:
    """Return midnight on the given day of January 2022."""
    return datetime(2022, 1, day)


def create_arrow_table(schema: StructType, rows: list) -> pa.Table:
    """Create an Arrow table from tuples or dicts, filling missing columns with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from rows in any format accepted by ``create_arrow_table``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect and sort the DataFrame's rows, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def run_sql(data_dir: Path | str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.sql(statement)


def assert_matches_sql(df: DataFrame, data_dir: Path | str, statement: str) -> None:
    """Assert that the schema and rows match the SQL result, within floating-point tolerance."""
    expected = run_sql(data_dir, statement)
    actual_schema = [(name, SQL_TYPES[dtype]) for name, dtype in df.dtypes]
    assert actual_schema == list(
        zip(expected.columns, map(str, expected.types))
    ), expected.types
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected.fetchall())
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^(.*)\+- == Initial Plan ==\n(\1 .*\n)*", "", plan)


def count_io_rows(spark: SparkSession, action: Callable[[], object]) -> tuple[int, int]:
    """Run ``action`` and return the number of rows its Spark jobs read from and wrote to files."""
    stages = _run_and_get_stages(spark, action)
    return sum(s.inputRecords() for s in stages), sum(s.outputRecords() for s in stages)


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records its Spark jobs wrote."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def run_marker_stage() -> int:
        group_id = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(group_id, "marker")
        spark.range(1).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        context.listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(group_id)[0]).stageIds[0]

    start_marker_id = run_marker_stage()
    action()
    stage_ids = filter(
        tracker.getStageInfo, range(start_marker_id + 1, run_marker_stage())
    )
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


@contextmanager
def crash_while_publishing(name: str):
    """Inject and expect a failure after folder ``name`` is written but before it is published."""
    original_publish = HadoopFolder.publish_folder

    def publish_or_crash(folder, folder_name, write):
        def write_and_crash(path):
            write(path)
            raise OSError("staged crash")

        return original_publish(
            folder, folder_name, write_and_crash if folder_name == name else write
        )

    with patch.object(HadoopFolder, "publish_folder", publish_or_crash):
        with pytest.raises(OSError, match="staged crash"):
            yield


@contextmanager
def crash_before_commit(table_name: str, version: int | None = None):
    """Inject and expect a failure after the table's data is written but before it is committed."""
    original_publish = TableHistory.publish

    def publish_or_crash(history, commit):
        if table_name in Path(history.path).parts[-2:] and version in (
            None,
            commit.version,
        ):
            raise OSError("staged crash")
        return original_publish(history, commit)

    with patch.object(TableHistory, "publish", publish_or_crash):
        with pytest.raises(Exception, match="staged crash"):
            yield
