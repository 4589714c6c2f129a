"""Run user-supplied updates, deletes and queries, given as SQL strings, on a stored table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.mutations import ChangeSet, delete_where, update_where
from orderloom.sources.csv_files import csv_export_header, read_export
from orderloom.sources.files import HadoopFolder
from orderloom.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Update:
    """Apply assignments such as ``shipping_fee = 0`` to rows that match a SQL condition."""

    condition: str
    assignments: Sequence[str]

    def __call__(self, rows: DataFrame) -> ChangeSet:
        values = {}
        for assignment in self.assignments:
            name, _, value = map(str.strip, assignment.partition("="))
            if not value or name in values:
                raise ValueError(
                    f"expected 'column = expression' once per column: {assignment}"
                )
            values[name] = F.expr(value)
        return update_where(rows, F.expr(self.condition), values)


@dataclass(frozen=True)
class Delete:
    """Delete rows that match a SQL condition."""

    condition: str

    def __call__(self, rows: DataFrame) -> ChangeSet:
        return delete_where(rows, F.expr(self.condition))


@dataclass(frozen=True)
class Query:
    """A SELECT over ``views``, each a table version (None for latest), with an optional export path."""

    sql: str
    views: Mapping[str, int | None] = field(default_factory=lambda: {"orders": None})
    export: str | None = None

    def answer(
        self, spark: SparkSession, read_version: Callable[[int | None], DataFrame]
    ) -> DataFrame:
        """Register the views and return the result. The SQL runs as a subquery, so it is read-only."""
        for name, version in self.views.items():
            read_version(version).createOrReplaceTempView(name)
        return spark.sql(f"SELECT * FROM (\n{self.sql.strip().rstrip(';')}\n)")


def run_requests(
    spark: SparkSession, path: str, requests: Sequence[Update | Delete | Query]
) -> DataFrame:
    """Run requests in order, committing each change as a new version of the table at ``path``.

    All requests are validated up front, so an unknown column or version changes nothing. Returns
    the last query's result, read back from its CSV export if it has one, or the table history if
    there are no queries.
    """
    table, result = VersionedTable(spark, path), None
    _validate_requests(table, requests)
    for request in requests:
        if not isinstance(request, Query):
            table.apply(request)
            continue
        result = request.answer(spark, table.read)
        if request.export:
            csv_export_header(result, request.export)
            result = read_export(spark, request.export, result.schema)
    return table.history() if result is None else result


def _validate_requests(
    table: VersionedTable, requests: Sequence[Update | Delete | Query]
) -> None:
    """Check every request with Spark's analyzer, without executing any."""
    df, latest_version = table.read(), table.newest_version()

    def read_version(version: int | None) -> DataFrame:
        if version is not None and not 0 <= version <= latest_version:
            raise LookupError(
                f"{table.path} will have versions 0 to {latest_version}, not {version}"
            )
        return df

    for request in requests:
        if isinstance(request, Query):
            request.answer(table.spark, read_version)
            if request.export and HadoopFolder(table.spark, request.export).exists():
                raise FileExistsError(f"{request.export} exists already")
        else:
            request(df)
            latest_version += 1
