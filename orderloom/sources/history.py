"""Commit log for versioned tables: one small JSON file per version in ``<path>/history``."""

import json
from bisect import bisect_right
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.sources.files import HadoopFolder

HISTORY_SCHEMA = (
    "version bigint, committed_at timestamp_ntz, operation string, num_rows bigint, "
    "rows_inserted bigint, rows_updated bigint, rows_deleted bigint, batch bigint, label string"
)


@dataclass(frozen=True)
class Commit:
    """Metadata for a table version, including its operation and Parquet data folders."""

    version: int = 0
    committed_at: str = ""
    operation: str = ""
    num_rows: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    batch: int | None = None
    label: str | None = None
    schema: dict = field(default_factory=dict)
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    actions_folder: str | None = None
    unreached_folders: list[str] = field(default_factory=list)
    oldest_readable: int = 0


class TableHistory:
    """The commit log of the table at a path. A version exists once its commit file does."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._records = HadoopFolder(spark, f"{self.path}/history")
        self._versions_seen = 0

    def version_count(self) -> int:
        """Return the number of committed versions, or 0 if the table doesn't exist."""
        # Versions are contiguous, so exponential search can find the end of a long history.
        count, stride = self._versions_seen, 1
        while stride:
            if self._records.has(_commit_file_name(count + stride - 1)):
                count, stride = count + stride, stride * 2
            else:
                stride //= 2
        self._versions_seen = count
        return count

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._versions_seen > 0 or self.version_count() > 0

    def require_absent(self) -> None:
        """Fail if the table exists."""
        if self.exists():
            raise FileExistsError(f"there is a table at {self.path} already")

    def require_present(self) -> None:
        """Fail if the table doesn't exist."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")

    def newest_version(self) -> int:
        """Return the latest version number."""
        self.require_present()
        return self.version_count() - 1

    def describe(self, version: int | None = None) -> Commit:
        """Return the commit for a version, defaulting to the latest."""
        latest_version = self.newest_version()
        version = latest_version if version is None else version
        if not 0 <= version <= latest_version:
            raise LookupError(
                f"{self.path} has versions 0 to {latest_version}, not {version}"
            )
        return Commit(**json.loads(self._records.read_text(_commit_file_name(version))))

    def readable(self, version: int | None = None) -> Commit:
        """Return the commit for a version. Fails if an erasure has made the version unreadable."""
        latest_commit = self.describe()
        commit = latest_commit if version is None else self.describe(version)
        if commit.version < (oldest := latest_commit.oldest_readable):
            raise LookupError(
                f"version {version} of {self.path} was erased; oldest is {oldest}"
            )
        return commit

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [self.describe(version) for version in range(self.version_count())]

    def history(self) -> DataFrame:
        """Return one row per version committed as of this call, newest first."""
        version_filter = F.col("version") <= self.newest_version()
        history_df = self.spark.read.schema(HISTORY_SCHEMA).json(self._records.path)
        return history_df.where(version_filter).orderBy(F.desc("version"))

    def version_at(self, timestamp: datetime | str) -> int:
        """Return the latest version committed at or before a timestamp. A date means midnight."""
        index = bisect_right(
            range(self.newest_version() + 1),
            _normalize_commit_time(timestamp),
            key=lambda version: _normalize_commit_time(
                self.describe(version).committed_at
            ),
        )
        if index == 0:
            raise LookupError(f"{self.path} did not exist at {timestamp}")
        return index - 1

    def find(self, label: str) -> Commit | None:
        """Return the first commit with this label, or None."""
        return next(
            (commit for commit in self.commits() if commit.label == label), None
        )

    def has_batch(self, batch: int) -> bool:
        """Return whether this batch or a later one is committed, so a restarted job can skip it."""
        last_batch = self.describe().batch if self.exists() else None
        return last_batch is not None and batch <= last_batch

    def publish(self, commit: Commit) -> Commit:
        """Write a commit to the log. Fails if its version number has already been committed."""
        self._records.publish_text(
            _commit_file_name(commit.version), json.dumps(asdict(commit))
        )
        return commit

    def _draft(
        self,
        at: datetime | str | None = None,
        batch: int | None = None,
        label: str | None = None,
    ) -> Commit:
        """Build an unpublished commit for the next version, with no data changes yet."""
        time = _normalize_commit_time(datetime.now(timezone.utc) if at is None else at)
        if not self.exists():
            return Commit(committed_at=time.isoformat(), batch=batch, label=label)

        last = self.describe()
        min_time = _normalize_commit_time(last.committed_at) + timedelta(microseconds=1)
        if at is not None and time < min_time:
            raise ValueError(
                f"commit time {time} is not later than the last, {last.committed_at}"
            )
        return replace(
            last,
            version=last.version + 1,
            committed_at=max(time, min_time).isoformat(),
            rows_inserted=0,
            rows_updated=0,
            rows_deleted=0,
            batch=last.batch if batch is None else batch,
            label=label,
            actions_folder=None,
            unreached_folders=[],
        )


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _normalize_commit_time(timestamp: datetime | str) -> datetime:
    """Return a naive datetime, converting timezone-aware input to UTC first."""
    parsed = datetime.fromisoformat(str(timestamp))
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )
