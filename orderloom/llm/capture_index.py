"""Build a globally sorted index of web captures with an external merge sort.

Each task sorts its captures into runs of bounded length, which are materialized. The data is then
split into range partitions of similar size, and each task merges its portion of every run with a
loser tree. Partitioning uses the full sort key, so a heavily captured URL can span several
partitions. Its capture numbers are adjusted using one summary row from each end of each partition.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.llm.arrays import concat_ranges, run_offsets
from orderloom.llm.frames import join_lookup, estimate_num_tasks
from orderloom.sources.parquet import store
from orderloom.sources.workspace import materialize

CAPTURES_PER_RUN = 100_000
CAPTURES_PER_RANGE = 100_000
# Captures of the same URL in the same second are ordered by page id, then by archive location.
SORT_KEY = ("url_key", "timestamp", "page_id", "path", "offset")


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """K-way merge sorted runs with a loser tree (Knuth, TAOCP volume 3, 5.4.1).

    Each internal node stores the run that lost its comparison. After the winning run advances,
    only the nodes on its path to the root are updated, with one comparison each.
    """
    iterators = [iter(run) for run in runs]
    sentinel = object()
    heads = [next(iterator, sentinel) for iterator in iterators]
    num_runs = len(runs)

    def precedes(run: int, other: int) -> bool:
        return heads[run] is not sentinel and (
            heads[other] is sentinel or heads[run] < heads[other]
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not sentinel:
        yield heads[winner]
        heads[winner] = next(iterators[winner], sentinel)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def build_capture_index(
    captures: DataFrame,
    path: str,
    captures_per_run: int = CAPTURES_PER_RUN,
    captures_per_range: int = CAPTURES_PER_RANGE,
) -> DataFrame:
    """Write the output of ``read_captures`` to a new capture history table and return it.

    Ordering by ``range_no`` and ``position`` gives ``SORT_KEY`` order, with null page ids first.
    Also adds ``capture_no`` (1-based) and ``n_captures`` per URL key, and ``changed``, which is true
    for the first capture or when the payload differs from the previous one. Duplicate captures
    are retained, and empty input produces an empty index.
    """
    runs = materialize(_build_sorted_runs(captures, captures_per_run), "capture-runs")
    num_partitions = estimate_num_tasks(
        captures.sparkSession, runs.count(), captures_per_range
    )
    partitioned = runs.repartitionByRange(
        num_partitions, *SORT_KEY
    ).sortWithinPartitions("run", "place")
    extra_ddl = """range_no long, position long, capture_no long, n_captures long,
        previous_digest string, at_edge boolean"""
    merged = materialize(
        partitioned.mapInArrow(_merge_range, _extend_schema(captures, extra_ddl)),
        "capture-ranges",
    )
    return store(
        _carry_across_ranges(merged).sortWithinPartitions("range_no", "position"), path
    )


def _extend_schema(df: DataFrame, ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(ddl)])


def _with_columns(table: pa.Table, **columns) -> list[pa.RecordBatch]:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns).to_batches()


def _build_sorted_runs(captures: DataFrame, captures_per_run: int) -> DataFrame:
    """Sort captures into runs, adding the run id (``run``) and position within it (``place``)."""

    def sort_run(buffer: list[pa.RecordBatch], run_id: int) -> list[pa.RecordBatch]:
        sort_keys = [(name, "ascending") for name in SORT_KEY]
        table = pa.Table.from_batches(buffer).sort_by(
            sort_keys, null_placement="at_start"
        )
        return _with_columns(
            table, run=np.full(len(table), run_id), place=np.arange(len(table))
        )

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        run_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= captures_per_run:
                yield from sort_run(buffer, run_id)
                buffer, run_id = [], run_id + 1
        if buffer:
            yield from sort_run(buffer, run_id)

    return captures.mapInArrow(
        sort_partition, _extend_schema(captures, "run long, place long")
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one range partition, whose input is grouped by run, and number its captures per URL."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    columns = {name: table[name] for name in SORT_KEY}
    columns["page_id"] = table["page_id"].fill_null(np.iinfo(np.int64).min)
    keys = list(
        zip(*(values.to_pylist() for values in columns.values()), range(len(table)))
    )
    offsets = run_offsets(table["run"].to_numpy())
    order = [
        key[-1]
        for key in merge_runs(
            [keys[start:end] for start, end in zip(offsets, offsets[1:])]
        )
    ]
    table = table.drop_columns(["run", "place"]).take(order)

    url_offsets = run_offsets(table["url_key"].to_numpy())
    lengths = np.diff(url_offsets)
    position = np.arange(len(table))
    capture_no = concat_ranges(1, lengths)
    prev_digests = np.roll(table["payload_digest"].to_numpy(), 1)
    yield from _with_columns(
        table,
        range_no=np.full(len(table), TaskContext.get().partitionId()),
        position=position,
        capture_no=capture_no,
        n_captures=np.repeat(lengths, lengths),
        previous_digest=pa.array(prev_digests, pa.string(), mask=capture_no == 1),
        at_edge=(position < url_offsets[1]) | (position >= url_offsets[-2]),
    )


def _carry_across_ranges(merged: DataFrame) -> DataFrame:
    """Adjust capture numbers and counts for URLs that span partitions, and add ``changed``."""
    join_key = F.concat_ws(" ", "range_no", "url_key")
    boundary_rows = merged.where(
        F.col("at_edge") & (F.col("capture_no") == F.col("n_captures"))
    )
    url_window = Window.partitionBy("url_key")
    running_window = url_window.orderBy("range_no")
    adjustments = boundary_rows.select(
        join_key.alias("piece"),
        (F.sum("n_captures").over(running_window) - F.col("n_captures")).alias(
            "before"
        ),
        F.sum("n_captures").over(url_window).alias("total"),
        F.lag("payload_digest").over(running_window).alias("digest_before"),
    )
    adjustments = materialize(adjustments, "range-edges")
    row_bytes = 128 + F.octet_length("piece")
    joined = join_lookup(
        merged.withColumn("piece", join_key), adjustments, "piece", "left", row_bytes
    )
    prev_digest = F.coalesce("previous_digest", "digest_before")
    return joined.withColumns(
        {
            "capture_no": F.col("capture_no") + F.coalesce("before", F.lit(0)),
            "n_captures": F.coalesce("total", "n_captures"),
            "changed": ~prev_digest.eqNullSafe(F.col("payload_digest")),
        }
    ).drop(*adjustments.columns, "previous_digest", "at_edge")
