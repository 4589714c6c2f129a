"""Exact deduplication of documents by text.

Each partition counts its text fingerprints in counting quotient filters, one per shard of the
fingerprint space, and the filters are then merged by shard. A text whose fingerprint occurs once is
guaranteed to be unique. Only the remaining candidates are compared byte by byte, so fingerprint
collisions add work but never cause false duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import run_offsets
from orderloom.llm.frames import column, join_lookup, estimate_num_tasks
from orderloom.llm.quotient_filter import MAX_KEY_BITS, CountingQuotientFilter
from orderloom.sources.workspace import materialize

# Approximate limit on the fingerprints a task holds in memory while building or merging filters.
FINGERPRINTS_PER_TASK = 1_000_000
# Duplicates of a text are salted into buckets of about this size. The text is replicated to each
# bucket, so the bucket count is capped at what a cluster can use; past that, buckets grow instead.
COPIES_PER_SALT_BUCKET = 100
MAX_SALT_BUCKETS = 100_000


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fingerprint_bits: int = MAX_KEY_BITS,
) -> DataFrame:
    """Group identical texts and mark the document with the largest id in each group as kept.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Texts are compared without truncation or normalisation; null is treated as an empty string.
    Other columns are ignored, and empty input produces empty output.

    Duplicate rows each count towards ``group_size`` and get identical results.
    Null ids sort lowest, so they are kept only if their group has no non-null id.
    """
    if not 1 <= fingerprint_bits <= MAX_KEY_BITS:
        raise ValueError(f"fingerprint_bits must be between 1 and {MAX_KEY_BITS}")
    content = F.coalesce(column(text_col).cast("string"), F.lit("")).cast("binary")
    hashed = docs.select(
        column(id_col).alias("id"), content.alias("content")
    ).withColumn(
        "fingerprint",
        F.shiftrightunsigned(F.xxhash64("content"), 64 - fingerprint_bits),
    )
    duplicate_counts = find_duplicate_fingerprints(
        hashed.select("fingerprint"), fingerprint_bits
    )

    is_candidate = F.col("copies").isNotNull()
    joined = join_lookup(
        hashed, materialize(duplicate_counts, "repeats"), "fingerprint", "left"
    ).withColumns(
        {
            "text_sha256": F.sha2("content", 256),
            "content": F.when(is_candidate, F.col("content")),
        }
    )
    joined = materialize(joined, "routed")
    singleton_cols = {"keep_id": F.col("id"), "group_size": F.lit(1).cast("long")}
    output_cols = (
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
    unique_docs = (
        joined.where(~is_candidate).withColumns(singleton_cols).select(*output_cols)
    )
    return unique_docs.union(
        _group_by_content(joined.where(is_candidate)).select(*output_cols)
    )


def find_duplicate_fingerprints(
    fingerprints: DataFrame, bits: int = MAX_KEY_BITS
) -> DataFrame:
    """Return each duplicated ``fingerprint`` (``bits`` bits wide) with its count in ``copies``."""
    num_tasks = estimate_num_tasks(
        fingerprints.sparkSession, fingerprints.count(), FINGERPRINTS_PER_TASK
    )
    key_bits = max(1, bits - (4 * num_tasks - 1).bit_length())

    def build_shard_filters(buffer: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(buffer), return_counts=True)
        shard_ids, keys = np.divmod(values, 1 << key_bits)
        offsets = run_offsets(shard_ids)
        filters = [
            CountingQuotientFilter.build(
                keys[start:end], counts[start:end], key_bits
            ).to_bytes()
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.record_batch({"shard": shard_ids[offsets[:-1]], "filter": filters})

    def build_partition_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch["fingerprint"].to_numpy())
            buffered_rows += batch.num_rows
            if buffered_rows >= FINGERPRINTS_PER_TASK:
                yield build_shard_filters(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield build_shard_filters(buffer)

    def merge_filters(shard: pa.Table) -> pa.Table:
        filters = map(CountingQuotientFilter.from_bytes, shard["filter"].to_pylist())
        keys, counts = CountingQuotientFilter.merge(filters).items()
        values = shard["shard"][0].as_py() << key_bits | keys
        return pa.table(
            {"fingerprint": values[counts > 1], "copies": counts[counts > 1]}
        )

    filters = fingerprints.mapInArrow(
        build_partition_filters, "shard long, filter binary"
    )
    return filters.groupBy("shard").applyInArrow(
        merge_filters, "fingerprint long, copies long"
    )


def _group_by_content(candidates: DataFrame) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` by content, salting the join based on fingerprint counts."""
    num_salts = F.least(
        F.ceil(F.col("copies") / COPIES_PER_SALT_BUCKET), F.lit(MAX_SALT_BUCKETS)
    )
    groups = candidates.groupBy("fingerprint", "copies", "content").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    groups = groups.withColumn("slice", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salted = candidates.withColumn("slice", F.pmod(F.xxhash64("id"), num_salts))
    return salted.join(
        groups.drop("copies").hint("merge"), ["fingerprint", "slice", "content"]
    )
