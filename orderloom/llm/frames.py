"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderloom.llm.arrays import flatten_bytes, chunk_slices

# Approximate amount of text a task processes at a time, which bounds its memory usage.
CHUNK_BYTES = 2 << 20

BROADCAST_BYTES_SETTING = "spark.orderloom.broadcastBytes"
BROADCAST_BYTES = 32 << 20
# A hash join can't spill to disk, so each partition of the lookup table must stay below this size.
HASHED_BYTES_PER_TASK = 64 << 20


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def other_columns(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return all columns except those in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing = {name.lower() for name in df.columns}
    while name in existing:
        name = f"_{name}"
    return name


def sanitise_text(name: str) -> Column:
    """Make a text column safe for Python: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def annotate(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Mapping[str, Sequence]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle, replacing any with the same names.

    ``compute`` takes one Arrow array per input and returns the new columns by name. It receives
    chunks of whole rows, sized by the first input, which must be a non-null string or array column.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first_input = batch.field(0)
            is_list = pa.types.is_list(first_input.type)
            offsets = (
                first_input.offsets.to_numpy()
                if is_list
                else flatten_bytes(first_input)[1]
            )
            for chunk in chunk_slices(offsets, chunk_bytes):
                output = compute(*batch[chunk].flatten())
                columns = [
                    to_arrow_array(output[field.name], field.type)
                    for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    result = F.arrow_udf(compute_in_chunks, output_schema)(F.struct(*inputs))
    # Wrap the UDF in a generator so a downstream filter can't make Spark evaluate it twice.
    return df.select(*other_columns(df, output_schema.names), F.inline(F.array(result)))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str,
    row_bytes: Column | int = 64,
) -> DataFrame:
    """Join a large or wide DataFrame to a narrow, materialized lookup table with unique keys.

    The lookup size is estimated at ``row_bytes`` per row. Below ``spark.orderloom.broadcastBytes``
    the table is broadcast, which avoids shuffling ``df``. Otherwise ``df`` is shuffled once, and
    adaptive query execution splits skewed keys across tasks. A sort-merge join is used only if a
    lookup partition is too large to hash in memory.
    """
    conf = df.sparkSession.conf
    size = lookup_df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    if size < int(conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))):
        return df.join(lookup_df.hint("broadcast"), join_key, how)
    fits_in_memory = size < HASHED_BYTES_PER_TASK * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    return df.join(
        lookup_df.hint("shuffle_hash" if fits_in_memory else "merge"), join_key, how
    )


def estimate_num_tasks(spark: SparkSession, num_rows: int, rows_per_task: int) -> int:
    """Return the task count needed to stay within ``rows_per_task`` and use every core."""
    return max(spark.sparkContext.defaultParallelism, -(-num_rows // rows_per_task))
