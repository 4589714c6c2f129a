"""Joins for large tables with potentially skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.logic import all_of

# Maximum number of 64-bit words in the Bloom filter, one per row. The false positive rate is under
# 1% with 2 million keys, and about 25% with 10 million.
FILTER_WORDS = 2**19


def lookup_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts ``other`` if it is small, and otherwise splits skewed
    partitions across tasks. AQE cannot split a join that shares either shuffle with an upstream or
    downstream aggregation on the same key. Null-safe equality gives the join its own partitioning,
    so skew join optimisation is always possible.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    if condition is not None:
        join_condition &= condition
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_keys_in(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other``, without shuffling them if ``other`` is small."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against the keys of ``other``.

    Only the possible matches need an exact join. Neither output is shuffled however large ``other``
    is, since its keys are broadcast as a Bloom filter of bounded size. Key matching is null-safe.
    """
    # Cast to a common type, since equal values of different types hash differently.
    key_schema = rows.select(*keys).union(other.select(*keys)).schema
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in key_schema]
    )
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 48, 56)
    ]
    bitmask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", one, pos) for pos in bit_positions],
    )

    bloom_filter = F.broadcast(
        other.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )
