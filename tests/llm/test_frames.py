"""Tests for joining a lookup table back to a corpus."""

import pytest
from pyspark.sql import functions as F

from orderloom.llm.frames import join_lookup
from orderloom.session import session_settings
from tests.support import get_executed_plan, collect_sorted_rows

# AQE thresholds for splitting skewed partitions, scaled down to fit the test data.
SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize(
    "row_bytes, join",
    [
        (64, "BroadcastHashJoin"),
        (1 << 20, "ShuffledHashJoin(skew=true)"),
        (1 << 30, "SortMergeJoin(skew=true)"),
    ],
)
def test_selects_join_strategy_by_size_and_handles_skew(spark, row_bytes, join):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    docs_df = spark.range(0, 9_000, 1, 6).withColumns(
        {"key": skewed_key, "text": F.sha1(F.hex("id"))}
    )
    lookup_df = spark.range(100).toDF("key").withColumn("known", F.lit(True))
    with session_settings(spark, SKEW_JOIN_CONF):
        joined_df = join_lookup(docs_df, lookup_df, "key", "left", row_bytes)
        assert join in get_executed_plan(joined_df)
    expected = [(n, n % 3 == 0 or n < 100 or None) for n in range(9_000)]
    assert collect_sorted_rows(joined_df, "id", "known") == expected
