"""Standardize strings that differ only in case, surrounding spaces or Unicode normalization."""

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join
from orderloom.operators.mutations import ACTION, ChangeSet, update_where
from orderloom.sources.workspace import materialize

_CHANGED = "n_changed"


class SpellingStandardizer:
    """Map spelling variants in the given string columns to a canonical spelling.

    The most frequent variant is canonical, with ties going to the one that sorts first. A Python
    UDF is needed because Spark lacks Unicode NFC normalization; it runs on distinct values only.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        @F.arrow_udf("string")
        def normalize_text(values: pa.Array) -> pa.Array:
            lowercased = (value.strip(" ").lower() for value in values.to_pylist())
            return pa.array(
                (unicodedata.normalize("NFC", text) for text in lowercased), pa.string()
            )

        unpivoted_df = rows.unpivot([], list(columns), "column_name", "value").dropna()
        counts_df = (
            unpivoted_df.groupBy("column_name", "value")
            .count()
            .withColumn("plain", normalize_text("value"))
        )
        counts_df = materialize(counts_df, "spellings")
        group_cols = ["column_name", "plain"]
        most_frequent = F.min_by("value", F.struct(-F.col("count"), "value")).alias(
            "usual"
        )
        canonical_df = counts_df.groupBy(*group_cols).agg(
            most_frequent, F.count("*").alias("variants")
        )
        variants_df = lookup_join(
            counts_df, canonical_df.where(F.col("variants") > 1), group_cols, "inner"
        )
        self.columns = list(columns)
        self.variants = materialize(
            variants_df.where(F.col("value") != F.col("usual")), "variants"
        )

    def standardize(self, rows: DataFrame) -> ChangeSet:
        """Build the update that standardizes spellings. Pass it to ``VersionedTable.apply``."""
        marked_df = self._marked(rows)
        is_changed = F.col(_CHANGED) > 0
        assignments = {
            column: F.coalesce(f"_usual_{column}", column) for column in self.columns
        }
        result_df = update_where(marked_df, is_changed, assignments).rows.select(
            ACTION, *rows.columns
        )
        return ChangeSet(
            "UPDATE", result_df, lambda df: self._marked(df).where(is_changed)
        )

    def count_changes(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the key and ``n_changed`` column count of each row ``standardize`` updates."""
        return self._marked(rows).where(F.col(_CHANGED) > 0).select(key, _CHANGED)

    def _marked(self, rows: DataFrame) -> DataFrame:
        for column in self.columns:
            mapping_df = self.variants.where(F.col("column_name") == column).select(
                "value", "usual"
            )
            rows = lookup_join(
                rows, mapping_df.toDF(column, f"_usual_{column}"), [column]
            )
        change_flags = [
            F.col(f"_usual_{column}").isNotNull().cast("int") for column in self.columns
        ]
        return rows.withColumn(_CHANGED, sum(change_flags))
