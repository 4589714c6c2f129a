"""Remove boilerplate lines that appear on many sites, such as notices, footers and menus.

Boilerplate is identified by distinct site count rather than raw frequency, since a single site may
repeat its own text a million times. Each task builds a HyperLogLog sketch of the sites per line
hash and the aggregation merges the sketches, so even a line on every page shuffles only one small
row per task. Exact counts are computed only for lines whose estimate is too close to the threshold
to be reliable. Only Spark built-in functions are used.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import column, join_lookup, unique_column_name
from orderloom.sources.workspace import materialize

MIN_SITES = 10
SKETCH_BITS = 12
# A document is treated as a mirror if frequent lines exceed this fraction of its bytes.
MIRROR_SHARE = 0.8
# Estimates within this many standard errors of the threshold are verified with an exact count.
_DOUBT = 6
_PADDING = " \t\r"


def remove_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    spare_mirrors: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from every document.

    Returns all rows with cleaned text, adding or replacing ``n_lines`` (the original line count)
    and ``n_removed``. Lines are split on line feeds and compared after trimming spaces, tabs and
    carriage returns. Retained lines are unchanged, and blank lines are always retained.

    An article copied by many sites consists entirely of frequent lines, so every copy would be
    emptied. With ``spare_mirrors``, these mirrors (see ``MIRROR_SHARE``) retain lines that have
    more than half of their occurrences in mirrors, so document deduplication can keep one complete
    copy. Other documents lose all frequent lines, regardless of how many mirrors contain them.
    Footers and notices that mostly appear alongside original content are removed from mirrors too.

    Null text stays null, and both null and empty text have zero lines. Text of any length is
    processed in full and becomes empty if all its lines are removed. Documents with a null site do
    not contribute to site counts but are still cleaned. IDs are only used to distribute work, so
    they may be null or duplicated. Duplicate rows get identical results, and empty input returns
    an empty DataFrame.
    """
    key, drops, parts = (
        unique_column_name(docs, name) for name in ("row_key", "cuts", "parts")
    )
    text = column(text_col).cast("string")
    keyed_df = docs.withColumn(key, _row_key(column(id_col), text))

    lines = _hash_lines(keyed_df, key, text, column(site_col))
    lines = materialize(
        lines if spare_mirrors else lines.drop("bytes", "text_bytes"), "lines"
    )
    boilerplate = materialize(
        find_frequent_lines(lines, min_sites, sketch_bits), "boilerplate"
    )
    lines_to_drop = join_lookup(lines, boilerplate, "line_hash", "left_semi")
    if spare_mirrors:
        lines_to_drop = _exclude_mirrored_lines(lines_to_drop)
    drops_df = (
        lines_to_drop.groupBy("row_key").agg(F.collect_set("line_no")).toDF(key, drops)
    )
    df = join_lookup(
        keyed_df, materialize(drops_df, "cuts"), key, "left", 96 + 4 * F.size(drops)
    )

    retained_indices = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), drops)
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda idx: F.get(parts, idx)), "\n"
    )
    out_cols = {
        text_col: F.when(F.col(drops).isNull(), text).otherwise(cleaned_text),
        "n_lines": F.when(text != "", F.size(parts)).otherwise(0).cast("long"),
        "n_removed": F.coalesce(F.array_size(drops), F.lit(0)).cast("long"),
    }
    return (
        df.withColumn(parts, _split_lines(text))
        .withColumns(out_cols)
        .drop(key, drops, parts)
    )


def find_frequent_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Find the line hashes that occur on at least ``min_sites`` distinct sites.

    Expects ``line_hash`` and ``site`` columns. Returns ``line_hash``, ``n_sites`` and ``exact``,
    which is false when ``n_sites`` is estimated from a sketch with ``2 ** sketch_bits`` registers.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    margin = 1 + _DOUBT * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    approx_df = lines.groupBy("line_hash").agg(estimate.alias("n_sites"))
    approx_df = materialize(
        approx_df.where(F.col("n_sites") >= min_sites - margin), "spread"
    )

    above_margin = F.col("n_sites") > min_sites + margin
    # Deduplicate first so that lines heavily repeated by a few sites do not skew the join.
    line_sites = lines.select("line_hash", "site").distinct()
    borderline = join_lookup(
        line_sites, approx_df.where(~above_margin), "line_hash", "left_semi"
    )
    site_counts = borderline.groupBy("line_hash").agg(F.count("site").alias("n_sites"))
    exact_df = site_counts.where(F.col("n_sites") >= min_sites).withColumn(
        "exact", F.lit(True)
    )
    return exact_df.unionByName(
        approx_df.where(above_margin).withColumn("exact", F.lit(False))
    )


def _exclude_mirrored_lines(frequent_lines: DataFrame) -> DataFrame:
    """Filter out a line's occurrences in mirrors if they are the majority of its occurrences."""
    # Duplicate rows share a key, so deduplicate to avoid double-counting their bytes.
    lines = materialize(frequent_lines.drop("site").distinct(), "widespread")
    share = (F.sum("bytes") / F.max("text_bytes")).alias("share")
    mirrors = lines.groupBy("row_key").agg(share).where(F.col("share") > MIRROR_SHARE)
    joined = join_lookup(lines, materialize(mirrors, "mirrors"), "row_key", "left", 96)
    flags = joined.groupBy("line_hash").agg(
        (2 * F.count("share") > F.count("*")).alias("mirrored")
    )
    mirrored_hashes = materialize(flags.where("mirrored"), "mirrored-lines")
    flagged_lines = join_lookup(joined, mirrored_hashes, "line_hash", "left")
    return flagged_lines.where(F.col("share").isNull() | F.col("mirrored").isNull())


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _row_key(doc_id: Column, text: Column) -> Column:
    """Build a join key that distinguishes rows sharing an ID and avoids skew on duplicate text."""
    return F.concat_ws(":", doc_id.cast("string"), F.hex(F.xxhash64(text)))


def _hash_lines(docs: DataFrame, key: str, text: Column, site: Column) -> DataFrame:
    """Return one compact row per non-blank line, with a 128-bit hash in place of its text."""
    lines = docs.select(
        F.col(key).alias("row_key"),
        site.cast("string").alias("site"),
        (F.octet_length(text) + 1).alias("text_bytes"),
        F.posexplode(_split_lines(text)).alias("line_no", "line"),
    )
    trimmed_line = F.btrim("line", F.lit(_PADDING))
    return lines.where(trimmed_line != "").select(
        "row_key",
        "line_no",
        # HLL sketches ignore empty strings, so add a prefix to count an empty site like any other.
        F.concat(F.lit("/"), "site").alias("site"),
        F.unhex(F.md5(trimmed_line)).alias("line_hash"),
        (F.octet_length("line") + 1).alias("bytes"),
        "text_bytes",
    )
