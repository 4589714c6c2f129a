"""Detect and remove benchmark contamination in a training corpus.

Each task splits its documents into shards and builds a word-level FM-index per shard. Benchmark
n-grams are located by backward search, and overlapping or adjacent matches are merged into spans.
Documents are searched within their existing partitions, and matching is exact.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    run_offsets,
)
from orderloom.llm.fm_index import FmIndex
from orderloom.llm.frames import (
    annotate,
    column,
    join_lookup,
    unique_column_name,
    sanitise_text,
)
from orderloom.llm.words import LETTERS_AND_DIGITS, Words, split_words
from orderloom.sources.workspace import materialize

WINDOW = 10
# Building an index uses about 20 times the shard size in memory. Larger shards mean fewer searches.
SHARD_BYTES = 4 << 20
# The benchmark is sent to tasks in blocks of about this size, one per pass over the corpus.
BLOCK_BYTES = 16 << 20

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_END_OF_TEXT, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search each full text for n-grams of ``window`` words that also occur in a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; items shorter than ``window`` are matched in full.
    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.

    Adds or replaces these columns: ``n_words``; ``n_hit``, the number of words covered by a match;
    ``contaminated``; ``item_ids``, deduplicated and sorted as strings; and the merged ``spans``.
    Each span has word offsets ``first_word`` and ``end_word`` and code point offsets ``start`` and
    ``end``. End offsets are exclusive.

    Null document or item texts have no words. Items with a null id are matched but omitted from
    ``item_ids``. Duplicate items count once, duplicate documents get identical results, and either
    input may be empty.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitise_text("text").alias("text")
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 1
    num_blocks = -(-total_bytes // block_bytes)

    def search_block(df: DataFrame, block: int, prior_hits: Column) -> DataFrame:
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        ngrams = _BenchmarkNgrams(block_items.distinct().toArrow(), window)
        schema = (
            f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
        )
        return annotate(
            df, [sanitise_text(text_col), prior_hits], ngrams.mark, schema, shard_bytes
        )

    # Earlier passes materialize only their hits, which the final pass merges with its own.
    key_col = unique_column_name(docs, "text_key")
    hits_col = unique_column_name(docs, "found")
    prior_hits = F.lit(None).cast(
        f"array<struct<item_ids: array<string>, spans: {_SPANS_TYPE}>>"
    )
    if num_blocks > 1:
        docs = docs.withColumn(key_col, F.sha2(sanitise_text(text_col), 256))
        pass_hits = []
        for block in range(1, num_blocks):
            hits = search_block(docs, block, prior_hits).where(F.col("n_hit") > 0)
            hits = hits.select(
                key_col, F.struct("item_ids", "spans").alias(hits_col)
            ).distinct()
            pass_hits.append(materialize(hits, "benchmark-hits"))
        hits = (
            reduce(DataFrame.union, pass_hits)
            .groupBy(key_col)
            .agg(F.collect_list(hits_col).alias(hits_col))
        )
        docs = join_lookup(
            docs, hits, key_col, "left", 128 + F.octet_length(F.to_json(hits_col))
        )
        prior_hits = F.col(hits_col)
    annotated = search_block(docs, 0, prior_hits).drop(key_col, hits_col)
    return annotated.withColumn("contaminated", F.col("n_hit") > 0)


def replace_spans(
    docs: DataFrame, replacement: str = "\n", text_col: str = "text"
) -> DataFrame:
    """Replace each span detected by ``find_contamination`` with ``replacement``.

    Texts without spans, including nulls, are left unchanged.
    """

    def replace_batch(texts: pa.Array, spans: pa.Array) -> dict:
        results = [None] * len(texts)
        for row in np.flatnonzero(pc.list_value_length(spans)):
            text, text_spans = texts[row].as_py(), spans[row].as_py()
            starts = [0, *(span["end"] for span in text_spans)]
            ends = [*(span["start"] for span in text_spans), len(text)]
            results[row] = replacement.join(
                text[start:end] for start, end in zip(starts, ends)
            )
        return {cleaned_col: results}

    cleaned_col = unique_column_name(docs, "rest")
    cleaned = annotate(
        docs,
        [sanitise_text(text_col), F.col("spans")],
        replace_batch,
        f"{cleaned_col} string",
    )
    return cleaned.withColumn(text_col, F.coalesce(cleaned_col, column(text_col))).drop(
        cleaned_col
    )


class _BenchmarkNgrams:
    """Word n-grams for one block of benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
        ngram_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        self._vocabulary = words.vocabulary
        self._codes = words.codes
        self._item_ids = items["item_id"].combine_chunks()
        self._items = row_indices(ngram_counts)
        self._starts = concat_ranges(words.bounds[:-1], ngram_counts)
        self._lengths = np.minimum(words.counts, window).astype(np.int32)[self._items]

    def mark(self, texts: pa.Array, prior_hits: pa.Array) -> dict:
        """Search one shard and merge its hits with those from earlier passes."""
        words = split_words(texts, LETTERS_AND_DIGITS)
        hits = self._search(words)
        for text_idx in np.flatnonzero(prior_hits.is_valid()):
            for hit in prior_hits[text_idx].as_py():
                span_bounds = zip(
                    *((span["first_word"], span["end_word"]) for span in hit["spans"])
                )
                hits.setdefault(text_idx, []).append((*span_bounds, hit["item_ids"]))

        n_hit = [0] * len(texts)
        item_ids = [[]] * len(texts)
        spans = [[]] * len(texts)
        for text_idx, text_hits in hits.items():
            hit_starts, hit_ends, ids = zip(*text_hits)
            starts, ends = _merge_ranges(
                np.concatenate(hit_starts), np.concatenate(hit_ends)
            )
            n_hit[text_idx] = (ends - starts).sum()
            item_ids[text_idx] = sorted(set().union(*ids) - {None})
            spans[text_idx] = list(
                zip(starts, ends, *words.char_spans(text_idx, starts, ends))
            )
        return {
            "n_words": words.counts,
            "n_hit": n_hit,
            "item_ids": item_ids,
            "spans": spans,
        }

    def _search(self, words: Words) -> dict[int, list[tuple]]:
        """Return the start and end word offsets and item ids of all matches, keyed by text index."""
        index = FmIndex(
            np.insert(words.codes + _FIRST_WORD, words.bounds[1:], _END_OF_TEXT)
        )
        codes = pc.index_in(self._vocabulary, words.vocabulary).fill_null(-1).to_numpy()
        codes = codes[self._codes]
        oov_cumsum = lengths_to_offsets(codes < 0)
        candidates = np.flatnonzero(
            oov_cumsum[self._starts] == oov_cumsum[self._starts + self._lengths]
        )
        rows, counts = index.search(
            codes + _FIRST_WORD, self._starts[candidates], self._lengths[candidates]
        )

        # N-grams shared by several items map to the same index rows and are located only once.
        order = np.flatnonzero(counts)
        order = order[np.lexsort((rows[order], self._lengths[candidates[order]]))]
        ngrams = candidates[order]
        rows = rows[order]
        counts = counts[order]
        group_offsets = run_offsets(rows, self._lengths[ngrams])
        group_starts = group_offsets[:-1]
        group_sizes = np.diff(group_offsets)
        positions = index.locate(
            concat_ranges(rows[group_starts], counts[group_starts])
        )
        by_position = np.argsort(positions)
        positions = positions[by_position]
        group_ids = row_indices(counts[group_starts])[by_position]

        text_starts = words.bounds + np.arange(len(words.bounds))
        text_indices = np.searchsorted(text_starts, positions, "right") - 1
        word_starts = positions - text_starts[text_indices]
        word_ends = word_starts + self._lengths[ngrams[group_starts[group_ids]]]
        hits, hit_offsets = {}, run_offsets(text_indices)
        for start, end in zip(hit_offsets, hit_offsets[1:]):
            groups = np.unique(group_ids[start:end])
            items = np.unique(
                self._items[
                    ngrams[concat_ranges(group_starts[groups], group_sizes[groups])]
                ]
            )
            ids = self._item_ids.take(items).to_pylist()
            hits[text_indices[start]] = [
                (word_starts[start:end], word_ends[start:end], ids)
            ]
        return hits


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them sorted. Requires at least one range."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]
