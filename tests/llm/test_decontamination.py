"""Tests for the FM-index and benchmark contamination detection."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.decontamination import replace_spans, find_contamination
from orderloom.llm.fm_index import FmIndex
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    collect_by_id,
    create_text_df,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, table


@settings(deadline=None, database=None)
@given(st.data(), st.lists(st.sampled_from([1, 2, 3, 2**30]), min_size=1, max_size=200))
def test_fm_index_finds_all_occurrences(data, sequence):
    pattern = data.draw(st.lists(st.sampled_from(sequence), min_size=1, max_size=5))
    index = FmIndex(np.array(sequence))
    (first_row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(sequence)) if sequence[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(window, len(item_words))
        ngrams = [
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        ]
        for i in range(len(words)):
            if words[i : i + size] in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_matches_brute_force_across_shards_and_blocks(
    spark, draw, no_broadcasts, block_bytes
):
    def generate_text(word_limit):
        words = ["a ", "B,", "c\n", "é ", "É_", "7\0", "d😀 ", "b "]
        return "".join(draw.choices(words, k=draw.randrange(word_limit)))

    items = [(n, "c " + generate_text(12) + "é a") for n in range(25)]
    items += [
        (None, "7 7"),
        (30, None),
        (31, "?!"),
        (32, "É É"),
        (100, "É É"),
        items[0],
    ]
    texts = [None, "", *(generate_text(40) for _ in range(200))] * 2
    docs_df = add_conflicting_columns(
        create_text_df(spark, texts), "spans", "n_hit", "text_key"
    )
    benchmark_df = add_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items))
    result_df = find_contamination(
        docs_df, benchmark_df, 4, shard_bytes=3000, block_bytes=block_bytes
    )
    actual = collect_by_id(
        result_df, "n_words", "n_hit", "item_ids", "contaminated", "text_key"
    )
    assert actual == [
        (*brute_force_contamination(text, items, 4), "extra") for text in texts
    ]


def test_spans_are_merged_and_replaced_by_code_point_offset(spark):
    filler = "x " * 1_000_000
    cases = {
        "😀é One, two three; four! und three four five.": "😀é |! und |.",
        "one two three three four five": "|",
        f"{filler}one two three": f"{filler}|",
        "ends in one two": "ends in one two",
        "three more": "three more",
        None: None,
    }
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(1, "one two three four five")])
    result_df = find_contamination(
        create_text_df(spark, [*cases]), benchmark_df, window=3
    )
    assert collect_by_id(result_df, "spans")[0] == [(1, 5, 3, 23), (6, 9, 29, 44)]
    assert collect_by_id(replace_spans(result_df, "|"), "text") == [*cases.values()]


def test_empty_benchmark_yields_no_contamination(spark):
    docs_df = table(spark, "doc_id long, text string", [(None, "a b")])
    result_df = find_contamination(docs_df, table(spark, BENCHMARK_SCHEMA, []))
    assert collect_sorted_rows(result_df, "doc_id", "n_words", "contaminated") == [
        (None, 2, False)
    ]
