"""Tests for counting quotient filters and exact deduplication."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.exact_dedup import find_exact_duplicates
from orderloom.llm.quotient_filter import CountingQuotientFilter
from tests.llm.corpus import add_conflicting_columns
from tests.support import sort_rows, collect_sorted_rows, table


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 3, 9, 33, 60]))
def test_filter_serialization_and_merge_are_lossless(data, bits):
    multisets = st.dictionaries(
        st.integers(0, 2**bits - 1), st.integers(1, 10**12), min_size=1
    )
    partitions = data.draw(st.lists(multisets, min_size=1, max_size=4))
    filters = []
    for counts in partitions:
        serialized = CountingQuotientFilter.build(
            *np.array(sorted(counts.items())).T, bits
        ).to_bytes()
        filters.append(CountingQuotientFilter.from_bytes(serialized))
    expected = sorted(sum(map(Counter, partitions), Counter()).items())
    assert list(zip(*CountingQuotientFilter.merge(filters).items())) == expected


def test_large_count_uses_one_extra_slot():
    slot_counts = [
        len(CountingQuotientFilter.build(np.array([5]), np.array([count]), 60).slots)
        for count in (1, 2, 10**15)
    ]
    assert slot_counts == [1, 2, 2]


@pytest.mark.parametrize("bits", [60, 2])
def test_groups_match_brute_force_despite_fingerprint_collisions(
    spark, draw, no_broadcasts, bits
):
    long_text = "x" * 3_000_000
    texts = [None, "", " ", "a", "A", "a ", "é", "é", *map(str, range(150))]
    rows = [(n, draw.choice(texts) if n % 3 else "hot") for n in range(-5, 900)]
    rows += [
        (900, long_text),
        (901, long_text),
        (902, long_text + "y"),
        (903, "twice"),
        (903, "twice"),
    ]
    rows += [(None, "hot"), (None, "no id")]
    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        canonical_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append(
            (doc_id, canonical_id, len(group_ids), doc_id == canonical_id, digest)
        )

    docs_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "kept", "fingerprint"
    )
    result_df = find_exact_duplicates(docs_df.repartition(3), fingerprint_bits=bits)
    assert collect_sorted_rows(result_df) == sort_rows(expected)
