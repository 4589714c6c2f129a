"""Tests comparing the chosen-path similarity join with brute-force near-duplicate detection."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.arrays import mix64
from orderloom.llm.chosen_path import Forest
from orderloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from orderloom.llm.shingles import (
    ParitySketches,
    hash_shingles,
    minwise_tokens,
    compute_overlap_sizes,
    parity_sketch,
)
from tests.llm.corpus import (
    collect_by_id,
    prose,
    create_text_df,
    add_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows, table


def get_shingles(text, width):
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = prose(rng, 1, "bb")
    return " ".join(words)


def brute_force_near_dedup(texts, width):
    shingle_sets = [get_shingles(text, width) for text in texts]
    labels = np.arange(len(texts))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            labels[labels == max(labels[[i, j]])] = min(labels[[i, j]])
    return [
        (len(shingles), label, label == n)
        for n, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


@pytest.mark.parametrize("width", [1, 2, 9])
def test_overlaps_are_exact_and_sketches_lower_bound_symmetric_difference(draw, width):
    left = [prose(draw, draw.choice([1, 3, 60, 70, 500])) for _ in range(60)] + [
        "A\x0bb É"
    ]
    right = [
        apply_random_edits(draw, text, 2)[: draw.choice([400, 9999])]
        for text in left[:-1]
    ] + ["a B é"]
    left_sets, right_sets = (
        [get_shingles(text, width) for text in side] for side in (left, right)
    )
    intersection, union = compute_overlap_sizes(pa.array(left), pa.array(right), width)
    assert list(zip(intersection, union)) == [
        (len(x & y), len(x | y)) for x, y in zip(left_sets, right_sets)
    ]

    shingle_sets = hash_shingles(pa.array(left + right), width)
    rows = np.arange(len(left))
    sketches = ParitySketches(pa.array(map(parity_sketch, shingle_sets.each())))
    lower_bound = sketches.least_difference(rows, rows + len(left))
    assert (lower_bound <= union - intersection).all() and np.median(
        lower_bound / (union - intersection)
    ) > 0.9


def test_forest_reaches_target_recall_at_similarity_threshold():
    n_pairs = 2000
    forest = Forest(0.8, leaf_size=0, max_depth=8)
    words_by_pair = [[f"{pair}-{n}" for n in range(100)] for pair in range(n_pairs)]
    texts = [
        " ".join(part) for words in words_by_pair for part in (words[:90], words[10:])
    ]
    tokens = minwise_tokens(hash_shingles(pa.array(texts), 1))
    n_trees = forest.trees_for(0.95)
    roots = np.repeat(mix64(np.arange(n_pairs * n_trees)), 2)
    nodes, rows = forest.descend(
        roots, np.tile(np.arange(2 * n_pairs), n_trees), tokens, 8
    )
    left, right = (
        {*zip(nodes[rows % 2 == n], rows[rows % 2 == n] // 2)} for n in (0, 1)
    )
    assert 0.935 < len({pair for _, pair in left & right}) / n_pairs < 0.99


def generate_near_duplicate_corpus(rng):
    """Generate a shuffled corpus for near-duplicate detection.

    Includes near duplicates around the similarity threshold, a transitive chain of edits,
    texts that share a passage, exact duplicates and unrelated texts.
    """
    base_text = prose(rng, 100)
    passage = prose(rng, 80)
    chain = [prose(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = (
        [apply_random_edits(rng, base_text, rng.randint(1, 7)) for _ in range(200)]
        + chain
        + chain[:1] * 99
    )
    texts += [f"{passage} {prose(rng, rng.randint(7, 40))}" for _ in range(80)]
    texts += [prose(rng, rng.randint(1, 50)) for _ in range(80)]
    return rng.sample(texts, len(texts))


def test_connected_components_match_brute_force(spark, draw):
    texts = generate_near_duplicate_corpus(draw)
    result_df = find_near_duplicates(
        create_text_df(spark, texts).repartition(3), shingle_words=2
    )
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts, 2)


def test_oversized_tree_nodes_preserve_connected_components(spark, draw, no_broadcasts):
    texts = generate_near_duplicate_corpus(draw)
    small_limits = dict(leaf_size=4, block_size=25, max_depth=5)
    result_df = find_near_duplicates(
        create_text_df(spark, texts), 2, recall=0.9999, **small_limits
    )
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts, 2)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(400_000)))
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "a b", 1, 4),
        (4, "a b", 1, 4),
        (5, "A\tB", 1, 4),
        (None, "a b", 1, None),
        (6, "a b c", 1, 6),
        (-7, long_text, 399_996, -7),
        (8, f"{long_text} end", 399_997, -7),
        (9, "p q r s t u v w", 4, 9),
        (10, "p q r s t u v w x", 5, 9),
        (10, "another text under that id", 1, 9),
    ]
    docs_df = table(spark, "doc_id long, text string", [case[:2] for case in cases])
    docs_df = add_conflicting_columns(docs_df, "kept", "component", "row")
    expected = [
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, _, n_shingles, component_id in cases
    ]
    assert collect_sorted_rows(find_near_duplicates(docs_df)) == sort_rows(expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (None, -7, 1, 2, 3, 4, 6, 9)
    ]
