"""Random trees for a chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each node samples ``1 / threshold`` MinHash positions on average and, for each position, assigns its
members to child nodes by their token at that position. Two sets share a token with probability
equal to their Jaccard similarity. A pair at the threshold therefore has one expected shared child
per shared node and tends to collide at any depth, while less similar pairs are separated.

Sampling depends only on the node id, so any task can expand any subtree.
"""

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import (
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    row_sums,
    run_offsets,
    mix64,
)
from orderloom.llm.shingles import MINWISE_TOKENS


class Forest(NamedTuple):
    """Tree parameters. Nodes with at most ``leaf_size`` members, or at ``max_depth``, are leaves."""

    threshold: float
    leaf_size: int
    max_depth: int

    def trees_for(self, recall: float) -> int:
        """Return the tree count that achieves ``recall`` at ``max_depth`` for pairs at the threshold.

        All trees use the same tokens, so this averages over the number of tokens a pair shares.
        """
        num_shared = np.arange(MINWISE_TOKENS + 1)
        binomial_coeffs = np.array(
            [float(math.comb(MINWISE_TOKENS, k)) for k in num_shared]
        )
        pmf = (
            binomial_coeffs
            * self.threshold**num_shared
            * (1 - self.threshold) ** num_shared[::-1]
        )
        extra_branch_prob, fanout = math.modf(1 / self.threshold)
        miss_prob = np.zeros(len(num_shared))
        for _ in range(self.max_depth):
            branch_miss_prob = 1 - num_shared / MINWISE_TOKENS * (1 - miss_prob)
            miss_prob = branch_miss_prob**fanout * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return next(
            num_trees
            for num_trees in count(1)
            if pmf[1:] @ miss_prob[1:] ** num_trees <= 1 - recall
        )

    def descend(
        self, nodes: np.ndarray, rows: np.ndarray, tokens: np.ndarray, levels: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign members to descendant nodes ``levels`` down. ``rows`` are indices into ``tokens``."""
        nodes = nodes.astype(np.uint64)
        for _ in range(levels):
            fanout = (1 / self.threshold + mix64(nodes) / 2.0**64).astype(np.int64)
            branch_hashes = mix64(
                np.repeat(nodes, fanout) + concat_ranges(1, fanout).astype(np.uint64)
            )
            rows = np.repeat(rows, fanout)
            nodes = mix64(branch_hashes ^ tokens[rows, branch_hashes % MINWISE_TOKENS])
        return nodes.view(np.int64), rows

    def leaf_pairs(
        self,
        nodes: np.ndarray,
        depths: np.ndarray,
        components: np.ndarray,
        tokens: np.ndarray,
        costs: np.ndarray,
        budget: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Expand the nodes to their leaves and yield candidate pairs of rows that share a leaf.

        Pairs within a connected component are already linked and are skipped, so a large node
        becomes a leaf if few pairs remain. Each batch of pairs costs about ``budget``.
        """
        rows = np.arange(len(nodes))
        for level in count():
            order = np.lexsort((components[rows], nodes))
            nodes, rows = nodes[order], rows[order]
            node_offsets = run_offsets(nodes)
            component_offsets = run_offsets(nodes, components[rows])
            sizes = np.diff(node_offsets)
            candidate_starts = np.repeat(
                component_offsets[1:], np.diff(component_offsets)
            )
            pair_counts = np.repeat(node_offsets[1:], sizes) - candidate_starts
            is_small = np.repeat(
                2 * row_sums(pair_counts, node_offsets) <= self.leaf_size * sizes, sizes
            )
            in_leaf = is_small | (depths[rows] + level >= self.max_depth)

            pair_counts *= in_leaf
            for chunk in chunk_slices(
                lengths_to_offsets(pair_counts * costs[rows]), budget
            ):
                candidates = rows[
                    concat_ranges(candidate_starts[chunk], pair_counts[chunk])
                ]
                yield np.repeat(rows[chunk], pair_counts[chunk]), candidates
            if in_leaf.all():
                return
            nodes, rows = self.descend(nodes[~in_leaf], rows[~in_leaf], tokens)
