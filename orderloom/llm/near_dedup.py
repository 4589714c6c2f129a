"""Near-duplicate document clustering with a Chosen Path set similarity join.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Each set traverses the top levels of independent trees (see ``chosen_path``) map-side. Only node
   hashes and ids are shuffled, and only documents that share a node are fetched.
3. Tasks split the shared nodes further and compare all pairs in small nodes, using a sketch with
   no false negatives. Every candidate pair is verified against the full sets.

A million near duplicates have half a trillion edges, but a million suffice to connect them, so
step 3 runs twice. The first pass verifies a few random edges per document, which leaves about as
many edges between the resulting components as there are documents (Holm et al., FOCS 2019). The
second pass compares documents still in different components, with no per-document candidate limit.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import flatten_bytes, concat_ranges, run_offsets, mix64
from orderloom.llm.chosen_path import Forest
from orderloom.llm.frames import (
    annotate,
    column,
    join_lookup,
    estimate_num_tasks,
    sanitise_text,
)
from orderloom.llm.shingles import (
    MINWISE_TOKENS,
    ParitySketches,
    hash_shingles,
    minwise_tokens,
    compute_overlap_sizes,
    parity_sketch,
)
from orderloom.operators.components import connected_components
from orderloom.operators.ranking import get_top_n_per_group
from orderloom.sources.workspace import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.99
LEAF_SIZE = 128
MAX_DEPTH = 12
# A task processes at most about two blocks of a node's members at a time.
BLOCK_SIZE = 2_000

# Maximum nodes visited and candidate edges selected per document in the first pass.
_INITIAL_NODES = 6
_INITIAL_EDGES = 2
# Pairs whose sketch distance is below this fraction of the allowed maximum rank equally.
_CLEAR_MARGIN = 0.85
# Assumed similarity of unrelated documents. Affects the initial traversal depth, not recall.
_BACKGROUND_SIMILARITY = 0.02
_MEMBERS_PER_TASK = 200_000
_SKETCH_WORDS_PER_CHUNK = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_size: int = LEAF_SIZE,
    block_size: int = BLOCK_SIZE,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words forms one shingle. ``recall`` is the worst-case probability of finding an edge: that of a
    pair exactly at the threshold, in nodes that remain oversized down to ``max_depth``.

    Returns one row per input row: the integer id, ``n_shingles``, ``component_id`` (the minimum id
    in the connected component) and ``kept`` (the row has that id). Other columns are ignored.

    Texts are never truncated. Null texts and texts without words never match. Rows with the same
    id are treated as one document and share a component. A row with a null id never matches, has a
    null component and is kept. Empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and shingle_words >= 1):
        raise ValueError(
            "need 0 < threshold <= 1, 0 < recall < 1 and shingle_words >= 1"
        )
    texts = docs.select(
        column(id_col).cast("long").alias("id"), column(text_col).alias("text")
    )
    signatures = materialize(_compute_signatures(texts, shingle_words), "signatures")
    valid_signatures = signatures.where(F.col("id").isNotNull() & (F.col("size") > 0))
    sets = valid_signatures.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.first("tokens").alias("tokens"),
        F.count("*").alias("copies"),
    )
    sets = materialize(sets, "shingle-sets")

    join = _SimilarityJoin(
        Forest(threshold, leaf_size, max_depth), shingle_words, block_size
    )
    labels = join.components(
        sets, texts, recall, _exact_duplicate_edges(valid_signatures, sets)
    )
    return _with_components(signatures, labels).select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns.

    For duplicate ids, keep the row whose text sorts last. All rows with a null id are kept.
    """
    clusters = find_near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    id_counts = (
        clusters.groupBy(column(id_col), "kept")
        .count()
        .where(column(id_col).isNotNull())
    )
    duplicates = materialize(
        id_counts.where(~F.col("kept") | (F.col("count") > 1)), "near-duplicates"
    )
    unique_docs = join_lookup(
        docs, duplicates.select(column(id_col)), id_col, "left_anti"
    )
    unique_docs = unique_docs.select(*map(column, docs.columns))

    repeated_ids = duplicates.where("kept").select(column(id_col))
    if repeated_ids.isEmpty():
        return unique_docs
    last_row = F.max_by(
        F.struct(*map(column, docs.columns)), sanitise_text(text_col)
    ).alias("row")
    grouped = join_lookup(docs, repeated_ids, id_col, "left_semi").groupBy(
        column(id_col).alias("id")
    )
    return unique_docs.union(grouped.agg(last_row).select("row.*"))


class _SimilarityJoin:
    """Distributed stages of a set similarity join."""

    def __init__(self, forest: Forest, shingle_words: int, block_size: int):
        self._forest = forest
        self._shingle_words = shingle_words
        self._block_size = block_size

    def components(
        self, sets: DataFrame, texts: DataFrame, recall: float, known_edges: DataFrame
    ) -> DataFrame:
        """Return ``id`` and ``component`` for every document with at least one edge."""
        separation_depth = math.ceil(
            math.log(1 + sets.count(), 1 / _BACKGROUND_SIMILARITY)
        )
        depth = min(1 + separation_depth, self._forest.max_depth)
        members = self._shared_nodes(sets, self._forest.trees_for(recall), depth)
        member_docs = self._fetch(texts, members)

        # Split large nodes into random leaves to give every member candidates at linear cost.
        leaves = get_top_n_per_group(
            members, ["id"], [F.col("node")], _INITIAL_NODES
        ).select(
            F.xxhash64(
                "node", _assign_block(F.col("members"), self._forest.leaf_size)
            ).alias("node"),
            F.lit(self._forest.max_depth).alias("depth"),
            F.col("id").alias("component"),
            "id",
        )
        edges = self._confirm(
            self._candidates(leaves, member_docs, _INITIAL_EDGES), member_docs
        )
        labels = _find_connected_components(edges.union(known_edges))

        tiles = self._open_tiles(
            _with_components(members.drop("members"), labels), member_docs, depth
        )
        edges = self._confirm(self._candidates(tiles, member_docs), member_docs)
        return (
            labels
            if edges.isEmpty()
            else _find_connected_components(edges.union(labels))
        )

    def _walk(self, members: DataFrame, levels: int) -> DataFrame:
        """Descend from each member's ``nodes`` using its ``tokens``; return ``node`` and ``id``."""
        forest = self._forest

        def traverse_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                start_nodes = batch["nodes"].flatten()
                rows = batch["nodes"].value_parent_indices()
                nodes, rows = forest.descend(
                    start_nodes.to_numpy(),
                    rows.to_numpy(),
                    _token_matrix(batch),
                    levels,
                )
                yield pa.record_batch({"node": nodes, "id": batch["id"].take(rows)})

        return members.select("nodes", "id", "tokens").mapInArrow(
            traverse_batches, "node long, id long"
        )

    def _shared_nodes(self, sets: DataFrame, num_trees: int, depth: int) -> DataFrame:
        """Return ``node``, ``id`` and the ``members`` count for multi-member nodes at ``depth``."""
        roots = F.lit(mix64(np.arange(1, num_trees + 1)).view(np.int64).tolist())
        paths = self._walk(sets.withColumn("nodes", roots), depth)
        nodes = paths.groupBy("node").agg(
            F.count("*").alias("members"), F.bit_xor(F.xxhash64("id")).alias("roll")
        )
        # Small clusters collide in most trees, so deduplicate leaves with identical members.
        members_hash = F.when(F.col("members") <= self._forest.leaf_size, F.col("roll"))
        grouped = nodes.where(F.col("members") > 1).groupBy(
            "members", F.coalesce(members_hash, "node")
        )
        shared_nodes = grouped.agg(F.min("node").alias("node")).select(
            "node", "members"
        )
        shared_nodes = materialize(shared_nodes, "nodes")
        return materialize(join_lookup(paths, shared_nodes, "node", "inner"), "paths")

    def _fetch(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Materialize the members' texts and sketches so the corpus is scanned only once more."""
        shingle_words = self._shingle_words

        def compute_sketches(texts: pa.Array) -> dict:
            sets = hash_shingles(texts, shingle_words)
            return {
                "size": sets.sizes,
                "tokens": list(map(bytes, minwise_tokens(sets))),
                "parity": list(map(parity_sketch, sets.each())),
            }

        ids = materialize(members.select("id").distinct(), "member-ids")
        member_texts = join_lookup(texts, ids, "id", "left_semi").distinct()
        schema = "size long, tokens binary, parity binary"
        return materialize(
            annotate(member_texts, [sanitise_text("text")], compute_sketches, schema),
            "member-texts",
        )

    def _open_tiles(
        self, members: DataFrame, member_docs: DataFrame, depth: int
    ) -> DataFrame:
        """Split nodes that span multiple components into tiles that fit in one task.

        The ``strays`` column counts a node's minority members, those outside its largest
        component. A node is split further as long as they exceed one block.
        """
        tiles = []
        while True:
            component_sizes = (
                members.groupBy("node", "component").count().groupBy("node")
            )
            nodes = component_sizes.agg(
                F.max(F.struct("count", "component")).alias("largest"),
                (F.sum("count") - F.max("count")).alias("strays"),
            )
            nodes = materialize(nodes.where(F.col("strays") > 0), "open-nodes")
            needs_split = (F.col("strays") > self._block_size) & F.lit(
                depth < self._forest.max_depth
            )
            members = join_lookup(members, nodes, "node", "inner")
            tiles.append(self._tiles(members.where(~needs_split), depth))
            if nodes.where(needs_split).isEmpty():
                return materialize(reduce(DataFrame.union, tiles), "tiles")

            frontier = members.where(needs_split).groupBy("id", "component")
            frontier = frontier.agg(F.collect_list("node").alias("nodes"))
            children = self._walk(frontier.join(member_docs, "id"), 1).join(
                frontier.drop("nodes"), "id"
            )
            members = materialize(children, "paths")
            depth = depth + 1

    def _tiles(self, members: DataFrame, depth: int) -> DataFrame:
        """Pair each block of minority members with every block of the same node."""
        minority_blocks = F.ceil(F.col("strays") / self._block_size)
        total_blocks = minority_blocks + F.ceil(
            F.col("largest.count") / self._block_size
        )
        is_minority = F.col("component") != F.col("largest.component")
        block = F.when(
            is_minority, _assign_block(F.col("strays"), self._block_size)
        ).otherwise(
            minority_blocks + _assign_block(F.col("largest.count"), self._block_size)
        )
        paired_blocks = F.sequence(
            F.lit(0), F.when(is_minority, total_blocks).otherwise(minority_blocks) - 1
        )
        tile_id = F.xxhash64(
            "node", F.least(block, "partner"), F.greatest(block, "partner")
        )
        return members.withColumn("partner", F.explode(paired_blocks)).select(
            tile_id.alias("node"), F.lit(depth).alias("depth"), "component", "id"
        )

    def _candidates(
        self, members: DataFrame, member_docs: DataFrame, max_per_doc: int | None = None
    ) -> DataFrame:
        """Return same-leaf pairs ``a < b`` passing the sketch, optionally capped per document."""
        forest = self._forest

        def generate_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch_by_node(batches):
                for candidates in _generate_candidate_pairs(batch, forest):
                    selected = (
                        _select_top_candidates(*candidates, max_per_doc)
                        if max_per_doc
                        else candidates
                    )
                    yield pa.record_batch(list(selected), ["a", "b", "doubt"])

        num_tasks = estimate_num_tasks(
            members.sparkSession, members.count(), _MEMBERS_PER_TASK
        )
        sketches = members.join(member_docs.drop("text"), "id").repartition(
            num_tasks, "node"
        )
        sorted_sketches = sketches.sortWithinPartitions("node")
        pairs = sorted_sketches.mapInArrow(
            generate_pairs, "a long, b long, doubt double"
        )
        if max_per_doc:
            rank_window = Window.partitionBy("a").orderBy("doubt", F.xxhash64("a", "b"))
            ranked = pairs.withColumn("place", F.dense_rank().over(rank_window))
            pairs = ranked.where(F.col("place") <= max_per_doc)
        ordered = pairs.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        return materialize(ordered.distinct(), "candidates")

    def _confirm(self, pairs: DataFrame, member_docs: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""
        shingle_words = self._shingle_words
        threshold = Fraction(self._forest.threshold).limit_denominator()

        def compute_overlap(left: pa.Array, right: pa.Array) -> dict:
            return dict(
                zip(
                    ("shared", "union"),
                    compute_overlap_sizes(left, right, shingle_words),
                )
            )

        for side in ("a", "b"):
            pairs = pairs.join(
                member_docs.select("id", "text").toDF(side, f"text_{side}"), side
            )
        texts = [sanitise_text("text_a"), sanitise_text("text_b")]
        overlaps = annotate(pairs, texts, compute_overlap, "shared long, union long")
        is_similar = (
            F.col("shared") * threshold.denominator
            >= F.col("union") * threshold.numerator
        )
        edges = overlaps.where(is_similar & (F.col("shared") > 0)).select("a", "b")
        return materialize(edges, "links")


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the ``size``, 128-bit ``digest`` and minwise ``tokens`` of each row's shingle set."""

    def hash_batch(texts: pa.Array) -> dict:
        sets = hash_shingles(texts, shingle_words)
        return {
            "size": sets.sizes,
            "digest": list(map(xxhash.xxh3_128_digest, sets.each())),
            "tokens": list(map(bytes, minwise_tokens(sets))),
        }

    schema = "size long, digest binary, tokens binary"
    return annotate(texts, [sanitise_text("text")], hash_batch, schema).drop("text")


def _exact_duplicate_edges(signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """Return edges linking documents with identical shingle sets to their representative."""
    duplicate_sets = sets.where(F.col("copies") > 1).select(
        "digest", F.col("id").alias("first")
    )
    return join_lookup(signatures, duplicate_sets, "digest", "inner").select(
        "first", "id"
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` for both endpoints of every edge."""
    labels = connected_components(edges).toDF("id", "label")
    min_ids = materialize(
        labels.groupBy("label").agg(F.min("id").alias("component")), "smallest"
    )
    return materialize(
        join_lookup(labels, min_ids, "label", "inner").drop("label"), "components"
    )


def _with_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``component`` column, defaulting to the row's own id if it has no edges."""
    joined = join_lookup(df, labels, "id", "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


def _assign_block(num_members: Column, block_size: int) -> Column:
    """Hash each member of a node into one of ``ceil(num_members / block_size)`` blocks."""
    return F.pmod(F.xxhash64("node", "id"), F.ceil(num_members / block_size))


def _token_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(batch["tokens"])[0].reshape(-1, MINWISE_TOKENS)


def _rebatch_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by node so that no node spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_node_start = run_offsets(rows["node"].to_numpy())[-2]
        pending = [rows[last_node_start:]]
        if last_node_start:
            yield rows[:last_node_start]
    yield from pending


def _generate_candidate_pairs(
    members: pa.RecordBatch, forest: Forest
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield id pairs that share a leaf and pass the size and sketch filters.

    Each pair includes its sketch distance as a fraction of the maximum allowed set difference.
    """
    nodes, depths, components, ids, sizes = (
        members[name].to_numpy()
        for name in ("node", "depth", "component", "id", "size")
    )
    sketches = ParitySketches(members["parity"])
    max_diff_ratio = (1 - forest.threshold) / (1 + forest.threshold) + 1e-9
    for left, right in forest.leaf_pairs(
        nodes,
        depths,
        components,
        _token_matrix(members),
        sketches.widths,
        _SKETCH_WORDS_PER_CHUNK,
    ):
        max_diff = max_diff_ratio * (sizes[left] + sizes[right])
        size_matches = np.flatnonzero(np.abs(sizes[left] - sizes[right]) <= max_diff)
        left = left[size_matches]
        right = right[size_matches]
        distance = sketches.least_difference(left, right) / max_diff[size_matches]
        yield ids[left[distance <= 1]], ids[right[distance <= 1]], distance[
            distance <= 1
        ]


def _select_top_candidates(
    a: np.ndarray, b: np.ndarray, distance: np.ndarray, max_per_doc: int
) -> tuple[np.ndarray, ...]:
    """Select each document's closest pairs, ordering those within ``_CLEAR_MARGIN`` by hash."""
    a, b, distance = (
        np.r_[a, b],
        np.r_[b, a],
        np.tile(np.maximum(distance, _CLEAR_MARGIN), 2),
    )
    order = np.lexsort((mix64(mix64(a) + b.astype(np.uint64)), distance, a))
    offsets = run_offsets(a[order])
    selected = order[
        concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), max_per_doc))
    ]
    return a[selected], b[selected], distance[selected]
