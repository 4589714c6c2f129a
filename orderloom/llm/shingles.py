"""Word shingle sets, with the MinHash and parity sketches used in similarity joins."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from orderloom.llm.arrays import lengths_to_offsets, flatten_bytes, concat_ranges, mix64
from orderloom.llm.words import NON_WHITESPACE, Words, split_words

MINWISE_TOKENS = 128
_PERMUTATIONS = mix64(np.arange(1, MINWISE_TOKENS + 1)).astype(np.uint32) | np.uint32(1)
_PARITY_BITS_PER_SHINGLE = 8


class ShingleSets(NamedTuple):
    """A sorted set of integer-encoded shingles for each text."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        """Return each set as a separate array."""
        return np.split(self.values, self.bounds[1:-1])


def hash_shingles(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return each text's shingles as 64-bit hashes that are deterministic across tasks."""
    words = split_words(texts, NON_WHITESPACE)
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    return _build_shingle_sets(
        words, hashes[words.codes], shingle_size, lambda acc, x: mix64(acc) + x
    )


def compute_overlap_sizes(
    left: pa.Array, right: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return exact shingle intersection and union sizes for each text pair, without hashing."""
    words = split_words(pa.concat_arrays([left, right]), NON_WHITESPACE)
    base = len(words.vocabulary) + 1

    def append_word(shingles: np.ndarray, word_codes: np.ndarray) -> np.ndarray:
        if (int(shingles.max(initial=0)) + 1) * base >= 1 << 63:
            shingles = (
                pa.array(shingles)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        return shingles * base + word_codes

    sets = _build_shingle_sets(
        words, words.codes.astype(np.int64) + 1, shingle_size, append_word
    )
    arrays, n_pairs = sets.each(), len(left)
    intersection_sizes = np.array(
        [len(np.intersect1d(a, b, True)) for a, b in zip(arrays, arrays[n_pairs:])]
    )
    return (
        intersection_sizes,
        sets.sizes[:n_pairs] + sets.sizes[n_pairs:] - intersection_sizes,
    )


def minwise_tokens(sets: ShingleSets) -> np.ndarray:
    """Return each set's MinHash signature: ``MINWISE_TOKENS`` bytes, one per permutation."""
    non_empty = sets.sizes > 0
    values = sets.values.astype(np.uint32)
    starts = sets.bounds[:-1][non_empty]
    min_hashes = np.zeros((len(non_empty), MINWISE_TOKENS), np.uint32)
    permuted = np.empty_like(values)
    for i, factor in enumerate(_PERMUTATIONS):
        min_hashes[non_empty, i] = np.minimum.reduceat(
            np.multiply(values, factor, permuted), starts
        )
    return mix64(min_hashes).astype(np.uint8)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Return a bitmap of shingle count parity per bucket. The bucket count is a power of two."""
    n_buckets = max(64, 1 << (_PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length())
    counts = np.bincount(shingles.view(np.int64) & (n_buckets - 1), minlength=n_buckets)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


class ParitySketches:
    """Lower bounds on the symmetric difference of shingle sets (Mitzenmacher et al., WWW 2014).

    Shared shingles cancel under XOR, so each differing bit implies a shingle that is in only one
    set. The bound is within a few percent for similar sets and never causes false negatives.
    """

    def __init__(self, sketches: pa.Array):
        data, offsets = flatten_bytes(sketches)
        self._words = data.copy().view(np.uint64)
        self._starts = offsets[:-1] // 8
        self.widths = np.diff(offsets) // 8

    def least_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the lower bound per row pair, XOR-folding the wider sketch to match the other."""
        differences = np.zeros(len(left), np.int64)
        width_keys = self.widths[left] << 32 | self.widths[right]
        for width_key in np.unique(width_keys):
            pairs = np.flatnonzero(width_keys == width_key)
            width = min(divmod(width_key, 1 << 32))
            diff_bits = self._folded(left[pairs], width) ^ self._folded(
                right[pairs], width
            )
            differences[pairs] = np.bitwise_count(diff_bits).sum(axis=1)
        return differences

    def _folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        source_width = self.widths[rows[0]]
        words = np.lib.stride_tricks.sliding_window_view(self._words, source_width)[
            self._starts[rows]
        ]
        if source_width == width:
            return words
        return np.bitwise_xor.reduce(words.reshape(len(rows), -1, width), axis=1)


def _build_shingle_sets(
    words: Words, word_ids: np.ndarray, shingle_size: int, combine: Callable
) -> ShingleSets:
    """Encode each window of ``shingle_size`` words as an integer and deduplicate per text.

    Texts shorter than one window are zero-padded.
    """
    padded = np.insert(word_ids, np.repeat(words.bounds[1:], shingle_size - 1), 0)
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    starts = concat_ranges(
        words.bounds[:-1] + (shingle_size - 1) * np.arange(len(counts)), counts
    )
    values = padded[starts]
    bounds = lengths_to_offsets(counts)
    for offset in range(1, shingle_size):
        values = combine(values, padded[offset:][starts])

    for shingles in np.split(values, bounds[1:-1]):
        shingles.sort()
    is_distinct = np.ones(len(values) + 1, bool)
    is_distinct[1:-1] = values[1:] != values[:-1]
    is_distinct[bounds] = True
    return ShingleSets(
        values[is_distinct[:-1]], lengths_to_offsets(is_distinct)[bounds]
    )
