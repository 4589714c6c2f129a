"""FM-index over integer symbols (Ferragina and Manzini, FOCS 2000) with batched pattern search.

The index stores the Burrows-Wheeler transform in a wavelet tree, and samples one suffix position in
every ``SAMPLE_RATE``. Neither the sequence nor its suffix array is needed after construction.
"""

import numpy as np

from orderloom.llm.arrays import lengths_to_offsets

SAMPLE_RATE = 8
_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.zeros(len(bits) // 64 + 1, "<u8")
        self._blocks.view(np.uint8)[: len(packed)] = packed
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._blocks))

    def get(self, at: np.ndarray) -> np.ndarray:
        """Return the bit at each position in ``at``."""
        return (
            self._blocks[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)
        ).astype(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in ``at``."""
        ones_in_block = np.bitwise_count(
            self._blocks[at >> 6] & _LOW_BIT_MASKS[at & 63]
        )
        return self._ones_before[at >> 6] + ones_in_block


class WaveletTree:
    """A wavelet tree with one bit vector per level, in the layout of Claude and Navarro (2012).

    It branches on the least significant bit first, so its leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            left = symbols.compress(~bits)
            right = symbols.compress(bits)
            self._levels.append((RankBitVector(bits), len(left)))
            symbols = np.concatenate([left, right])

    def rank(self, at: np.ndarray, symbols: np.ndarray | None = None) -> np.ndarray:
        """Count all smaller symbols in the sequence, plus the equal symbols before ``at``.

        ``symbols`` defaults to the symbols stored at the given positions.
        """
        for level, (bits, num_zeros) in enumerate(self._levels):
            ones_before = bits.rank(at)
            goes_right = bits.get(at) if symbols is None else symbols >> level & 1
            at = np.where(goes_right, num_zeros + ones_before, at - ones_before)
        return at


class FmIndex:
    """A search index over a sequence of positive symbols. A *row* is a suffix array index."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._positions = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count of each pattern ``symbols[start:start + length]``.

        Patterns must contain only symbols that occur in the indexed sequence.
        """
        rows = np.tile([[0], [self._size]], len(starts))
        active, suffix_len = np.arange(len(starts)), 0
        while len(active):
            suffix_len += 1
            prev_symbols = symbols[starts[active] + lengths[active] - suffix_len]
            low, high = rows[:, active] = self._transform.rank(
                rows[:, active], prev_symbols
            )
            active = active[(low < high) & (lengths[active] > suffix_len)]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's start position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            found = self._sampled.get(rows)
            positions[pending[found]] = (
                self._positions[self._sampled.rank(rows[found])] + steps
            )
            pending = pending[~found]
            rows = self._transform.rank(rows[~found])
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The sequence must end in a unique zero sentinel.

    Each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bit_width = max(1, int(symbols.max()).bit_length())
    prefix_len = min(63 // bit_width, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= bit_width
        keys[: size - offset] |= symbols[offset:]

    suffix_array = np.empty(size, np.int32)
    rank = np.empty(size, np.int32)
    rows = suffixes = np.arange(size, dtype=np.int32)
    while len(rows):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_starts = np.maximum.accumulate(rows * is_boundary[:-1])
        suffix_array[rows], rank[suffixes] = suffixes, group_starts

        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = group_starts[tied].astype(np.int64) * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array
