"""Counting quotient filters, based on Pandey, Bender, Johnson and Patro (SIGMOD 2017).

A key's high bits (the quotient) index its home slot, and only the remainder is stored. Remainders
with the same quotient form a sorted run, which earlier runs may shift right. Three flags per slot
allow decoding: occupied (the home slot of some key), run end, and counter digit (part of the count
of the preceding remainder). A key seen once takes one slot, and a billion copies one or two more.

Scanning the slots from left to right recovers every key in sorted order, so filters of any size
can be merged losslessly.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from orderloom.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)

MAX_KEY_BITS = 60
_OCCUPIED, _RUN_END, _DIGIT = 1, 2, 4
_FLAG_BITS = 3


class CountingQuotientFilter(NamedTuple):
    """A multiset of ``key_bits``-bit keys. Each slot stores a remainder above its flag bits."""

    key_bits: int
    remainder_bits: int
    slots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, key_bits: int) -> Self:
        """Build a minimally sized filter from one or more sorted, distinct keys and counts."""
        remainder_bits = max(1, key_bits - len(keys).bit_length())
        mask = (1 << remainder_bits) - 1
        quotients = keys >> remainder_bits
        num_digits = -(-np.frexp(counts - 1)[1] // remainder_bits)
        packed_offsets = lengths_to_offsets(1 + num_digits)[:-1]
        positions = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)

        slots = np.zeros(positions[-1] + num_digits[-1] + 1, np.int64)
        slots[positions] = (keys & mask) << _FLAG_BITS
        key_idx = row_indices(num_digits)
        digit_idx = concat_ranges(0, num_digits)
        digits = (counts[key_idx] - 1) >> (digit_idx * remainder_bits) & mask
        slots[positions[key_idx] + 1 + digit_idx] = digits << _FLAG_BITS | _DIGIT
        slots[quotients] |= _OCCUPIED
        slots[(positions + num_digits)[run_offsets(quotients)[1:] - 1]] |= _RUN_END
        return cls(key_bits, remainder_bits, slots)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys in ascending order, and their counts."""
        quotients = np.flatnonzero(self.slots & _OCCUPIED)
        ends = np.flatnonzero(self.slots & _RUN_END) + 1
        starts = np.maximum(quotients, np.concatenate([[0], ends[:-1]]))
        used_slots = self.slots[concat_ranges(starts, ends - starts)]
        values = used_slots >> _FLAG_BITS
        is_key = used_slots & _DIGIT == 0

        keys = (np.repeat(quotients, ends - starts) << self.remainder_bits | values)[
            is_key
        ]
        num_digits = np.diff(np.flatnonzero(is_key), append=len(used_slots)) - 1
        shifted_digits = (
            values[~is_key] << concat_ranges(0, num_digits) * self.remainder_bits
        )
        return keys, 1 + row_sums(shifted_digits, lengths_to_offsets(num_digits))

    @classmethod
    def merge(cls, filters: Iterable[Self]) -> Self:
        """Merge filters into one, summing the counts for each key."""
        filters = list(filters)
        keys, counts = map(np.concatenate, zip(*(cqf.items() for cqf in filters)))
        # For 64-bit keys, a stable sort detects the presorted runs and merges them.
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        runs = run_offsets(keys)
        return cls.build(
            keys[runs[:-1]], row_sums(counts[order], runs), filters[0].key_bits
        )

    def to_bytes(self) -> bytes:
        """Serialize ``key_bits`` and ``remainder_bits``, followed by the bit-packed slots."""
        slot_bytes = self.slots.astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(slot_bytes, 1, self.remainder_bits + _FLAG_BITS, "little")
        return bytes([self.key_bits, self.remainder_bits]) + np.packbits(bits).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a filter written by ``to_bytes``."""
        slot_bits = data[1] + _FLAG_BITS
        bits = np.unpackbits(np.frombuffer(data, np.uint8, offset=2))
        bits = bits[: len(bits) // slot_bits * slot_bits].reshape(-1, slot_bits)
        slot_bytes = np.zeros((len(bits), 8), np.uint8)
        slot_bytes[:, : -(-slot_bits // 8)] = np.packbits(bits, 1, "little")
        return cls(data[0], data[1], slot_bytes.view("<i8").ravel())
