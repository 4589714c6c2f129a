"""Vectorised word tokenisation for batches of text."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import binary_array, lengths_to_offsets, flatten_bytes

_SPACE = ord(" ")


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z, then maps separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# All three tables treat non-ASCII characters as word characters.
LETTERS = _build_translation_table(rb"[\x00-\x60\x7B-\x7F]")
LETTERS_AND_DIGITS = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
NON_WHITESPACE = _build_translation_table(rb"[\x20\x09-\x0D]")


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    byte_bounds: np.ndarray
    byte_spans: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def char_spans(
        self, text_idx: int, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> np.ndarray:
        """Convert a text's word ranges to two rows of code point offsets: starts and ends."""
        byte_start, byte_end = self.byte_bounds[text_idx : text_idx + 2]
        spans = self.byte_spans[self.bounds[text_idx] : self.bounds[text_idx + 1]]
        offsets = (
            np.stack([spans[word_starts, 0], spans[word_ends - 1, 1]]) - byte_start
        )
        continuation_offsets = np.flatnonzero(
            self.data[byte_start:byte_end] & 0xC0 == 0x80
        )
        return offsets - np.searchsorted(continuation_offsets, offsets)


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Tokenise non-null texts. Codes are dictionary indices, not hashes, so they never collide."""
    raw, byte_bounds = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    normalised = raw.tobytes().translate(translation_table)
    data = np.frombuffer(normalised, np.uint8)
    spans = np.flatnonzero(np.diff(data != _SPACE, prepend=False)).reshape(-1, 2)
    words = binary_array(
        normalised.translate(None, b" "), lengths_to_offsets(spans[:, 1] - spans[:, 0])
    )
    encoded = words.dictionary_encode()
    bounds = np.searchsorted(spans.ravel(), byte_bounds) // 2
    vocabulary = encoded.dictionary.cast(pa.string())
    return Words(
        vocabulary, encoded.indices.to_numpy(), bounds, data, byte_bounds, spans
    )
