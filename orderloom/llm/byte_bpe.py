"""Byte-level BPE encoding and decoding using the merge ranks in a ``.tiktoken`` file.

Each task pre-tokenises its texts into pieces and encodes each distinct piece once. Pieces of
similar length are batched as rows of a padded matrix. Each iteration merges the leftmost
lowest-rank pair in every row, compacts the matrix and drops finished rows. Only the two pairs
adjacent to a merge need a new hash table lookup.
"""

import base64
import heapq
import os
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    concat_ranges,
)
from orderloom.llm.frames import annotate, column, sanitise_text

# Pre-tokenisation pattern used by the public byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# Matrix merging is quadratic in row length, so longer pieces use an equivalent heap-based merge.
MAX_MATRIX_WIDTH = 512

_PAD = _NO_MERGE = np.iinfo(np.int32).max
_EMPTY_SLOT = -1


class PairTable:
    """A linear-probing hash table that maps adjacent token pairs to their merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged = np.array(merges, np.int64).reshape(-1, 2).T
        self._bits = (2 * len(keys) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._merged = np.full(1 << self._bits, _NO_MERGE, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            collided = self._keys[slots] != keys
            self._merged[slots[~collided]] = merged[~collided]
            keys = keys[collided]
            merged = merged[collided]
            slots = (slots[collided] + 1) % len(self._keys)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``_NO_MERGE`` (above all ranks) if it has none."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[
                (stored_keys != keys[pending]) & (stored_keys != _EMPTY_SLOT)
            ]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._merged[slots].reshape(left.shape)


class Vocabulary:
    """BPE token ranks and their pre-tokenisation pattern. Special tokens are not supported."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._pairs = PairTable(ranks)
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    @classmethod
    def load(
        cls,
        name: str = MULTILINGUAL_RANKS,
        folder: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> Self:
        """Load a file of base64 tokens and ranks. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
        fields = Path(folder, name).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        split_texts = [
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        pieces = pa.array(split_texts, pa.list_(pa.large_binary()))
        dict_encoded = pieces.values.dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return list_array(ids.values, ids.offsets.to_numpy()[pieces.offsets.to_numpy()])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Raises ``ValueError`` for an unknown id."""
        flat_ids = ids.flatten()
        offsets = ids.offsets.to_numpy()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        if tokens.null_count:
            raise ValueError(f"unknown token id {flat_ids.filter(tokens.is_null())[0]}")
        data, token_offsets = flatten_bytes(tokens)
        return binary_array(data, token_offsets[offsets - offsets[0]])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), _PAD, np.int32)
        ids[starts] = pc.index_in(pieces, self._tokens).fill_null(_PAD).to_numpy()

        widths = np.where(
            ids[starts] == _PAD, 1 << np.frexp(lengths - 1)[1].astype(np.int64), 0
        )
        for width in np.unique(widths[(widths > 0) & (widths <= MAX_MATRIX_WIDTH)]):
            rows = np.flatnonzero(widths == width)
            positions = concat_ranges(starts[rows], lengths[rows])
            valid_mask = np.arange(width + 1) < lengths[rows, None]
            matrix = np.full(valid_mask.shape, _PAD, np.int32)
            matrix[valid_mask] = self._byte_ids[data[positions]]
            ids[positions] = self._merge_rows(matrix)[valid_mask]
        for row in np.flatnonzero(widths > MAX_MATRIX_WIDTH):
            merged = self._merge_long(pieces[row].as_py())
            ids[starts[row] : starts[row] + len(merged)] = merged
        is_token = ids != _PAD
        return list_array(ids[is_token], lengths_to_offsets(is_token)[offsets])

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row until none remain. The last column must be padding."""
        result, rows = np.full_like(tokens, _PAD), np.arange(len(tokens))
        ranks = self._pairs.merged(tokens, np.roll(tokens, -1, axis=1))
        while len(rows):
            width = tokens.shape[1]
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), merge_pos]
            active = min_ranks != _NO_MERGE
            result[rows[~active], :width] = tokens[~active]

            keep_mask = active[:, None] & (np.arange(width) != merge_pos[:, None] + 1)
            rows, merge_pos, min_ranks = (
                rows[active],
                merge_pos[active],
                min_ranks[active],
            )
            tokens, ranks = (
                matrix[keep_mask].reshape(len(rows), width - 1)
                for matrix in (tokens, ranks)
            )
            row_idx = np.arange(len(rows))
            tokens[row_idx, merge_pos] = min_ranks
            # At column 0, index -1 wraps around to the padding column, which never merges.
            ranks[row_idx, merge_pos - 1] = self._pairs.merged(
                tokens[row_idx, merge_pos - 1], min_ranks
            )
            ranks[row_idx, merge_pos] = self._pairs.merged(
                min_ranks, tokens[row_idx, merge_pos + 1]
            )
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one piece with a heap, in ``_merge_rows`` order. Tokens are indexed by start offset."""
        size, heap = len(piece), []
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < size:
                rank = self._ranks.get(piece[start : ends[middle]])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(start)
                push_candidate(prev_starts[start])
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    decode_again: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each full text, matching tiktoken's ``encode_ordinary``.

    If ``decode_again`` is set, also add ``decoded``, the round-tripped bytes. Existing columns with
    these names are overwritten. Null or empty texts have no tokens, and rank ties go to the
    leftmost pair. Duplicate rows get identical results, and empty input produces empty output.
    """

    def encode_batch(texts: pa.Array) -> dict:
        ids = vocabulary.encode(texts)
        decoded = vocabulary.decode(ids) if decode_again else None
        return {
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids),
            "decoded": decoded,
        }

    schema = "token_ids array<int>, n_tokens long" + ", decoded binary" * decode_again
    return annotate(docs, [sanitise_text(text_col)], encode_batch, schema)


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``, which is binary because a slice of ids may end mid-character.

    Null or empty lists decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    ids = F.coalesce(column(ids_col), F.array()).cast("array<long>")
    return annotate(
        df, [ids], lambda ids: {"decoded": vocabulary.decode(ids)}, "decoded binary"
    )
