"""Packing tokenized documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from gatehold.llm.arrays import (
    to_binary_array,
    slice_by_bytes,
    expand_counts,
    flatten_binary,
    lengths_to_offsets,
)
from gatehold.llm.documents import text_or_empty
from gatehold.llm.vocabulary import (
    BATCH_BYTES,
    Block,
    build_tokenizer,
    decode_texts,
    distinct_chunks,
    read_tokenizer,
    safe_split_mask,
)

PIECES_SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SEQUENCES_PER_PARTITION = 1 << 32
_CHUNKS_PER_TEXT = 128


class SumOfSquaresPacker:
    """Online bin packer that minimises the sum of squared counts of open context windows at each fill level.

    This keeps gaps of every size available, so most later pieces fill a window exactly.
    ``spare`` is the total free space in open windows with a gap of at least ``min_gap``.
    """

    def __init__(self, capacity: int, min_gap: int = 1, first_window_id: int = 0):
        self.spare = 0
        self._capacity = capacity
        self._next_window = first_window_id
        self._counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[int]] = [[] for _ in range(capacity)]
        self._room = [
            gap if min_gap <= gap < capacity else 0 for gap in range(capacity, -1, -1)
        ]

    def _best_level(self, length: int) -> int:
        """Return the lowest-cost fill level for a piece, or 0 for a new window. Ties go to the highest level."""
        max_level = self._capacity - length
        removal_delta = 1 - 2 * self._counts[: max_level + 1]
        insertion_delta = 1 + 2 * self._counts[length:]
        # Empty and full windows are not open, so they are excluded from the sum.
        removal_delta[0] = insertion_delta[-1] = 0
        cost_delta = np.where(
            removal_delta > 0, np.iinfo(np.int64).max, removal_delta + insertion_delta
        )
        return max_level - int(cost_delta[::-1].argmin())

    def _add(self, level: int, length: int) -> tuple[int, int]:
        if level:
            window_id = self._windows[level].pop()
            self._counts[level] -= 1
        else:
            window_id = self._next_window
            self._next_window += 1
        if level + length < self._capacity:
            self._windows[level + length].append(window_id)
            self._counts[level + length] += 1
        self.spare += self._room[level + length] - self._room[level]
        return window_id, level

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece of 1 to ``capacity`` tokens and return its window id and offset within that window."""
        return self._add(
            self._best_level(length) if length < self._capacity else 0, length
        )

    def top_up(self, length: int) -> tuple[int, tuple[int, int]]:
        """Place as much of a piece as fits in the largest spare gap, or in a new window if there is none.

        Returns the number of tokens placed and their ``(window_id, offset)``.
        """
        level = int(np.flatnonzero(self._counts)[0]) if self.spare else 0
        length = min(length, self._capacity - level)
        return length, self._add(level, length)


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by id. Requires a byte-level tokenizer with no normaliser."""
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.decoder, decoders.ByteLevel
    ):
        raise ValueError("packing needs a byte-level tokenizer without a normaliser")
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _encode_chunks(
    tokenizer: Tokenizer, token_lengths: np.ndarray, chunks: pa.Array
) -> pa.ListArray:
    """Return the token ids of each chunk.

    The overhead of a tokenizer call is comparable to encoding a word, so chunks are concatenated for encoding
    and the ids are split back by byte length.
    """
    data, offsets = flatten_binary(chunks)
    is_boundary = ~safe_split_mask(data)[offsets]
    is_boundary[::_CHUNKS_PER_TEXT] = is_boundary[-1] = True
    ids = array("I")
    for text in decode_texts(to_binary_array(data, offsets[is_boundary])):
        ids.extend(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)
    ids = np.array(ids, _TOKEN_ID_DTYPE)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(token_lengths[ids]).searchsorted(offsets).astype(np.int32),
        ids,
    )


def _split_into_pieces(
    doc_ids: pa.Array,
    block: Block,
    chunk_token_ids: pa.ListArray,
    end_id: int,
    capacity: int,
) -> pa.RecordBatch:
    """Split each document in a block into pieces of ``capacity`` tokens, plus any remainder."""
    chunks = chunk_token_ids.take(block.order)
    offsets = chunks.offsets.to_numpy()[block.bounds].astype(np.int64)
    ids = np.insert(chunks.values.to_numpy(), offsets[1:], end_id)
    doc_tokens = np.diff(offsets) + 1
    doc_index, piece_index = expand_counts(-(-doc_tokens // capacity))
    lengths = np.minimum(doc_tokens[doc_index] - piece_index * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids[block.rows].take(doc_index),
            "start": piece_index * capacity,
            "length": lengths,
            "token_ids": to_binary_array(
                ids.astype(_TOKEN_ID_DTYPE, copy=False), lengths_to_offsets(lengths)
            ),
            "doc_tokens": doc_tokens[doc_index],
        }
    )


def _with_placements(
    pieces: pa.RecordBatch, placements: list[tuple[int, int]]
) -> pa.RecordBatch:
    window_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
    return pieces.append_column("sequence_id", pa.array(window_ids)).append_column(
        "offset", pa.array(offsets)
    )


def _fill_remaining_gaps(
    pieces: pa.RecordBatch, packer: SumOfSquaresPacker
) -> pa.RecordBatch:
    """Split the final pieces of a stream to fill the remaining gaps, largest gap first."""
    fragments, placements = [], []
    for piece in pieces.to_pylist():
        n_placed = 0
        while n_placed < piece["length"]:
            length, placement = packer.top_up(piece["length"] - n_placed)
            ids = piece["token_ids"][
                n_placed
                * _TOKEN_ID_DTYPE.itemsize : (n_placed + length)
                * _TOKEN_ID_DTYPE.itemsize
            ]
            fragments.append(
                piece
                | {
                    "start": piece["start"] + n_placed,
                    "length": length,
                    "token_ids": ids,
                }
            )
            placements.append(placement)
            n_placed += length
    return _with_placements(
        pa.RecordBatch.from_pylist(fragments, pieces.schema), placements
    )


def _pack_pieces(
    batches: Iterator[pa.RecordBatch], packer: SumOfSquaresPacker
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of pieces in order, buffering up to ``packer.spare`` tokens to fill the gaps left at the end."""
    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        lengths = pieces["length"].to_pylist()
        remaining_tokens, placements = sum(lengths), []
        while remaining_tokens > packer.spare:
            length = lengths[len(placements)]
            placements.append(packer.place(length))
            remaining_tokens -= length
        yield _with_placements(pieces[: len(placements)], placements)
        pending = [pieces[len(placements) :]]
    yield from (_fill_remaining_gaps(final_batch, packer) for final_batch in pending)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    min_gap: int = 32,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    The tokenizer must be byte-level and lossless. A document longer than a sequence is split into full sequences
    and one remainder. Only the last few pieces in a partition are split further, to fill gaps of at least
    ``min_gap`` that would otherwise be padding; set ``min_gap=capacity`` to disable this.

    Each partition is packed in a streaming pass, with no shuffle. Sequence ids are unique but not consecutive.
    They depend on row order, so use a materialised table as input to keep task retries deterministic.

    Returns one row per piece (``PIECES_SCHEMA``): ``start`` is its token offset in the document, ``token_ids`` holds
    its ids as little-endian unsigned 32-bit integers, and ``offset`` is its position in the sequence.

    A null or empty text produces only ``end_id``. Every row is packed, including duplicates, and a null
    ``doc_id`` is preserved. Other columns are ignored. Empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_definition = read_tokenizer(tokenizer_path)
    token_lengths = _token_byte_lengths(build_tokenizer(tokenizer_definition))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = build_tokenizer(tokenizer_definition)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], BATCH_BYTES):
                unique_chunks, blocks = distinct_chunks(batch["text"][row_slice])
                chunk_token_ids = _encode_chunks(
                    tokenizer, token_lengths, unique_chunks
                )
                yield from (
                    _split_into_pieces(
                        batch["doc_id"][row_slice],
                        block,
                        chunk_token_ids,
                        end_id,
                        capacity,
                    )
                    for block in blocks
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_window_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        return _pack_pieces(
            tokenize_and_split(batches),
            SumOfSquaresPacker(capacity, min_gap, first_window_id),
        )

    text = F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    return docs.select(docs["doc_id"].cast("long"), text).mapInArrow(
        pack_partition, PIECES_SCHEMA
    )
