"""Load tokenizers and split text into chunks that can be tokenized independently.

Most chunks in a batch are duplicates, so deduplicating them before tokenizing saves about 90% of the work.
"""

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gatehold.llm.arrays import to_binary_array, slice_by_bytes, flatten_binary

BATCH_BYTES = 32 << 20

_BLOCK_BYTES = 2 << 20
# Synthetic text covering cases where tokenizers differ: contractions, whitespace runs, digits and combining marks.
_PROBE_TEXT = "It's  A \n\n test. \t 12 345 , café \u0301x 'll y  "


class Block(NamedTuple):
    """Dictionary-encoded ``rows`` of a batch: chunk indices (``order``) and per-text offsets into them (``bounds``)."""

    rows: slice
    order: np.ndarray
    bounds: np.ndarray


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON definition. Relative paths are resolved against ``TOKENIZER_DIR``, if set.

    The JSON is sent to the executors, so they do not need a copy of the file. Raises ``ValueError`` if
    tokens can span word boundaries.
    """
    tokenizer_json = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )
    tokenizer = build_tokenizer(tokenizer_json)
    unique_chunks, [(_, chunk_indices, _)] = distinct_chunks(
        pa.array([_PROBE_TEXT.encode()])
    )
    expected_tokens, *chunk_tokens = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [_PROBE_TEXT, *decode_texts(unique_chunks)]
    )
    spans_words = any(
        " " in token.content or token.rstrip
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        spans_words
        or tokenizer.pre_tokenizer is None
        or expected_tokens
        != [token for i in chunk_indices for token in chunk_tokens[i]]
    ):
        raise ValueError(f"{path} does not tokenize word by word")
    return tokenizer_json


def build_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Build a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe UTF-8 split offsets: before a space that follows a visible one- or two-byte character."""
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:] = data.view(np.int8) > 0x20
    # These lead bytes cover U+00C0 to U+07FF, a range that contains no whitespace.
    split_mask[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    split_mask[:-1] &= data == 0x20
    return split_mask


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode binary values as UTF-8 strings, replacing invalid bytes."""
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def distinct_chunks(texts: pa.Array) -> tuple[pa.Array, list[Block]]:
    """Split texts using ``safe_split_mask`` and return the distinct chunks and the dictionary-encoded blocks."""
    row_slices = list(slice_by_bytes(texts, _BLOCK_BYTES))
    chunks = []
    text_offsets = []
    for row_slice in row_slices:
        data, offsets = flatten_binary(texts[row_slice])
        split_mask = safe_split_mask(data)
        split_mask[offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        chunks.append(to_binary_array(data, split_offsets))
        text_offsets.append(split_offsets.searchsorted(offsets))
    encoded = pa.chunked_array(chunks, pa.binary()).dictionary_encode().combine_chunks()
    chunk_indices = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([len(block) for block in chunks], dtype=int),
    )
    return encoded.dictionary, list(map(Block, row_slices, chunk_indices, text_offsets))
