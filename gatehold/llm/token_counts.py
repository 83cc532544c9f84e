"""Count BPE tokens without materialising them: a word's token count is its symbol count minus its merge count."""

import json
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.llm.arrays import slice_by_bytes, lengths_to_offsets
from gatehold.llm.documents import text_bytes
from gatehold.llm.vocabulary import (
    BATCH_BYTES,
    build_tokenizer,
    decode_texts,
    distinct_chunks,
    read_tokenizer,
)

_WORD_CACHE_SIZE = 1 << 18
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges in a word, applying the lowest-ranked pair first and breaking ties left to right.

    Symbols are held in a linked list and candidate pairs in a heap, so ``n`` symbols take ``O(n log n)`` time.
    Stale heap entries are detected by rechecking their rank when they are popped.
    """
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # The empty string never merges, so it serves as the sentinel at both ends and as a tombstone for merged symbols.
    symbols = [*symbols, ""]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        if (rank := get_rank((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Byte-level BPE token counter that uses only the tokenizer's normaliser, pre-tokenizer and merge ranks."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or any(
                token["normalized"] or token["single_word"] or token["lstrip"]
                for token in added_tokens
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers can be counted")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._split_at_specials = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split
        tokenizer = build_tokenizer(tokenizer_json)
        self._normalise = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._word_tokens = lru_cache(_WORD_CACHE_SIZE)(self._merge_word)

    def _merge_word(self, word: str) -> int:
        symbols = list(word)
        symbols[-1] += self._word_end
        return len(symbols) - count_merges(symbols, self._ranks)

    def count(self, text: str) -> int:
        """Return the number of tokens in a text. Each special token counts as one."""
        segments = self._split_at_specials(text)
        total = len(segments) - 1
        for segment in segments:
            for word, _ in self._split_words(self._normalise(segment)):
                total += self._word_tokens(word)
        return total

    def count_each(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each UTF-8 text in a batch."""
        unique_chunks, blocks = distinct_chunks(texts)
        counts = np.fromiter(map(self.count, decode_texts(unique_chunks)), np.int32)
        totals = np.empty(len(texts), np.int64)
        for row_slice, chunk_indices, offsets in blocks:
            totals[row_slice] = np.diff(
                lengths_to_offsets(counts[chunk_indices])[offsets]
            )
        return totals


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each text excluding BOS and EOS tokens. Requires no shuffle.

    Null or empty texts count as 0, and long texts are never truncated. All rows are preserved, including
    duplicates, and no other column is read. An existing ``n_tokens`` column is overwritten.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    # Fail fast on the driver if the tokenizer is unsupported.
    TokenCounter(tokenizer_json)

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(tokenizer_json)
        for texts in batches:
            for row_slice in slice_by_bytes(texts, BATCH_BYTES):
                yield pa.array(counter.count_each(texts[row_slice]))

    return docs.withColumn("n_tokens", n_tokens(text_bytes()))
