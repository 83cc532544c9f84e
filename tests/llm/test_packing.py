import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from gatehold.llm import queries
from gatehold.llm.packing import SumOfSquaresPacker, pack_documents
from gatehold.llm.vocabulary import build_tokenizer, read_tokenizer
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, read_columns


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = build_tokenizer(read_tokenizer(queries.PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def check_sequence_lengths(chunks, capacity) -> list[int]:
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_every_placement_minimises_the_sum_of_squares():
    capacity, rng = 12, random.Random(1)
    packer = SumOfSquaresPacker(capacity)
    bin_loads = Counter()

    def sum_of_squares(loads):
        return sum(
            n * n for load, n in Counter(loads.values()).items() if load < capacity
        )

    for length in rng.choices(range(1, capacity + 1), k=300):
        candidate_bins = [
            bin_id
            for bin_id in [*bin_loads, "new"]
            if bin_loads[bin_id] + length <= capacity
        ]
        min_cost = min(
            sum_of_squares(bin_loads + Counter({bin_id: length}))
            for bin_id in candidate_bins
        )
        bin_id, offset = packer.place(length)
        assert offset == bin_loads[bin_id]
        bin_loads[bin_id] += length
        assert sum_of_squares(bin_loads) == min_cost
        assert packer.spare == sum(capacity - load for load in bin_loads.values())


@pytest.mark.parametrize("min_gap", [1, 64])
def test_packs_every_token_of_edge_case_rows_exactly_once(spark, ids_of, min_gap):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    chunks = pack_documents(
        docs_df, queries.PACKING_TOKENIZER, capacity=64, min_gap=min_gap
    ).collect()
    encoded = [(doc_id, ids_of(text)) for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    assert Counter(
        (chunk.doc_id, chunk.doc_tokens, position, token)
        for chunk in chunks
        for position, token in enumerate(
            np.frombuffer(chunk.token_ids, "<u4").tolist(), chunk.start
        )
    ) == Counter(
        (doc_id, len(token_ids), position, token)
        for doc_id, token_ids in encoded
        for position, token in enumerate(token_ids)
    )
    assert sum(check_sequence_lengths(chunks, 64)) == sum(
        len(token_ids) for _, token_ids in encoded
    )
    if min_gap == 64:
        assert all(chunk.start % 64 == 0 for chunk in chunks)


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_documents(documents(spark, []), queries.PACKING_TOKENIZER).collect() == []
    )


def test_query_packs_sample_with_little_padding(spark, sample_dir, ids_of):
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    token_ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in read_columns(sample_dir, "documents", "doc_id", "text")
    }
    packed_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = np.array(token_ids_by_doc[chunk.doc_id], "<u4")
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert np.mean(check_sequence_lengths(chunks, 1024)) > 0.99 * 1024
