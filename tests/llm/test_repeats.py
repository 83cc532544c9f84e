import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatehold.llm import queries
from gatehold.llm.repeats import remove_repeats, without_repeats
from gatehold.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    replace_random_words,
    make_documents,
    generate_text,
    read_columns,
)

_SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes)


def reference_remove_repeats(texts, window_size):
    """Yield each text's removed spans and remaining bytes by counting every sliding window."""
    texts = [(text or "").encode() for text in texts]
    hashes = [
        [
            hash(text[start : start + window_size])
            for start in range(len(text) - window_size + 1)
        ]
        for text in texts
    ]
    counts = Counter(
        window_hash for text_hashes in hashes for window_hash in text_hashes
    )
    for text, text_hashes in zip(texts, hashes):
        duplicate_mask = bytearray(len(text))
        for start in (
            start
            for start, window_hash in enumerate(text_hashes)
            if counts[window_hash] > 1
        ):
            duplicate_mask[start : start + window_size] = b"\1" * window_size
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def reference_remove_spans(text, spans):
    """Remove every character that overlaps one of the byte spans."""
    byte_to_char = [
        index for index, character in enumerate(text) for _ in character.encode()
    ]
    removed_indices = {
        index for start, end in spans for index in byte_to_char[start:end]
    }
    return "".join(
        character
        for index, character in enumerate(text)
        if index not in removed_indices
    )


def assert_matches_reference(spark, rows, window_size, **options):
    result = remove_repeats(
        documents(spark, rows, clashing=True), window_size, **options
    ).collect()
    expected = reference_remove_repeats((text for _, text, _ in rows), window_size)
    actual = (
        (row.doc_id, row.start, tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in result
    )
    assert to_multiset(actual) == to_multiset(
        (row[0], "mine", *outcome) for row, outcome in zip(rows, expected)
    )


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=60) | _SMALL_ALPHABET_BYTES, st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_naive_implementation(pattern, n_repeats):
    text = pattern * n_repeats
    data = np.frombuffer(text, np.uint8)
    suffix_starts = suffix_array(data)
    assert suffix_starts.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [text[start:] for start in suffix_starts]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        permuted_lcp_array(data, suffix_starts)[suffix_starts].tolist() == expected_lcp
    )


def test_matches_reference_for_edge_cases_and_min_length_boundary(spark):
    def generate_letters(seed, n):
        return "".join(random.Random(seed).choices("abcdefgh", k=n))

    texts = [
        *(f"{delimiter}{generate_letters(1, 399)}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{generate_letters(2, 400)}{delimiter}" for delimiter in "12"),
        generate_letters(3, 450) + "-" + generate_letters(3, 450),
        generate_letters(4, 600),
        generate_letters(4, 600)[:300],
        generate_letters(4, 600)[300:],
        "y" * 400,
        "z" * 401,
        *(replace_random_words(generate_text(5, 2_000), seed, 6) for seed in range(4)),
    ]
    assert_matches_reference(spark, EDGE_CASE_DOCUMENTS + make_documents(texts), 400)


def test_matches_reference_when_frequent_passage_is_split_across_shards(spark):
    passage = generate_text(0, 80)
    texts = [
        generate_text(seed, 70)
        + passage[: 300 + 2 * seed]
        + generate_text(-seed - 500, 70)
        for seed in range(1, 120)
    ]
    assert_matches_reference(spark, make_documents(texts), 400, shard_bytes=20_000)


def test_matches_reference_for_short_windows_over_binary_alphabet(spark):
    rng = random.Random(0)
    assert_matches_reference(
        spark,
        make_documents("".join(rng.choices("ab", k=n)) for n in range(0, 150, 3)),
        14,
    )


def test_cleaned_texts_are_valid_utf8_and_fully_duplicated_documents_are_dropped(spark):
    passage = generate_text(1, 100)
    # The two accented letters share their first UTF-8 byte, so the repeated span ends mid-character.
    rows = make_documents(
        [f"a{passage}é.", f"b{passage}è.", passage, None, "", "short"]
    )
    docs_df = documents(spark, rows, clashing=True)
    cleaned_df = without_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        100: "a.",
        101: "b.",
        103: None,
        104: "",
        105: "short",
    }


def test_empty_input_returns_no_rows_and_small_min_length_raises(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_length"):
        remove_repeats(documents(spark, []), min_length=7)


def test_query_matches_reference_on_sample(spark, sample_dir):
    doc_ids, texts = zip(*read_columns(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            reference_remove_spans(text, spans),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            doc_ids, texts, reference_remove_repeats(texts, 400)
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        expected
    )


def test_query_returns_clean_text_for_each_document(spark, tmp_path):
    passage = generate_text(1, 100)
    unique_text = generate_text(2, 100)
    rows = make_documents(
        [f"a{passage}1", f"b{passage}2", passage, unique_text, "", None]
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "clean_text",
    ]
    n_removed = len(passage.encode())
    expected = [
        (100, n_removed, "a1"),
        (101, n_removed, "b2"),
        (102, n_removed, ""),
        (103, 0, unique_text),
        (104, 0, ""),
        (105, 0, None),
    ]
    assert to_multiset(
        result_df.select("doc_id", "n_removed", "clean_text")
    ) == to_multiset(expected)
