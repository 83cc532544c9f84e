import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatehold.llm import queries
from gatehold.llm.token_counts import TokenCounter, count_merges, count_tokens
from gatehold.llm.vocabulary import build_tokenizer, read_tokenizer
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    read_columns,
)

_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\u0301",
        "'s",
        "é",
        "Σ",
        "the",
        "42",
        "<|endoftext|>",
        "<|",
    ]
)
_TEXTS = st.lists(
    st.lists(_FRAGMENTS | st.text(max_size=4), max_size=12).map("".join), max_size=5
)


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def counter_and_tokenizer(request):
    definition = read_tokenizer(request.param)
    return TokenCounter(definition), build_tokenizer(definition)


def _reference_token_counts(texts, tokenizer=None):
    tokenizer = tokenizer or build_tokenizer(read_tokenizer(queries.COUNTING_TOKENIZER))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_lowest_rank_merges_first_even_if_more_symbols_remain():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}
    assert count_merges(list("abcd"), ranks) == 1


def test_equal_pairs_merge_left_to_right():
    assert count_merges(list("aaab"), {("a", "a"): 0, ("a", "b"): 1}) == 2


@settings(max_examples=300, deadline=None)
@given(_TEXTS)
def test_counts_match_reference_tokenizer_on_arbitrary_text(
    counter_and_tokenizer, texts
):
    counter, tokenizer = counter_and_tokenizer
    batch = pa.array([text.encode() for text in texts], pa.binary())
    assert counter.count_each(batch).tolist() == _reference_token_counts(
        texts, tokenizer
    )


def test_counts_edge_case_rows_and_preserves_input_columns(spark):
    result_df = count_tokens(
        documents(spark, EDGE_CASE_DOCUMENTS, clashing=True), queries.COUNTING_TOKENIZER
    )
    expected_counts = _reference_token_counts(
        text for _, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, *["mine"] * len(COLLIDING_COLUMNS), n)
        for row, n in zip(EDGE_CASE_DOCUMENTS, expected_counts)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, []), queries.COUNTING_TOKENIZER).collect() == []
    )


def test_query_matches_reference_tokenizer_on_sample_data(spark, sample_dir):
    ids, texts = zip(*read_columns(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (i, len(text.encode()), n, n > 2048)
        for i, text, n in zip(ids, texts, _reference_token_counts(texts))
    ]
    assert to_multiset(queries.token_counts(spark, sample_dir)) == to_multiset(expected)


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    definition = json.loads(read_tokenizer(queries.PACKING_TOKENIZER)) | {
        "pre_tokenizer": None
    }
    (tmp_path / "whole.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="word by word"):
        read_tokenizer(str(tmp_path / "whole.json"))
