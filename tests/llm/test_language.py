import re

import numpy as np
import pytest

from gatehold.llm import queries
from gatehold.llm.language import (
    identify_languages,
    smoothed_prior,
    train_language_model,
    with_page_content,
)
from gatehold.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import to_multiset, read_columns, with_colliding_columns

# The sentences and URLs in this module are synthetic.
_ENGLISH_TEXT = "the weather through the whole of this week was worse than they thought"
_GERMAN_TEXT = "über nacht schneite es und die straßen waren früh schon völlig weiß"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", _ENGLISH_TEXT),
        ("en", _ENGLISH_TEXT),
        ("de", _GERMAN_TEXT),
        (None, "unlabelled"),
        ("de", None),
        ("en", ""),
    ]
    return train_language_model(
        with_colliding_columns(spark.createDataFrame(rows, "lang string, text string"))
    )


def _make_html_page(text, declared_lang=None):
    return (
        f"<html lang='{declared_lang}'>" if declared_lang else "<html>"
    ) + f"<p>{text}</p></html>"


def _identify(spark, model, rows):
    pages_df = with_colliding_columns(spark.createDataFrame(rows, SCHEMAS["pages"]))
    return identify_languages(with_page_content(pages_df), model, ["page_id"]).collect()


def test_each_prior_level_excludes_counts_from_next_level():
    crawl_counts = np.array([3.0, 3.0])
    host_counts = np.array([[3.0, 1.0]])
    page_counts = np.array([[0.0, 1.0]])
    # Other hosts: (0, 2) + 2 * (1/2, 1/2) normalizes to (1/4, 3/4). Other pages on this host: (3, 0) + 2 * (1/4, 3/4).
    assert smoothed_prior([crawl_counts, host_counts, page_counts], 2.0)[
        0
    ].tolist() == pytest.approx([0.7, 0.3])


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    crawl = [
        (0, f"http://site{i}.com/", _make_html_page(_ENGLISH_TEXT, "en"))
        for i in range(40)
    ]
    crawl += [
        (0, f"http://seite{i}.at/", _make_html_page(_GERMAN_TEXT, "de"))
        for i in range(20)
    ]
    crawl += [(0, "http://www.zeitung.com/", _make_html_page(_GERMAN_TEXT))] * 20
    crawl += [(0, "http://en.zeitung.com/", _make_html_page(_ENGLISH_TEXT))] * 9
    expected_by_page = {
        (1, "http://www.zeitung.com/", _make_html_page(_ENGLISH_TEXT, "de")): "en",
        (2, "http://unknown.org/", _make_html_page("123", "DE-at")): "de",
        (3, "http://neu.at:8080/", _make_html_page("")): "de",
        (4, "http://new.com/", _make_html_page("")): "en",
        (5, "http://m.zeitung.com/", None): "de",
        (6, "http://EN.zeitung.com/", _make_html_page("")): "en",
        (
            7,
            None,
            f"<script>{_ENGLISH_TEXT}</script><!--{_ENGLISH_TEXT}--><nav>{_ENGLISH_TEXT}</nav>&uuml;ber stra&szlig;en",
        ): "de",
    }
    actual = {
        row.page_id: row.lang
        for row in _identify(spark, model, crawl + list(expected_by_page))
        if row.page_id
    }
    assert actual == {page[0]: lang for page, lang in expected_by_page.items()}


def test_downweights_declared_language_that_is_unreliable_across_crawl(spark, model):
    crawl = [(0, None, _make_html_page(_GERMAN_TEXT, "en"))] * 60 + [
        (0, None, _make_html_page(_ENGLISH_TEXT, "en"))
    ] * 20
    (prediction,) = (
        row
        for row in _identify(
            spark, model, [*crawl, (1, None, _make_html_page("", "en"))]
        )
        if row.page_id
    )
    assert (prediction.lang, prediction.text_lang, prediction.declared_lang) == (
        "de",
        None,
        "en",
    )


def test_handles_edge_case_pages(spark, model):
    rows = [
        (None, None, None),
        (1, "", ""),
        (1, "", ""),
        (2, "x://" + "a." * 5_000, "<<!--<script " * 20_000),
    ]
    assert [(row.lang, row.confidence) for row in _identify(spark, model, rows)] == [
        ("de", 0.5)
    ] * 4
    (long_page,) = _identify(
        spark,
        model,
        [(3, None, _make_html_page(_GERMAN_TEXT * 500 + _ENGLISH_TEXT * 5_000, "xx"))],
    )
    assert (long_page.lang, long_page.declared_lang) == ("en", "xx")


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert _identify(spark, model, []) == []
    untrained_model = train_language_model(
        spark.createDataFrame([], "lang string, text string")
    )
    assert [
        row.lang
        for row in _identify(
            spark, untrained_model, [(1, None, _make_html_page(_GERMAN_TEXT))]
        )
    ] == [None]


def test_identifies_language_of_held_out_documents_from_text(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    columns = "lang AS truth", "text", "source AS host", "string(NULL) AS declared_lang"
    held_out_df = docs_df.filter("doc_id % 3 = 0").selectExpr(*columns)
    predictions = identify_languages(
        held_out_df, train_language_model(docs_df.filter("doc_id % 3 > 0")), ["truth"]
    ).collect()
    assert np.mean([row.lang == row.truth for row in predictions]) > 0.98


def test_query_covers_all_pages_and_documents_and_matches_declared_languages(
    spark, sample_dir
):
    rows = queries.languages(spark, sample_dir).collect()
    declared_langs = {
        page_id: re.search('lang="(..)', html)[1]
        for page_id, html in read_columns(sample_dir, "pages", "page_id", "html")
    }
    doc_keys = [
        (doc_id, None) for (doc_id,) in read_columns(sample_dir, "documents", "doc_id")
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        doc_keys + [(None, page_id) for page_id in declared_langs]
    )
    matches = [
        row.lang == row.text_lang == declared_langs[row.page_id]
        for row in rows
        if row.page_id is not None
    ]
    assert np.mean(matches) > 0.98
