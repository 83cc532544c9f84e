import zlib

import numpy as np
import pytest

from gatehold.llm import queries
from gatehold.llm.quality_classifier import (
    fit_hinge,
    log_count_ratios,
    ngram_features,
    score_quality,
    train_quality_model,
)
from gatehold.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_documents,
    generate_text,
    read_columns,
    split_words,
)

_LABEL_SCHEMA = "doc_id long, label int"


def _generate_spam(seed):
    """Generate synthetic spam by uppercasing regular text and adding exclamation marks."""
    return generate_text(seed, 60).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def taught(spark):
    rows = make_documents(
        generate_text(seed, 60) if seed % 2 else _generate_spam(seed)
        for seed in range(100, 140)
    )
    labels = [(doc_id, doc_id % 2) for doc_id, _, _ in rows] * 2 + [
        (None, 1),
        (1, 1),
        (4, None),
        (5, 7),
        (999, 0),
    ]
    return documents(
        spark, rows + EDGE_CASE_DOCUMENTS, clashing=True
    ), spark.createDataFrame(labels, _LABEL_SCHEMA)


def test_log_count_ratios_indicate_class_and_are_zero_for_unseen_features():
    ratios = log_count_ratios(
        [np.array([0, 2]), np.array([1, 2]), np.array([1, 2])], np.array([0, 1, 1])
    )
    assert ratios[0] < 0 == ratios[3] < ratios[2] < ratios[1]


def test_fit_hinge_converges_to_objective_minimum():
    rng = np.random.default_rng(0)
    indicators = rng.random((60, 6)) < 0.5
    ratios = rng.normal(size=6)
    labels = rng.integers(0, 2, 60)
    model = fit_hinge(
        list(map(np.flatnonzero, indicators)),
        labels,
        ratios,
        0.5,
        max_epochs=3000,
        tolerance=1e-7,
    )
    design_matrix = np.column_stack([indicators * ratios, np.ones(60)])
    fitted_weights = np.append(model.weights / ratios, model.bias)

    def objective(weights):
        return (
            weights @ weights / 2
            + 0.5
            * np.maximum(1 - (2 * labels - 1) * (design_matrix @ weights), 0).sum()
        )

    assert all(
        objective(fitted_weights) < objective(fitted_weights + rng.normal(0, 0.02, 7))
        for _ in range(500)
    )


def test_scores_edge_case_rows_and_classifies_unseen_texts(spark, taught):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (50, generate_text(50, 80), None),
        (51, _generate_spam(51), None),
    ]
    scored = score_quality(
        documents(spark, rows, clashing=True), train_quality_model(*taught)
    ).collect()
    assert len(scored) == len(rows)
    assert all(0 <= row.score <= 1 and row.key == "mine" for row in scored)
    assert all(row.score == 0 for row in scored if not split_words(row.text))
    scores = {row.doc_id: row.score for row in scored}
    assert scores[51] < 0.5 < min(scores[50], scores[7])


def test_training_sample_is_bounded_and_independent_of_partitioning(taught):
    docs_df, labels_df = taught
    model, repartitioned_model = (
        train_quality_model(df, labels_df, max_examples=10)
        for df in (docs_df, docs_df.repartition(7))
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    assert (
        0
        < np.count_nonzero(model.weights)
        < 10 * len(ngram_features(generate_text(101, 80).encode()))
    )
    assert (
        np.count_nonzero(
            train_quality_model(docs_df, labels_df, max_indicators=500).weights
        )
        <= 500
    )


def test_empty_training_set_gives_neutral_score(spark):
    model = train_quality_model(
        documents(spark, []), spark.createDataFrame([], _LABEL_SCHEMA)
    )
    assert model.score(b"any words") == 0.5
    assert score_quality(documents(spark, []), model).collect() == []


def test_query_classifies_held_out_documents_accurately(spark, sample_dir):
    true_labels = dict(read_columns(sample_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, sample_dir, "documents")
    baseline_model, flipped_model = (
        queries.quality_model(spark, docs_df, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert np.array_equal(baseline_model.weights, flipped_model.weights)
