from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gatehold.llm.tables import read_table, stage
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    read_columns,
    split_words,
)
from tests.llm.test_jaccard import reference_components
from tests.llm.test_mixing import reference_targets
from tests.llm.test_packing import check_sequence_lengths
from tests.llm.test_repeats import reference_remove_repeats


def _run_stages(spark, docs_df, data_dir):
    """Run the pipeline and return each stage's output rows, asserting that all but the last preserve the schema."""
    stage_dfs = [docs_df]
    for name, transform in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == docs_df.dtypes
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], data_dir), name))
    return [df.collect() for df in stage_dfs[1:]]


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    filtered, deduplicated, cleaned, mixed, chunks = _run_stages(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )

    retained_ids = {row.doc_id for row in filtered}
    label_matches = [
        (doc_id in retained_ids) == label
        for doc_id, label in read_columns(sample_dir, "labels", "doc_id", "quality")
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)

    component_ids = {
        component_id for _, _, component_id, _ in reference_components(filtered)
    }
    assert (
        to_multiset(deduplicated)
        == to_multiset(row for row in filtered if row.doc_id in component_ids)
        != to_multiset(filtered)
    )

    removals = reference_remove_repeats(
        (row.text for row in deduplicated), corpus_pipeline.MIN_PASSAGE_BYTES
    )
    clean_texts = (remaining.decode(errors="ignore") for _, remaining in removals)
    expected = [
        (row.doc_id, text, row.lang, row.source, len(text))
        for row, text in zip(deduplicated, clean_texts)
        if text
    ]
    assert to_multiset(cleaned) == to_multiset(expected) != to_multiset(deduplicated)

    assert set(mixed) <= set(cleaned) and max(to_multiset(mixed).values()) == 2
    words_by_source = Counter()
    max_doc_size = max(len(split_words(row.text)) for row in cleaned)
    for row in mixed:
        words_by_source[row.source] += len(split_words(row.text))
    _, targets = reference_targets(
        (row.doc_id, row.text, row.source) for row in cleaned
    )
    assert dict(words_by_source) == pytest.approx(targets, abs=max_doc_size / 2)

    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert sum(check_sequence_lengths(chunks, 1024)) == sum(
        chunk.doc_tokens for chunk in chunks if chunk.start == 0
    )


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    labels_df = spark.createDataFrame(
        [(7, 1), (9, 0), (10, 1)], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS, clashing=True).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    filtered, deduplicated, _, mixed, chunks = _run_stages(
        spark, docs_df, str(tmp_path)
    )
    assert all(split_words(row.text) for row in filtered)
    assert (
        max(to_multiset(filtered).values()) == 2
        and max(to_multiset(deduplicated).values()) == 1
    )
    assert (
        {chunk.doc_id for chunk in chunks}
        == {row.doc_id for row in mixed}
        >= {None, 7, 10}
    )


def test_empty_input_returns_no_chunks(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
