import math
import random
from collections import Counter, defaultdict

import pytest

from gatehold.llm import queries
from gatehold.llm.mixing import mix_sources, plan_mix
from tests.execution import get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    read_columns,
    split_words,
)


def reference_targets(rows, weight_cycle=(3, 1, 2)):
    """Compute each source's word count and target by iteratively capping targets and redistributing the excess."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: weight_cycle[i % len(weight_cycle)] for i, name in enumerate(source_names)
    }
    targets = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[name]
        ]
        if not capped_sources:
            return sizes, targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def assert_meets_targets(plan_rows, input_rows):
    sizes, targets = reference_targets(input_rows)
    assert to_multiset((row.doc_id, row.size) for row in plan_rows) == to_multiset(
        (doc_id, len(split_words(text))) for doc_id, text, _ in input_rows
    )
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        sampling_rate = row.target / row.source_size if row.size else 0
        assert math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate) <= 2
    for source, source_rows in rows_by_source.items():
        max_doc_size = max(row.size for row in source_rows)
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[source])
            <= max_doc_size / 2 + 1e-6
        )


def test_query_meets_targets_without_python_udfs(spark, sample_dir):
    plan_df = queries.source_mix(spark, sample_dir)
    assert_meets_targets(
        plan_df.collect(),
        read_columns(sample_dir, "documents", "doc_id", "text", "source"),
    )
    assert plan_df.where("taken != size * copies").isEmpty()
    assert not any(
        keyword in get_final_plan(plan_df) for keyword in ("Python", "Pandas", "Arrow")
    )


def test_mix_replicates_edge_case_rows_as_planned_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    plan_rows = plan_mix(docs_df, (3, 1, 2)).collect()
    assert_meets_targets(plan_rows, EDGE_CASE_DOCUMENTS)
    mixed_df = mix_sources(docs_df.repartition(5), (3, 1, 2))
    assert mixed_df.columns == docs_df.columns
    expected = [
        (row.doc_id, row.text, "mine") for row in plan_rows for _ in range(row.copies)
    ]
    assert to_multiset(mixed_df.select("doc_id", "text", "size")) == to_multiset(
        expected
    )


def test_deep_sampling_tree_meets_target_without_size_bias(spark):
    rng = random.Random(0)
    rows = [(i, "w " * rng.choice([1, 40]), "hot") for i in range(4000)] + [
        (-1, "not named", "other")
    ]
    plan_pdf = plan_mix(
        documents(spark, rows), {"hot": 1, None: 5}, volume=0.3, fan_in=8
    ).toPandas()
    hot_pdf = plan_pdf[plan_pdf.source == "hot"]
    assert (
        abs((hot_pdf["size"] * hot_pdf.copies).sum() - 0.3 * plan_pdf["size"].sum())
        <= 20
    )
    assert hot_pdf.groupby("size").copies.mean().tolist() == pytest.approx(
        [0.3, 0.3], abs=0.04
    )
    assert plan_pdf[plan_pdf.source == "other"].copies.tolist() == [0]


def test_heavily_duplicated_row_is_sampled_at_fractional_rate(spark):
    rows = [(i, "w " * (1 + i % 9), "a") for i in range(600)] + [
        (-1, "w " * 20, "a")
    ] * 301
    docs_df = documents(spark, rows)
    plan_rows = plan_mix(docs_df, (3, 1, 2)).collect()
    assert_meets_targets(plan_rows, rows)
    assert sum(row.copies for row in plan_rows if row.doc_id == -1) in (451, 452)
    assert to_multiset(plan_mix(docs_df.repartition(7), (3, 1, 2))) == to_multiset(
        plan_rows
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_returns_no_rows(spark, rows):
    assert mix_sources(documents(spark, rows), (3, 1, 2)).collect() == []
