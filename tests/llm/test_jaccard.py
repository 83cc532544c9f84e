import random
from collections import Counter
from itertools import combinations

import pytest

from gatehold.llm import jaccard, queries
from gatehold.llm.components import connected_components
from gatehold.llm.jaccard import (
    adaptive_prefixes,
    drop_near_duplicates,
    jaccard_links,
    near_duplicate_groups,
)
from gatehold.llm.shingles import shingle_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    replace_random_words,
    make_documents,
    generate_text,
    read_columns,
    split_words,
)


def reference_components(rows, width=5, threshold_percent=75):
    """Yield each row's ID, shingle count, component ID and component size using brute-force pairwise comparison."""
    shingle_sets = []
    for row in rows:
        words = [word.lower() for word in split_words(row[1])]
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    groups = [{i} for i in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and groups[i] is not groups[j]
            and 100 * min(len(a), len(b)) >= threshold_percent * max(len(a), len(b))
        ):
            if (100 + threshold_percent) * len(a & b) >= threshold_percent * (
                len(a) + len(b)
            ):
                merged = groups[i] | groups[j]
                groups = [
                    merged if k in merged else group for k, group in enumerate(groups)
                ]
    for row, shingles, group in zip(rows, shingle_sets, groups):
        ids = [rows[k][0] for k in group if rows[k][0] is not None]
        yield row[0], len(shingles), min(ids, default=None), len(group)


def test_groups_match_reference_for_edge_cases_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:n]) for n in (104, 79, 60, 59)] + [
        "É b c",
        "é B C",
        "É  B\nc",
        "a b c d e",
        "a b c d",
    ]
    rows = EDGE_CASE_DOCUMENTS + make_documents(texts)
    assert to_multiset(
        near_duplicate_groups(documents(spark, rows, clashing=True))
    ) == to_multiset(reference_components(rows))


@pytest.mark.parametrize(("percent", "universe"), [(50, 50), (75, 22), (90, 17)])
def test_groups_match_reference_for_random_sets_of_frequent_words(
    spark, percent, universe
):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(universe)]
    weights = [1 / (i + 4) for i in range(universe)]
    rows = make_documents(
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 30)))
        for _ in range(250)
    )
    expected = to_multiset(reference_components(rows, 1, percent))
    assert 10 < len({row[2] for row in expected}) < 245
    assert (
        to_multiset(near_duplicate_groups(documents(spark, rows), 1, percent))
        == expected
    )


def test_jaccard_links_returns_every_similar_pair_of_distinct_sets(spark):
    rng = random.Random(2)
    token_sets = [
        frozenset(rng.sample(range(40), rng.randint(24, 40))) for _ in range(80)
    ] * 2
    edges_df, members_df = jaccard_links(
        documents(
            spark, make_documents(" ".join(map(str, tokens)) for tokens in token_sets)
        ),
        width=1,
    )
    sets_by_id = {
        row.set_id: token_sets[row.doc_id - 100] for row in members_df.collect()
    }
    expected = [
        frozenset([a, b])
        for a, b in combinations(set(token_sets), 2)
        if 4 * len(a & b) >= 3 * len(a | b)
    ]
    assert Counter(
        frozenset(map(sets_by_id.get, edge)) for edge in edges_df.collect()
    ) == Counter(expected)


def test_finds_all_members_of_large_component_with_few_comparisons(spark, monkeypatch):
    base = generate_text(0, 200)
    # Most variants are similar to the base text but not to each other. The last is similar to only one variant.
    texts = [replace_random_words(base, seed, 4) for seed in range(600)] + [
        base,
        replace_random_words(replace_random_words(base, 0, 4), 1000, 4),
    ]
    candidate_dfs = []
    original_verify = jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda pairs_df, *args: candidate_dfs.append(pairs_df)
        or original_verify(pairs_df, *args),
    )
    groups_df = near_duplicate_groups(
        documents(spark, make_documents(texts + [base] * 300))
    )
    assert to_multiset(groups_df.select("component_id", "component_size")) == {
        (100, 902): 902
    }
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < 3 * len(texts)


def test_prefixes_extend_only_while_posting_lists_are_short(spark):
    # Similar sets of size 100 share one of their first 15 shingles. Each extra rare shingle allows one more match.
    def make_shingles(n_rare):
        return [*range(1000 * n_rare, 1001 * n_rare), *range(-100 + n_rare, 0)]

    shingle_sets = [
        (sign * n_rare, make_shingles(n_rare))
        for n_rare in (15, 18, 100)
        for sign in (1, -1)
    ]
    shingle_sets += [(i, make_shingles(0)) for i in range(200, 500)]
    prefixes_df = adaptive_prefixes(
        spark.createDataFrame(shingle_sets, "set_id long, shingles array<long>"), 75
    )
    matches = dict(prefixes_df.select("set_id", "matches").distinct().collect())
    assert (matches[15], matches[18], matches[100]) == (1, 4, jaccard.MAX_MATCHES)


def test_prefilter_selects_only_texts_with_enough_shared_shingles(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [
        " ".join(words[:75]),
        " ".join(words),
        " ".join(words[:75] + [f"x{i}" for i in range(60)]),
        "alone",
        "",
    ]
    candidates_df = shingle_documents(
        documents(spark, make_documents(texts)), 1, 75
    ).filter("set_id IS NOT NULL")
    assert sorted(row.doc_id for row in candidates_df.collect()) == [100, 101]


def test_connected_components_on_long_path_with_random_node_order(spark):
    nodes = random.Random(0).sample(range(-40, 40), 80)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (100, 101), (101, 100), (7, 7)], "a long, b long"
    )
    assert dict(connected_components(edges_df).collect()) == {
        **dict.fromkeys(range(-39, 40), -40),
        101: 100,
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (2, "", "a"), (4, "one", "z")], clashing=True
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    duplicates = [(5, "ONE"), (None, generate_text(12, 150))]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        {row[:2] for row in EDGE_CASE_DOCUMENTS} - set(duplicates)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample(spark, sample_dir):
    expected = reference_components(
        read_columns(sample_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == to_multiset(
        expected
    )
