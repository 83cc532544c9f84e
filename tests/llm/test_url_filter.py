import random

import numpy as np
import pytest

from gatehold.llm.boosting import BoostingParams, Split, fit_trees, margin_sql
from gatehold.llm.url_filter import Rule, classify_urls, train_url_model
from tests.llm.corpus import to_multiset, with_colliding_columns

_LABELLED_URL_SCHEMA = "url string, blocked boolean"


def _generate_urls(seed, n):
    """Yield synthetic labelled URLs. Blocked ones have exactly one of: a random host, many parameters, a .xyz TLD."""
    rng = random.Random(seed)
    for _ in range(n):
        block_reason = rng.choice([None, None, None, "host", "parameters", "suffix"])
        name = "".join(
            rng.choices(
                "qxz0123456789" if block_reason == "host" else ["ka", "lo", "mi", "nu"],
                k=6,
            )
        )
        suffix = (
            "xyz" if block_reason == "suffix" else rng.choice(["com", "org", "net"])
        )
        query = "&".join(
            f"p{i}=1"
            for i in range(
                rng.randint(4, 7) if block_reason == "parameters" else rng.randint(0, 2)
            )
        )
        yield f"https://{name}.{suffix}/{'page/' * rng.randint(0, 6)}?{query}", block_reason is not None


def test_single_tree_takes_newton_step_on_each_side_of_best_split():
    features = np.array([[5.0, 1], [5, 2], [5, 4], [5, 9]])
    labels = np.array([0, 0, 1, 1])
    trees = fit_trees(
        features,
        labels,
        BoostingParams(n_trees=1, depth=1, learning_rate=1, penalty=0.5),
    )
    assert trees == [0.0, Split(1, 3.0, -1.0, 1.0)]
    assert margin_sql(trees, ["a", "b"]) == "0.0D + if(b <= 3.0D, -1.0D, 1.0D)"


def test_classifies_held_out_urls_accurately(spark):
    edge_cases = [(None, True), ("https://kalo.com/", None), ("", False), ("", False)]
    model = train_url_model(
        spark.createDataFrame(
            [*_generate_urls(0, 900), *edge_cases], _LABELLED_URL_SCHEMA
        ),
        max_examples=600,
    )
    predictions = classify_urls(
        spark.createDataFrame(list(_generate_urls(1, 400)), _LABELLED_URL_SCHEMA), model
    ).collect()
    assert (
        np.mean([(row.verdict == "block") == row.blocked for row in predictions]) > 0.97
    )


def test_longest_matching_rule_applies_and_unmatched_urls_fall_back_to_model(spark):
    rules = [
        Rule("block", "net"),
        Rule("allow", "example.net", "/en/"),
        Rule("block", "example.net", "/en/ads"),
    ]
    long_path = "/" + "🙂a" * 20_000
    expected = [
        (
            "HTTP://A.Example.NET/en/X?q=/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        (
            "http://example.net/en/ads/1",
            "example.net",
            "/en/ads/1",
            "example.net/en/ads",
            "block",
        ),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://net" + long_path, "net", long_path, "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://planet/a\nb#://x.net/", "planet", "/a\nb", None, "allow"),
        ("a://É.org://x.net/", "É.org:", "//x.net/", None, "allow"),
        *[("example.net/", "", "", None, "allow")] * 2,
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    untrained_model = train_url_model(spark.createDataFrame([], _LABELLED_URL_SCHEMA))
    pages = with_colliding_columns(
        spark.createDataFrame(
            [(row[0], 1, 2) for row in expected], "url string, host int, rule int"
        )
    )
    result_df = classify_urls(pages, untrained_model, rules)
    assert to_multiset(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(expected)
    assert to_multiset(result_df.select("key", "_features")) == {
        ("mine", "mine"): len(expected)
    }
    assert classify_urls(pages.limit(0), untrained_model).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages, untrained_model, [Rule("deny", "net")])
