"""Classify URLs with explicit allow/block rules, falling back to boosted trees on lexical features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehold.functions.measures import named
from gatehold.llm.addresses import host_suffix, url_host, url_path, url_query
from gatehold.llm.boosting import BoostingParams, Split, fit_trees, margin_sql
from gatehold.llm.documents import join_results, unique_column_name
from gatehold.llm.tables import stage_with_metrics
from gatehold.operators.joins import broadcast_if_small

# Pseudo-count for smoothing each host suffix's block rate towards the global rate.
_SUFFIX_SMOOTHING = 20


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A trained URL classifier: boosted trees, the global block rate, and ``counts`` per host suffix (``key``)."""

    trees: list[Split | float]
    blocked_share: float
    suffixes: DataFrame


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text's character distribution, in bits per character."""
    distinct_chars = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    probabilities = F.transform(
        distinct_chars,
        lambda char: 1 - F.length(F.replace(text, char)) / F.length(text),
    )
    return F.aggregate(
        probabilities,
        F.lit(0.0),
        lambda acc, p: acc - F.coalesce(p * F.log2(p), F.lit(0.0)),
    )


def _with_features(
    urls: DataFrame, suffix_stats: DataFrame, blocked_share: float, features_col: str
) -> DataFrame:
    """Add ``host``, ``path`` and ``features_col``, a struct of double-typed features for each ``url``."""
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    urls = urls.withColumns({"host": url_host(url), "path": url_path(url)})
    urls = join_results(
        urls, host_suffix(host), suffix_stats.withColumnRenamed("counts", features_col)
    )
    n_seen, n_blocked = (
        F.coalesce(F.col(features_col)[field], F.lit(0)) for field in ("n", "n_blocked")
    )
    features = {
        "length": F.length(url),
        "depth": _count_matches(path, "[^/]+"),
        "digit_ratio": _count_matches(url, "[0-9]")
        / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "n_parameters": _count_matches(url_query(url), "[^&;]+"),
        "n_escapes": _count_matches(url, "%"),
        "host_length": F.length(host),
        "host_depth": _count_matches(host, r"[^.]+"),
        "host_hyphens": _count_matches(host, "-"),
        "host_digit_ratio": _count_matches(host, "[0-9]")
        / F.greatest(F.length(host), F.lit(1)),
        "host_entropy": _entropy(host),
        "suffix_frequency": F.log1p(n_seen),
        "suffix_blocked_share": (n_blocked + _SUFFIX_SMOOTHING * blocked_share)
        / (n_seen + _SUFFIX_SMOOTHING),
    }
    feature_struct = F.struct(
        *(value.cast("double").alias(feature) for feature, value in features.items())
    )
    # Wrap the struct in a generator so it is evaluated once, not inlined into every tree node and downstream filter.
    return urls.withColumn(features_col, F.explode(F.array(feature_struct)))


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 100_000,
    params: BoostingParams = BoostingParams(),
) -> UrlModel:
    """Train a URL classifier on rows with a ``url`` and a boolean ``blocked`` label.

    Suffix statistics use all URLs. The trees are fitted on a hash-based sample of at most ``max_examples``.
    Rows with a null URL or label are dropped. URLs are deduplicated and labelled blocked if any duplicate is.
    A model trained on no examples blocks nothing.
    """
    unique_urls = (
        labelled_urls.dropna(subset=["url", "blocked"])
        .groupBy("url")
        .agg(F.bool_or("blocked").alias("blocked"))
    )
    unique_urls, metrics = stage_with_metrics(
        unique_urls, "labelled-urls", share="coalesce(avg(int(blocked)), 0D)"
    )
    by_suffix = unique_urls.groupBy(host_suffix(url_host(F.col("url"))).alias("key"))
    suffix_stats = broadcast_if_small(
        by_suffix.agg(
            *named(counts="struct(count(*) AS n, count_if(blocked) AS n_blocked)")
        )
    )
    url_hash = F.xxhash64("url")
    sample = (
        unique_urls.withColumn("draw", url_hash)
        .orderBy("draw", "url")
        .limit(max_examples)
    )
    examples = _with_features(
        sample, suffix_stats, metrics["share"], "features"
    ).select("draw", "blocked", "features.*")
    _, labels, *features = (
        column.to_numpy() for column in examples.toArrow().sort_by("draw").columns
    )
    return UrlModel(
        fit_trees(np.column_stack(features), labels.astype(int), params),
        metrics["share"],
        suffix_stats,
    )


def _matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``text`` and ``verdict`` of the longest matching rule as a struct, breaking ties by input order."""
    host = F.col("host")
    match = F.when(F.lit(False), F.lit(None).cast("struct<text:string,verdict:string>"))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule's verdict is allow or block, not {rule.verdict}")
        is_match = ((host == rule.host) | host.endswith("." + rule.host)) & F.col(
            "path"
        ).startswith(rule.path)
        text = F.lit(rule.host + rule.path).alias("text")
        verdict = F.lit(rule.verdict).alias("verdict")
        match = match.when(is_match, F.struct(text, verdict))
    return match


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add or overwrite the ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` columns for each ``url``.

    The longest matching rule takes precedence. If none matches, ``rule`` is null and the URL is blocked when
    ``block_score``, the predicted probability, exceeds the threshold. Rules compile to a single expression, so
    they are intended for hundreds of overrides; put a large blocklist in the training data instead.

    A URL that is null or lacks ``://`` gets an empty host and path and is scored by the model as usual.
    All rows are preserved, including duplicates, and empty input returns an empty result.
    """
    features_col = unique_column_name(pages, "_features")
    pages = _with_features(pages, model.suffixes, model.blocked_share, features_col)
    margin = margin_sql(
        model.trees,
        [
            f"{features_col}.{feature}"
            for feature in pages.schema[features_col].dataType.names
        ],
    )
    pages = pages.withColumns(
        {
            "rule": _matching_rule(rules),
            "block_score": F.expr(f"1 / (1 + exp(-({margin})))"),
        }
    )
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return pages.withColumns(
        {
            "rule": F.col("rule.text"),
            "verdict": F.coalesce("rule.verdict", model_verdict),
        }
    ).drop(features_col)
