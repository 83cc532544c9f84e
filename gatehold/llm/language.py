"""Language identification for pages and documents by Bayesian fusion of text, markup and URL signals.

The posterior is proportional to the text likelihood times the declared-language likelihood times a host prior. The
last two are estimated from the input by summing each page's text-only probabilities (its votes). The prior is
smoothed hierarchically, from the whole crawl through the host suffix and the domain down to the host.
"""

import html
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehold.llm.addresses import host_suffix, url_host
from gatehold.llm.arrays import slice_by_bytes
from gatehold.llm.documents import text_bytes
from gatehold.llm.tables import stage

_TRIGRAM_HASH_BITS = 16
_BATCH_BYTES = 4 << 20
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
# Each byte appears in three overlapping trigrams, so they carry a third of the evidence of independent ones.
_TEXT_WEIGHT = 1 / 3
# Expected fraction of foreign or noisy trigrams in a text. This bounds the penalty from any single trigram.
_NOISE = 0.01
# Prior probability that the language declared in the markup is correct.
_DECLARED_LANG_CONFIDENCE = 0.9

_DECLARED_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})\b"""
_NON_CONTENT_PATTERN = r"(?is)<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each hashed byte trigram (rows) in each language (columns)."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: bytes) -> np.ndarray | None:
        """Return the text's weighted log-likelihood for each language, or None if it contains no letters."""
        trigrams = _hash_trigrams(text)
        return (
            self.log_probabilities.take(trigrams, axis=0).sum(axis=0) * _TEXT_WEIGHT
            if len(trigrams)
            else None
        )


def _hash_trigrams(text: bytes) -> np.ndarray:
    words = (
        html.unescape(text.decode(errors="ignore"))
        .lower()
        .encode()
        .translate(_LETTERS_ONLY)
        .split()
    )
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
    return (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> (
        32 - _TRIGRAM_HASH_BITS
    )


def train_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train a model by counting the trigrams of each full ``text`` per ``lang``. Nulls in either add no counts.

    Model size depends only on the number of languages. Raises ``ValueError`` if there are more than ``max_languages``.
    """
    texts = docs.filter("lang IS NOT NULL").select("lang", text_bytes().alias("text"))
    languages = sorted(
        row.lang
        for row in texts.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << _TRIGRAM_HASH_BITS), np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _BATCH_BYTES):
                trigrams_by_lang: dict[str, list[np.ndarray]] = {}
                for lang, text in zip(
                    batch["lang"][row_slice].to_pylist(),
                    batch["text"][row_slice].to_pylist(),
                ):
                    trigrams_by_lang.setdefault(lang, []).append(_hash_trigrams(text))
                for lang, trigrams in trigrams_by_lang.items():
                    counts[languages.index(lang)] += np.bincount(
                        np.concatenate(trigrams), minlength=1 << _TRIGRAM_HASH_BITS
                    )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "n": counts.ravel()[flat_indices]})

    flat_indices, totals = (
        texts.mapInArrow(count_trigrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n"))
        .toArrow()
        .columns
    )
    counts = np.zeros((len(languages), 1 << _TRIGRAM_HASH_BITS))
    counts.ravel()[flat_indices.to_numpy()] = totals.to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(
        languages,
        np.log(
            (1 - _NOISE) * frequencies + _NOISE / (1 << _TRIGRAM_HASH_BITS)
        ).T.copy(),
    )


def _softmax(log_weights: np.ndarray) -> np.ndarray:
    weights = np.exp(log_weights - log_weights.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def with_page_content(pages: DataFrame) -> DataFrame:
    """Derive ``host``, ``declared_lang`` and ``text`` from ``url`` and ``html``, as input for ``identify_languages``.

    The text is the full page with tags, scripts, styles, comments, navigation, asides and footers stripped.
    """
    return pages.withColumns(
        {
            "host": url_host(F.col("url")),
            "declared_lang": F.nullif(
                F.lower(F.regexp_extract("html", _DECLARED_LANG_PATTERN, 1)), F.lit("")
            ),
            "text": F.regexp_replace("html", _NON_CONTENT_PATTERN, " "),
        }
    )


def _compute_evidence(
    df: DataFrame, model: LanguageModel, id_cols: Sequence[str]
) -> DataFrame:
    """Return each row's ids, host, declared language, text ``log_likelihoods`` and ``votes`` (summing to 1 or 0)."""

    @F.arrow_udf("log_likelihoods array<double>, votes array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        zeros = np.zeros(len(model.languages))
        text_scores = (
            model.log_likelihoods(text.as_py()) if model.languages else None
            for text in texts
        )
        pairs = [
            (zeros, zeros) if scores is None else (scores, _softmax(scores))
            for scores in text_scores
        ]
        return pa.array(
            pairs,
            pa.struct(
                [
                    (name, pa.list_(pa.float64()))
                    for name in ("log_likelihoods", "votes")
                ]
            ),
        )

    host = F.coalesce("host", F.lit("")).alias("host")
    evidence = df.select(
        F.struct(*id_cols).alias("ids"),
        host,
        "declared_lang",
        score_texts(text_bytes()).alias("text"),
    )
    return evidence.select("ids", "host", "declared_lang", "text.*")


def _sum_votes(votes_col: str, n_languages: int) -> Column:
    return F.array(*(F.sum(F.col(votes_col)[i]) for i in range(n_languages)))


def _aggregate_host_votes(evidence: DataFrame, n_languages: int) -> DataFrame:
    """Return one row per ``host`` with page votes summed at the host, domain and suffix levels."""
    hosts = (
        evidence.filter("host != ''")
        .groupBy("host")
        .agg(_sum_votes("votes", n_languages).alias("host_votes"))
    )
    hosts = hosts.withColumns(
        {"domain": host_suffix(F.col("host"), 2), "suffix": host_suffix(F.col("host"))}
    )
    with_levels = hosts = stage(hosts, "hosts")
    for level in ("domain", "suffix"):
        level_votes = hosts.groupBy(level).agg(
            _sum_votes("host_votes", n_languages).alias(f"{level}_votes")
        )
        with_levels = with_levels.join(
            stage(level_votes, f"{level}-votes"), level
        ).drop(level)
    return with_levels


def _declared_lang_likelihoods(votes: np.ndarray, smoothing: float) -> np.ndarray:
    """Estimate P(declaration | language) from votes, one row per declaration. The last row (undeclared) is all ones."""
    n_languages = votes.shape[1]
    prior = np.where(
        np.eye(n_languages + 1, n_languages),
        _DECLARED_LANG_CONFIDENCE,
        (1 - _DECLARED_LANG_CONFIDENCE) / n_languages,
    )
    likelihoods = (votes[:-1] + smoothing * prior) / (
        votes[:-1].sum(axis=0) + smoothing
    )
    return np.vstack([likelihoods, np.ones(n_languages)])


def smoothed_prior(level_votes: list[np.ndarray], smoothing: float) -> np.ndarray:
    """Compute a prior per page from hierarchical vote totals, ordered from the broadest level to the page itself.

    Each level combines its votes, excluding the next level's, with the running prior weighted as ``smoothing`` pages.
    This avoids double counting and keeps a page's own votes out of its prior.
    """
    prior = np.full_like(level_votes[-1], 1 / level_votes[-1].shape[1])
    for parent_votes, child_votes in zip(level_votes, level_votes[1:]):
        votes = np.maximum(parent_votes - child_votes, 0)
        prior = (votes + smoothing * prior) / (
            votes.sum(axis=1, keepdims=True) + smoothing
        )
    return prior


def identify_languages(
    df: DataFrame, model: LanguageModel, id_cols: Sequence[str], smoothing: float = 5.0
) -> DataFrame:
    """Predict each row's language from ``text``, ``declared_lang`` and ``host``. Text is read once and never shuffled.

    Returns the ``id_cols`` columns, ``lang``, its posterior ``confidence``, ``text_lang`` (predicted from the full
    text alone), ``declared_lang`` and ``host``.

    Missing signals add no evidence: without text, ``text_lang`` is null and the prediction uses the markup and host;
    with no signals, it falls back to the crawl's most common language. Ties are broken by language name. Every row is
    classified and counted, including duplicates and rows with null ids. Other columns are ignored. Empty input gives
    empty output, and a model with no languages gives null predictions.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    n_languages = len(model.languages)
    evidence = stage(_compute_evidence(df, model, id_cols), "language-evidence")
    if not n_languages:
        null_predictions = (
            "string(NULL) AS lang",
            "double(NULL) AS confidence",
            "string(NULL) AS text_lang",
        )
        return evidence.selectExpr("ids.*", *null_predictions, "declared_lang", "host")

    # Encode the declared language as its index in the model, with two extra indices for unknown and undeclared.
    lang_index = (
        F.nullif(
            F.array_position(F.lit(model.languages), F.col("declared_lang")), F.lit(0)
        )
        - 1
    )
    evidence = evidence.withColumn(
        "declared",
        F.coalesce(
            lang_index, F.col("declared_lang").isNull().cast("long") + n_languages
        ),
    )
    declared_votes = np.zeros((n_languages + 2, n_languages))
    for declared, votes in (
        evidence.groupBy("declared").agg(_sum_votes("votes", n_languages)).collect()
    ):
        declared_votes[declared] = votes
    markup_likelihoods = _declared_lang_likelihoods(declared_votes, smoothing)
    crawl_votes = declared_votes.sum(axis=0)

    @F.arrow_udf("array<double>")
    def compute_posterior(declared: pa.Array, vectors: pa.Array) -> pa.Array:
        text_scores, *level_votes = (
            vectors.flatten()
            .to_numpy()
            .reshape(len(declared), -1, n_languages)
            .transpose(1, 0, 2)
        )
        prior = smoothed_prior([crawl_votes, *level_votes], smoothing)
        return pa.array(
            list(
                _softmax(
                    text_scores
                    + np.log(markup_likelihoods[declared.to_numpy()])
                    + np.log(prior)
                )
            )
        )

    def most_likely_language(probabilities_col: str) -> Column:
        return F.lit(model.languages)[
            F.array_position(probabilities_col, F.array_max(probabilities_col)) - 1
        ]

    vote_cols = (
        F.coalesce(f"{level}_votes", "votes") for level in ("suffix", "domain", "host")
    )
    joined = evidence.join(_aggregate_host_votes(evidence, n_languages), "host", "left")
    return joined.withColumn(
        "posterior",
        compute_posterior("declared", F.concat("log_likelihoods", *vote_cols, "votes")),
    ).select(
        "ids.*",
        most_likely_language("posterior").alias("lang"),
        F.array_max("posterior").alias("confidence"),
        F.when(F.array_max("votes") > 0, most_likely_language("votes")).alias(
            "text_lang"
        ),
        "declared_lang",
        "host",
    )
