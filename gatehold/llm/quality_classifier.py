"""A quality classifier: a linear support vector machine over naive Bayes features (Wang and Manning, 2012)."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.llm.arrays import hash_byte_strings, hash_pairs, sorted_distinct
from gatehold.llm.documents import text_bytes
from gatehold.llm.tables import stage

FEATURE_BITS = 20

# Word shapes map ASCII uppercase to A, digits to 0, and lowercase and non-ASCII bytes to a. ASCII punctuation is kept.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hashed n-gram, premultiplied by its log-count ratio."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """Return the margin mapped to [0, 1], with the decision boundary at 0.5. A text without words scores 0."""
        features = ngram_features(text)
        return (
            0.5 + 0.5 * np.tanh(self.weights[features].sum(dtype=float) + self.bias)
            if len(features)
            else 0.0
        )


def ngram_features(text: bytes) -> np.ndarray:
    """Return the distinct hashed unigrams and bigrams of the words and word shapes in the full text.

    A shape also encodes whether its word repeats the previous one. Shapes generalise to out-of-vocabulary words.
    """
    words = hash_byte_strings(text.lower().split())
    shapes = ~hash_byte_strings(text.translate(_WORD_SHAPE_TABLE).split())
    shapes[1:][words[1:] == words[:-1]] = 0
    ngrams = np.concatenate(
        [
            words,
            shapes,
            hash_pairs(words[:-1], words[1:]),
            hash_pairs(shapes[:-1], shapes[1:]),
        ]
    )
    return sorted_distinct((ngrams >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in class 1 to that in class 0."""
    counts = np.zeros((2, 1 << FEATURE_BITS))
    for features, label in zip(examples, labels):
        counts[label, features] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    # Smooth each class in proportion to its size, so that an unseen feature favours neither.
    frequencies = counts / totals + smoothing / totals.mean()
    return np.log(frequencies[1] / frequencies[0])


def fit_hinge(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    max_epochs: int = 30,
    tolerance: float = 0.1,
) -> QualityModel:
    """Minimise the regularised hinge loss over binary features scaled by ``ratios``, using dual coordinate descent.

    Each step solves for one example's dual variable within ``[0, cost]`` (Hsieh et al., 2008). Training stops when
    no projected gradient in an epoch exceeds ``tolerance``, or after ``max_epochs``.
    """
    squared_ratios = ratios**2
    signs = (2.0 * labels - 1).tolist()
    hessian_diag = [squared_ratios[features].sum() + 1 for features in examples]
    weights = np.zeros_like(ratios)
    bias = 0.0
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features = examples[i]
            gradient = signs[i] * (weights.take(features).sum() + bias) - 1
            step = (
                min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost) - alphas[i]
            )
            if step:
                max_gradient = max(max_gradient, abs(gradient))
                alphas[i] += step
                weights[features] += step * signs[i] * squared_ratios.take(features)
                bias += step * signs[i]
        if max_gradient <= tolerance:
            break
    return QualityModel(weights.astype(np.float32), bias)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_indicators: int = 16_000_000,
    cost: float = 0.01,
) -> QualityModel:
    """Train the classifier on documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Training uses a sample of at most ``max_examples`` full texts with at most ``max_indicators`` n-grams in
    total. Sampling is hash-based, so it is deterministic.

    Null ids, other labels and texts without words are ignored. Conflicting labels for an id or text resolve
    to 0, and texts are deduplicated. With no training examples, every text with words scores 0.5.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        "doc_id"
    )
    sample = labels_by_doc.agg(F.min(F.col("label").cast("int")).alias("label"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    @F.arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [ngram_features(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    examples = texts.select(
        F.xxhash64("text").alias("draw"),
        "label",
        extract_features("text").alias("features"),
    )
    examples = examples.groupBy("draw").agg(
        F.min("label").alias("label"), F.any_value("features").alias("features")
    )
    examples = stage(
        examples.withColumn("n", F.size("features")).filter("n > 0"), "quality-examples"
    )
    text_hashes, sizes = (
        examples.select("draw", "n")
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
        .columns
    )
    n_selected = int(
        (np.cumsum(sizes.to_numpy(), dtype=np.int64) <= max_indicators).sum()
    )
    within_budget = (
        F.col("draw") <= text_hashes[n_selected - 1].as_py()
        if n_selected
        else F.lit(False)
    )
    train_table = examples.filter(within_budget).toArrow()
    order = np.argsort(train_table["draw"].to_numpy())
    train_features = [train_table["features"][i].values.to_numpy() for i in order]
    train_labels = train_table["label"].to_numpy()[order]
    return fit_hinge(
        train_features,
        train_labels,
        log_count_ratios(train_features, train_labels),
        cost,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Score each full text from 0 to 1, without a shuffle. A score of 0.5 or more predicts label 1.

    Only ``text`` is read. A text that is null or has no words scores 0. All rows are kept, including duplicates,
    and an existing column named ``output_col`` is replaced.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return docs.withColumn(output_col, score(text_bytes()))
