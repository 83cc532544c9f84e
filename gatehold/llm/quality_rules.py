"""Rule-based quality filtering using only SQL functions: per-document signals and per-host boilerplate removal."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehold.functions.measures import named
from gatehold.llm.documents import (
    WORD_PATTERN,
    join_results,
    document_key,
    unique_column_name,
    text_or_empty,
    word_count,
)
from gatehold.llm.tables import stage
from gatehold.operators.joins import broadcast_if_small

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_REPEAT_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document length and repetition, boilerplate detection, and how much text may be removed.

    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of its documents. On a small
    host, at least ``min_line_documents`` suffice if they make up more than ``max_line_percent`` of its documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    min_line_documents: int = 3
    max_line_percent: int = 5
    max_removed_percent: int = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Inlined in a lambda, it would run once per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting makes equal n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(
                " ", *(words[start + i] for i in range(_REPEAT_WINDOW_WORDS))
            ).alias("words"),
            start.alias("at"),
        )

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["words"] == F.get(ngrams, i + 1)["words"]) | (
                ngram["words"] == F.get(ngrams, i - 1)["words"]
            )

        positions = F.transform(
            F.filter(ngrams, is_duplicate),
            lambda ngram: F.sequence(
                ngram["at"], ngram["at"] + _REPEAT_WINDOW_WORDS - 1
            ),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    sorted_ngrams = F.sort_array(
        F.transform(
            F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW_WORDS), build_ngram
        )
    )
    return F.when(
        F.size(words) > _REPEAT_WINDOW_WORDS, _let(sorted_ngrams, count_covered_words)
    ).otherwise(0)


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns, computed over each full text without a shuffle.

    The signals count words, code points in words, symbols, non-blank lines that duplicate an earlier
    line, and words covered by duplicate trigrams.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_signals(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            _let(
                lines,
                lambda line_array: F.size(line_array)
                - F.size(F.array_distinct(line_array)),
            ),
            _count_words_in_repeats(words),
        )
        return F.struct(
            *(value.cast("long").alias(name) for name, value in zip(SIGNALS, values))
        )

    # The explode ensures the signals are computed once, however many downstream expressions and filters use them.
    signals_col = unique_column_name(docs, "_signals")
    docs = docs.withColumn(
        signals_col,
        F.explode(
            F.transform(
                F.array(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)),
                compute_signals,
            )
        ),
    )
    return docs.withColumns({name: F.col(signals_col)[name] for name in SIGNALS}).drop(
        signals_col
    )


def _normalise_line(line: Column) -> Column:
    """Lowercase and trim a line, collapse its whitespace and replace every number with 0."""
    collapsed = F.regexp_replace(line, rf"{_WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    return F.regexp_replace(F.lower(F.trim(collapsed)), "[0-9]+", "0")


def _find_boilerplate(
    docs: DataFrame, host_col: str, limits: QualityThresholds
) -> DataFrame:
    """Return ``key``, ``removed_lines`` (zero-based) and ``n_removed_words`` for each document with boilerplate."""
    texts = docs.select(
        document_key(host_col, "text").alias("key"),
        F.xxhash64(host_col).alias("host"),
        text_or_empty().alias("text"),
    )
    lines = texts.select(
        "key", "host", F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    hashed = lines.withColumns(
        {
            "line": F.xxhash64(_normalise_line(F.col("text"))),
            "words": word_count(F.col("text")),
        }
    )
    lines = stage(hashed.drop("text"), "lines").filter("words > 0")
    host_counts = lines.groupBy("host").agg(F.count_distinct("key").alias("n_host"))
    frequent_lines = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("key").alias("n"))
        .filter(
            F.col("n") >= min(limits.min_line_documents, limits.max_line_documents + 1)
        )
        .join(broadcast_if_small(host_counts), "host")
        .filter(
            f"n > {limits.max_line_documents:d} OR 100 * n > {limits.max_line_percent:d} * n_host"
        )
    )
    frequent_lines = stage(frequent_lines.select("host", "line"), "common-lines")
    boilerplate = (
        lines.join(frequent_lines, ["host", "line"], "left_semi")
        .select("key", "number", "words")
        .distinct()
    )
    aggregations = named(
        removed_lines="sort_array(collect_list(number))", n_removed_words="sum(words)"
    )
    return stage(boilerplate.groupBy("key").agg(*aggregations), "boilerplate")


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove per-host boilerplate lines and evaluate the quality rules for every document.

    Adds the ``SIGNALS`` of the original text, ``base_failed`` (too short or too repetitive), ``removed_lines``,
    ``n_removed_words``, ``clean_text``, ``depleted`` (too much boilerplate) and ``kept`` (passes both checks),
    replacing existing columns with those names. Line hashes are counted with partial aggregation, so a hot host
    or line does not cause skew. Texts are shuffled only if the caller selects a text column.

    A null or empty text has all counts 0 and fails as too short; long texts are not truncated. Null hosts form
    a single host. Ids may be null or non-unique. Duplicate rows count as one document, and each gets a result.
    Lines without words are never removed. Empty input produces empty output.
    """
    annotated = join_results(
        with_signals(docs),
        document_key(host_col, "text"),
        _find_boilerplate(docs, host_col, limits),
    )
    removed_lines = F.coalesce("removed_lines", F.array().cast("array<int>"))
    n_words = F.col("n_words")
    n_removed = F.coalesce("n_removed_words", F.lit(0))

    def strip_boilerplate(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    exceeds_removal_limit = 100 * n_removed > limits.max_removed_percent * n_words
    return annotated.withColumns(
        {
            "base_failed": base_failed,
            "removed_lines": removed_lines,
            "n_removed_words": n_removed,
            "clean_text": _let(F.split(text_or_empty(), "\n"), strip_boilerplate),
            "depleted": exceeds_removal_limit,
            "kept": ~base_failed & ~exceeds_removal_limit,
        }
    )
