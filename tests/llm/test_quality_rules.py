from collections import Counter

from gatehold.llm import queries
from gatehold.llm.quality_rules import SIGNALS, QualityThresholds, apply_quality_rules
from tests.execution import get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    make_documents,
    generate_text,
    read_columns,
    split_words,
)


def reference_signals(text):
    """Return the text's quality signals, followed by whether it fails the base rules."""
    text, words = text or "", [word.decode() for word in split_words(text)]
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_signals_match_reference_for_edge_cases(spark):
    half_repeated = " ".join([*["a"] * 25, *map(str, range(25))])
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "l\n \nl\n \nl\r\n#<|>",
        half_repeated,
        "a " + half_repeated,
    ]
    rows = EDGE_CASE_DOCUMENTS + make_documents(texts)
    result_df = apply_quality_rules(documents(spark, rows, clashing=True))
    expected = [(doc_id, "mine", *reference_signals(text)) for doc_id, text, _ in rows]
    assert to_multiset(
        result_df.select("doc_id", "_signals", *SIGNALS, "base_failed")
    ) == to_multiset(expected)


def test_removes_boilerplate_lines_and_rejects_mostly_boilerplate_documents(spark):
    bodies = [generate_text(seed, 60) for seed in range(12)]
    menu = generate_text(99, 61).replace("\n", " ")
    rows = [
        (0, f"Page 1 of 9\n{bodies[0]}\n\n", "big"),
        (1, f"{bodies[1]}\n  PAGE 22\tof 9 \r", "big"),
        (2, f"{bodies[2]}\npage 3 of 9\n{menu}", "big"),
        (3, f"page 4 of 9\n{bodies[3]} a b c d e\n{menu}", "big"),
        (4, f"{bodies[4]}\n{menu}\nthrice", "big"),
        (5, f"{bodies[5]} a\n{menu}\nthrice", "big"),
        *[(6, f"thrice\n{bodies[6]}\nthrice", "big")] * 2,
        (7, f"page 1 of 9\n{bodies[7]}\nfooter", None),
        (8, f"{bodies[8]}\nfooter", None),
    ]
    thresholds = QualityThresholds(
        max_line_documents=3, min_line_documents=2, max_line_percent=50
    )
    result_df = apply_quality_rules(documents(spark, rows), limits=thresholds)
    assert to_multiset(
        result_df.select("doc_id", "clean_text", "n_removed_words", "kept")
    ) == to_multiset(
        [
            (0, f"{bodies[0]}\n\n", 4, True),
            (1, bodies[1], 4, True),
            (2, bodies[2], 65, False),
            (3, f"{bodies[3]} a b c d e", 65, True),
            (4, f"{bodies[4]}\nthrice", 61, True),
            (5, f"{bodies[5]} a\nthrice", 61, True),
            *[(6, f"thrice\n{bodies[6]}\nthrice", 0, True)] * 2,
            (7, f"page 1 of 9\n{bodies[7]}", 1, True),
            (8, bodies[8], 1, True),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_query_keeps_valid_sample_documents_without_python_udfs(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert not any(
        keyword in get_final_plan(result_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    rows = result_df.collect()
    expected = [
        (doc_id, *reference_signals(text))
        for doc_id, text in read_columns(sample_dir, "documents", "doc_id", "text")
    ]
    assert to_multiset(row[:7] for row in rows) == to_multiset(expected)
    assert not any(row.kept and row.base_failed for row in rows)
    assert sum(row.kept for row in rows) > 0.97 * sum(
        not row.base_failed for row in rows
    )
