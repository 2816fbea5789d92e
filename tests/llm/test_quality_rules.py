"""Tests for line-level and document-level quality filters. The low-quality text is synthetic."""

import random
import re
from collections import Counter

from repotally.llm import queries
from repotally.llm.quality_rules import clean_and_filter_documents, evaluate_documents
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    uses_python_worker,
    read_sample_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_base_metrics_match_reference_on_random_text_and_edge_cases(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "<é>", "😀", " ", " ", "\t", "\r", "\n", "\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(300)
    ] + make_edge_case_rows()
    rows += [(300, "a a a"), (301, "a a a a"), (302, "a " * 20_000)]
    actual = collect_multiset(
        evaluate_documents(make_documents_df(spark, rows)), *BASE_COLUMNS
    )
    assert actual == Counter(expected_base_metrics(*row) for row in rows)


def test_each_line_rule_removes_only_matching_lines(spark):
    body = f"{generate_prose(90, 1)}\n\nYes.\nYes.\n\nShe paid $5 & left (really!)"
    low_quality_lines = [
        "Home | News | Contact us.",
        "Shop > Shoes > Boots.",
        "a heading without an end",
        "BUY!! NOW!! CHEAP$$$ pills.",
        "This site USES COOKIES.",
        body.partition("\n")[0],
    ]
    rows = [(len(line) + 1, f"{body}\n{line}") for line in low_quality_lines] + [
        (0, body)
    ]
    result = evaluate_documents(make_documents_df(spark, rows))
    actual = collect_multiset(result, "doc_id", "lost_chars", "clean_text", "kept")
    assert actual == Counter(
        (removed_chars, removed_chars, body, True) for removed_chars, _ in rows
    )


def test_drops_documents_that_lose_over_half_their_text_or_fail_base_rules(spark):
    body = generate_prose(50, 2)
    rows = [
        (1, f"{body}\n{'x' * (len(body) - 1)}"),
        (2, f"{body}\n{'x' * len(body)}"),
        (3, generate_prose(49, 3)),
        (4, f"{body} {body}"),
        (5, None),
        (None, body),
        (None, body),
    ]
    expected = make_documents_df(spark, [(1, body), (None, body), (None, body)])
    assert collect_multiset(
        clean_and_filter_documents(make_documents_df(spark, rows))
    ) == collect_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_metrics_and_labels_on_sample(spark, sample_dir):
    result = queries.quality_review(spark, sample_dir)
    assert not uses_python_worker(result)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        assert rows_by_id[doc_id][: len(BASE_COLUMNS)] == expected_base_metrics(
            doc_id, text
        )
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    label_matches = [
        rows_by_id[n].kept == bool(label)
        for n, label in labels
        if not rows_by_id[n].base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
