"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

from repotally.llm import queries
from repotally.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    split_lowercase_words,
    generate_words,
    make_edge_case_rows,
    read_sample_rows,
)


def brute_force_clusters(rows):
    def hash_shingles(words):
        return {
            hash(tuple(words[i : i + 5]))
            for i in range(max(len(words) - 4, bool(words)))
        }

    doc_shingles = [
        (doc_id, hash_shingles(split_lowercase_words(text))) for doc_id, text in rows
    ]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, shingles_a), (b, shingles_b) in combinations(
        [x for x in doc_shingles if x[0] is not None and x[1]], 2
    ):
        min_size, max_size = sorted([len(shingles_a), len(shingles_b)])
        if b not in clusters[a] and 100 * min_size >= 75 * max_size:
            overlap = len(shingles_a & shingles_b)
            if 100 * overlap >= 75 * (len(shingles_a) + len(shingles_b) - overlap):
                clusters.update(
                    dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
                )
    return Counter(
        (n, len(shingles), min(clusters[n]), n == min(clusters[n]))
        for n, shingles in doc_shingles
    )


def mutate_words(words, n_edits, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return words


def test_handles_thresholds_transitive_matches_large_clusters_and_edge_cases(spark):
    rng = random.Random(4)
    at_threshold, below_threshold, chain, template = (
        generate_words(400, seed) for seed in "abcd"
    )
    texts = [
        at_threshold[:104],
        at_threshold[:79],
        below_threshold[:104],
        below_threshold[:78],
    ]
    texts += [["Two", "Words"], ["two", "words"], ["É"], ["é"]]
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    # The unmodified text is omitted, so most variants fall just below the similarity threshold and a few match.
    texts += [
        mutate_words(template[:120], rng.choice([2, 2, 3, 4]), rng) for _ in range(250)
    ]
    texts += [
        mutate_words(template[200:], rng.choice([0, 1, 1, 5, 6, 7]), rng)
        for _ in range(250)
    ]
    rows = [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + make_edge_case_rows()

    actual = collect_multiset(near_duplicate_groups(make_documents_df(spark, rows)))
    assert actual == brute_force_clusters(rows)
    component_by_doc = {row[0]: row[2] for row in actual}
    assert [component_by_doc[doc_id] for doc_id in (*range(8), 37)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
    ]


def test_keeps_one_complete_row_per_cluster(spark):
    expected_rows = [(1, "a b"), (3, None), (4, ""), (5, "c"), (None, "a b")]
    docs = make_documents_df(
        spark, [*expected_rows, (1, "a b"), (2, "A  B"), (5, "d"), (5, None), (6, "d")]
    )
    assert collect_multiset(drop_near_duplicates(docs)) == collect_multiset(
        make_documents_df(spark, expected_rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_on_sample(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_multiset(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_clusters(rows)
