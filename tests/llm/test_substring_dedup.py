"""Tests for substring deduplication against a brute-force sliding-window search."""

import hashlib
import random
from collections import Counter

from repotally.llm import queries
from repotally.llm.substring_dedup import long_factors, remove_repeated_passages
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    generate_words,
    make_edge_case_rows,
    read_sample_rows,
    split_words,
)


def brute_force_dedup(rows, width):
    def hash_windows(words):
        return enumerate(
            hash(tuple(words[i : i + width])) for i in range(len(words) - width + 1)
        )

    first_doc_by_hash = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window_hash in hash_windows(split_words(text)):
            first_doc_by_hash.setdefault(window_hash, doc_id)
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, window_hash in hash_windows(words):
            if doc_id is not None and first_doc_by_hash[window_hash] < doc_id:
                removed_positions.update(range(start, start + width))
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


def assert_matches_brute_force(spark, rows, width):
    result = remove_repeated_passages(make_documents_df(spark, rows), width)
    actual = collect_multiset(result, "doc_id", "n_words", "n_removed", "kept_text")
    assert actual == Counter(brute_force_dedup(rows, width))
    return {row.doc_id: [tuple(span) for span in row.spans] for row in result.collect()}


def test_factorization_finds_longest_and_overlapping_matches():
    blocks = [b"a b c", b"a b c d", b"c d e", b"f", b"g h"]
    assert list(long_factors(b"x a b c d e f g h", blocks, 3)) == [(1, 5), (3, 6)]


def test_handles_length_boundaries_long_duplicates_and_edge_cases(spark):
    passage = generate_words(2000, "passage")
    filler = generate_words(20, "other")
    texts = [
        passage,
        filler + passage[100:149] + filler,
        filler + passage[230:280] + filler,
        passage[1000:] + ["seam"] + passage[:1000],
        ["loop"] * 700,
        ["loop"] * 900,
        generate_words(60, "twice") * 2,
    ]
    rows = [(doc_id, " \n".join(words)) for doc_id, words in enumerate(texts)]
    spans = assert_matches_brute_force(spark, rows + make_edge_case_rows(), 50)
    expected = [[], [], [(20, 70)], [(0, 1000), (1001, 2001)], [], [(0, 900)], []]
    assert [spans[doc_id] for doc_id in range(len(texts))] == expected


def test_handles_overlapping_matches_with_small_vocabulary(spark):
    rng = random.Random(1)
    rows = [
        (rng.randrange(150), " ".join(rng.choices("abc", k=rng.randrange(400))))
        for _ in range(200)
    ]
    assert_matches_brute_force(spark, rows, 11)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_on_sample(spark, sample_dir):
    rows = brute_force_dedup(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 50
    )
    expected = Counter(
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in rows
    )
    assert collect_multiset(queries.repeated_passages(spark, sample_dir)) == expected
