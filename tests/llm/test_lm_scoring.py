"""Tests for the distributed backoff automaton against the smoothing formula evaluated per token."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from repotally.llm import queries
from repotally.llm.backoff_automaton import Smoothing
from repotally.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    make_documents_df,
    split_lowercase_words,
    make_edge_case_rows,
    read_sample_rows,
)

START, END = "start of text", "end of text"


def brute_force_scores(rows, is_held_out, order):
    def iter_token_contexts(text):
        tokens = [START, *split_lowercase_words(text), END]
        for position in range(1, len(tokens)):
            lengths = range(min(order, position + 1))
            yield [tuple(tokens[position - n : position]) for n in lengths], tokens[
                position
            ]

    ngram_counts = Counter()
    context_counts = Counter()
    for doc_id, text in rows:
        for contexts, token in () if is_held_out(doc_id) else iter_token_contexts(text):
            context_counts.update(contexts)
            ngram_counts.update((context, token) for context in contexts)
    vocab_size = sum(context == () for context, _ in ngram_counts)

    for doc_id, text in rows:
        in_vocab, base_score, score = [], 0, 0
        for contexts, token in iter_token_contexts(text):
            in_vocab.append(ngram_counts[(), token] > 0)
            prob = (ngram_counts[(), token] + 0.1) / (
                context_counts[()] + 0.1 * (vocab_size + 1)
            )
            base_score += math.log10(prob)
            for context in contexts[1:]:
                prior_weight = Smoothing.strength * math.sqrt(
                    max(context_counts[context], 1)
                )
                prob = (ngram_counts[context, token] + prior_weight * prob) / (
                    context_counts[context] + prior_weight
                )
            score += math.log10(prob)
        yield doc_id, is_held_out(doc_id), len(in_vocab), sum(in_vocab), context_counts[
            ()
        ], base_score, score


def assert_same_scores(result, expected):
    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[2]))

    for actual_row, expected_row in zip(
        sort_rows(result.collect()), sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_with_small_blocks_and_shards_match_unsharded_model(spark, order):
    rng = random.Random(order)
    rows = [
        (n, " ".join(rng.choices(["a", "A", "b", "c", "É", "é"], k=rng.randrange(300))))
        for n in range(90)
    ]
    rows += make_edge_case_rows()
    held_out = col("doc_id") % 3 == 0
    result = score_documents(
        make_documents_df(spark, rows),
        held_out,
        order,
        block_tokens=1000,
        shard_tokens=2000,
    )
    assert_same_scores(
        result, brute_force_scores(rows, lambda n: n is not None and n % 3 == 0, order)
    )


def test_fluent_held_out_text_scores_higher_than_shuffled_text(spark):
    rows = [(n, "the cat sat on a mat") for n in range(1, 40)]
    rows += [(-1, "the cat sat on a mat"), (-2, "mat a on sat cat the")]
    result = score_documents(make_documents_df(spark, rows), col("doc_id") < 0)
    shuffled, fluent = result.filter("held_out").orderBy("doc_id").collect()
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < fluent.base_score < fluent.score < 0


def test_handles_empty_training_set_and_empty_input(spark):
    scores = score_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]), lit(True)
    )
    assert_same_scores(scores, [(1, True, 3, 0, 0, 0, 0), (2, True, 1, 0, 0, 0, 0)])
    assert score_documents(make_documents_df(spark, []), lit(False)).isEmpty()


def test_query_matches_reference_on_sample(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    result = queries.language_model_scores(spark, sample_dir)
    assert_same_scores(
        result, brute_force_scores(rows, lambda n: zlib.crc32(b"%d" % n) % 10 == 0, 3)
    )
    base_score, score = (
        result.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert score > base_score
