"""Tests for greedy string tiling and the seed join against brute-force tiling of every pair."""

import math
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from repotally.llm import queries
from repotally.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from repotally.llm.tiling import greedy_tiles
from repotally.llm.words import mix_bits
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    generate_words,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tests.support import make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_tiles(item, text, shortest):
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for item_start in range(len(item)):
            for text_start in range(len(text)):
                length = 0
                max_length = min(len(item) - item_start, len(text) - text_start)
                while (
                    length < max_length
                    and item[item_start + length] == text[text_start + length]
                ):
                    length += 1
                if length > longest_match[2]:
                    longest_match = (item_start, text_start, length)
        item_start, text_start, length = longest_match
        if length < shortest:
            return tiles
        tiles.append(longest_match)
        (
            item[item_start : item_start + length],
            text[text_start : text_start + length],
        ) = [-1] * length, [-2] * length


@settings(deadline=None, database=None, max_examples=200)
@given(*[st.lists(st.integers(0, 2), max_size=40)] * 2, st.integers(1, 4))
def test_running_karp_rabin_matches_brute_force_tiling(item, text, shortest):
    hashed = [mix_bits(np.array(tokens, np.int64)) for tokens in (item, text)]
    assert greedy_tiles(*hashed, shortest) == brute_force_tiles(item, text, shortest)


def test_candidate_filters_keep_all_matches_when_items_share_a_template(spark):
    rng = random.Random(2)
    rule = ContaminationRule(min_tile=3, min_percent=60, min_tokens=6)

    def generate_tokens(suffix_limit):
        template = "pick the best of these".split()[: rng.choice([0, 4, 5])]
        return template + rng.choices("abcd", k=rng.randrange(suffix_limit))

    items = {tuple(generate_tokens(14)): None for _ in range(25)}
    texts = [generate_tokens(30) for _ in range(60)]
    expected = set()
    for item_id, item in enumerate(items):
        for doc_id, text in enumerate(texts):
            n_covered = sum(
                tile[2] for tile in brute_force_tiles(item, text, rule.min_tile)
            )
            if n_covered and n_covered >= max(
                math.ceil(len(item) * 60 / 100), min(len(item), 6)
            ):
                expected.add((doc_id, item_id, n_covered / len(item)))
    benchmark = make_df(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA)
    matches = find_contamination(
        make_documents_df(spark, list(enumerate(map(" ".join, texts)))), benchmark, rule
    )
    assert 20 < len(expected) < 750
    assert set(collect_multiset(matches, "doc_id", "item_id", "coverage")) == expected


def test_detects_reordered_uppercased_and_partial_leaks_among_edge_cases(spark):
    item = generate_words(40, "item")
    texts = [
        item,
        item[30:] + ["and"] + item[10:20] + item[:10] + item[20:30],
        [f"“{word.upper()}”," for word in item],
        item[:20],
        item[:19],
        item[:10] * 4,
        item[::-1],
    ]
    rows = [
        (n, f"{generate_prose(30, n)} {' '.join(words)}")
        for n, words in enumerate(texts)
    ]
    docs = make_documents_df(
        spark, [*rows, rows[0], (None, " ".join(item)), *make_edge_case_rows()]
    )
    items = [
        (8, " ".join(item)),
        (7, " ".join(item)),
        (None, None),
        (1, ""),
        (2, "one"),
    ]
    benchmark = make_df(spark, items, ITEMS_SCHEMA)

    flags = flag_contaminated(docs, benchmark)
    assert flags.count() == docs.count()
    assert collect_multiset(
        flags.filter("contaminated"), "doc_id", "n_items", "item_id", "coverage"
    ) == {
        (0, 1, 7, 1.0): 2,
        (1, 1, 7, 1.0): 1,
        (2, 1, 7, 1.0): 1,
        (3, 1, 7, 0.5): 1,
        (None, 1, 7, 1.0): 1,
    }
    assert collect_multiset(drop_contaminated(docs, benchmark)) == collect_multiset(
        make_documents_df(spark, rows[4:] + make_edge_case_rows())
    )


def test_handles_empty_benchmark_or_documents(spark):
    docs = make_documents_df(spark, [(1, generate_prose(20, 1))])
    item = (1, generate_prose(20, 1))
    assert collect_multiset(
        flag_contaminated(docs, make_df(spark, [], ITEMS_SCHEMA))
    ) == {(1, False, 0, 0.0, None): 1}
    assert flag_contaminated(
        make_documents_df(spark, []), make_df(spark, [item], ITEMS_SCHEMA)
    ).isEmpty()


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text) for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
    ]
    texts = {
        n: normalize(text)
        for n, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    full_match_ids = {
        n for n, text in texts.items() if any(item in text for item in items)
    }
    affixes = [affix for item in items for affix in (item[:30], item[-30:])]
    partial_match_ids = {
        n for n, text in texts.items() if any(affix in text for affix in affixes)
    }
    flagged = (
        queries.benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    )
    assert (
        full_match_ids
        and full_match_ids <= {row.doc_id for row in flagged} <= partial_match_ids
    )
