"""Tests for tokenization against the reference tokenizer, and for packing invariants and bounds."""

import math
import os
import random
import zlib
from collections import Counter
from itertools import chain, combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from repotally.llm import queries
from repotally.llm.bin_search import best_fit_decreasing, improve_packing
from repotally.llm.packing import assemble_sequences, pack_pieces
from repotally.llm.tokenizing import tokenize_and_split
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import get_env_or_skip, make_df


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(get_env_or_skip("TOKENIZER_DIR"), name)


def expected_pieces(rows, tokenizer_path, capacity):
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        token_ids = np.array([*encoding.ids, 1], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def sequence_fills(packed, capacity):
    token_counts = Counter()
    placements = collect_multiset(packed, "sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(placements.elements()):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= capacity
    return token_counts


def test_local_search_uses_fewer_bins_than_best_fit():
    bins = best_fit_decreasing([5, 5, 4, 4, 3, 3, 3, 3], 10)
    assert len(bins) == 4
    assert sorted(map(sorted, improve_packing(bins, 10))) == [
        [3, 3, 4],
        [3, 3, 4],
        [5, 5],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=30))
def test_local_search_preserves_lengths_and_reaches_local_optimum(lengths):
    def subset_sums(bin_items):
        return {
            sum(subset) for size in range(3) for subset in combinations(bin_items, size)
        }

    bins = improve_packing([[length] for length in lengths], 50)
    assert sorted(chain(*bins)) == sorted(lengths)
    assert all(0 < sum(bin_items) <= 50 for bin_items in bins)
    for source, target in permutations(bins, 2):
        for delta in {
            outgoing - incoming
            for outgoing in subset_sums(source)
            for incoming in subset_sums(target)
        }:
            assert not (delta > 0 and sum(source) < sum(target) + delta <= 50)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(7)
    fragments = [
        "it",
        "'s",
        "Σ",
        "İ",
        "e",
        "́",
        " ",
        " ",
        "\n",
        " ",
        "42",
        "<|endoftext|>",
        "!",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(200)]
    rows += [(200 + n, "a " * n) for n in (62, 63, 64, 127)] + make_edge_case_rows()
    pieces = tokenize_and_split(
        make_documents_df(spark, rows), tokenizer_file(name), 1, 64
    )
    assert collect_multiset(pieces) == Counter(
        expected_pieces(rows, tokenizer_file(name), 64)
    )


def test_sequences_contain_piece_tokens_at_assigned_offsets(spark):
    pieces = tokenize_and_split(
        make_documents_df(spark, make_edge_case_rows()), tokenizer_file(), 1, 500
    )
    packed = pack_pieces(pieces, 500)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert {key: len(ids) // 4 for key, ids in sequences.items()} == sequence_fills(
        packed, 500
    )
    for piece in packed.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_packing_is_near_optimal_with_many_groups_and_duplicate_rows(spark):
    rng = random.Random(8)
    lengths = [(rng.randint(1, 60),) for _ in range(3000)]
    pieces = with_clashing_columns(make_df(spark, lengths, "tokens int"))
    pieces = pieces.withColumn("length", pieces.tokens)
    packed = pack_pieces(pieces, 100, group_pieces=150)
    token_counts = sequence_fills(packed, 100)
    assert collect_multiset(packed.drop("sequence_id", "offset")) == collect_multiset(
        pieces.drop("offset")
    )
    assert len(token_counts) <= math.ceil(token_counts.total() / 100) + 2


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert pack_pieces(
        tokenize_and_split(make_documents_df(spark, []), tokenizer_file(), 1, 9)
    ).isEmpty()
    with pytest.raises(ValueError, match="length over 9"):
        pack_pieces(make_df(spark, [(10,)], "length int"), 9)


@pytest.mark.parametrize("others", [[], [(4, 1, b"four")]])
def test_rows_with_null_or_non_positive_length_remain_unassigned(spark, others):
    rows = [(1, None, None), (2, 0, b""), (3, -1, None), *others]
    packed = pack_pieces(make_df(spark, rows, "doc_id int, length int, ids binary"), 9)
    offsets = [(1, None), (2, None), (3, None), (4, 0)]
    assert collect_multiset(packed, "doc_id", "offset") == Counter(offsets[: len(rows)])
    assert [row.doc_ids for row in assemble_sequences(packed).collect()] == [[4]] * len(
        others
    )


def test_query_packs_sample_into_minimum_number_of_sequences(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    pieces = expected_pieces(rows, tokenizer_file(), 4096)
    packed = queries.packed_sequences(spark, sample_dir)
    actual = collect_multiset(packed, "doc_id", "piece", "start", "length", "ids_crc32")
    assert actual == Counter((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    token_counts = sequence_fills(packed, 4096)
    assert len(token_counts) == math.ceil(token_counts.total() / 4096)
