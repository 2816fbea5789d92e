"""Tests for the NumPy word tokenizer and its fingerprints."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from repotally.llm.words import (
    Fingerprints,
    Words,
    as_binary,
    from_binary,
    mix_bits,
    factorize_keys,
    split_batches,
)
from tests.llm.corpus import split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00é😀  \t\n\v\f\r", max_size=40), max_size=6))
def test_tokenizes_words_and_hashes_all_bytes(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.strings(np.arange(len(expected))) == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hash_depends_on_chunk_order():
    first, second = "a" * 8, "b" * 8
    hashes = Words(
        pa.array([f"{first}{second} {second}{first} {first}{second}"])
    ).hashes()
    assert hashes[0] == hashes[2] != hashes[1]


def test_fingerprint_depends_on_content_and_order_but_not_position():
    fingerprints = Fingerprints(mix_bits(np.array([1, 2, 3, 2, 1, 2, 3])))
    windows = fingerprints.sliding(3)
    assert windows[0] == windows[4] and len(set(windows)) == 4
    assert fingerprints.at(np.array([4, 2]), 3).tolist() == windows[[4, 2]].tolist()
    assert len(fingerprints.sliding(8)) == len(fingerprints.sliding(50)) == 0


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 3)
        | st.integers(2**64 - 4, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_factorize_keys_assigns_sorted_codes_even_if_only_low_bits_differ(values):
    keys = np.array(values, np.uint64)
    unique_indices, codes = factorize_keys(keys)
    assert keys[unique_indices].tolist() == sorted(set(values))
    assert keys[unique_indices][codes].tolist() == values


def test_split_batches_keeps_rows_intact():
    texts = ["a" * size for size in (0, 3, 3, 50, 0, 2)]
    batches = list(split_batches([pa.record_batch({"text": texts})], size=5))
    assert len(batches) > 1
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_arrays_round_trip_through_binary_rows():
    rows = as_binary(np.arange(5, dtype=np.uint32), np.array([0, 2, 2, 5]))
    values, offsets = from_binary(pa.chunked_array([rows[2:], rows[:2]]), np.uint32)
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 0, 1], [0, 3, 5, 5])
