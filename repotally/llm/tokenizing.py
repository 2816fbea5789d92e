"""Turning documents into pieces of token ids that each fit a training sequence."""

import os
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from repotally.llm.columns import select_id_and_text
from repotally.llm.words import (
    Batches,
    Words,
    as_binary,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)

# A worker's cache of encoded words takes about 100 MB at most.
_CACHE_SLOTS = 1 << 22
_CACHE_IDS = 1 << 23

_SPACING_PROBE = " It's one,\ttwo  Three\n\n4 5\r\nsix-é\v(7)\f. "


class _CachingEncoder:
    """A tokenizer that encodes each distinct word once, if it treats words independently."""

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ignores_spacing = np.array_equal(
            self._encode_each([_SPACING_PROBE])[0],
            self._encode_each(_SPACING_PROBE.split())[0],
        )
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(
            _CACHE_SLOTS, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._ids = array("I")

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_by_word(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > _CACHE_IDS:
            self._forget()
        hashes = words.hashes()
        slots = (hashes & np.uint64(_CACHE_SLOTS - 1)).astype(np.int64)
        entries = self._slots.take(slots)
        missed = np.flatnonzero(entries["hash"] != hashes)
        unknown, first, which = np.unique(
            hashes[missed], return_index=True, return_inverse=True
        )

        ids, offsets = self._encode_each(words.strings(missed[first]))
        fields = [unknown, len(self._ids) + offsets[:-1], np.diff(offsets)]
        learned = np.rec.fromarrays(fields, dtype=self._slots.dtype)
        self._ids.frombytes(ids.tobytes())
        self._slots[slots[missed[first]]] = learned
        entries[missed] = learned[which]

        ids = np.frombuffer(self._ids, np.uint32)[
            concat_ranges(entries["start"], entries["count"])
        ]
        return ids, lengths_to_offsets(entries["count"])[words.bounds]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of the texts among them."""
        if self._ignores_spacing:
            return self._encode_by_word(Words(texts))
        return self._encode_each(texts.to_pylist())


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """``(doc_id, piece, start, length, ids)`` for the ``(doc_id, text)`` rows of ``docs``.

    A document is its token ids and then ``end_id``. Only one that is longer than ``capacity`` is
    cut, into pieces of that length and a rest. ``ids`` are unsigned 32-bit, little-endian. A null
    or empty text is the end id alone. Every row is encoded, also if it is repeated or has no id.
    Other columns are ignored. The tokenizer's JSON file is read where the job is submitted.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def pieces(batches: Batches) -> Iterator[pa.RecordBatch]:
        # A worker keeps a broadcast value between the tasks of a job, and so the cache stays warm.
        if "encoder" not in shared.value:
            shared.value["encoder"] = _CachingEncoder(shared.value["definition"])
        for batch in split_batches(batches):
            ids, offsets = shared.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            lengths = np.diff(offsets) + 1
            counts = -(-lengths // capacity)
            row = np.repeat(np.arange(len(batch)), counts)
            piece = concat_ranges(0, counts)
            length = np.minimum(lengths[row] - piece * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": piece * capacity,
                    "length": length,
                    "ids": as_binary(
                        ids.astype("<u4", copy=False), lengths_to_offsets(length)
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        pieces, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )
