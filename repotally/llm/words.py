"""Vectorized word tokenization and fingerprinting with NumPy, for use inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Translation tables that map word bytes to 1 and delimiters to 0.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
NOT_ASCII_DELIMITER = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)

# Process text in slices of about this size so that the arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

# The golden-ratio increment and the two multipliers of SplitMix64.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that each output bit depends on every input bit."""
    values = values.astype(np.uint64) + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort non-negative integers at about a third of the cost of ``np.argsort``.

    Each key's high bits are packed with its index into a single integer for sorting. A second pass
    reorders the rare keys that differ only in the truncated low bits.
    """
    if not len(keys):
        return np.zeros(0, np.int64)
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys.view(np.uint64) << np.uint64(64 - int(keys.max()).bit_length())
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    presorted = keys[order]
    return (
        order[np.argsort(presorted, stable=True)]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key in ascending order, and each key's 0-based dense rank."""
    order = fast_argsort(keys)
    sorted_keys = keys[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    codes = np.empty(len(keys), np.int32)
    codes[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order[is_first], codes


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the number of leading elements that two arrays share."""
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length


class Fingerprints:
    """Constant-time Karp-Rabin fingerprints for any window over a sequence of hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), _GOLDEN, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(
            len(hashes), pow(_GOLDEN, -1, 1 << 64), np.uint64
        ).cumprod()

    def at(self, starts: np.ndarray, width: np.ndarray | int) -> np.ndarray:
        """Return the fingerprints of the windows of length ``width`` that begin at ``starts``."""
        return mix_bits(
            (self._sums[starts + width] - self._sums[starts]) * self._unshift[starts]
        )

    def sliding(self, width: int) -> np.ndarray:
        """Return the fingerprints of all sliding windows of length ``width``, in order."""
        sums = self._sums[width:] - self._sums[:-width]
        return mix_bits(sums * self._unshift[: len(sums)])


class Words:
    """Word tokens for an array of non-null texts, indexed consecutively across all texts.

    Text ``i`` has ``counts[i]`` words, starting at index ``bounds[i]``.
    """

    def __init__(
        self, texts: pa.Array, word_byte_table: bytes = NOT_WHITE_SPACE
    ) -> None:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self._data = b" ".join([b"", *encoded, b" " * 7])
        is_word_byte = np.frombuffer(self._data.translate(word_byte_table), np.bool_)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(
            self._starts, lengths_to_offsets([len(x) + 1 for x in encoded])
        )
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading eight bytes at a time."""
        lengths = self._ends - self._starts
        hashes = self._hash_eight(self._starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(1, extra_blocks)
        block_hashes = self._hash_eight(
            self._starts[indices] + offsets, lengths[indices] - offsets
        )
        np.add.at(hashes, indices, block_hashes)
        return hashes

    def _hash_eight(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        unaligned = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        blocks = unaligned[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix_bits(blocks + remaining_bytes.astype(np.uint64) * np.uint64(_MIX_1))

    def strings(self, indices: np.ndarray) -> list[str]:
        """Decode the words at ``indices``."""
        spans = zip(self._starts[indices].tolist(), self._ends[indices].tolist())
        return [self._data[start:end].decode(errors="replace") for start, end in spans]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every ``width``-gram within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )


def split_batches(
    batches: Batches, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``size`` bytes of ``text`` each."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        slice_starts = np.flatnonzero(np.diff(byte_offsets // size, prepend=-1))
        for start, end in pairwise([*slice_starts.tolist(), len(batch)]):
            yield batch[start:end]


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array with one element per pair of adjacent ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat values and row offsets; the inverse of :func:`as_binary`."""
    rows = pa.concat_arrays(column.cast(pa.large_binary()).chunks)
    offsets = (
        lengths_to_offsets(pc.binary_length(rows).to_numpy())
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(rows.buffers()[2], dtype, offsets[-1]), offsets
