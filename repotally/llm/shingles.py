"""MinHash sketches and exact Jaccard comparison of word shingle sets."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repotally.llm.words import (
    Batches,
    Fingerprints,
    Words,
    mix_bits,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)

# Tree levels below the root, and bits per level. A full path fits in one positive long.
PATH_LEVELS, LABEL_BITS = 5, 12

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection over shingles of ``shingle_words`` words.

    Texts match if the Jaccard similarity of their shingle sets is at least ``min_percent``.
    Two sets with similarity ``s`` share no root in any tree with probability
    ``(1 - s ** root_depth) ** trees``: by default 2e-6 at the threshold and 3e-8 at 80% similarity.
    ``region_size`` is the approximate maximum number of texts in a tree region.
    """

    shingle_words: int = 5
    min_percent: int = 75
    trees: int = 24
    root_depth: int = 3
    region_size: int = 32


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes; a short text yields one shingle."""
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    fingerprints = Fingerprints(words.hashes()).at(starts, np.repeat(widths, counts))
    sorted_hashes = map(
        np.sort, np.split(fingerprints, lengths_to_offsets(counts)[1:-1])
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_hashes
    ]


def _min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    signature = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
        np.minimum(
            signature, np.multiply.outer(multipliers, batch).min(axis=1), out=signature
        )
    return signature


def sketch(batches: Batches, similarity: SimilarityConfig) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``n_shingles``, the shingle set's ``digest``, ``roots`` and ``paths``.

    In each tree, the root encodes the leading MinHash values and the path encodes the rest.
    """
    num_trees = similarity.trees
    depth = similarity.root_depth + PATH_LEVELS
    salts = mix_bits(np.arange(num_trees * depth))
    multipliers = salts.astype(np.uint32) | np.uint32(1)
    shifts = (LABEL_BITS * np.arange(PATH_LEVELS)[::-1]).astype(np.uint64)
    for batch in split_batches(batches):
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        signatures = np.stack([_min_hashes(shingles, multipliers) for shingles in sets])
        labels = mix_bits(signatures + salts).reshape(-1, depth)
        roots = labels[:, : similarity.root_depth].sum(axis=1)
        paths = (labels[:, -PATH_LEVELS:] >> np.uint64(64 - LABEL_BITS) << shifts).sum(
            axis=1
        )
        offsets = pa.array(np.arange(len(sets) + 1) * num_trees, pa.int32())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
                "roots": pa.ListArray.from_arrays(offsets, roots.view(np.int64)),
                "paths": pa.ListArray.from_arrays(offsets, paths.view(np.int64)),
            }
        )


def keep_similar(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose ``text`` and ``other_text`` meet the Jaccard threshold; drop both columns."""

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        union_size = len(left) + len(right) - intersection_size
        return (
            intersection_size > 0
            and 100 * intersection_size >= similarity.min_percent * union_size
        )

    columns = ["text", "other_text"]
    for batch in split_batches(batches):
        sets = [
            shingle_sets(batch[column], similarity.shingle_words) for column in columns
        ]
        yield batch.drop_columns(columns).filter(
            pa.array(map(is_similar, *sets), pa.bool_())
        )


def list_shingles(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with a ``shingles`` array of its shingle hashes."""
    for batch in split_batches(batches):
        sets = [
            hashes.view(np.int64)
            for hashes in shingle_sets(batch["text"], similarity.shingle_words)
        ]
        yield batch.drop_columns("text").append_column("shingles", pa.array(sets))
