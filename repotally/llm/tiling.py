"""Running Karp-Rabin greedy string tiling (Wise, 1993) for a pair of token sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from repotally.llm.words import Fingerprints, common_prefix_length

# Sentinels that overwrite tiled tokens so they cannot match anything in the other sequence.
_ITEM_MARK = np.uint64(0)
_TEXT_MARK = np.uint64(1)


class Tile(NamedTuple):
    """A contiguous run of tokens common to the item and the text."""

    item_start: int
    text_start: int
    length: int


def _maximal_matches(
    item: np.ndarray, text: np.ndarray, search_length: int
) -> Iterator[Tile]:
    """Yield unmarked matches of at least ``search_length`` tokens that extend no further either way."""
    item_hashes = Fingerprints(item).sliding(search_length)
    text_hashes = Fingerprints(text).sliding(search_length)
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for item_start, fingerprint in enumerate(item_hashes):
        starts_by_hash[fingerprint][item[item_start - 1]].append(item_start)
    for text_start in np.flatnonzero(np.isin(text_hashes, item_hashes)).tolist():
        for prev_token, item_starts in starts_by_hash[text_hashes[text_start]].items():
            if prev_token == text[text_start - 1]:
                continue
            for item_start in item_starts:
                length = common_prefix_length(item[item_start:], text[text_start:])
                if length >= search_length:
                    yield Tile(item_start, text_start, length)


def greedy_tiles(item: np.ndarray, text: np.ndarray, shortest: int) -> list[Tile]:
    """Select non-overlapping matches of at least ``shortest`` tokens, longest first, then leftmost.

    Tokens are 64-bit hashes. The search length is halved whenever no match of that length remains,
    so short matches are only enumerated outside the longer tiles.
    """
    item, text = np.append(item, _ITEM_MARK), np.append(text, _TEXT_MARK)
    tiles, search_length = [], len(item)
    while search_length > shortest:
        search_length = max(search_length // 2, shortest)
        heap = sorted(
            (-match.length, match)
            for match in _maximal_matches(item, text, search_length)
        )
        while heap:
            _, (item_start, text_start, length) = heapq.heappop(heap)
            item_slice = item[item_start : item_start + length]
            text_slice = text[text_start : text_start + length]
            unmarked = item_slice == text_slice
            if unmarked.all():
                item_slice[:], text_slice[:] = _ITEM_MARK, _TEXT_MARK
                tiles.append(Tile(item_start, text_start, length))
                continue
            boundaries = np.flatnonzero(
                np.diff(unmarked, prepend=False, append=False)
            ).tolist()
            for run_start, run_end in zip(boundaries[::2], boundaries[1::2]):
                if run_end - run_start >= search_length:
                    remainder = Tile(
                        item_start + run_start,
                        text_start + run_start,
                        run_end - run_start,
                    )
                    heapq.heappush(heap, (-remainder.length, remainder))
    return tiles
