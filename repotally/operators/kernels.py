"""NumPy kernels that run inside Spark tasks, each on a bounded amount of data.

The module is pickled by value, so executors need NumPy, pandas and PyArrow installed, but not
this package.
"""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

_SNAPSHOT_ORDER = ("id", "snapshot_id", "seen_at")

# Snapshot fields kept in streaming state. Checkpoints depend on this binary layout.
_STATE_DTYPE = np.dtype([("id", "<i8"), ("seen_at", "<i8"), ("stars", "<i4")])


def newest_per_key(batches: Batches, key: str, time: str) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch, keeping the latest row per integer key."""
    for batch in batches:
        sorted_batch = batch.sort_by([(time, "descending")])
        _, latest_indices = np.unique(sorted_batch[key].to_numpy(), return_index=True)
        yield sorted_batch.take(latest_indices)


def _find_in_order_rows(
    ids: np.ndarray, arrivals: np.ndarray, times: np.ndarray
) -> np.ndarray:
    """Return indices of rows newer than all earlier arrivals of their id, in id/arrival order."""
    order = np.lexsort((arrivals, ids))
    # Rank by id, then event time. On ties, the earliest arrival ranks highest.
    rank = np.argsort(np.lexsort((-np.arange(len(order)), times[order], ids[order])))
    return order[rank == np.maximum.accumulate(rank)]


def drop_overtaken(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Drop snapshots that are no newer than an earlier arrival of the same id in their batch."""
    for batch in batches:
        yield batch.take(
            _find_in_order_rows(*(batch[name].to_numpy() for name in _SNAPSHOT_ORDER))
        )


def _concat_and_prune(frames: Iterable[pd.DataFrame]) -> pd.DataFrame:
    """Concatenate snapshot frames, pruning stale rows whenever the buffer doubles in size."""
    buffer, buffered_rows = [], 0
    for frame in frames:
        if buffer and buffered_rows >= 2 * len(buffer[0]):
            rows = pd.concat(buffer)
            buffer = [
                rows.iloc[
                    _find_in_order_rows(
                        *(rows[name].to_numpy() for name in _SNAPSHOT_ORDER)
                    )
                ]
            ]
            buffered_rows = len(buffer[0])
        buffer.append(frame)
        buffered_rows += len(frame)
    return pd.concat(buffer)


def make_surge_detector(min_change: int, columns: list[str]) -> Callable:
    """Build a stateful function that emits ``columns`` when stars change by ``min_change`` or more.

    A group may contain any number of ids. Its state holds the last accepted snapshot for each id,
    serialised as bytes.
    """

    def detect_surges(
        key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        snapshots = _concat_and_prune(frames)
        stored = np.frombuffer(state.get[0] if state.exists else b"", _STATE_DTYPE)
        incoming = np.empty(len(snapshots), _STATE_DTYPE)
        arrival_order = np.argsort(snapshots["snapshot_id"].to_numpy(), kind="stable")
        for name in _STATE_DTYPE.names:
            incoming[name] = snapshots[name].to_numpy()[arrival_order]

        history = np.concatenate([stored, incoming])
        indices = _find_in_order_rows(
            history["id"], np.arange(len(history)), history["seen_at"]
        )
        accepted = history[indices]
        has_next = accepted["id"][:-1] == accepted["id"][1:]
        state.update((accepted[np.append(~has_next, True)].tobytes(),))

        changes = np.abs(np.diff(accepted["stars"].astype(np.int64)))
        surge_starts = np.flatnonzero(has_next & (changes >= min_change))
        if len(surge_starts):
            alerts = snapshots.iloc[
                arrival_order[indices[surge_starts + 1] - len(stored)]
            ]
            yield alerts[columns].assign(
                previous_seen_at=accepted["seen_at"][surge_starts],
                previous_stars=accepted["stars"][surge_starts],
            )

    return detect_surges


def local_leaders(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-priority node of its connected component within the partition.

    Takes ``(a, a_priority, b, b_priority)`` and yields ``(node, priority, leader)``.
    """
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    indices = endpoints.indices.to_numpy()
    priority = np.empty(len(nodes), np.int64)
    priority[indices] = np.concatenate([edges["a_priority"], edges["b_priority"]])

    # Reindex nodes by priority, so the lowest index in a component is its representative.
    priority_order = np.argsort(priority)
    left, right = np.split(np.argsort(priority_order)[indices], 2)
    root = np.arange(len(nodes))
    while not np.array_equal(left, right):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        left, right = root[left], root[right]

    representatives = priority_order[root]
    yield pa.record_batch(
        [
            nodes.take(priority_order),
            priority[representatives],
            nodes.take(representatives),
        ],
        names=["node", "priority", "leader"],
    )


def nearest_in_blocks(
    batches: Batches, block_rows: int, peers: int
) -> Iterator[pa.RecordBatch]:
    """Find each row's ``peers`` nearest neighbours within its block by dot product.

    Takes sparse vectors ``(item, dimensions, weights)`` and yields ``(item, peer, similarity)``.
    A block is ``block_rows`` consecutive rows; the last block also includes the remainder.
    """
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= 2 * block_rows:
            yield _find_nearest_neighbours(buffer[:block_rows], peers)
            buffer = buffer[block_rows:]
    if buffer:
        yield _find_nearest_neighbours(buffer, peers)


def _find_nearest_neighbours(block: pa.RecordBatch, peers: int) -> pa.RecordBatch:
    _, unique_indices = np.unique(
        block["item"].dictionary_encode().indices, return_index=True
    )
    block = block.take(unique_indices)
    dimensions, columns = np.unique(block["dimensions"].flatten(), return_inverse=True)
    vectors = np.zeros((len(block), len(dimensions)))
    vectors[pc.list_parent_indices(block["dimensions"]), columns] = block[
        "weights"
    ].flatten()

    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -np.inf)
    k = min(peers, len(block) - 1)
    top_k = np.argpartition(-similarity, k, axis=1)[:, :k].ravel()
    rows = np.repeat(np.arange(len(block)), k)
    items = block["item"]
    return pa.record_batch(
        {
            "item": items.take(rows),
            "peer": items.take(top_k),
            "similarity": similarity[rows, top_k],
        }
    )
