"""Bin-pack document pieces into training sequences without splitting them further.

Pieces are hash-partitioned into groups of bounded size, so groups have similar length distributions
and no source or ID can cause skew. Each group is packed with best-fit decreasing and local search.
Underfilled sequences are then repartitioned and repacked with those from other groups. Packing uses
only the lengths; token IDs are joined back at the end.
"""

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from repotally.llm.bin_search import best_fit_decreasing, improve_packing
from repotally.llm.staging import staged_job
from repotally.workspace import materialise_with_metrics

CAPACITY = 4096
GROUP_PIECES = 4096

_PLACEMENT_SCHEMA = (
    "piece_key bigint, length bigint, sequence_id bigint, offset bigint, fill bigint"
)


def _pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    """Run local search from the current or a new best-fit packing, whichever has fewer sequences."""
    current_bins = defaultdict(list)
    keys_by_length = defaultdict(list)
    for piece in pieces.sort_by("piece_key").to_pylist():
        current_bins[piece["sequence_id"]].append(piece["length"])
        keys_by_length[piece["length"]].append(piece["piece_key"])
    best_fit_bins = best_fit_decreasing(pieces["length"].to_pylist(), capacity)

    placements = []
    for lengths in improve_packing(
        min(list(current_bins.values()), best_fit_bins, key=len), capacity
    ):
        keys = [keys_by_length[length].pop() for length in lengths]
        offset, total_length = 0, sum(lengths)
        for key, length in zip(keys, lengths):
            placements.append((key, length, keys[0], offset, total_length))
            offset += length
    return pa.table(
        list(zip(*placements)), ["piece_key", "length", "sequence_id", "offset", "fill"]
    )


def _repack(pieces: DataFrame, num_groups: int, capacity: int) -> DataFrame:
    """Hash whole sequences, keyed by their first piece, into ``num_groups`` groups and pack each."""
    num_partitions = min(
        num_groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        pieces.select("piece_key", "length", "sequence_id")
        .withColumn("group", pmod(xxhash64("sequence_id"), lit(num_groups)))
        .repartition(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(lambda group: _pack_group(group, capacity), _PLACEMENT_SCHEMA)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Sequences are filled contiguously from offset 0, up to ``capacity``. Every row is assigned once,
    including duplicates. All columns are preserved, except that existing ``sequence_id`` and
    ``offset`` columns are overwritten. Rows with a null length or a length below 1 get nulls in
    both. Pieces must already be split to fit ``capacity``; a longer one raises ``ValueError``.
    """
    spark = pieces.sparkSession
    with staged_job(spark) as materialise_output:
        row = struct("*").alias("row")
        pieces = materialise_output(
            pieces.select(row, monotonically_increasing_id().alias("piece_key"))
        )
        singletons, metrics = materialise_with_metrics(
            pieces.selectExpr(
                "piece_key", "bigint(row.length) length", "piece_key sequence_id"
            ),
            too_long=count_if(col("length") > capacity),
        )
        if metrics["too_long"]:
            raise ValueError(
                f"{metrics['too_long']} pieces have a length over {capacity}"
            )

        num_groups = max(
            spark.sparkContext.defaultParallelism, metrics["rows"] // group_pieces
        )
        is_full = col("fill") == capacity
        first_pass, metrics = materialise_with_metrics(
            _repack(singletons.filter("length > 0"), num_groups, capacity),
            left=count_if(~is_full),
        )
        num_groups = max(1, math.ceil(metrics["left"] / group_pieces))
        second_pass = _repack(first_pass.filter(~is_full), num_groups, capacity)
        placements = materialise_output(first_pass.filter(is_full).union(second_pass))

    output_row = col("row")
    for col_name in ("sequence_id", "offset"):
        output_row = output_row.withField(col_name, col(col_name))
    # Placements scale with the corpus, so never broadcast them. A hash join avoids sorting token IDs.
    joined = pieces.join(placements.hint("shuffle_hash"), "piece_key", "left")
    return joined.select(output_row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_pieces.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
