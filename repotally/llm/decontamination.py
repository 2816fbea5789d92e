"""Detect documents that contain benchmark items, even when their sentences are reordered.

Documents and items are joined on seeds (token n-gram fingerprints). Pairs that share enough seeds
to reach the threshold are verified with greedy string tiling, and count as contamination if the
tiles cover enough of the item. Each prefilter is a necessary condition, so none drops a true match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
)

from repotally.llm.columns import ROW_KEY_DDL, prevent_inlining, row_key, text_or_empty
from repotally.llm.staging import staged_job, join_findings
from repotally.llm.tiling import Tile, greedy_tiles
from repotally.llm.words import (
    NOT_ASCII_DELIMITER,
    Batches,
    Fingerprints,
    Words,
    split_batches,
)
from repotally.operators.joins import skew_safe_join, prefilter
from repotally.workspace import materialise, materialise_with_metrics

# The seed bitmap is capped at 16 MB. A denser bitmap only passes more false positives to the join.
BITS_PER_SEED = 512
MAX_BITMAP_BITS = 1 << 27


@dataclass(frozen=True)
class ContaminationRule:
    """Match thresholds: tiles of at least ``min_tile`` tokens must cover ``min_percent`` of an item.

    They must also cover ``min_tokens`` tokens, or the whole item if it is shorter. Items with fewer
    than ``min_tile`` tokens never match.
    """

    min_tile: int = 4
    min_percent: int = 50
    min_tokens: int = 8

    def needed(self, token_count: Column) -> Column:
        """Return how many tokens must be covered in an item of length ``token_count``."""
        relative_threshold = ceil(token_count * self.min_percent / 100).cast("int")
        return greatest(relative_threshold, least(token_count, lit(self.min_tokens)))


def _tokenize(texts: pa.Array) -> Words:
    """Split into lowercase alphanumeric tokens so that matching ignores case and punctuation."""
    normalised = pc.replace_substring_regex(texts, r"[^\x00-\x7f\p{L}\p{M}\p{N}]", " ")
    return Words(pc.utf8_lower(normalised), NOT_ASCII_DELIMITER)


def _item_seeds(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        tokens = _tokenize(batch["text"])
        rows, starts = tokens.windows(width)
        yield pa.record_batch(
            {
                "item": batch["item"].take(rows),
                "tokens": tokens.counts[rows].astype(np.int32),
                "place": starts - tokens.bounds[rows],
                "seed": Fingerprints(tokens.hashes()).at(starts, width).view(np.int64),
            }
        )


def _document_seeds(
    batches: Batches, width: int, bitmap: Broadcast
) -> Iterator[pa.RecordBatch]:
    cells = bitmap.value
    for batch in split_batches(batches):
        tokens = _tokenize(batch["text"])
        rows, starts = tokens.windows(width)
        seeds = Fingerprints(tokens.hashes()).sliding(width)[starts].view(np.int64)
        hits = np.flatnonzero(
            (cells[(seeds >> 6) & (len(cells) - 1)] >> (seeds & 63)) & 1
        )
        yield pa.record_batch(
            {"row_key": batch["row_key"].take(rows[hits]), "seed": seeds[hits]}
        )


def _tile_pairs(batches: Batches, shortest: int) -> Iterator[pa.RecordBatch]:
    def hash_tokens(texts: pa.Array) -> list[np.ndarray]:
        tokens = _tokenize(texts)
        return np.split(tokens.hashes(), tokens.bounds[1:-1])

    tiles_type = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32())))
    for batch in split_batches(batches):
        pairs = zip(hash_tokens(batch["item_text"]), hash_tokens(batch["text"]))
        tiles = pa.array(
            [greedy_tiles(item, text, shortest) for item, text in pairs], tiles_type
        )
        yield batch.drop_columns(["text", "item_text"]).append_column("tiles", tiles)


def _select_informative_seeds(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return ``(item, tokens, missing, seed, places)`` for the seeds used as join keys.

    Every true match contains some of these seeds. An item's most frequent seeds are pruned as long
    as they cannot reach the threshold alone, so a template shared by all items never causes a cross
    join of documents and items. The remaining seeds must then cover ``missing`` tokens.
    """
    seeds = items.select("item", "text").mapInArrow(
        partial(_item_seeds, width=rule.min_tile),
        "item bigint, tokens int, place bigint, seed bigint",
    )
    seeds = materialise(seeds)
    seed_counts = seeds.groupBy("seed").agg(count("*").alias("uses"))
    required_tokens = rule.needed(col("tokens"))

    def max_seed_frequency(position: Column) -> Column:
        start = greatest(position - rule.min_tile + 1, lit(1))
        return array_max(F.slice("seeds", start, position - start + 1)["uses"])

    max_frequencies = transform(sequence(lit(1), "tokens"), max_seed_frequency)
    return (
        skew_safe_join(seeds, seed_counts, ["seed"])
        .groupBy("item", "tokens")
        .agg(sort_array(collect_list(struct("place", "seed", "uses"))).alias("seeds"))
        .withColumn(
            "by_token", prevent_inlining(sort_array(max_frequencies, asc=False))
        )
        .withColumn("limit", element_at("by_token", required_tokens))
        .withColumn(
            "missing", required_tokens - array_position("by_token", col("limit")) + 1
        )
        .select("item", "tokens", "missing", "limit", inline("seeds"))
        .filter("uses <= limit")
        .groupBy("item", "tokens", "missing", "seed")
        .agg(count("*").alias("places"))
    )


def _build_bitmap(seeds: DataFrame, num_seeds: int) -> np.ndarray:
    num_cells = (
        min(1 << (num_seeds * BITS_PER_SEED + 64).bit_length(), MAX_BITMAP_BITS) // 64
    )
    nonzero_cells = (
        seeds.groupBy(shiftright("seed", 6).bitwiseAND(num_cells - 1).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_cells, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(row_key(), text_or_empty().alias("text"))
    with staged_job(spark) as materialise_output:
        items = materialise(
            benchmark.groupBy(text_or_empty().alias("text"))
            .agg(F.min("item_id").cast("bigint").alias("item_id"))
            .withColumn("item", monotonically_increasing_id())
        )
        seeds, metrics = materialise_with_metrics(
            _select_informative_seeds(items, rule)
        )
        bitmap = spark.sparkContext.broadcast(_build_bitmap(seeds, metrics["rows"]))
        hits = texts.mapInArrow(
            partial(_document_seeds, width=rule.min_tile, bitmap=bitmap),
            f"{ROW_KEY_DDL}, seed bigint",
        )
        candidates, metrics = materialise_with_metrics(
            skew_safe_join(hits.distinct(), seeds, ["seed"])
            .groupBy("row_key", "item", "tokens", "missing")
            .agg(F.sum("places").alias("places"))
            .filter(col("places") * rule.min_tile >= col("missing"))
        )
        tiled_pairs = (
            skew_safe_join(
                candidates, items.withColumnRenamed("text", "item_text"), ["item"]
            )
            .join(prefilter(texts, candidates, ["row_key"], metrics["rows"]), "row_key")
            .select("row_key", "item_id", "tokens", "text", "item_text")
            .mapInArrow(
                partial(_tile_pairs, shortest=rule.min_tile),
                f"{ROW_KEY_DDL}, item_id bigint, tokens int,"
                " tiles array<struct<item_start: int, text_start: int, length: int>>",
            )
        )
        covered_tokens = aggregate(
            "tiles", lit(0), lambda acc, tile: acc + tile["length"]
        )
        return materialise_output(
            tiled_pairs.filter(covered_tokens >= rule.needed(col("tokens")))
            .select(
                "row_key",
                "item_id",
                (covered_tokens / col("tokens")).alias("coverage"),
                "tiles",
            )
            .distinct()
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``(doc_id, item_id, coverage, tiles)`` for each benchmark item found in a document.

    Expects ``(doc_id, text)`` and ``(item_id, text)``; other columns are ignored. ``coverage`` is
    the fraction of the item's tokens covered by tiles. Null text is treated as empty and never
    matches. Items are deduplicated by text, keeping the minimum ID. Documents with null or duplicate
    IDs are each evaluated on their own text, and duplicate rows are reported once.
    """
    return _match_benchmark_items(docs, benchmark, rule).select(
        "row_key.doc_id", "item_id", "coverage", "tiles"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Aggregate the results of :func:`find_contamination` for every row of ``docs``.

    Returns ``doc_id``, ``contaminated``, ``n_items``, and the ``coverage`` and ``item_id`` of the
    item with the highest coverage (0 and null if nothing matches).
    """
    best_item_id = F.min(struct(-col("coverage"), "item_id"))["item_id"]
    match_summary = (
        _match_benchmark_items(docs, benchmark, rule)
        .groupBy("row_key")
        .agg(
            count("*").alias("items"),
            F.max("coverage").alias("most"),
            best_item_id.alias("item_id"),
        )
    )
    return join_findings(docs, match_summary, carried=["doc_id"]).select(
        "row.doc_id",
        isnotnull("items").alias("contaminated"),
        coalesce("items", lit(0)).alias("n_items"),
        coalesce("most", lit(0.0)).alias("coverage"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows of ``docs`` matched by :func:`find_contamination`, preserving all columns."""
    matches = _match_benchmark_items(docs, benchmark, rule).select(
        "row_key", "coverage"
    )
    return join_findings(docs, matches).filter("coverage IS NULL").select("row.*")
