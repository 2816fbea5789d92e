"""Remove passages duplicated from earlier documents using Relative Lempel-Ziv parsing.

Based on Kuruppu, Puglisi and Zobel (SPIRE 2010). The dictionary is the whole corpus, split into
overlapping reference blocks. An index maps each document to the blocks where its repeated content
first occurs, and the document is then greedily factorized against those blocks at word level.

The index avoids storing a row per word. Consecutive windows with the same anchor (the minimizer, or
minimum hash of a shorter n-gram) form a segment, and identical windows always share an anchor.
Segments whose anchor occurs in only one document are dropped, and identical segments are matched
as a unit. Only the first occurrences of distinct segments that share an anchor are compared window
by window. Each step is an aggregation followed by a first-occurrence lookup, so even a passage
found in a third of all documents causes no pairwise join explosion.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    floor,
    inline,
    lit,
    min_by,
    sequence,
    size,
    struct,
    transform,
)

from repotally.llm.columns import (
    ROW_KEY_DDL,
    bind,
    prevent_inlining,
    gaps_between,
    select_id_and_text,
    row_key,
    split_words,
)
from repotally.llm.staging import join_ids, staged_job, join_findings
from repotally.llm.words import (
    Batches,
    Fingerprints,
    Words,
    common_prefix_length,
    mix_bits,
    concat_ranges,
    split_batches,
)
from repotally.operators.joins import skew_safe_join
from repotally.workspace import materialise

MIN_WORDS = 50

# Number of consecutive window start positions covered by each reference block.
BLOCK_WINDOWS = 256


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_segments(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    anchor_width = max(1, width // 3)
    for batch in split_batches(batches):
        words = Words(batch["text"])
        fingerprints = Fingerprints(words.hashes())
        rows, starts = words.windows(width)
        if not len(rows):
            continue
        anchors = _sliding_minimum(
            fingerprints.sliding(anchor_width), width - anchor_width + 1
        )[starts]
        segment_offsets = np.flatnonzero(
            np.r_[True, (np.diff(anchors) != 0) | (np.diff(rows) != 0)]
        )
        yield pa.record_batch(
            {
                "anchor": anchors[segment_offsets].view(np.int64),
                "content": np.add.reduceat(
                    fingerprints.at(starts, width), segment_offsets
                ).view(np.int64),
                "doc_id": batch["doc_id"].take(rows[segment_offsets]),
                "start": (
                    starts[segment_offsets] - words.bounds[rows[segment_offsets]]
                ).astype(np.int32),
                "windows": np.diff(segment_offsets, append=len(rows)).astype(np.int32),
            }
        )


def _list_windows(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        segment_starts, window_counts = (
            field.to_numpy() for field in batch["segments"].flatten().flatten()
        )
        rows = np.repeat(
            batch["segments"].value_parent_indices().to_numpy(), window_counts
        )
        starts = concat_ranges(segment_starts, window_counts)
        # A segment may come from a longer text with the same id.
        in_bounds = starts + width <= words.counts[rows]
        rows, starts = rows[in_bounds], starts[in_bounds]
        fingerprints = Fingerprints(words.hashes()).at(
            words.bounds[rows] + starts, width
        )
        yield pa.record_batch(
            {
                "content": fingerprints.view(np.int64),
                "doc_id": batch["doc_id"].take(rows),
                "start": starts.astype(np.int32),
            }
        )


def long_factors(
    text: bytes, blocks: list[bytes], width: int
) -> Iterator[tuple[int, int]]:
    """Greedily parse ``text`` and yield the word spans of factors at least ``width`` words long.

    Each factor is the longest match in any block. A window that crosses a factor's end may match
    elsewhere, so parsing resumes at the first such window rather than after the factor.
    """
    words = text.split()
    dictionary = [word for block in blocks for word in (*block.split(), b"")]
    word_ids = (
        pa.array(words + dictionary, pa.large_binary()).dictionary_encode().indices
    )
    text_hashes, dict_hashes = np.split(mix_bits(word_ids.to_numpy()), [len(words)])

    index = Fingerprints(dict_hashes).sliding(width)
    probes = Fingerprints(text_hashes).sliding(width)
    positions = np.argsort(index)
    low, high = (
        np.searchsorted(index[positions], probes, side) for side in ("left", "right")
    )
    next_start = 0
    for start in np.flatnonzero(low < high).tolist():
        if start < next_start:
            continue
        lookahead = text_hashes[start : start + BLOCK_WINDOWS + width]
        length = max(
            common_prefix_length(lookahead, dict_hashes[pos:])
            for pos in positions[low[start] : high[start]]
        )
        if length >= width:
            yield start, start + length
            next_start = start + length - width + 1


def _factorize_batches(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        spans_per_row = []
        for text, blocks in zip(texts, batch["blocks"].to_pylist()):
            spans = []
            for start, end in long_factors(text, blocks, width):
                if spans and start <= spans[-1][1]:
                    start = spans.pop()[0]
                spans.append((start, end))
            spans_per_row.append(spans)
        yield pa.record_batch(
            {"row_key": batch["row_key"], "spans": pa.array(spans_per_row, spans_type)}
        )


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    anchors = segments.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("differ")
    )
    return skew_safe_join(segments, anchors.filter("differ"), ["anchor"], "left_semi")


def _first_occurrences(spans: DataFrame, keys: list[str]) -> DataFrame:
    aggregations = F.min("doc_id").alias("doc_id"), min_by("start", "doc_id").alias(
        "start"
    )
    return spans.groupBy(*keys).agg(*aggregations)


def _first_occurrence_blocks(
    spans: DataFrame, first_occurrences: DataFrame, keys: list[str]
) -> DataFrame:
    """Return ``(doc_id, source, block)`` rows locating ``spans`` first seen in an earlier document."""
    first_window = col("start")
    last_window = col("start") + col("windows") - 1
    blocks = sequence(
        floor(first_window / BLOCK_WINDOWS), floor(last_window / BLOCK_WINDOWS)
    )
    return (
        skew_safe_join(
            spans.drop("start"),
            first_occurrences.withColumnRenamed("doc_id", "source"),
            keys,
        )
        .filter("source < doc_id")
        .select("doc_id", "source", explode(blocks.cast("array<int>")).alias("block"))
    )


def _join_texts(doc_metadata: DataFrame, texts: DataFrame) -> DataFrame:
    doc_metadata = materialise(doc_metadata)
    return join_ids(texts, doc_metadata, "left_semi").join(doc_metadata, "doc_id")


def _build_block_index(texts: DataFrame, width: int) -> DataFrame:
    """Build a ``(doc_id, source, block)`` index covering each document's duplicated windows."""
    segments = texts.filter("doc_id IS NOT NULL").mapInArrow(
        partial(_split_segments, width=width),
        "anchor bigint, content bigint, doc_id bigint, start int, windows int",
    )
    segments = materialise(_filter_shared_anchors(materialise(segments)))
    segment_keys = ["anchor", "content", "windows"]
    first_occurrences = materialise(_first_occurrences(segments, segment_keys))

    candidate_segments = (
        _filter_shared_anchors(first_occurrences)
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "windows")).alias("segments"))
    )
    windows = _join_texts(candidate_segments, texts).mapInArrow(
        partial(_list_windows, width=width), "content bigint, doc_id bigint, start int"
    )
    windows = materialise(windows).withColumn("windows", lit(1))
    window_blocks = _first_occurrence_blocks(
        windows, _first_occurrences(windows, ["content"]), ["content"]
    )
    return (
        _first_occurrence_blocks(segments, first_occurrences, segment_keys)
        .union(window_blocks)
        .distinct()
    )


def _reference_blocks(texts: DataFrame, index: DataFrame, width: int) -> DataFrame:
    """Return ``(source, block, words)`` for each block referenced by the index."""

    def extract_block(words: Column, block: Column) -> Column:
        block_words = F.slice(
            words, block * BLOCK_WINDOWS + 1, BLOCK_WINDOWS + width - 1
        )
        return struct(
            block.alias("block"),
            concat_ws(" ", block_words).cast("binary").alias("words"),
        )

    blocks_by_source = index.groupBy(col("source").alias("doc_id")).agg(
        collect_set("block").alias("all")
    )
    blocks = bind(
        split_words(col("text")),
        lambda words: transform("all", lambda block: extract_block(words, block)),
    )
    return _join_texts(blocks_by_source, texts).select(
        col("doc_id").alias("source"), inline(blocks)
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Matching is exact and always uses the original input text. For each ``(doc_id, text)`` row,
    returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as ``(start, end)`` word
    offsets, and ``kept_text``, the remaining words joined by single spaces.

    Null text has no words. Rows that share an id each get a result and are not compared with each
    other. Rows with a null id are excluded from matching. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    with staged_job(docs.sparkSession) as write_result:
        index = materialise(_build_block_index(texts, min_words))
        dictionaries = (
            skew_safe_join(
                index, _reference_blocks(texts, index, min_words), ["source", "block"]
            )
            .groupBy("doc_id")
            .agg(collect_set("words").alias("blocks"))
        )
        duplicate_spans = (
            join_ids(texts, index, "left_semi")
            .join(dictionaries, "doc_id")
            .select(row_key(), "text", "blocks")
            .mapInArrow(
                partial(_factorize_batches, width=min_words),
                f"{ROW_KEY_DDL}, spans array<struct<start: int, end: int>>",
            )
        )
        findings = write_result(duplicate_spans.distinct())

    spans = coalesce("spans", array())

    def remove_spans(words: Column) -> Column:
        retained_slices = transform(
            gaps_between(spans, size(words)),
            lambda gap: F.slice(words, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        num_removed = aggregate(
            spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )
        return struct(
            size(words).cast("bigint").alias("n_words"),
            num_removed.cast("bigint").alias("n_removed"),
            spans.alias("spans"),
            concat_ws(" ", flatten(retained_slices)).alias("kept_text"),
        )

    result = prevent_inlining(bind(split_words(col("row.text")), remove_spans))
    return (
        join_findings(texts, findings, size=size("spans"))
        .select("row.doc_id", result.alias("outcome"))
        .select("doc_id", "outcome.*")
    )
