"""Score documents with a distributed n-gram language model trained on the corpus.

Nothing is pruned, sampled or broadcast. Documents are batched into blocks and n-grams are sharded
by key; the number of blocks and shards scales with the corpus. For each order, a block sends its
distinct n-grams and local counts to the shards and receives the global counts. It then builds and
traverses the part of the backoff automaton that is reachable from its texts.

Each n-gram is shuffled once per block, regardless of frequency. A block's request to a shard is
packed into a single row, and the response is positional, so keys are shuffled in one direction only.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from repotally.llm.backoff_automaton import BackoffAutomaton, Smoothing, TokenStream
from repotally.llm.columns import text_or_empty
from repotally.llm.staging import staged_job
from repotally.llm.words import (
    Batches,
    Words,
    as_binary,
    from_binary,
    mix_bits,
    factorize_keys,
    lengths_to_offsets,
    split_batches,
)
from repotally.workspace import materialise_with_metrics

ORDER = 3

# These sizes bound per-task memory use.
BLOCK_TOKENS = 500_000
SHARD_TOKENS = 1_000_000

_END_TOKEN = mix_bits(np.zeros(1))[0]

# Each block is a multi-megabyte row, so the Parquet writer must check its buffers after every row.
_WIDE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 16 << 20,
}

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, held_out array<boolean>, lengths array<bigint>,"
    " vocabulary binary, labels binary, tokens bigint, train_tokens bigint"
)
_PACKET_SCHEMA = "block bigint, shard bigint, small binary, large binary"
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


def _build_blocks(batches: Batches, block_tokens: int) -> Iterator[pa.RecordBatch]:
    def encode_block(chunks: list[tuple]) -> pa.RecordBatch:
        doc_ids, *arrays = zip(*chunks)
        held_out, lengths, hashes = map(np.concatenate, arrays)
        hashes = np.append(_END_TOKEN, hashes)
        unique_indices, labels = factorize_keys(hashes)
        return pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(lengths)], pa.concat_arrays(doc_ids)
                ),
                "held_out": [held_out],
                "lengths": [lengths],
                "vocabulary": [hashes[unique_indices].tobytes()],
                "labels": [labels.tobytes()],
                "tokens": [lengths.sum()],
                "train_tokens": [lengths[~held_out].sum()],
            }
        )

    chunks, buffered_tokens = [], 0
    for batch in split_batches(batches, block_tokens):
        words = Words(pc.ascii_lower(batch["text"]))
        hashes = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        chunks.append((batch["doc_id"], held_out, words.counts + 1, hashes))
        buffered_tokens += len(hashes)
        if buffered_tokens >= block_tokens:
            yield encode_block(chunks)
            chunks, buffered_tokens = [], 0
    if chunks:
        yield encode_block(chunks)


def _to_token_stream(block: dict) -> TokenStream:
    return TokenStream(
        np.frombuffer(block["vocabulary"], np.uint64),
        np.frombuffer(block["labels"], np.int32),
        np.array(block["lengths"]),
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each count as one byte, also storing the few counts of 255 or more at full width."""
    overflow_indices = np.flatnonzero(counts >= 255)
    return {
        "small": as_binary(np.minimum(counts, 255).astype(np.uint8), offsets),
        "large": as_binary(
            counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
        ),
    }


def _unpack_counts(packets: pa.Table) -> np.ndarray:
    if not packets:
        return np.zeros(0, np.int64)
    counts = from_binary(packets["small"], np.uint8)[0].astype(np.int64)
    counts[counts == 255] = from_binary(packets["large"], np.int64)[0]
    return counts


def _count_corpus_ngrams(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Return the global training counts of each block's n-grams, per shard and in key order."""

    def build_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            stream = _to_token_stream(block)
            ends, keys = stream.ngrams(order)
            held_out_keys = np.sort(
                keys[np.repeat(block["held_out"], stream.lengths)[ends - 1]]
            )
            keys, counts = np.unique(keys, return_counts=True)
            np.subtract.at(counts, np.searchsorted(keys, held_out_keys), 1)
            shard_ids = ((keys >> np.uint64(32)).astype(np.int64) * num_shards) >> 32
            offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=num_shards))
            yield pa.record_batch(
                {
                    "block": np.full(len(offsets) - 1, block["block"]),
                    "shard": shard_ids[offsets[:-1]],
                    **_pack_counts(counts, offsets),
                    "keys": as_binary(keys, offsets),
                }
            )

    def aggregate_shard(packets: pa.Table) -> pa.Table:
        keys, offsets = from_binary(packets["keys"], np.uint64)
        ngram_ids = factorize_keys(keys)[1]
        totals = np.bincount(ngram_ids, _unpack_counts(packets)).astype(np.int64)
        distinct_counts = np.zeros(len(packets), np.int64)
        distinct_counts[0] = np.count_nonzero(totals)
        routing_keys = {"block": packets["block"], "shard": packets["shard"]}
        return pa.table(
            {
                **routing_keys,
                **_pack_counts(totals[ngram_ids], offsets),
                "distinct": distinct_counts,
            }
        )

    return (
        blocks.mapInArrow(build_requests, f"{_PACKET_SCHEMA}, keys binary")
        .groupBy("shard")
        .applyInArrow(aggregate_shard, f"{_PACKET_SCHEMA}, distinct bigint")
        .withColumn("order", lit(order))
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = ORDER,
    smoothing: Smoothing = Smoothing(),
    *,
    block_tokens: int = BLOCK_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on the ``(doc_id, text)`` rows that are not ``held_out``, then score all rows.

    Tokens are the ASCII-lowercased words plus one end token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
    log10 probabilities of the text: ``base_score`` (unigram model) and ``score`` (n-gram model).

    Null text is treated as empty and has only the end token. A null ``held_out`` is treated as
    false. Every row is counted and scored, including duplicates and rows with a null ID. With no
    training data, every token maps to the unknown token with probability 1. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(held_out, lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    with staged_job(spark, _WIDE_ROW_OPTIONS) as materialise_output:
        blocks = texts.mapInArrow(
            lambda batches: _build_blocks(batches, block_tokens), _BLOCK_SCHEMA
        )
        blocks, corpus_metrics = materialise_with_metrics(
            blocks.withColumn("block", monotonically_increasing_id()),
            tokens=coalesce(F.sum("tokens"), lit(0)),
            train_tokens=F.sum("train_tokens"),
        )
        parallelism = spark.sparkContext.defaultParallelism
        num_shards = max(
            parallelism, math.ceil(corpus_metrics["tokens"] / shard_tokens)
        )
        count_results = [
            materialise_with_metrics(
                _count_corpus_ngrams(blocks, n, num_shards), distinct=F.sum("distinct")
            )
            for n in range(1, order + 1)
        ]
        train_tokens = corpus_metrics["train_tokens"]
        vocab_size = count_results[0][1]["distinct"]

        def score_block(block_row: pa.Table, packets: pa.Table) -> pa.Table:
            (block,) = block_row.to_pylist()
            stream, packets = _to_token_stream(block), packets.sort_by("shard")
            counts = [
                _unpack_counts(packets.filter(pc.field("order") == n + 1))
                for n in range(order)
            ]
            unigram_probs = smoothing.unigram(counts[0], train_tokens, vocab_size)
            automaton = BackoffAutomaton(stream, counts, unigram_probs, smoothing)
            doc_starts = lengths_to_offsets(stream.lengths)[:-1]
            return pa.table(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "held_out": block["held_out"],
                    "n_tokens": stream.lengths,
                    "n_known": np.add.reduceat(
                        np.sign(counts[0])[automaton.unigram_at], doc_starts
                    ),
                    "train_tokens": np.full(len(doc_starts), train_tokens),
                    "base_score": np.add.reduceat(
                        np.log10(unigram_probs)[automaton.unigram_at], doc_starts
                    ),
                    "score": np.add.reduceat(automaton.traverse(), doc_starts),
                }
            )

        packets = reduce(DataFrame.union, [df for df, _ in count_results])
        cogrouped = blocks.groupBy("block").cogroup(packets.groupBy("block"))
        return materialise_output(cogrouped.applyInArrow(score_block, _SCORES_SCHEMA))
