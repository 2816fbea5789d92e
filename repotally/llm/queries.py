"""Predefined corpus queries, each applying one operator to a full table in a dataset directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, transform

from repotally.llm import datasets, warc
from repotally.llm.chat import format_chats, turns_to_events
from repotally.llm.decontamination import flag_contaminated
from repotally.llm.lm_scoring import score_documents
from repotally.llm.near_dedup import near_duplicate_groups
from repotally.llm.packing import CAPACITY, pack_pieces
from repotally.llm.quality_rules import evaluate_documents
from repotally.llm.secrets import STRONG_PATTERNS, find_secrets
from repotally.llm.substring_dedup import remove_repeated_passages
from repotally.llm.tokenizing import tokenize_and_split
from repotally.llm.url_filters import ALLOW, BLOCK, apply_url_rules, build_rule_table
from repotally.workspace import Workspace

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1

# Default allowlist and blocklist rules, each given as a host and path prefix.
URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces, adding an ``ids_crc32`` checksum for loaders to verify.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(docs, tokenizer_file, END_ID, CAPACITY)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining-text digest."""
    return remove_repeated_passages(datasets.read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the amount of overlap."""
    return flag_contaminated(
        datasets.read_documents(spark, data_dir),
        datasets.read_benchmark(spark, data_dir),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 90% of the documents."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    return score_documents(datasets.read_documents(spark, data_dir), held_out)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is retained."""
    return near_duplicate_groups(datasets.read_documents(spark, data_dir))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then list the records read back."""
    archive_dir = Workspace(spark, "archives").root
    warc.write_archives(
        warc.chunk_pages(datasets.read_pages(spark, data_dir)), archive_dir
    )
    return warc.list_records(warc.read_archives(spark, archive_dir)).drop(
        "url", "archive"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into 4,096-token sequences and return each piece's position."""
    return pack_pieces(
        training_pieces(datasets.read_documents(spark, data_dir)).drop("ids")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", labels)

    strong_kinds = [kind.name for kind in STRONG_PATTERNS]
    return find_secrets(
        datasets.read_documents(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *[
            size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in strong_kinds
        ],
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after line-first cleaning."""
    return evaluate_documents(datasets.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_chars",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, either by a rule or as an alias of a blocked URL."""
    verdicts = apply_url_rules(
        datasets.read_pages(spark, data_dir), build_rule_table(spark, URL_RULES)
    )
    return verdicts.drop("url")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with its loss mask spans."""
    return format_chats(turns_to_events(datasets.read_conversations(spark, data_dir)))


QUERIES = (
    quality_review,
    near_duplicates,
    repeated_passages,
    benchmark_leaks,
    secret_scan,
    language_model_scores,
    url_verdicts,
    archive_pages,
    formatted_chats,
    packed_sequences,
)
