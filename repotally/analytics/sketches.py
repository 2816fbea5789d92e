"""Approximate analytics using bounded-size data sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    struct,
)

from repotally.functions.text import ascii_words
from repotally.functions.times import utc_date
from repotally.operators.cleaning import fill_defaults, has_required_fields, with_owner
from repotally.operators.key_filter import probe_key_filter
from repotally.schemas import MEASURES, REPOSITORY_KEY, UNKNOWN

# 2^13 HyperLogLog registers: about 4 kB per sketch and a standard error of 1.2%.
SKETCH_BITS = 13

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000


def daily_id_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of ids per UTC ``day`` and ``language``."""
    return (
        fill_defaults(snapshots.filter("id IS NOT NULL"))
        .groupBy(utc_date("seen_at").alias("day"), "language")
        .agg(hll_sketch_agg("id", SKETCH_BITS).alias("sketch"))
    )


def distinct_repos_between(
    sketches: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Estimate the distinct id count per language over an inclusive date range."""
    in_range = sketches.filter(col("day").between(start_date, end_date))
    return in_range.groupBy("language").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("repos")
    )


def rolling_distinct_repos(sketches: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct ids per language over a rolling window ending on each sketch's day."""
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("day", "age").alias("day"), "language")
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("repos"),
            F.min("age").alias("youngest"),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def metric_quantiles(repositories: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each metric per language."""
    metrics = [col(column).alias(metric) for metric, column in MEASURES.items()]
    return (
        repositories.unpivot("language", metrics, "metric", "value")
        .filter("value IS NOT NULL")
        .groupBy("language", "metric")
        .agg(
            count("*").alias("n"),
            percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
        )
        .selectExpr(
            "language", "metric", "n", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def frequent_name_words(
    repositories: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Find words in repository names with a relative frequency of at least ``1 / inverse_support``.

    A Misra-Gries pass with ``2 * inverse_support`` counters finds a superset of the frequent words.
    A second pass counts only those candidates, so the full vocabulary is never shuffled.
    """
    named_repos = repositories.filter(col("name") != UNKNOWN)
    words = named_repos.select(explode(ascii_words("name")).alias("word"))
    candidates = words.freqItems(["word"], support=0.5 / inverse_support)
    candidates = candidates.select(explode("word_freqItems").alias("candidate"))
    word_counts = (
        words.join(broadcast(candidates), col("word") == col("candidate"), "left")
        .groupBy(col("candidate").alias("word"))
        .agg(count("*").alias("occurrences"))
    )
    return (
        word_counts.agg(
            collect_list(struct("word", "occurrences")).alias("counts"),
            F.sum("occurrences").alias("total_words"),
        )
        .select(inline("counts"), "total_words")
        .filter(
            isnotnull("word")
            & (col("occurrences") * inverse_support >= col("total_words"))
        )
    )


def check_key_membership(snapshots: DataFrame, key_filter: DataFrame) -> DataFrame:
    """Probe the key filter to flag which distinct (id, owner) keys in the archive may be stored."""
    keys = fill_defaults(with_owner(snapshots.filter(has_required_fields()))).select(
        *REPOSITORY_KEY
    )
    return probe_key_filter(keys.distinct(), REPOSITORY_KEY, key_filter)
