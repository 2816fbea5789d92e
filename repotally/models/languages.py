"""Predict a repository's language from its name and owner."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    ln,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    when,
    zip_with,
)

from repotally.functions.text import ascii_words, is_known
from repotally.models.splits import assign_split
from repotally.operators.joins import skew_safe_join
from repotally.workspace import materialise_with_metrics

# Pseudo-counts, in repositories, that smooth each feature towards the language prior. Most words
# are uninformative, so a word needs more evidence than an owner does.
OWNER_SMOOTHING = 10.0
WORD_SMOOTHING = 60.0

# Log weights are summed as fixed-point integers, so summation order cannot affect tie-breaking.
_WEIGHT_SCALE = 1_000_000

# Weights for a block of this many languages are packed into one row and summed element-wise.
LANGUAGES_PER_BLOCK = 32

# Approximate maximum number of (repository, block) groups aggregated per task.
TALLIES_PER_TASK = 250_000


def _extract_features(df: DataFrame) -> DataFrame:
    """Explode rows into features (``clue``): each distinct name token, and ``@`` plus the owner."""
    features = array_append(
        array_distinct(ascii_words("name")), concat(lit("@"), "owner")
    )
    return df.withColumn("clue", explode(features))


def _compute_language_priors(train: DataFrame, train_count: int) -> DataFrame:
    """Compute each language's ``share`` and ``log_prior``, and assign its ``block`` and ``slot``.

    Languages are ordered by frequency, so most features span few blocks even with a long tail.
    """
    return (
        train.groupBy("language")
        .agg((count("*") / train_count).alias("share"))
        .orderBy(desc("share"), "language")
        .withColumn("number", monotonically_increasing_id())
        .select(
            "language",
            "share",
            _scaled_log(col("share")).alias("log_prior"),
            expr(f"number div {LANGUAGES_PER_BLOCK}").alias("block"),
            (col("number") % LANGUAGES_PER_BLOCK).cast("int").alias("slot"),
        )
    )


def _collect_by_slot(
    df: DataFrame, keys: list[str], value: Column, output_col: str
) -> DataFrame:
    """Group by ``keys`` and collect ``value`` into a slot-indexed array; empty slots are null."""
    entries = map_from_entries(collect_list(struct("slot", value)))
    slots = array(*[col(output_col)[slot] for slot in range(LANGUAGES_PER_BLOCK)])
    return (
        df.groupBy(*keys).agg(entries.alias(output_col)).withColumn(output_col, slots)
    )


def _compute_feature_weights(train: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute weights (``votes``) per feature and block for each language it co-occurs with.

    A weight is the log-likelihood ratio against a language never seen with the feature. Only these
    relative scores affect the prediction, so unseen languages need no weight.
    """
    smoothing = when(col("clue").startswith("@"), OWNER_SMOOTHING).otherwise(
        WORD_SMOOTHING
    )
    weight = _scaled_log(1 + col("count") / (smoothing * col("share"))).cast("int")
    counts = _extract_features(train).groupBy("clue", "language").count()
    return _collect_by_slot(
        skew_safe_join(counts, priors, ["language"]), ["clue", "block"], weight, "votes"
    )


def _select_best_languages(
    weights: DataFrame, priors: DataFrame, num_partitions: int
) -> DataFrame:
    """Select the ``best`` score and language per owner and name, among languages with a weight."""

    def score_candidate(total: Column, candidate: Column) -> Column:
        score = candidate["log_prior"] + total
        return struct(score.alias("score"), candidate["language"].alias("language"))

    totals = array(*[F.sum(col("votes")[slot]) for slot in range(LANGUAGES_PER_BLOCK)])
    # Both aggregations reuse this shuffle. Set the partition count explicitly: the weights compress
    # so well that sizing partitions by shuffle bytes would give each task far too many rows.
    block_totals = (
        weights.repartition(num_partitions, "owner", "name")
        .groupBy("owner", "name", "block")
        .agg(totals.alias("totals"))
    )
    candidates = _collect_by_slot(
        priors, ["block"], struct("log_prior", "language"), "candidates"
    )
    best = array_max(zip_with("totals", "candidates", score_candidate))
    return (
        skew_safe_join(block_totals, candidates, ["block"])
        .select("owner", "name", best.alias("best"))
        .groupBy("owner", "name")
        .agg(F.max("best").alias("best"))
    )


def _scaled_log(ratio: Column) -> Column:
    return (ln(ratio) * _WEIGHT_SCALE).cast("bigint")


def predict_languages(repositories: DataFrame) -> DataFrame:
    """Return each distinct repository row with its ``split`` and ``predicted`` language.

    The model is naive Bayes over name tokens and the owner. It is stored as a table and applied
    with a join, so it scales to one feature per owner. It is fitted on the ``train`` split only.
    """
    is_train = col("split") == "train"
    examples, counts = materialise_with_metrics(
        repositories.select("id", "owner", "name", "language")
        .distinct()
        .withColumn("split", assign_split(is_known("language"), "fill")),
        train=count_if(is_train),
    )
    if not counts["train"]:
        return examples.withColumn("predicted", lit(None).cast("string"))

    train = examples.filter(is_train)
    priors, prior_metrics = materialise_with_metrics(
        _compute_language_priors(train, counts["train"]),
        blocks=count_if(col("slot") == 0),
    )
    # A language with no weight for any of a row's features can only win if it has the top prior.
    top_prior = priors.agg(F.max(struct(col("log_prior").alias("score"), "language")))

    features = _extract_features(examples.select("owner", "name").distinct())
    weights = skew_safe_join(
        features, _compute_feature_weights(train, priors), ["clue"]
    )
    num_partitions = math.ceil(
        counts["rows"] * prior_metrics["blocks"] / TALLIES_PER_TASK
    )
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    predictions = _select_best_languages(
        weights, priors, max(num_partitions, parallelism)
    )
    predicted = greatest("best", top_prior.scalar())["language"].alias("predicted")
    return skew_safe_join(examples, predictions, ["owner", "name"], "left").select(
        *examples.columns, predicted
    )
