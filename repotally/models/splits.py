"""Train/test splitting and feature helpers shared by the prediction models."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, log1p, struct, when

from repotally.functions.times import utc_midnight
from repotally.operators.sightings import RECENCY_ORDER

# Ids divisible by this value form the test set. All rows still get a prediction.
TEST_DIVISOR = 5


def assign_split(has_label: Column, unlabelled_split: str) -> Column:
    """Assign labelled rows to ``train`` or ``test`` by id, and the rest to ``unlabelled_split``."""
    is_test = col("id") % TEST_DIVISOR == 0
    return when(~has_label, unlabelled_split).when(is_test, "test").otherwise("train")


def get_snapshots_around_cutoff(
    snapshots: DataFrame, cutoff: str, *columns: str
) -> DataFrame:
    """Return one row per id seen before the ``cutoff`` date, with three of its snapshots.

    ``earliest`` and ``base`` are the first and last snapshots before the cutoff, and the only ones
    a model may use as input. ``outcome`` is the latest snapshot on or after the cutoff. Ids without
    an outcome have their ``split`` set to ``score``.
    """
    snapshot = struct(*RECENCY_ORDER, *columns)
    is_before_cutoff = col("seen_at") < utc_midnight(cutoff)
    return (
        snapshots.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.min(when(is_before_cutoff, snapshot)).alias("earliest"),
            F.max(when(is_before_cutoff, snapshot)).alias("base"),
            F.max(when(~is_before_cutoff, snapshot)).alias("outcome"),
        )
        .filter(isnotnull("base"))
        .withColumn("split", assign_split(isnotnull("outcome"), "score"))
    )


def clipped_log1p(value: Column | str) -> Column:
    """Return ln(1 + value) as a model feature, treating null and negative values as 0."""
    return log1p(greatest(value, lit(0)))


def linear_score(
    features_col: str, coefficients: Iterable[float], intercept: float
) -> Column:
    """Apply a fitted linear model to an array column as a native Spark expression."""
    terms = (
        col(features_col)[i] * float(weight) for i, weight in enumerate(coefficients)
    )
    return sum(terms, lit(intercept))
