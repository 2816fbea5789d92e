"""Predict which repositories will get no further pushes, so that they can be polled less often."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit, when

from repotally.functions.times import days_between, parse_timestamp, utc_midnight
from repotally.models.splits import (
    get_snapshots_around_cutoff,
    linear_score,
    clipped_log1p,
)
from repotally.workspace import materialise_with_metrics


def _build_features(cutoff: str) -> Column:
    was_pushed = col("base.pushed") > col("earliest.pushed")
    observed_days = days_between("earliest.seen_at", "base.seen_at")
    return array(
        # A push timestamp far in the future signals inactivity just like one far in the past.
        clipped_log1p(F.abs(days_between("base.pushed", "base.seen_at"))),
        was_pushed.cast("double"),
        clipped_log1p(when(~was_pushed, observed_days)),
        clipped_log1p(days_between("base.seen_at", utc_midnight(cutoff))),
        clipped_log1p("base.stargazers_count"),
        clipped_log1p("base.open_issues"),
    )


def dormancy_probabilities(snapshots: DataFrame, cutoff: str) -> DataFrame:
    """Predict each id's ``probability`` of no push after its last snapshot before ``cutoff``.

    Fits a logistic regression on idle time, push activity during the observation period, and
    popularity. ``dormant`` is the ground-truth label, where the archive provides one.
    """
    parsed_snapshots = snapshots.withColumn(
        "pushed", parse_timestamp("pushed_at")
    ).filter("pushed IS NOT NULL")
    is_train = col("split") == "train"
    examples, counts = materialise_with_metrics(
        get_snapshots_around_cutoff(
            parsed_snapshots, cutoff, "pushed", "stargazers_count", "open_issues"
        ).select(
            "id",
            "split",
            (col("outcome.pushed") <= col("base.pushed")).alias("dormant"),
            _build_features(cutoff).alias("inputs"),
        ),
        train=count_if(is_train),
        dormant=count_if(is_train & col("dormant")),
    )
    if 0 < counts["dormant"] < counts["train"]:
        train = examples.filter(is_train).select(
            array_to_vector("inputs").alias("features"),
            col("dormant").cast("int").alias("label"),
        )
        model = LogisticRegression(regParam=1e-4, tol=1e-4, maxIter=30).fit(train)
        log_odds = linear_score("inputs", model.coefficients.toArray(), model.intercept)
        probability = 1 / (1 + exp(-log_odds))
    else:
        # With fewer than two classes in the training set, fall back to the smoothed base rate.
        probability = lit((counts["dormant"] + 1) / (counts["train"] + 2))
    return examples.select("id", "split", "dormant", probability.alias("probability"))
