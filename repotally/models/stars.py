"""Star gain forecasting."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from repotally.functions.times import days_between, parse_timestamp, utc_midnight
from repotally.models.splits import (
    get_snapshots_around_cutoff,
    linear_score,
    clipped_log1p,
)
from repotally.workspace import materialise_with_metrics

# Cap forecasts at 2**31, since star counts are 32-bit integers.
_MAX_LOG_GAIN = math.log(2**31)


def _forecast_features(horizon_end: str) -> Column:
    horizon_days = days_between(
        "base.seen_at", coalesce("outcome.seen_at", utc_midnight(horizon_end))
    )
    observed_days = days_between("earliest.seen_at", "base.seen_at")
    age_days = days_between(parse_timestamp("base.created_at"), "base.seen_at")
    stars = col("base.stargazers_count")
    recent_rate = (stars - col("earliest.stargazers_count")) / (observed_days + 1)
    lifetime_rate = stars / (F.abs(coalesce(age_days, lit(1500))) + 30)
    return array(
        clipped_log1p(recent_rate * horizon_days),
        observed_days / (observed_days + 14),
        clipped_log1p(lifetime_rate * horizon_days),
        clipped_log1p(stars),
        clipped_log1p(horizon_days),
        clipped_log1p(days_between(parse_timestamp("base.pushed_at"), "base.seen_at")),
    )


def forecast_gains(snapshots: DataFrame, cutoff: str, horizon_end: str) -> DataFrame:
    """Forecast each id's star gain (``predicted_gain``) from its last snapshot before ``cutoff``.

    The horizon ends at the id's latest subsequent snapshot, or at ``horizon_end`` if there is none.
    The model regresses ln(1 + gain) on the recent and lifetime growth rates, extrapolated over
    that horizon.
    """
    valid_df = snapshots.filter(col("stargazers_count") >= 0)
    star_delta = col("outcome.stargazers_count").cast("bigint") - col(
        "base.stargazers_count"
    )
    is_train = col("split") == "train"
    examples, metrics = materialise_with_metrics(
        get_snapshots_around_cutoff(
            valid_df, cutoff, "stargazers_count", "created_at", "pushed_at"
        ).select(
            "id",
            "split",
            col("base.stargazers_count").alias("base_stars"),
            when(star_delta < 0, 0).otherwise(star_delta).alias("gain"),
            _forecast_features(horizon_end).alias("inputs"),
        ),
        least=F.min(when(is_train, col("gain"))),
        most=F.max(when(is_train, col("gain"))),
    )
    if metrics["least"] == metrics["most"]:
        prediction = lit(float(metrics["most"] or 0))
    else:
        train_df = examples.filter(is_train).select(
            array_to_vector("inputs").alias("features"), log1p("gain").alias("label")
        )
        model = LinearRegression(solver="normal", regParam=1e-3).fit(train_df)
        log_gain = linear_score("inputs", model.coefficients.toArray(), model.intercept)
        prediction = expm1(least(greatest(log_gain, lit(0.0)), lit(_MAX_LOG_GAIN)))
    return examples.select(
        "id", "split", "base_stars", "gain", prediction.alias("predicted_gain")
    )
