"""Detect star gains that are not explained by other repository activity.

Organic growth also increases forks and open issues, and often follows a push. Each pair of
consecutive snapshots is scored, as is the full history, to catch many small gains that accumulate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from repotally.functions.times import days_between, parse_timestamp
from repotally.operators.dedup import last_per_key
from repotally.operators.sightings import RECENCY_ORDER, pair_consecutive_snapshots
from repotally.workspace import materialise

# A normal gain is this many stars, plus this fraction of the previous star count per day.
BASELINE_STAR_GAIN = 50
BASELINE_DAILY_GROWTH = 0.002

# Prior per-star rates for the metrics that corroborate a gain. Each prior is weighted as
# PRIOR_REPOSITORIES repositories when blended with those having at least RATE_SMOOTHING_STARS stars.
PRIOR_RATES = {"forks": 1 / 7, "open_issues": 1 / 15}
PRIOR_REPOSITORIES = 20
RATE_SMOOTHING_STARS = 100

# A metric fully explains a star gain if it grows by this fraction of its expected gain.
CORROBORATION_RATIO = 1 / 3

# Weight of each signal in the suspicion factor for an unexplained gain. The weights sum to 1.
SIGNAL_WEIGHTS = {"gain": 0.15, "forks": 0.5, "open_issues": 0.2, "no_push": 0.15}
MIN_SCORE = 0.9

_FIELDS = ("org", "stars", *PRIOR_RATES, "pushed_at")


def _get_first_and_last_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each id, with its earliest snapshot as ``previous``."""
    snapshot = struct(*RECENCY_ORDER, *_FIELDS)
    endpoints = snapshots.groupBy("id").agg(
        F.min(snapshot).alias("first"), F.max(snapshot).alias("last")
    )
    previous = col("first").dropFields("snapshot_id").alias("previous")
    return endpoints.select("id", "last.*", previous).drop("snapshot_id")


def _estimate_baseline_rates(histories: DataFrame) -> dict[str, float]:
    """Estimate each metric's median per-star rate across repositories, smoothed with its prior."""
    rates = {name: col(name) / col("stars") for name in PRIOR_RATES}
    rate_stats = histories.filter(col("stars") >= RATE_SMOOTHING_STARS).agg(
        *[
            struct(F.count(rate), percentile_approx(rate, 0.5))
            for rate in rates.values()
        ]
    )
    return {
        name: (count * (median or 0) + PRIOR_REPOSITORIES * prior)
        / (count + PRIOR_REPOSITORIES)
        for (name, prior), (count, median) in zip(
            PRIOR_RATES.items(), rate_stats.first()
        )
    }


def _gain(field: str) -> Column:
    return col(field) - col(f"previous.{field}")


def _expected_gain(metric: str, baseline_rate: float) -> Column:
    """Estimate the gain in ``metric`` implied by the star gain.

    The repository's own rate gets at most half the weight, so past inflation cannot mask new gains.
    """
    previous_stars = col("previous.stars")
    previous_count = col(f"previous.{metric}")
    repo_rate = (previous_count + RATE_SMOOTHING_STARS * baseline_rate) / (
        previous_stars + RATE_SMOOTHING_STARS
    )
    return _gain("stars") * (repo_rate + baseline_rate) / 2


def _inflation_score(baseline_rates: dict[str, float], was_pushed: Column) -> Column:
    suspicion = SIGNAL_WEIGHTS["gain"] + when(was_pushed, 0).otherwise(
        SIGNAL_WEIGHTS["no_push"]
    )
    explained_ratio = lit(0.0)
    for metric, rate in baseline_rates.items():
        expected = _expected_gain(metric, rate)
        observed = when(_gain(metric) < 0, 0).otherwise(_gain(metric))
        # A count fluctuates by about its square root, which is not evidence for or against a gain.
        noise = sqrt(col(f"previous.{metric}") + 1)
        explained_ratio = greatest(
            explained_ratio,
            try_divide((observed - noise) / CORROBORATION_RATIO, expected),
        )
        shortfall = 1 - try_divide(observed / CORROBORATION_RATIO + noise, expected)
        suspicion += SIGNAL_WEIGHTS[metric] * greatest(shortfall, lit(0.0))

    days = days_between("previous.seen_at", "seen_at")
    baseline_gain = BASELINE_STAR_GAIN + BASELINE_DAILY_GROWTH * days * col(
        "previous.stars"
    )
    unexplained_gain = _gain("stars") * greatest(1 - explained_ratio, lit(0.0))
    return suspicion * log1p(unexplained_gain / baseline_gain)


def detect_star_inflation(snapshots: DataFrame) -> DataFrame:
    """Return each flagged repository's top-scoring flagged step, or its full history if none.

    An interval (``stretch``) is a step between consecutive snapshots or the full history. It scores
    ln(1 + unexplained gain / baseline gain), times a suspicion factor that increases when forks and
    issues grow less than expected or there was no push. Null and negative counts are treated as
    missing. ``score`` is the id's maximum over both interval types, and ``suspect_jumps`` is its
    number of flagged steps.
    """
    count_columns = {
        "stars": "stargazers_count",
        **{name: name for name in PRIOR_RATES},
    }
    valid_snapshots = snapshots.filter(
        "id IS NOT NULL AND stargazers_count >= 0"
    ).withColumns(
        {
            name: expr(f"if({field} >= 0, bigint({field}), NULL)")
            for name, field in count_columns.items()
        }
    )
    histories = materialise(_get_first_and_last_snapshots(valid_snapshots))
    baseline_rates = _estimate_baseline_rates(histories)
    steps = pair_consecutive_snapshots(valid_snapshots, *_FIELDS).withColumn(
        "stretch", lit("step")
    )
    was_pushed = (
        parse_timestamp("pushed_at") > parse_timestamp("previous.pushed_at")
    ).eqNullSafe(True)
    flagged_intervals = (
        steps.unionByName(histories.withColumn("stretch", lit("history")))
        .filter(_gain("stars") >= BASELINE_STAR_GAIN)
        .select(
            "id",
            "org",
            "stretch",
            col("previous.seen_at").alias("previous_seen_at"),
            "seen_at",
            "stars",
            _gain("stars").alias("star_gain"),
            _gain("forks").alias("fork_gain"),
            _expected_gain("forks", baseline_rates["forks"]).alias(
                "expected_fork_gain"
            ),
            _gain("open_issues").alias("issue_gain"),
            was_pushed.alias("pushed"),
            _inflation_score(baseline_rates, was_pushed).alias("stretch_score"),
        )
        .filter(col("stretch_score") >= MIN_SCORE)
    )
    is_step = col("stretch") == "step"
    return last_per_key(
        flagged_intervals.withColumn("is_step", is_step),
        ["id"],
        ["is_step", "stretch_score", "seen_at"],
        score=F.max("stretch_score"),
        suspect_jumps=count_if(is_step),
    ).drop("is_step")
