"""Owner rankings, star distributions and similarity analyses for the repository table."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    lit,
    try_divide,
    when,
)

from repotally.functions.text import ascii_lower, is_known
from repotally.operators.joins import skew_safe_join
from repotally.operators.neighbours import nearest_by_cosine
from repotally.operators.ordered import KeyOrder, running_sum
from repotally.operators.set_overlap import OverlapJoin
from repotally.workspace import materialise_with_metrics

MIRROR_RULE = OverlapJoin(min_shared=3, min_overlap=Fraction(1, 2))

# Minimum number of repositories needed for a meaningful owner language profile.
MIN_PROFILE_REPOS = 10


def _stars_per_repository(repositories: DataFrame) -> DataFrame:
    return repositories.groupBy("id", "owner").agg(
        F.max("stargazersCount").alias("stars")
    )


def leaderboard(repositories: DataFrame) -> DataFrame:
    """Rank all owners by total stars, with the cumulative share of stars at each rank.

    Ranks are computed over distinct totals, so large groups of tied owners are ranked as one row.
    """
    owner_totals, metrics = materialise_with_metrics(
        _stars_per_repository(repositories)
        .withColumn("stars", greatest("stars", lit(0)))
        .groupBy("owner")
        .agg(count("*").alias("repos"), F.sum("stars").alias("total_stars")),
        all_stars=F.sum("total_stars"),
    )
    tie_groups = owner_totals.groupBy("total_stars").agg(
        count("*").alias("owners"), F.sum("total_stars").alias("stars")
    )
    running_totals = KeyOrder.probe(
        owner_totals, [], ["total_stars"], metrics["rows"]
    ).scan(
        tie_groups,
        after={
            "owners_ahead": running_sum("owners"),
            "stars_ahead": running_sum("stars"),
        },
    )
    share = try_divide(
        col("stars_ahead") + col("stars"), lit(metrics["all_stars"] or 0)
    )
    ranks = running_totals.select(
        "total_stars",
        (col("owners_ahead") + 1).alias("place"),
        share.alias("cumulative_share"),
    )
    return skew_safe_join(owner_totals, ranks, ["total_stars"])


def star_distribution(repositories: DataFrame) -> DataFrame:
    """Compute the exact median, p90, top repository share and Gini coefficient of stars per owner.

    All four use a cumulative histogram, which avoids collecting values or comparing them pairwise.
    """
    valid_repos = repositories.filter(col("stargazersCount") >= 0)
    star_counts = valid_repos.selectExpr("owner", "stargazersCount AS stars")
    order = KeyOrder.probe(star_counts, ["owner"], ["stars"])
    histogram = order.scan(
        _stars_per_repository(valid_repos)
        .groupBy("owner", "stars")
        .agg(count("*").alias("equal")),
        before={"below": running_sum("equal")},
        after={"above": running_sum("equal")},
    )
    n_below = col("below")
    n_equal = col("equal")
    n_above = col("above")
    stars = col("stars").cast("double")

    def quantile(probability: float) -> Column:
        position = probability * (n_below + n_equal + n_above - 1)
        lower = F.max(when(n_below <= floor(position), stars))
        upper = F.max(when(n_below <= ceil(position), stars))
        return lower + (upper - lower) * F.max(position - floor(position))

    repo_count = F.sum(n_equal)
    total_stars = F.sum(stars * n_equal)
    # Each star count is added once per smaller value and subtracted once per larger value.
    pairwise_diff_sum = F.sum(stars * n_equal * (n_below - n_above))
    return histogram.groupBy("owner").agg(
        repo_count.alias("repos"),
        quantile(0.5).alias("median_stars"),
        quantile(0.9).alias("p90_stars"),
        try_divide(F.max(stars), total_stars).alias("top_share"),
        try_divide(pairwise_diff_sum, repo_count * total_stars).alias("gini"),
    )


def find_mirrors(
    repositories: DataFrame, overlap_join: OverlapJoin = MIRROR_RULE
) -> DataFrame:
    """Find all owner pairs whose repository names largely overlap, ignoring ASCII case."""
    repo_names = repositories.filter(is_known("owner") & is_known("name")).select(
        col("owner").alias("item"), ascii_lower("name").alias("token")
    )
    return overlap_join.pairs(repo_names).toDF(
        "owner_a", "owner_b", "names_a", "names_b", "shared_names", "overlap"
    )


def language_peers(repositories: DataFrame, peers: int = 5) -> DataFrame:
    """Find each owner's approximate nearest neighbours by cosine similarity of language profiles.

    Owners need at least ``MIN_PROFILE_REPOS`` repositories with a known language.
    """
    profiles = (
        repositories.filter(is_known("owner") & is_known("language"))
        .groupBy(col("owner").alias("item"), col("language").alias("dimension"))
        .agg(count_distinct("id").alias("weight"))
    )
    return nearest_by_cosine(profiles, peers, MIN_PROFILE_REPOS).withColumnRenamed(
        "item", "owner"
    )
