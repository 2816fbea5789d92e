"""Sketch and model queries. Their results are estimates, so they have no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from repotally.analytics import owners, sketches
from repotally.models.dormancy import dormancy_probabilities
from repotally.models.forks import fit_per_language
from repotally.models.inflation import detect_star_inflation
from repotally.models.languages import predict_languages
from repotally.models.profiles import cluster_repositories
from repotally.models.stars import forecast_gains
from repotally.operators.key_filter import store_key_filter
from repotally.schemas import REPOSITORY_KEY
from repotally.sinks.tables import replace_table
from repotally.sources import datasets
from repotally.workspace import Workspace

# Model features use only snapshots before CUTOFF. Stars are forecast up to HORIZON_END.
CUTOFF = "2024-04-01"
HORIZON_END = "2024-07-01"


def approx_rolling_distinct_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct repositories per language over a rolling 28-day window.

    Uses stored daily sketches, which can be merged over any date range with about 1% error.
    """
    daily_sketches = sketches.daily_id_sketches(datasets.snapshots(spark, data_dir))
    stored = replace_table(
        daily_sketches, Workspace(spark, "sketches").table("daily_id_sketches")
    )
    return sketches.rolling_distinct_repos(stored)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper percentiles of stars, forks, open issues and size per language.

    Each estimate is an observed value, and ``n`` is exact.
    """
    return sketches.metric_quantiles(datasets.stored_repos(spark, data_dir))


def approx_frequent_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent words in repository names using bounded memory.

    Every word that makes up at least 0.5% of all occurrences is reported with its exact count.
    """
    return sketches.frequent_name_words(datasets.stored_repos(spark, data_dir))


def approx_stored_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the archive's (id, owner) pairs against a stored Bloom filter of the table's keys.

    If ``maybe_stored`` is false, the key is definitely new and the table lookup can be skipped.
    """
    table = Workspace(spark, "sketches").table("stored_key_filter")
    key_filter = store_key_filter(
        datasets.stored_repos(spark, data_dir), REPOSITORY_KEY, table
    )
    return sketches.check_key_membership(
        datasets.snapshots(spark, data_dir), key_filter
    )


def approx_similar_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each owner's five approximate nearest neighbours by language distribution.

    Excludes owners with fewer than ten repositories. ``similarity`` is the exact cosine similarity.
    """
    return owners.language_peers(datasets.stored_repos(spark, data_dir))


def predict_missing_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stored repository's language from its name and owner.

    Rows in the ``fill`` split have no language label; the ``test`` split is for model evaluation.
    """
    return predict_languages(datasets.stored_repos(spark, data_dir))


def fit_fork_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of forks on stars, open issues and size for each language.

    All counts are log-transformed, so the coefficients are elasticities.
    """
    return fit_per_language(datasets.stored_repos(spark, data_dir))


def predict_dormancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each repository's probability of receiving no further pushes.

    The crawler can poll likely dormant repositories less often. The ``test`` split is held out
    from training.
    """
    return dormancy_probabilities(datasets.snapshots(spark, data_dir), CUTOFF)


def forecast_star_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each repository's star gain.

    The ``test`` split is held out from training; ``score`` rows have no observed gain as a label.
    """
    return forecast_gains(datasets.snapshots(spark, data_dir), CUTOFF, HORIZON_END)


def cluster_repo_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored repositories into five clusters by stars, forks, open issues and size.

    Repositories with a null or negative count are excluded. Cluster labels are unordered.
    """
    return cluster_repositories(datasets.stored_repos(spark, data_dir))


def detect_inflated_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect repositories with anomalous star gains relative to their forks, issues and pushes.

    These stars may have been bought and would distort the reports. A higher ``score`` is more
    suspicious.
    """
    return detect_star_inflation(datasets.snapshots(spark, data_dir))
