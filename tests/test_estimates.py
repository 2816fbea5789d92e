"""Test sketches against exact results, and models against held-out rows or brute force."""

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from repotally.analytics.sketches import daily_id_sketches, distinct_repos_between
from repotally.models.dormancy import dormancy_probabilities
from repotally.models.forks import fit_per_language
from repotally.models.inflation import detect_star_inflation
from repotally.models.languages import predict_languages
from repotally.models.profiles import cluster_repositories
from repotally.models.stars import forecast_gains
from repotally.plans import estimates
from repotally.plans import sql_parts as sql
from repotally.plans.catalogue import get_all_queries
from repotally.schemas import REPOSITORY_SCHEMA, SNAPSHOT_SCHEMA
from repotally.sources import datasets
from tests.support import (
    at,
    make_df,
    collect_sorted_rows,
    make_snapshot,
    sql_rows,
    make_stored_row,
)

ESTIMATE_QUERIES = [
    query
    for query in get_all_queries().values()
    if query.__module__ == estimates.__name__
]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", ESTIMATE_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []


def test_rolling_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """
        WITH seen AS (
            SELECT DISTINCT seen_at::DATE AS day, coalesce(language, 'unknown') AS language, id
            FROM repo_snapshots WHERE id IS NOT NULL)
        SELECT days.day, language, count(DISTINCT id)
        FROM (SELECT DISTINCT day, language FROM seen) days JOIN seen USING (language)
        WHERE days.day - seen.day BETWEEN 0 AND 27 GROUP BY ALL
        """,
    )
    estimated = collect_sorted_rows(
        estimates.approx_rolling_distinct_repos(spark, data_dir)
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], 0.05, abs=2
    )


def test_daily_sketches_merge_over_date_range(spark):
    day_id_pairs = [(0, 1), (1, 2), (1, 3), (2, 3), (2, None), (3, 4), (4, 5)]
    snapshots = [
        make_snapshot(n, repo_id, at(days=day))
        for n, (day, repo_id) in enumerate(day_id_pairs)
    ]
    sketches_df = daily_id_sketches(make_df(spark, snapshots, SNAPSHOT_SCHEMA))
    assert collect_sorted_rows(
        distinct_repos_between(sketches_df, "2024-07-02", "2024-07-04")
    ) == [("Gorm", 3)]


def test_quantiles_are_input_values_within_rank_error(spark, data_dir):
    groups = sql_rows(
        data_dir,
        """
        SELECT language, name, list(value ORDER BY value)
        FROM (UNPIVOT (SELECT language, stargazerscount AS stars, forks, openissues AS open_issues,
            size FROM stored_repos) ON stars, forks, open_issues, size)
        GROUP BY ALL
        """,
    )
    estimated = collect_sorted_rows(estimates.approx_metric_quantiles(spark, data_dir))
    for (*expected_key, values), (*key, n, p50, p90, p99) in zip(
        groups, estimated, strict=True
    ):
        assert (key, n) == (expected_key, len(values))
        for quantile, value in ((0.5, p50), (0.9, p90), (0.99, p99)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.002 * n + 1) <= quantile * n <= max_rank + (0.002 * n + 1)
            )


def test_frequent_words_are_exactly_those_meeting_threshold(spark, data_dir):
    names = sql_rows(data_dir, "SELECT name FROM stored_repos WHERE name <> 'unknown'")
    word_counts = Counter(
        word.lower() for (name,) in names for word in re.findall("[A-Za-z0-9]+", name)
    )
    total = word_counts.total()
    assert collect_sorted_rows(
        estimates.approx_frequent_name_words(spark, data_dir)
    ) == sorted(
        (word, count, total)
        for word, count in word_counts.items()
        if count * 200 >= total
    )


def test_key_filter_has_no_false_negatives(spark, data_dir):
    valid_snapshots_sql = (
        "(FROM repo_snapshots WHERE id IS NOT NULL AND html_url IS NOT NULL)"
    )
    candidate_keys = sql_rows(
        data_dir,
        f"SELECT DISTINCT id, owner FROM {sql.table_rows_sql(valid_snapshots_sql)}",
    )
    stored_keys = set(sql_rows(data_dir, "SELECT id, owner FROM stored_repos"))
    filter_results = collect_sorted_rows(
        estimates.approx_stored_key_filter(spark, data_dir)
    )

    assert [row[:2] for row in filter_results] == candidate_keys
    assert all(row[2] for row in filter_results if row[:2] in stored_keys)
    false_positive_flags = [
        row[2] for row in filter_results if row[:2] not in stored_keys
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_similar_owners_match_exact_nearest_neighbors_on_small_input(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """
        WITH profiles AS (
            SELECT owner, language, count(DISTINCT id) AS n FROM stored_repos
            WHERE owner NOT IN ('', 'unknown') AND language NOT IN ('', 'unknown') GROUP BY ALL),
        units AS (
            SELECT owner, language, n / sqrt(sum(n * n) OVER (PARTITION BY owner)) AS weight
            FROM profiles QUALIFY sum(n) OVER (PARTITION BY owner) >= 10)
        SELECT a.owner, b.owner, sum(if(a.language = b.language, a.weight * b.weight, 0))
        FROM units a JOIN units b ON a.owner <> b.owner GROUP BY ALL
        """,
    )
    cosines = defaultdict(dict)
    for owner, neighbor, cosine in exact:
        cosines[owner][neighbor] = cosine
    neighbors = collect_sorted_rows(estimates.approx_similar_owners(spark, data_dir))

    assert (
        len(neighbors)
        == sum(min(5, len(candidates)) for candidates in cosines.values())
        > 0
    )
    for owner, rank, neighbor, similarity in neighbors:
        assert similarity == pytest.approx(cosines[owner][neighbor])
        assert similarity == pytest.approx(sorted(cosines[owner].values())[-rank])


def test_language_model_beats_majority_class_baseline_on_held_out_rows(
    spark, sample_dir
):
    predictions = estimates.predict_missing_language(spark, sample_dir).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    baseline = (test.language == train.language.mode()[0]).mean()
    assert (test.predicted == test.language).mean() >= baseline + 0.15


def test_language_model_predicts_every_row_without_label_leakage(spark, data_dir):
    repos_df = datasets.stored_repos(spark, data_dir)
    predictions = predict_languages(repos_df).toPandas()
    assert (
        len(predictions)
        == repos_df.select("id", "owner", "name", "language").distinct().count()
    )
    assert set(predictions.predicted) <= set(
        predictions[predictions.split == "train"].language
    )

    altered_df = repos_df.withColumn(
        "language", expr("if(id % 5 = 0, 'Other', language)")
    )
    altered_predictions = set(
        collect_sorted_rows(predict_languages(altered_df), "owner", "name", "predicted")
    )
    assert altered_predictions == set(
        zip(predictions.owner, predictions.name, predictions.predicted)
    )
    assert len(altered_predictions) == len(
        set(zip(predictions.owner, predictions.name))
    )


def test_language_predictions_match_brute_force_with_bounded_partition_size(
    spark, monkeypatch
):
    rng = random.Random(3)
    repos = [
        make_stored_row(
            n,
            f"owner{rng.randrange(40)}",
            name=f"a{rng.randrange(9)}-b{rng.randrange(60)}",
            language=f"L{rng.randrange(rng.choice([3, 90]))}",
        )
        for n in range(1000)
    ]
    repos.append(make_stored_row(1000, "stranger", name="?", language="unknown"))

    def extract_features(row):
        return [(row["owner"], 10), *[(word, 60) for word in row["name"].split("-")]]

    train = [row for row in repos if row["id"] % 5]
    language_counts = Counter(row["language"] for row in train)
    feature_counts = Counter(
        (feature, row["language"])
        for row in train
        for feature, _ in extract_features(row)
    )

    def score(row, language):
        prior = language_counts[language] / len(train)
        ratios = [
            1 + feature_counts[feature, language] / (smoothing * prior)
            for feature, smoothing in extract_features(row)
        ]
        return sum(int(math.log(ratio) * 1e6) for ratio in [prior, *ratios]), language

    parallelism = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "repotally.models.languages.TALLIES_PER_TASK", len(repos) // parallelism
    )
    predictions_df = predict_languages(make_df(spark, repos, REPOSITORY_SCHEMA))
    assert collect_sorted_rows(predictions_df, "id", "predicted") == [
        (row["id"], max(score(row, language) for language in language_counts)[1])
        for row in repos
    ]
    plan = predictions_df._jdf.queryExecution().executedPlan().toString()
    (num_partitions,) = re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
    assert int(num_partitions) >= 3 * parallelism


def test_fork_model_matches_least_squares_fit(spark, sample_dir):
    groups = sql_rows(
        sample_dir,
        """
        SELECT language, list([forks, stargazerscount, openissues, size]) FROM stored_repos
        WHERE forks >= 0 AND stargazerscount >= 0 AND openissues >= 0 AND size >= 0
        GROUP BY language HAVING count(*) >= 30
        """,
    )
    fits = collect_sorted_rows(estimates.fit_fork_model(spark, sample_dir))
    for (language, values), fit in zip(groups, fits, strict=True):
        log_values = np.log1p(values)
        design_matrix = np.column_stack([np.ones(len(log_values)), log_values[:, 1:]])
        coefficients, (squared_error,), _, _ = np.linalg.lstsq(
            design_matrix, log_values[:, 0]
        )
        r2 = 1 - squared_error / (len(log_values) * log_values[:, 0].var())
        assert fit[:2] == (language, len(values))
        assert fit[2:] == pytest.approx([*coefficients, r2], abs=1e-9)


def test_fork_model_returns_nulls_for_degenerate_inputs(spark):
    def make_rows(language, count=30, **column_generators):
        column_generators = {
            "forks": lambda n: n % 7,
            "stargazersCount": lambda n: n,
            "openIssues": lambda n: n % 5,
            "size": lambda n: n % 11,
            **column_generators,
        }
        return [
            make_stored_row(
                n,
                language=language,
                **{name: generate(n) for name, generate in column_generators.items()},
            )
            for n in range(count)
        ]

    repos = [
        *make_rows("sound"),
        *make_rows("too few", count=29),
        *make_rows("flat forks", forks=lambda n: 6),
        *make_rows("flat input", size=lambda n: 6),
        *make_rows("equal inputs", size=lambda n: n),
        *make_rows("mixed inputs", size=lambda n: 3 * (n + 1) * (n % 5 + 1) - 1),
    ]
    fits = collect_sorted_rows(
        fit_per_language(make_df(spark, repos, REPOSITORY_SCHEMA))
    )
    assert {fit[0]: fit[2:].count(None) for fit in fits} == {
        "sound": 0,
        **dict.fromkeys(
            ["flat forks", "flat input", "equal inputs", "mixed inputs"], 5
        ),
    }


def build_cutoff_split_sql(value_expr, condition, columns):
    def build_latest_snapshot_sql(comparison):
        return f"""(
            SELECT id, {value_expr} AS value FROM repo_snapshots
            WHERE id IS NOT NULL AND {condition} AND seen_at {comparison} '{estimates.CUTOFF}'
            QUALIFY row_number() OVER (PARTITION BY id {sql.NEWEST_FIRST}) = 1)"""

    return f"""
        SELECT id, CASE WHEN outcome.value IS NULL THEN 'score'
            WHEN id % 5 = 0 THEN 'test' ELSE 'train' END, {columns}
        FROM {build_latest_snapshot_sql("<")} base LEFT JOIN {build_latest_snapshot_sql(">=")} outcome USING (id)"""


def test_dormancy_labels_are_exact_and_every_id_has_a_probability(spark, data_dir):
    rows = collect_sorted_rows(estimates.predict_dormancy(spark, data_dir))
    statement = build_cutoff_split_sql(
        sql.parse_timestamp_sql("pushed_at"),
        "value IS NOT NULL",
        "outcome.value <= base.value",
    )
    assert [row[:3] for row in rows] == sql_rows(data_dir, statement)
    assert all(0 <= row[3] <= 1 for row in rows)


def test_dormancy_model_meets_auc_threshold_on_held_out_ids(spark, sample_dir):
    test = (
        estimates.predict_dormancy(spark, sample_dir).where("split = 'test'").toPandas()
    )
    dormant = test[test.dormant].probability
    active = test[~test.dormant].probability
    assert np.greater.outer(dormant.to_numpy(), active.to_numpy()).mean() >= 0.85


def test_gains_are_exact_and_every_id_has_a_forecast(spark, data_dir):
    rows = collect_sorted_rows(estimates.forecast_star_counts(spark, data_dir))
    gain_expr = "if(outcome.value < base.value, 0, outcome.value - base.value)"
    statement = build_cutoff_split_sql(
        "stargazers_count", "value >= 0", f"base.value, {gain_expr}"
    )
    assert [row[:4] for row in rows] == sql_rows(data_dir, statement)
    assert all(0 <= row[4] < float("inf") for row in rows)


def test_forecast_beats_mean_baseline_on_held_out_ids(spark, sample_dir):
    forecasts = estimates.forecast_star_counts(spark, sample_dir).toPandas()
    test = forecasts[forecasts.split == "test"]
    actual = np.log1p(test.gain)
    baseline = np.log1p(forecasts[forecasts.split == "train"].gain).mean()
    mae = (np.log1p(test.predicted_gain) - actual).abs().mean()
    assert mae <= 0.75 * (baseline - actual).abs().mean()


def test_models_do_not_leak_post_cutoff_data_of_held_out_ids(spark, sample_dir):
    def collect_predictions(df):
        dormancy_df = dormancy_probabilities(df, estimates.CUTOFF)
        gains_df = forecast_gains(df, estimates.CUTOFF, estimates.HORIZON_END)
        return [
            row[-1]
            for row in collect_sorted_rows(dormancy_df) + collect_sorted_rows(gains_df)
        ]

    snapshots_df = datasets.snapshots(spark, sample_dir)
    holdout_condition = (
        f"id % 5 = 0 AND seen_at >= timestamp'{estimates.CUTOFF}T00:00:00Z'"
    )
    altered_df = snapshots_df.withColumns(
        {
            "stargazers_count": expr(
                f"stargazers_count * if({holdout_condition}, 3, 1)"
            ),
            "pushed_at": expr(
                f"if({holdout_condition}, replace(pushed_at, '2024-', '2020-'), pushed_at)"
            ),
        }
    )
    assert collect_predictions(altered_df) == pytest.approx(
        collect_predictions(snapshots_df), rel=1e-6
    )


def test_models_handle_single_training_row(spark):
    snapshots = [
        make_snapshot(1, 1),
        make_snapshot(2, 1, at(days=40), stargazers_count=13),
        make_snapshot(3, 2),
    ]
    snapshots_df = make_df(spark, snapshots, SNAPSHOT_SCHEMA)
    dormancy_df = dormancy_probabilities(snapshots_df, "2024-08-01")
    assert collect_sorted_rows(dormancy_df) == [
        (1, "train", True, 2 / 3),
        (2, "score", None, 2 / 3),
    ]
    gains_df = forecast_gains(snapshots_df, "2024-08-01", "2024-09-01")
    assert collect_sorted_rows(gains_df) == [
        (1, "train", 10, 3, 3.0),
        (2, "score", 10, None, 3.0),
    ]


def compute_cluster_metrics(clustered_df):
    """Return the within-cluster variance ratio and the share of points nearest their centroid."""
    matrix = np.array(collect_sorted_rows(clustered_df.drop("id")))
    log_features = np.log1p(matrix[:, :4])
    labels = matrix[:, 4]
    assert set(labels) == set(range(5))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    return assigned_sq_distances.sum() / (points**2).sum(), np.mean(
        assigned_sq_distances <= sq_distances.min(axis=1)
    )


def test_clusters_are_compact_and_stable(spark, sample_dir, awkward_dir):
    variance_ratio, stability = compute_cluster_metrics(
        estimates.cluster_repo_profiles(spark, sample_dir)
    )
    assert variance_ratio <= 0.4 and stability >= 0.95
    assert (
        compute_cluster_metrics(estimates.cluster_repo_profiles(spark, awkward_dir))[1]
        >= 0.95
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5, 6])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, distinct_points):
    repos = [
        make_stored_row(n, size=n if n < distinct_points else 0) for n in range(500)
    ]
    clustered_df = cluster_repositories(make_df(spark, repos, REPOSITORY_SCHEMA))
    assignments = set(collect_sorted_rows(clustered_df, "size", "cluster"))
    assert len(assignments) == distinct_points
    assert {cluster for _, cluster in assignments} == set(
        range(min(distinct_points, 5))
    )


def test_flags_purchased_stars_but_not_organic_growth(spark):
    rng = random.Random(0)
    snapshots = []
    for repo_id in range(90):
        scenario = ("steady", "viral", "bought")[repo_id % 3]
        stars = rng.randint(5, 2000)
        forks_per_star = rng.uniform(0.08, 0.3)
        organic_stars = stars
        for week in range(8):
            burst = rng.randint(300, 900) if week == 4 and scenario != "steady" else 0
            stars += burst + 3
            organic_stars += burst * (scenario == "viral") + 3
            counts = {
                "stargazers_count": stars,
                "forks": int(organic_stars * forks_per_star),
            }
            counts["open_issues"] = rng.choice([None, 3, 4])
            snapshots += [
                make_snapshot(len(snapshots), repo_id, at(weeks=week), **counts)
            ] * 2
    snapshots += [
        make_snapshot(-1, None),
        make_snapshot(-2, 0, at(days=1), stargazers_count=-1),
    ]

    flagged_df = detect_star_inflation(make_df(spark, snapshots, SNAPSHOT_SCHEMA))
    assert collect_sorted_rows(flagged_df, "id", "seen_at", "suspect_jumps") == [
        (repo_id, at(weeks=4), 1) for repo_id in range(2, 90, 3)
    ]


def test_inflation_score_uses_forks_issues_pushes_and_full_history(spark):
    old_push = "2022-06-01T12:00:00Z"
    new_push = "2024-07-01T12:00:00Z"
    histories = {
        "never forked": [(5000, 0, 0, old_push), (15_000, 0, 0, old_push)],
        "forks unknown": [(10, None, None, old_push), (50_000, None, None, old_push)],
        "small steps": [(49 * day, 0, 0, old_push) for day in range(100)],
        "ordinary": [(500, 100, 10, old_push), (560, 100, 10, old_push)],
        "some issues": [(5000, 0, 0, old_push), (15_000, 0, 40, old_push)],
        "pushed": [(5000, 0, 0, old_push), (15_000, 0, 0, new_push)],
        "many issues": [(5000, 0, 0, old_push), (15_000, 0, 600, old_push)],
    }
    fields = ("stargazers_count", "forks", "open_issues", "pushed_at")
    snapshots = [
        make_snapshot(
            1000 * repo_id + day,
            repo_id,
            at(days=day),
            name,
            **dict(zip(fields, values)),
        )
        for repo_id, (name, history) in enumerate(histories.items())
        for day, values in enumerate(history)
    ]
    scores = dict(
        collect_sorted_rows(
            detect_star_inflation(make_df(spark, snapshots, SNAPSHOT_SCHEMA)),
            "org",
            "score",
        )
    )
    assert set(histories) - set(scores) == {"ordinary", "many issues"}
    assert scores["never forked"] > max(scores["some issues"], scores["pushed"])
