"""Per-language regression of forks on stars, open issues and size."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr, log1p, when

MIN_ROWS = 30

# Features are treated as collinear if the determinant of their correlation matrix is below this.
COLLINEARITY_THRESHOLD = 1e-12

_FEATURES = {"stars": "stargazersCount", "issues": "openIssues", "size": "size"}
_VARIABLES = {**_FEATURES, "forks": "forks"}


def _covariance_column_name(first: str, second: str) -> str:
    return "cov_" + "_".join(sorted((first, second)))


def _determinant_sql(columns: list[str]) -> str:
    """Build SQL for the determinant of the 3x3 covariances between the features and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_column_name(row, column) for column in columns]
        for row in _FEATURES
    )
    return (
        f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g})"
        f" + {c} * ({d} * {h} - {e} * {g}))"
    )


def fit_per_language(repositories: DataFrame) -> DataFrame:
    """Fit an OLS regression of ln(1 + forks) on ln(1 + x) of the three features, per language.

    A single aggregation computes each language's covariances, and Cramer's rule solves the normal
    equations. The estimates are null if forks are constant or the solution is not unique.
    """
    valid = repositories.filter(
        " AND ".join(f"{column} >= 0" for column in _VARIABLES.values())
    )
    log_values = valid.select(
        "language", *[log1p(column).alias(name) for name, column in _VARIABLES.items()]
    )
    all_vary_sql = " AND ".join(f"min({name}) < max({name})" for name in _VARIABLES)
    moments = log_values.groupBy("language").agg(
        count("*").alias("n"),
        expr(all_vary_sql).alias("all_vary"),
        *[avg(name).alias(f"mean_{name}") for name in _VARIABLES],
        *[
            covar_pop(*pair).alias(_covariance_column_name(*pair))
            for pair in combinations_with_replacement(_VARIABLES, 2)
        ],
    )

    determinant = expr(_determinant_sql(list(_FEATURES)))
    variance_product = expr(
        " * ".join(_covariance_column_name(name, name) for name in _FEATURES)
    )
    has_unique_fit = col("all_vary") & (
        determinant > COLLINEARITY_THRESHOLD * variance_product
    )

    def solve_coefficient(name: str) -> Column:
        numerator_columns = [
            "forks" if feature == name else feature for feature in _FEATURES
        ]
        return when(
            has_unique_fit, expr(_determinant_sql(numerator_columns)) / determinant
        )

    mean_terms_sql = " + ".join(f"b_{name} * mean_{name}" for name in _FEATURES)
    explained_variance_sql = " + ".join(
        f"b_{name} * {_covariance_column_name(name, 'forks')}" for name in _FEATURES
    )
    return (
        moments.filter(col("n") >= MIN_ROWS)
        .withColumns({f"b_{name}": solve_coefficient(name) for name in _FEATURES})
        .selectExpr(
            "language",
            "n",
            f"mean_forks - ({mean_terms_sql}) AS intercept",
            *[f"b_{name}" for name in _FEATURES],
            f"try_divide({explained_variance_sql}, {_covariance_column_name('forks', 'forks')}) AS r2",
        )
    )
