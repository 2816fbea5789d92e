"""Analyses of the repository table by language and creation year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    greatest,
    grouping_id,
    lead,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from repotally.functions.text import is_known
from repotally.functions.times import (
    MICROS_PER_DAY,
    micros_between,
    parse_timestamp,
    utc_date,
    whole_periods,
    year_text,
)
from repotally.operators.cooccurrence import count_cooccurrences
from repotally.operators.dedup import first_per_key, top_per_key
from repotally.operators.frames import create_single_row_df
from repotally.operators.joins import skew_safe_join
from repotally.workspace import materialise

# Grouping columns for each subtotal level, ordered by Spark's grouping id.
ROLLUP_LEVELS = {
    "year_language": ("year", "language"),
    "year": ("year",),
    "language": ("language",),
    "total": (),
}


def top_repositories(repositories: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top repositories by stars per language, keeping each id's most-starred row."""
    candidates = repositories.filter("stargazersCount IS NOT NULL").selectExpr(
        "language",
        "id",
        "owner",
        "name",
        "stargazersCount AS stars",
        "-bigint(stars) AS shortfall",
    )
    deduplicated = first_per_key(
        candidates, ["language", "id"], ["shortfall", "owner", "name"]
    )
    return top_per_key(deduplicated, ["language"], ["shortfall", "id"], top_n).select(
        "language", "place", "id", "owner", "name", "stars"
    )


def share_by_year(repositories: DataFrame) -> DataFrame:
    """Compute each language's share of repositories created per year, and its prior-year share."""
    year = year_text("createdAt")
    counts = (
        repositories.filter(year.rlike("^[0-9]{4}"))
        .groupBy(year.try_cast("int").alias("year"), "language")
        .agg(count("*").alias("repos"))
    )
    # Years have four digits, which bounds the broadcast size and each language's window partition.
    year_totals = (
        counts.selectExpr(
            "stack(2, year, repos, 0L, year + 1, 0L, repos) AS (year, own, earlier)"
        )
        .groupBy("year")
        .agg(
            F.sum("own").alias("year_repos"),
            F.sum("earlier").alias("previous_year_repos"),
        )
    )
    year_window = Window.partitionBy("language").orderBy("year")
    previous_repos = zeroifnull(F.sum("repos").over(year_window.rangeBetween(-1, -1)))
    return skew_safe_join(counts, broadcast(year_totals), ["year"]).select(
        "year",
        "language",
        "repos",
        (col("repos") / col("year_repos")).alias("share"),
        try_divide(previous_repos, "previous_year_repos").alias("previous_share"),
        F.sum("repos").over(year_window).alias("cumulative_repos"),
    )


def subtotals(repositories: DataFrame) -> DataFrame:
    """Total repositories, distinct owners, stars and forks over a cube of year and language."""
    # Pre-aggregate so that the cube expands groups rather than raw rows.
    per_owner = repositories.groupBy(
        year_text("createdAt").alias("year"), "language", "owner"
    ).agg(
        count("*").alias("repos"),
        F.sum("stargazersCount").alias("total_stars"),
        F.sum("forks").alias("total_forks"),
    )
    repos, stars, forks = (F.sum(name).alias(name) for name in per_owner.columns[3:])
    level = get(lit(list(ROLLUP_LEVELS)), grouping_id().cast("int"))
    grouping_sets = [("owner", *keys) for keys in ROLLUP_LEVELS.values()]
    cube = per_owner.groupingSets(grouping_sets, "owner", "year", "language").agg(
        level.alias("level"), repos, stars, forks
    )
    # Ensure there is a grand total row, even when the table is empty.
    zero_total = create_single_row_df(
        repositories.sparkSession, level=lit("total"), repos=lit(0)
    )
    return (
        cube.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", "year", "language")
        .agg(repos, count("owner").alias("owners"), stars, forks)
    )


def push_retention_by_cohort(repositories: DataFrame) -> DataFrame:
    """Count repositories still receiving pushes at each age in years, per creation-year cohort."""
    timestamps = repositories.select(
        "id",
        parse_timestamp("createdAt").alias("created"),
        parse_timestamp("pushedAt").alias("pushed"),
    )
    # Check for nulls inside the aggregates: a filter would be pushed down and re-parse timestamps.
    created = col("created")
    pushed = col("pushed")
    both_valid = created.isNotNull() & pushed.isNotNull()
    activity_spans = (
        timestamps.groupBy("id")
        .agg(
            F.min(when(both_valid, created)).alias("created"),
            F.max(when(both_valid, pushed)).alias("pushed"),
        )
        .filter(both_valid)
    )
    years_active = whole_periods(
        micros_between("created", "pushed"), 365 * MICROS_PER_DAY
    )
    lifetime_counts = activity_spans.groupBy(
        F.year(utc_date("created")).alias("cohort_year"),
        greatest(years_active, lit(0)).cast("int").alias("lifetime"),
    ).count()

    # Each cohort now has one row per lifetime, covering ages in (next shorter lifetime, lifetime].
    cohort_window = Window.partitionBy("cohort_year")
    lifetime_desc_window = cohort_window.orderBy(desc("lifetime"))
    return (
        lifetime_counts.withColumns(
            {
                "cohort_repos": F.sum("count").over(cohort_window),
                "still_pushed": F.sum("count").over(lifetime_desc_window),
                "shorter": lead("lifetime", default=-1).over(lifetime_desc_window),
            }
        )
        .withColumn("age_years", explode(sequence(col("shorter") + 1, "lifetime")))
        .withColumn("share", col("still_pushed") / col("cohort_repos"))
        .select("cohort_year", "age_years", "cohort_repos", "still_pushed", "share")
    )


def affinity(repositories: DataFrame) -> DataFrame:
    """Compute ``lift`` for every pair of languages that share an owner.

    Lift is the ratio of owners using both languages to the number expected under independence.
    """
    owner_languages = materialise(
        repositories.filter(is_known("owner") & is_known("language"))
        .selectExpr("owner AS item", "language AS token")
        .distinct()
    )
    pair_counts = materialise(count_cooccurrences(owner_languages)).toDF(
        "language_a", "language_b", "owners_both"
    )
    owner_counts = pair_counts.filter("language_a = language_b").drop("language_b")
    total_owners = owner_languages.agg(count_distinct("item")).scalar()
    expected_owners = col("owners_a") * (col("owners_b") / total_owners)
    return (
        pair_counts.filter("language_a < language_b")
        .join(owner_counts.toDF("language_a", "owners_a"), "language_a")
        .join(owner_counts.toDF("language_b", "owners_b"), "language_b")
        .select("language_a", "language_b", "owners_a", "owners_b", "owners_both")
        .withColumn("lift", col("owners_both") / expected_owners)
    )
