"""Change history of repositories and organisations, derived from the snapshot archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)

from repotally.functions.times import (
    MICROS_PER_DAY,
    micros_between,
    parse_timestamp,
    utc_month,
    utc_week,
)
from repotally.operators.dedup import last_per_key, top_per_key
from repotally.operators.joins import skew_safe_join
from repotally.operators.ordered import KeyOrder, running_sum
from repotally.operators.sightings import (
    RECENCY_ORDER,
    get_latest_snapshots,
    pair_consecutive_snapshots,
    build_timelines,
)

# A change in any of these starts a new version of a repository.
VERSIONED_FIELDS = (
    "org",
    "name",
    "language",
    "size",
    "stargazers_count",
    "forks",
    "open_issues",
)

DORMANT_AFTER_DAYS = 365


def build_scd2_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per repository version and its validity period."""
    timelines, order = build_timelines(snapshots, *VERSIONED_FIELDS)
    states = timelines.select("id", "seen_at", struct(*VERSIONED_FIELDS).alias("state"))
    version_starts = order.scan(
        states,
        before={"previous": order.previous_row("state")},
        after={"later_sightings": running_sum(lit(1))},
    ).filter("NOT (previous.state <=> state)")
    return order.scan(
        version_starts,
        before={"earlier_versions": running_sum(lit(1))},
        after={"next": order.next_row("later_sightings")},
    ).selectExpr(
        "id",
        "int(earlier_versions + 1) AS version",
        "state.*",
        "seen_at AS valid_from",
        "next.seen_at AS valid_to",
        "later_sightings - coalesce(next.later_sightings, -1) AS sightings",
    )


def moves_and_renames(snapshots: DataFrame) -> DataFrame:
    """Detect organisation and name changes between consecutive snapshots of a repository."""
    snapshot_pairs = pair_consecutive_snapshots(
        snapshots.filter("name IS NOT NULL"), "org", "name"
    )
    moved = expr("previous.org <> org")
    renamed = expr("previous.name <> name")
    change_type = (
        when(moved & renamed, "both").when(moved, "moved").otherwise("renamed")
    )
    return (
        snapshot_pairs.filter(moved | renamed)
        .withColumn("kind", change_type)
        .selectExpr(
            "id",
            "seen_at",
            "previous.seen_at AS last_seen_before",
            "previous.org AS old_org",
            "org AS new_org",
            "previous.name AS old_name",
            "name AS new_name",
            "kind",
        )
    )


def poll_changes(snapshots: DataFrame) -> DataFrame:
    """Find the ids ``added`` or ``removed`` between consecutive polls of each organisation.

    To avoid collecting a poll's ids into an array, each snapshot emits an "added" candidate for
    the interval ending at its poll and a "removed" candidate for the interval starting there.
    An id with both candidates in the same interval is unchanged.
    """
    order = KeyOrder.probe(snapshots, ["org"], ["seen_at"])
    polls = order.scan(
        snapshots.select("org", "seen_at").distinct(),
        before={"previous": order.previous_row()},
        after={"next": order.next_row()},
    )
    polled_ids = (
        snapshots.filter("id IS NOT NULL").select("org", "seen_at", "id").distinct()
    )
    return (
        skew_safe_join(polled_ids, polls, ["org", "seen_at"])
        .selectExpr(
            "org",
            "id",
            "stack(2, previous.seen_at, seen_at, true, seen_at, next.seen_at, false)"
            " AS (earlier, later, in_later)",
        )
        .filter("earlier IS NOT NULL AND later IS NOT NULL")
        .groupBy("org", "earlier", "later", "id")
        .agg(
            bool_and("in_later").alias("added"), (~bool_or("in_later")).alias("removed")
        )
        .filter("added OR removed")
        .selectExpr(
            "org",
            "later AS seen_at",
            "id",
            "if(added, 'added', 'removed') AS change",
            "earlier AS previous_seen_at",
        )
    )


def month_end_totals(snapshots: DataFrame) -> DataFrame:
    """Compute month-end totals per organisation from the last known state of each id."""
    measures = {
        "total_stars": "stargazers_count",
        "total_forks": "forks",
        "total_open_issues": "open_issues",
    }
    snapshots_with_month = snapshots.filter("id IS NOT NULL").select(
        "id",
        *RECENCY_ORDER,
        "org",
        *measures.values(),
        utc_month("seen_at").alias("month"),
    )
    # Keep one row per id and month, so window partition size is bounded by the number of months.
    monthly_latest = last_per_key(snapshots_with_month, ["id", "month"], RECENCY_ORDER)
    next_seen_month = lead("month").over(Window.partitionBy("id").orderBy("month"))
    period_totals = (
        monthly_latest.withColumn("replaced_in", next_seen_month)
        .groupBy("org", "month", "replaced_in")
        .agg(
            count("*").alias("repos"),
            *[F.sum(field).alias(total_col) for total_col, field in measures.items()],
        )
    )
    valid_months = (
        "filter(months, m -> m >= month AND (replaced_in IS NULL OR m < replaced_in))"
    )
    return (
        period_totals.withColumn(
            "months", snapshots_with_month.agg(collect_set("month")).scalar()
        )
        .withColumn("month_start", explode(expr(valid_months)))
        .groupBy("month_start", "org")
        .agg(*[F.sum(total_col).alias(total_col) for total_col in ["repos", *measures]])
    )


def weekly_trending(snapshots: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each UTC week's top repositories by average weekly star gain since last seen."""
    snapshots_with_week = snapshots.filter(
        "id IS NOT NULL AND stargazers_count >= 0"
    ).select(
        "id",
        *RECENCY_ORDER,
        "org",
        col("stargazers_count").alias("stars"),
        utc_week("seen_at").alias("week_start"),
    )
    # Keep one row per id and week, so window partition size is bounded by the number of weeks.
    weekly_latest = last_per_key(
        snapshots_with_week, ["id", "week_start"], RECENCY_ORDER
    )
    week_window = Window.partitionBy("id").orderBy("week_start")
    gain = col("stars").cast("bigint") - lag("stars").over(week_window)
    weeks = datediff("week_start", lag("week_start").over(week_window)) / 7
    trending = weekly_latest.withColumns(
        {"gain": gain, "weekly_gain": gain / weeks}
    ).filter("gain > 0")
    return top_per_key(
        trending, ["week_start"], [desc("weekly_gain"), "id"], top_n
    ).select("week_start", "place", "id", "org", "stars", "gain", "weekly_gain")


def dormancy(snapshots: DataFrame) -> DataFrame:
    """Count active, dormant and undated repositories per organisation from the latest snapshots."""
    latest = get_latest_snapshots(snapshots, "org", "pushed_at", "open_issues")
    idle_micros = micros_between(parse_timestamp("pushed_at"), "seen_at")
    is_dormant = col("is_dormant")
    dormant_open_issues = when(is_dormant, greatest("open_issues", lit(0))).otherwise(0)
    return (
        latest.withColumn(
            "is_dormant", idle_micros > DORMANT_AFTER_DAYS * MICROS_PER_DAY
        )
        .groupBy("org")
        .agg(
            count("*").alias("repos"),
            count_if(~is_dormant).alias("active"),
            count_if(is_dormant).alias("dormant"),
            count_if(is_dormant.isNull()).alias("undated"),
            F.sum(dormant_open_issues).alias("dormant_open_issues"),
        )
    )
