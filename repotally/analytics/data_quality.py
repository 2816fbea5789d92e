"""Data quality checks for the snapshot archive and the repository table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    least,
    length,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from repotally.functions.text import ascii_lower, strip_white_space
from repotally.functions.times import parse_timestamp
from repotally.operators.cleaning import has_valid_size, has_required_fields
from repotally.operators.frames import create_single_row_df
from repotally.operators.joins import skew_safe_join
from repotally.operators.sightings import deduplicate_snapshots, get_latest_snapshots
from repotally.schemas import NUMBER_FIELDS, RECORD_FIELDS, UNKNOWN
from repotally.sources.org_list import parse_org_list

_COUNT_COLUMNS = ("stargazersCount", "forks", "openIssues", "watchers")


def find_ids_dropped_by_invalid_size(snapshots: DataFrame) -> DataFrame:
    """Find ids that cleaning drops for an invalid first size, despite a later valid record."""
    record = struct("snapshot_id", "size")
    return (
        deduplicate_snapshots(snapshots.filter(has_required_fields()), "id", "size")
        .groupBy("id")
        .agg(
            F.min(record).alias("first"),
            F.min(when(has_valid_size(), record)).alias("valid"),
            count_if(has_valid_size()).alias("valid_copies"),
        )
        .filter("first.snapshot_id < valid.snapshot_id")
        .selectExpr(
            "id",
            "first.snapshot_id AS first_snapshot_id",
            "first.size AS first_size",
            "valid.snapshot_id AS valid_snapshot_id",
            "valid.size AS valid_size",
            "valid_copies",
        )
    )


def profile_fields(snapshots: DataFrame) -> DataFrame:
    """Compute null, empty-string and exact distinct counts and min/max for each declared field.

    For string fields, min and max refer to the string length.
    """
    stack_args = ", ".join(
        (
            f"'{name}', bigint({name}), NULL"
            if name in NUMBER_FIELDS
            else f"'{name}', NULL, {name}"
        )
        for name in RECORD_FIELDS
    )
    frequencies = (
        deduplicate_snapshots(snapshots, *RECORD_FIELDS)
        .selectExpr(
            f"stack({len(RECORD_FIELDS)}, {stack_args}) AS (field, number, text)"
        )
        .groupBy("field", "number", "text")
        .count()
    )
    # Ensure every field has an output row, even when the archive is empty.
    all_fields = create_single_row_df(
        snapshots.sparkSession, field=explode(lit(list(RECORD_FIELDS))), count=lit(0)
    )
    value_or_length = coalesce("number", length("text"))

    def count_records_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        frequencies.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            F.sum("count").alias("records"),
            count_records_where(value_or_length.isNull()).alias("nulls"),
            count_records_where(col("text") == "").alias("empties"),
            count(value_or_length).alias("distinct_values"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )


def audit_table(repositories: DataFrame) -> DataFrame:
    """Count rows violating each of seven rules that cleaning does not enforce, in a single scan."""
    row_rules = {
        "unknown_owner": col("owner") == UNKNOWN,
        "bad_created": isnull("created"),
        "pushed_before_created": col("pushed") < col("created"),
        "null_count": expr(" OR ".join(f"{name} IS NULL" for name in _COUNT_COLUMNS)),
        "negative_count": least(*_COUNT_COLUMNS, "size") < 0,
    }
    row_count = col("rows")
    per_id_and_owner = (
        repositories.withColumns(
            {
                "created": parse_timestamp("createdAt"),
                "pushed": parse_timestamp("pushedAt"),
            }
        )
        .groupBy("id", "owner")
        .agg(
            count("*").alias("rows"),
            *[
                count_if(is_violated).alias(rule)
                for rule, is_violated in row_rules.items()
            ],
        )
    )
    per_id = per_id_and_owner.groupBy("id").agg(
        F.sum(row_count).alias("total_rows"),
        F.sum(when(row_count > 1, row_count)).alias("repeated_pair"),
        when(count("*") > 1, F.sum(row_count)).alias("several_owners"),
        *[F.sum(rule).alias(rule) for rule in row_rules],
    )
    totals = per_id.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in per_id.columns[1:]]
    )
    by_rule = totals.unpivot("total_rows", None, "rule", "failing_rows")
    return by_rule.select("rule", "failing_rows", "total_rows")


def find_spelling_variants(repositories: DataFrame) -> DataFrame:
    """Find owners and languages that reports split by ASCII case or surrounding whitespace.

    Returns each ``spelling`` of a ``field`` with its ``repos`` count and the ``canonical`` spelling
    to merge it into: the most frequent variant, with ties going to the one that sorts first.
    """
    spellings = (
        repositories.unpivot([], ["owner", "language"], "field", "spelling")
        .groupBy("field", "spelling")
        .agg(count("*").alias("repos"))
        .withColumn("folded", ascii_lower(strip_white_space("spelling")))
    )
    variant_groups = spellings.groupBy("field", "folded").agg(
        min_by("spelling", struct(-col("repos"), "spelling")).alias("canonical"),
        F.sum("repos").alias("merged_repos"),
        count("*").alias("spellings"),
    )
    return skew_safe_join(
        spellings, variant_groups.filter("spellings > 1"), ["field", "folded"]
    ).select("field", "spelling", "repos", "canonical", "merged_repos")


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, data type and null count."""
    column_stats = [
        struct(
            lit(ordinal).alias("ordinal"),
            lit(name).alias("column_name"),
            lit(dtype).alias("type"),
            count_if(isnull(name)).alias("nulls"),
        )
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def org_list_coverage(lines: DataFrame, repositories: DataFrame) -> DataFrame:
    """Label organisations as ``listed_only``, ``stored_only`` or ``both``, ignoring ASCII case."""
    listed_orgs = (
        parse_org_list(lines)
        .groupBy(ascii_lower("org").alias("org"))
        .agg(count("*").alias("listed_lines"))
    )
    stored_orgs = repositories.groupBy(ascii_lower("owner").alias("org")).agg(
        count("*").alias("stored_rows"), count_distinct("id").alias("stored_ids")
    )
    status = (
        when(col("stored_rows") == 0, "listed_only")
        .when(col("listed_lines") == 0, "stored_only")
        .otherwise("both")
    )
    return (
        listed_orgs.join(stored_orgs, "org", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def star_count_staleness(repositories: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare stored star counts with the latest known snapshot values, per owner."""
    latest = get_latest_snapshots(
        snapshots.filter("stargazers_count IS NOT NULL"), "stargazers_count"
    )
    stored_stars = col("stargazersCount")
    current_stars = col("stargazers_count")
    is_comparable = stored_stars.isNotNull() & current_stars.isNotNull()
    return (
        skew_safe_join(repositories, latest, ["id"], "left")
        .groupBy("owner")
        .agg(
            count("*").alias("repos"),
            count_if(is_comparable).alias("compared"),
            count_if(stored_stars != current_stars).alias("stale"),
            F.sum(when(is_comparable, stored_stars)).alias("stored_stars"),
            F.sum(when(is_comparable, current_stars)).alias("current_stars"),
        )
    )
