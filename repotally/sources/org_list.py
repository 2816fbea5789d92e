"""Read, write and parse the organisation list, a text file with one name per line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    split,
    zeroifnull,
)

from repotally.functions.text import strip_white_space
from repotally.operators.joins import skew_safe_join
from repotally.workspace import materialise


def read_org_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read an organisation list as ``(line_no, line)``. Fails fast if the file is missing.

    By default, lines are numbered by position from 1, with a directory's files ordered by name.
    In a ``numbered`` list each line starts with its number and a tab, as in ``nl`` output, so the
    list can span any number of files in any order.
    """
    text_df = spark.read.text(path, lineSep="\n" if numbered else None)
    if not numbered:
        return _assign_line_numbers(text_df)
    parts = split("value", "\t", 2)
    parse_error = raise_error(concat(lit("list line without a number: "), "value"))
    line_no = coalesce(parts[0].try_cast("bigint"), parse_error)
    line = coalesce(get(parts, 1), parse_error)
    return text_df.select(line_no.alias("line_no"), line.alias("line"))


def _assign_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number lines in parallel, offsetting each file split by the line count of preceding splits."""
    split_keys = ["file_path", "file_block_start"]
    lines_df = materialise(
        text_df.select(
            col("value").alias("line"),
            *[f"_metadata.{name}" for name in split_keys],
            monotonically_increasing_id().alias("serial"),
        )
    )
    # This unpartitioned window only processes one row per split, not one per line.
    preceding_window = Window.orderBy(*split_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_line_count = zeroifnull(F.sum("lines").over(preceding_window))
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.min("serial").alias("first"))
        .select(*split_keys, (preceding_line_count - col("first")).alias("shift"))
    )
    return skew_safe_join(lines_df, offsets_df, split_keys).select(
        (col("serial") + col("shift") + 1).alias("line_no"), "line"
    )


def write_numbered_list(lines_df: DataFrame, output_dir: str) -> None:
    """Write ``(line_no, line)`` rows to a new directory as a numbered list."""
    line = btrim("line", lit("\n"))
    lines_df.select(concat_ws("\t", "line_no", line)).write.text(
        output_dir, lineSep="\n"
    )


def parse_org_list(lines_df: DataFrame) -> DataFrame:
    """Return ``(line_no, org)`` for each non-blank line, preserving case and duplicates."""
    return lines_df.select("line_no", strip_white_space("line").alias("org")).filter(
        col("org") != ""
    )
