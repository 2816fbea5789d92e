"""Console previews of job output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

REPORT_PREVIEW_ROWS = 20
BATCH_PREVIEW_ROWS = 5


def get_preview_rows(df: DataFrame, num_rows: int = REPORT_PREVIEW_ROWS) -> DataFrame:
    """Return a deterministic preview: the first rows sorted by all columns, nulls last."""
    return df.orderBy(*map(asc_nulls_last, df.columns)).limit(num_rows)


def show_report(title: str, report_df: DataFrame) -> None:
    """Print the first rows of a saved report."""
    print(title)
    report_df.show(REPORT_PREVIEW_ROWS)


def show_batch(title: str, batch_df: DataFrame) -> None:
    """Print a batch's schema and first few rows without truncation."""
    print(title)
    batch_df.printSchema()
    batch_df.show(BATCH_PREVIEW_ROWS, truncate=False)
