"""Increase parallelism for scans with few input splits."""

from pyspark.sql import DataFrame


def repartition_small_scan(
    df: DataFrame, splits_per_core: int = 1, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan across all cores if it has fewer than ``splits_per_core`` splits per core.

    Payloads compress well and are slow to parse, so a few small files can take minutes to process.
    Large inputs already have enough splits and are never shuffled. A streaming DataFrame has no
    partition count yet, so pass an equivalent batch scan as ``like`` to use its count instead.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df if like is None else like
    ).rdd.getNumPartitions() >= splits_per_core * num_cores:
        return df
    return df.repartition(num_cores)
