"""Run operators in stages that tolerate executor loss and clean up their intermediate data."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, struct

from repotally.llm.columns import row_key
from repotally.operators.joins import MAX_BROADCAST_KEYS
from repotally.session import session_setting
from repotally.workspace import Workspace, temporary_scratch

# Maximum number of small findings to broadcast. Above this, the join shuffles the documents.
MAX_BROADCAST_FINDINGS = 200_000

JOB_SETTINGS = {
    # Text length varies too much for a row count to bound worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": 512,
    # Every step is materialised to a table, so its shuffle files are not needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.parquet.compression.codec": "zstd",
    # Joins on hot keys rely on AQE skew handling, so enable it regardless of the session config.
    "spark.sql.adaptive.enabled": True,
    "spark.sql.adaptive.skewJoin.enabled": True,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
}


@contextmanager
def staged_job(
    spark: SparkSession, settings: Mapping[str, object] | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Run a block with :data:`JOB_SETTINGS` applied and delete its intermediate tables on exit.

    Yields a function that writes a result to shared storage and reads it back. Only tables
    written this way outlive the block.
    """
    workspace = Workspace(spark, "result")
    result_ids = count()

    def write_result(result: DataFrame) -> DataFrame:
        output_path = workspace.path(str(next(result_ids)))
        result.write.parquet(output_path)
        return spark.read.schema(result.schema).parquet(output_path)

    with ExitStack() as stack:
        for key, value in {**JOB_SETTINGS, **(settings or {})}.items():
            stack.enter_context(session_setting(spark, key, value))
        stack.enter_context(temporary_scratch(spark))
        yield write_result


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    carried: Sequence[str] = ("*",),
    size: Column | int = 1,
) -> DataFrame:
    """Left-join ``docs`` to ``findings`` on ``row_key``, nesting ``carried`` columns under ``row``.

    ``size`` is the number of small values that each row of ``findings`` counts as. Findings are
    broadcast only if the total does not exceed :data:`MAX_BROADCAST_FINDINGS`.
    """
    (total_size,) = findings.agg(F.sum(greatest(lit(size), lit(1)))).first()
    if (total_size or 0) <= MAX_BROADCAST_FINDINGS:
        findings = broadcast(findings)
    keyed_docs = docs.select(struct(*carried).alias("row"), row_key())
    return keyed_docs.join(findings, "row_key", "left").drop("row_key")


def join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``docs`` to ``ids`` on ``doc_id``. ``ids`` should be cheap to count.

    Up to :data:`MAX_BROADCAST_KEYS` ids are broadcast to avoid shuffling the text. Larger id sets
    use a shuffle join.
    """
    ids = ids.select("doc_id")
    if ids.count() <= MAX_BROADCAST_KEYS:
        ids = broadcast(ids)
    aliased_docs = docs.alias("docs")
    return aliased_docs.join(
        ids.alias("ids"), col("docs.doc_id") == col("ids.doc_id"), how
    )
