"""Streaming ingestion of the retained topic: initial and incremental loads, restarts, metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from repotally.functions.times import utc_date, utc_midnight
from repotally.jobs.reports import refresh_reports, union_reports
from repotally.plans import sql_parts as sql
from repotally.plans.reporting import REFRESH_ALL_REPORTS_SQL, STACKED_COLUMNS
from repotally.schemas import REPOSITORY_SCHEMA
from repotally.session import clone_session
from repotally.sinks.tables import read_table
from repotally.sources import datasets
from repotally.sources.messages import from_kafka_columns
from repotally.sources.replay import Replay
from repotally.sources.splits import repartition_small_scan
from repotally.streaming.ingest import IngestJob
from repotally.warehouse import open_database
from repotally.workspace import Workspace

# In both restart scenarios the job stops on STOPPED_ON. In the one without a checkpoint, messages
# sent before RETAINED_FROM have expired from the topic by the time the job restarts.
STOPPED_ON = "2024-07-08"
RETAINED_FROM = "2024-07-05"

_STAMPED_SCHEMA = StructType([*REPOSITORY_SCHEMA, StructField("run_no", IntegerType())])
_ARRIVAL = "msg_seq, position"


def _consume_topic(spark: SparkSession, data_dir: str, job: IngestJob) -> None:
    def start_query(stream: DataFrame, follow: bool) -> StreamingQuery:
        return job.start(
            repartition_small_scan(stream, like=datasets.messages(spark, data_dir)),
            follow,
        )

    datasets.replay_messages(spark, data_dir).run(start_query)


def stream_ingest_new_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new table and return it.

    Deduplicates by id: the first record on the topic is inserted, provided its size is valid.
    """
    table = Workspace(spark, "ingest").table("repositories")
    job = IngestJob(spark, table, preview=True)
    _consume_topic(spark, data_dir, job)
    return read_table(spark, table, REPOSITORY_SCHEMA)


STREAM_INGEST_NEW_TABLE_SQL = (
    f"WITH {sql.TOPIC_CTES} FROM {sql.clean_records_sql('records', _ARRIVAL)}"
)


def stream_ingest_existing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a copy of the stored table and return both existing and new rows.

    An existing id is inserted again only under a different owner. Existing rows are not updated.
    """
    table = Workspace(spark, "ingest").table("repositories")
    job = IngestJob(spark, datasets.copy_stored_repos(spark, data_dir, table))
    _consume_topic(spark, data_dir, job)
    return read_table(spark, table, REPOSITORY_SCHEMA)


STREAM_INGEST_EXISTING_TABLE_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.STORED_CTE}
FROM stored
UNION ALL
FROM {sql.clean_records_sql("records", _ARRIVAL)} ANTI JOIN stored USING (id, owner)
"""


def stream_ingest_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job three times without a checkpoint, tagging inserts with ``run_no``.

    Each run deduplicates the retained messages from scratch, so the second can insert repositories
    that were transferred or whose size was corrected. The third rereads the same messages and
    inserts nothing.
    """
    table = Workspace(spark, "ingest").table("repositories")
    topic = datasets.message_stream(spark, data_dir)
    before_stop = topic.filter(col("msg_time") < utc_midnight(STOPPED_ON))
    retained = topic.filter(col("msg_time") >= utc_midnight(RETAINED_FROM))
    for run_no, stream in enumerate([before_stop, retained, retained], start=1):
        IngestJob(spark, table, stamp={"run_no": run_no}).start(
            stream
        ).awaitTermination()
    return read_table(spark, table, _STAMPED_SCHEMA)


STREAM_INGEST_REPLAY_SQL = f"""
WITH {sql.TOPIC_CTES},
until_stop AS (FROM records WHERE {sql.to_utc_sql("msg_time")} < '{STOPPED_ON}'),
retained AS (FROM records WHERE {sql.to_utc_sql("msg_time")} >= '{RETAINED_FROM}'),
first_run AS {sql.clean_records_sql("until_stop", _ARRIVAL, "1 AS run_no")},
second_run AS {sql.clean_records_sql("retained", _ARRIVAL, "2 AS run_no")}
FROM first_run
UNION ALL
FROM second_run ANTI JOIN first_run USING (id, owner)
"""


def stream_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the streaming job and resume it from its checkpoint, tagging inserts with ``run_no``.

    The second run restores the deduplication state, so the result matches an uninterrupted run.
    """
    workspace = Workspace(spark, "ingest")
    table = workspace.table("repositories")
    checkpoint = workspace.path("checkpoint")
    replay = Replay.holding_back(
        datasets.messages(spark, data_dir),
        datasets.message_stream(spark, data_dir),
        is_later=col("msg_time") >= utc_midnight(STOPPED_ON),
    )
    for run_no in replay.deliveries():
        job = IngestJob(spark, table, checkpoint, stamp={"run_no": run_no})
        job.start(replay.stream()).awaitTermination()
    return read_table(spark, table, _STAMPED_SCHEMA)


STREAM_INGEST_RESUME_SQL = f"""
WITH {sql.TOPIC_CTES},
runs AS (SELECT *, if({sql.to_utc_sql("msg_time")} < '{STOPPED_ON}', 1, 2) AS run_no FROM records)
FROM {sql.clean_records_sql("runs", f"run_no, {_ARRIVAL}", "run_no")}
"""


def ingest_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into the stored table, one UTC day per batch, and return batch metrics.

    Comparing ``records``, ``new_entries`` and ``inserted`` shows how much of the feed is new data.
    """
    workspace = Workspace(spark, "ingest")
    table = datasets.copy_stored_repos(spark, data_dir, workspace.table("repositories"))
    metrics_table = workspace.table("batch_metrics")
    # The topic is stored in roughly time order, so each day covers only some of the input splits.
    messages = repartition_small_scan(
        datasets.messages(spark, data_dir), splits_per_core=4
    )
    daily_replay = Replay(messages, unix_date(utc_date("msg_time")))
    daily_replay.run(IngestJob(spark, table, metrics_table=metrics_table).start)
    return (
        spark.table(metrics_table).filter("messages > 0").drop("checkpoint", "batch_id")
    )


INGEST_BATCH_METRICS_SQL = f"""
WITH {sql.TOPIC_CTES},
dated AS (SELECT *, {sql.to_utc_sql("msg_time")}::DATE AS batch_day FROM records),
entries AS {sql.clean_records_sql("dated", f"batch_day, {_ARRIVAL}", "batch_day")},
inserts AS (FROM entries ANTI JOIN stored_repos USING (id, owner)),
days AS (
    SELECT {sql.to_utc_sql("msg_time")}::DATE AS batch_day, count(*) AS messages,
        sum(record_count)::BIGINT AS records
    FROM messages GROUP BY ALL)
SELECT *,
    (SELECT count(*) FROM entries WHERE entries.batch_day = days.batch_day) AS new_entries,
    (SELECT count(*) FROM inserts WHERE inserts.batch_day = days.batch_day) AS inserted,
    (SELECT count(*) FROM inserts WHERE inserts.batch_day <= days.batch_day)
        + (SELECT count(*) FROM stored_repos) AS table_rows
FROM days
"""


def stream_offset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in offset order and return each id's source message and outcome.

    The stream uses Kafka source columns. Across partitions, the lower offset takes precedence.
    """
    workspace = Workspace(spark, "ingest")
    table = datasets.copy_stored_repos(spark, data_dir, workspace.table("repositories"))
    ledger_table = workspace.table("ledger")
    job = IngestJob(spark, table, ledger_table=ledger_table)

    def start_query(stream: DataFrame, follow: bool) -> StreamingQuery:
        records = stream.drop("msg_seq").toDF(
            "partition", "offset", "timestamp", "key", "value"
        )
        return job.start(from_kafka_columns(records), follow)

    sources = datasets.messages(spark, data_dir), datasets.message_stream(
        spark, data_dir
    )
    Replay.in_order(*sources, "msg_offset").run(start_query)
    return spark.table(ledger_table)


STREAM_OFFSET_LEDGER_SQL = f"""
WITH {sql.TOPIC_CTES},
deciding AS (
    SELECT records.*, msg_partition, msg_offset FROM records JOIN topic_messages USING (msg_seq)
    WHERE id IS NOT NULL AND html_url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset, msg_partition, position) = 1),
decided AS {sql.table_rows_sql("deciding", "msg_partition, msg_offset, position")}
SELECT id, msg_partition, msg_offset, position, owner,
    CASE WHEN coalesce(size < 0, true) THEN 'bad_size'
        WHEN is_stored THEN 'already_stored' ELSE 'inserted' END AS outcome
FROM decided LEFT JOIN {sql.STORED_KEYS_SUBQUERY} USING (id, owner)
"""


def catalog_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and reporting in separate sessions that share only a warehouse directory.

    Each session registers the database under a different name, so no catalog entries are shared.
    Returns the union of the six reports.
    """
    warehouse = Workspace(spark, "warehouse").root

    def open_session() -> tuple[SparkSession, str]:
        session = clone_session(spark)
        return session, open_database(
            session, warehouse, "code", Workspace(spark, "run").name
        )

    session, database = open_session()
    table = datasets.copy_stored_repos(session, data_dir, f"{database}.repositories")
    datasets.replay_messages(session, data_dir).run(IngestJob(session, table).start)

    reports = refresh_reports(*open_session(), "repositories", preview=False)
    return union_reports(reports).select(*STACKED_COLUMNS)


CATALOG_HANDOVER_SQL = f"""
WITH ingested AS ({STREAM_INGEST_EXISTING_TABLE_SQL})
{REFRESH_ALL_REPORTS_SQL.replace("stored_repos", "ingested")}
"""
