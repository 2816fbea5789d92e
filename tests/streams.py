"""Test harness for running a streaming job one micro-batch at a time."""

import pytest
from pyspark.errors import StreamingQueryException

from repotally.schemas import MESSAGE_SCHEMA
from tests.support import append_parquet_file, collect_sorted_rows


class StreamHarness:
    """Manage the input folder, output table and checkpoint of a streaming job under test."""

    def __init__(self, workspace, home, schema=MESSAGE_SCHEMA):
        self.workspace = workspace
        self.folder = str(home / "input")
        self.table = workspace.table("result")
        self._spark = workspace.spark
        self._schema = schema

    def send(self, *rows):
        append_parquet_file(self.folder, rows, self._schema)

    def stream(self):
        return self._spark.readStream.schema(self._schema).parquet(self.folder)

    def run(self, job_class, **options):
        """Run a new job instance from the checkpoint until all input is consumed."""
        job = job_class(
            self._spark, self.table, self.workspace.path("checkpoint"), **options
        )
        self.query = job.start(self.stream())
        self.query.awaitTermination()
        return self

    def crash(self, job_class, **options):
        """Fail the next micro-batch after its writes finish but before the checkpoint commit."""

        class FailingJob(job_class):
            def process(self, batch_df, batch_id):
                super().process(batch_df, batch_id)
                raise RuntimeError("stopped on purpose")

        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            self.run(FailingJob, **options)

    def result(self):
        self._spark.catalog.refreshTable(self.table)
        return self._spark.table(self.table)

    def rows(self, *columns):
        return collect_sorted_rows(self.result(), *columns)
