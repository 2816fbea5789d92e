"""Merge into a plain Parquet table by overwriting only the affected partitions.

Merged rows are written to a staging table first, then copied to the target partitions. An
interrupted copy is retried before the next merge, and repeating the most recent step is a no-op.
Concurrent merges into the same table are not supported.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from repotally.session import session_setting
from repotally.sinks.tables import read_table, validate_schema


def build_partition_predicate(partition_col: str, values: Iterable[object]) -> str:
    """Build a SQL predicate matching the given numeric or date partition values."""
    in_list = ", ".join(f"'{value}'" for value in sorted(values))
    return f"{partition_col} IN ({in_list})" if in_list else "false"


@dataclass(frozen=True)
class MergedTable:
    """A merge target created on first use. Without a ``partition`` column it must stay small."""

    spark: SparkSession
    name: str
    schema: StructType
    partition: str | None = None

    @property
    def _staging(self) -> str:
        return f"{self.name}_staging"

    def read(self, predicate: str = "true") -> DataFrame:
        """Read the partitions matching the SQL ``predicate``, retrying any unfinished copy first."""
        last_merge = self._last_merge()
        if last_merge.get("copied") == "false":
            self._copy(last_merge["scope"])
        return read_table(self.spark, self.name, self.schema).filter(predicate)

    def merge(
        self,
        step_id: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        predicate: str = "true",
    ) -> None:
        """Rewrite the rows matching ``predicate`` with ``merge_fn``; its output must also match."""
        existing_df = self.read(predicate)
        if self._last_merge().get("step") == step_id:
            return
        merged_df = merge_fn(existing_df).select(*self.schema.fieldNames())
        validate_schema(merged_df, self.name, existing_df.schema)
        self._create(self._staging)
        self._create(
            self.name, f"PARTITIONED BY ({self.partition})" if self.partition else ""
        )
        merged_df.write.insertInto(self._staging, overwrite=True)
        self._note(step=step_id, scope=predicate, copied="false")
        self._copy(predicate)

    def _create(self, table: str, partition_clause: str = "") -> None:
        columns = self.schema.toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {partition_clause}"
        )

    def _copy(self, predicate: str) -> None:
        staged_df = read_table(self.spark, self._staging, self.schema)
        target_df = read_table(self.spark, self.name, self.schema)
        if self.partition:
            partitions_df = (
                target_df.filter(predicate).select(self.partition).distinct()
            )
            for (value,) in partitions_df.subtract(
                staged_df.select(self.partition).distinct()
            ).collect():
                partition_spec = f"{self.partition} = '{value}'"
                self.spark.sql(
                    f"ALTER TABLE {self.name} DROP PARTITION ({partition_spec})"
                )
        with session_setting(
            self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"
        ):
            staged_df.select(*target_df.columns).write.insertInto(
                self.name, overwrite=True
            )
        self._note(copied="true")

    def _note(self, **properties: str) -> None:
        assignments = ", ".join(f"'{key}' = {{{key}}}" for key in properties)
        self.spark.sql(
            f"ALTER TABLE {self._staging} SET TBLPROPERTIES ({assignments})",
            **properties,
        )

    def _last_merge(self) -> dict[str, str]:
        if not self.spark.catalog.tableExists(self._staging):
            return {}
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._staging}").collect())
