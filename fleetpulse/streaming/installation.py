"""A complete installation of the pipeline: its catalog namespace, the four
tables in it, and the streams that fill them.

An installation makes its own namespace and its own folder below the checkpoint
folder. It can therefore be emptied, started over and removed without touching
tables, files or streams of anybody else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.constants import BRONZE_SCHEMA
from fleetpulse.session import apply_defaults, new_run_folder
from fleetpulse.sources.tables import ANOMALIES_TABLE, BRONZE_TABLE, MINUTE_AGG_TABLE, SILVER_TABLE, point_table
from fleetpulse.streaming import pipeline, storage

TABLES = (BRONZE_TABLE, SILVER_TABLE, MINUTE_AGG_TABLE, ANOMALIES_TABLE)


class Installation:
    """Creates the namespace ``schema``, which must not exist yet, with empty tables."""

    def __init__(self, spark: SparkSession, schema: str):
        apply_defaults(spark)
        self.spark, self.schema = spark, schema
        self.streams: list[StreamingQuery] = []
        spark.sql(f"CREATE SCHEMA `{schema}`")
        self._start_over()

    def _start_over(self) -> None:
        """Let the tables name a new folder, which has no rows and no stream progress."""
        self.layout = pipeline.PipelineLayout(new_run_folder(self.spark, self.schema))
        for table in TABLES:
            storage.make_folder(self.spark, self.layout.table(table))
            point_table(self.spark, self.schema, table, self.layout.table(table))

    def deliver(self, bronze: DataFrame) -> None:
        """Append readings to the bronze table, copies included."""
        bronze.select(BRONZE_SCHEMA.names).write.insertInto(f"`{self.schema}`.`{BRONZE_TABLE}`")

    def run(self, trigger: str = "availableNow", max_files: int | None = None) -> None:
        """Start the streams, or resume them where they stopped. ``availableNow``
        returns when everything delivered is processed."""
        bronze = pipeline.read_bronze_stream(self.spark, self.layout.table(BRONZE_TABLE), max_files=max_files)
        self.streams = pipeline.run_pipeline(self.spark, bronze, self.layout, trigger, self.schema)

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.schema}`.`{table}`")

    def row_counts(self) -> dict[str, int]:
        """Rows of each table, read through the catalog."""
        counts = {}
        for table in TABLES:
            name = f"`{self.schema}`.`{table}`"
            self.spark.catalog.refreshTable(name)
            counts[table] = self.spark.table(name).count()
        return counts

    def reset(self) -> None:
        """Empty all tables, keep their definitions, and forget the streams'
        progress with the data: the next run starts from the beginning."""
        pipeline.stop_pipeline(self.streams)
        emptied = self.layout.root
        self._start_over()
        storage.remove_folder(self.spark, emptied)

    def drop(self, keep_data: bool = False) -> None:
        """Stop the installation's streams, then drop its tables and namespace and
        remove its files. ``keep_data`` only stops the streams. What is gone
        already is no error."""
        pipeline.stop_pipeline(self.streams)
        if keep_data:
            return
        for table in TABLES:
            if self.has_table(table):
                self.spark.sql(f"DROP TABLE `{self.schema}`.`{table}`")
        self.spark.sql(f"DROP SCHEMA IF EXISTS `{self.schema}`")
        storage.remove_folder(self.spark, self.layout.root)
