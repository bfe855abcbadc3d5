"""Landing folder -> bronze: parse, validate, append, quarantine.

Landed records arrive as files; the stream validates each record
(``sources.landing``), appends accepted readings to bronze and writes rejected
records with their reason to a quarantine table. A reading's commit is the end of
the 2-second interval in which it landed, whichever micro-batch brings it, so all
that follows from bronze is the same however the records are split up. Both outputs of a micro-batch go to that batch's own partition and a
replayed batch finds them complete, so a restart neither loses nor repeats
records. The default trigger commits every 2 seconds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import StorageLevel
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.constants import BRONZE_SCHEMA, LANDING_SCHEMA, READING_FIELDS
from fleetpulse.sources.landing import mend_records, validate_records
from fleetpulse.sources.tables import BRONZE_TABLE, QUARANTINE_TABLE, TABLE_DDL, point_table
from fleetpulse.streaming import pipeline, storage

LANDED_BRONZE_SCHEMA = T.StructType([LANDING_SCHEMA["record_id"], *(BRONZE_SCHEMA[x] for x in (*READING_FIELDS, "committed_at"))])


@dataclass(frozen=True)
class IngestLayout:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/tables/{BRONZE_TABLE}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/tables/{QUARANTINE_TABLE}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoints/ingest"


def commit_time(landed: str = "landed_at", seconds: int = 2) -> Column:
    """End of the interval ``[start, start + seconds)`` that holds the landing time."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(landed) / width) * width + width)


class IngestBatch:
    """``foreachBatch`` body: one bronze commit per micro-batch."""

    def __init__(self, layout: IngestLayout):
        self.layout = layout

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accepted_dir = f"{self.layout.bronze}/batch_id={batch_id}"
        rejected_dir = f"{self.layout.quarantine}/batch_id={batch_id}"
        if storage.exists(spark, accepted_dir) and storage.exists(spark, rejected_dir):
            return  # replay of a batch that already completed
        # Each body is parsed once; both outputs read the persisted verdicts.
        # They hold the text of rejected records only, since it takes most of the room.
        judged = validate_records(batch).withColumn("committed_at", commit_time())
        judged = judged.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
        judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
        accepted = judged.where("reason IS NULL").select("record_id", *READING_FIELDS, "committed_at")
        rejected = judged.where("reason IS NOT NULL").select(
            "record_id", "landed_at", "source_file", "body", "reason", F.current_timestamp().alias("quarantined_at")
        )
        storage.publish(spark, accepted, accepted_dir, f"{self.layout.root}/staging")
        storage.publish(spark, rejected, rejected_dir, f"{self.layout.root}/staging")
        judged.unpersist()


def read_landing_stream(spark: SparkSession, source: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Landed records (``record_id``, ``landed_at``, ``source_file``, ``body``)
    as a stream of Parquet files."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def start_ingest(landing: DataFrame, layout: IngestLayout, trigger: str = "2 seconds") -> StreamingQuery:
    writer = landing.writeStream.foreachBatch(IngestBatch(layout)).option("checkpointLocation", layout.checkpoint)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def create_ingest_tables(spark: SparkSession, layout: IngestLayout, schema: str) -> None:
    """Let the catalog tables of bronze and quarantine name this layout's files."""
    for table, path in ((BRONZE_TABLE, layout.bronze), (QUARANTINE_TABLE, layout.quarantine)):
        storage.make_folder(spark, path)
        point_table(spark, schema, table, path)


def run_from_landing(
    spark: SparkSession, landing: DataFrame, root: str, trigger: str = "2 seconds", schema: str | None = None
) -> list[StreamingQuery]:
    """Start (or resume) the whole path from landed records to both gold tables,
    each stage with its checkpoint below ``root``. With ``availableNow`` the call
    returns when everything that has landed is in the tables."""
    layout = IngestLayout(root)
    storage.make_folder(spark, layout.bronze)
    ingest = start_ingest(landing, layout, trigger)
    if trigger == "availableNow":
        ingest.awaitTermination()
    bronze = pipeline.read_bronze_stream(spark, layout.bronze, nested=True)
    return [ingest, *pipeline.run_pipeline(spark, bronze, pipeline.PipelineLayout(root), trigger, schema)]


def read_bronze_table(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    return spark.read.schema(LANDED_BRONZE_SCHEMA).parquet(layout.bronze)


def _rejected(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    rows = spark.read.schema(TABLE_DDL[QUARANTINE_TABLE][0]).parquet(layout.quarantine)
    return rows.select("record_id", "landed_at", "body", "reason", "quarantined_at")


def _replays(spark: SparkSession, layout: IngestLayout) -> list[int]:
    """Partitions of the bronze table that hold mended records."""
    return sorted(x for x in storage.batch_ids(spark, layout.bronze) if x < 0)


def read_quarantine(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Rejected records that no replay has brought into the bronze table."""
    rows = _rejected(spark, layout)
    replays = [f"{layout.bronze}/batch_id={x}" for x in _replays(spark, layout)]
    if replays:
        rows = rows.join(spark.read.parquet(*replays).select("record_id"), "record_id", "left_anti")
    return rows


def replay_quarantine(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Mend quarantined records whose fault is only in their form, and append them to
    the bronze table. Returns them with the ``reason`` they had been rejected for.

    Appearing in bronze takes a record out of quarantine, so one step does both and a
    replay that is cut short changes nothing. Mended readings keep the commit of their
    landing time. The silver stream sets aside those behind its watermark, and the repair of
    late data adds them. Run one replay at a time."""
    number = min(_replays(spark, layout), default=0) - 1
    target = f"{layout.bronze}/batch_id={number}"
    # Kept before it is filtered, so that each body is parsed once.
    judged = mend_records(read_quarantine(spark, layout)).withColumn("committed_at", commit_time())
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    mended = judged.where(F.col("left").isNull())
    if mended.isEmpty():
        judged.unpersist()
        return spark.createDataFrame([], mended.select("record_id", "reason", *READING_FIELDS).schema)
    accepted = mended.select("record_id", *READING_FIELDS, "committed_at")
    storage.publish(spark, accepted, target, f"{layout.root}/staging")
    judged.unpersist()
    reasons = _rejected(spark, layout).select("record_id", "reason")
    return spark.read.parquet(target).join(reasons, "record_id").select("record_id", "reason", *READING_FIELDS)
