"""Add readings that the gold streams can't take any more to all pipeline tables.

The silver stream sets such readings aside. A repair adds them to silver as one
partition, adds their anomalies, and revises the per-minute rows of closed windows: the
partitions that hold them are written anew, and the old ones stay unread. Windows that are still open stay the stream's; the next repair looks at
them again. Run it while the streams stand still, after they have processed
everything; they go on afterwards and read only what arrives later.

A repair's partitions carry a negative ``batch_id`` that follows from the stream's
progress. The silver partition comes last, so a repair that was cut short is done
again and ends in the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.constants import MINUTE_AGG_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA, WATERMARK_DELAY_S
from fleetpulse.operators import gold
from fleetpulse.operators.silver import keep_first_copy
from fleetpulse.sources.tables import SILVER_TABLE
from fleetpulse.streaming import storage
from fleetpulse.streaming.pipeline import LATE, PipelineLayout, minute_partitions, name_minutes, read_silver

_KEY = ("window_start", "site", "sensor_type")


def repair_late_data(spark: SparkSession, layout: PipelineLayout, schema: str | None = None) -> DataFrame:
    """Add the readings dropped as late. Returns the revised per-minute rows with
    ``n_late``, the readings each one gained."""
    return add_readings(spark, layout, LATE, schema)


def _repair_id(batch_id: int, kind: str) -> int:
    """Partition of the repair made after the stream's batch ``batch_id``."""
    return -2 * (batch_id + 1) - (kind == LATE)  # late readings come after those behind


def _repaired_batch(silver_ids: list[int], kind: str) -> int:
    """The stream's last batch before the latest repair of this kind; -1 if there was none."""
    own = [-x // 2 - 1 for x in silver_ids if x < 0 and x % 2 == (kind == LATE)]
    return max(own, default=-1)


def _rows(spark: SparkSession, *paths: str) -> DataFrame:
    found = [x for x in paths if storage.exists(spark, x)]
    return spark.read.schema(SILVER_SCHEMA).parquet(*found) if found else spark.createDataFrame([], SILVER_SCHEMA)


def _windows(rows: DataFrame) -> DataFrame:
    start = F.window("event_time", "1 minute").start
    return rows.select(start.alias("window_start"), "site", "sensor_type").distinct()


def _matches(left: DataFrame, right: DataFrame):
    """Join condition on the key of a per-minute row, nulls included."""
    return (
        (left.window_start == right.window_start)
        & left.site.eqNullSafe(right.site)
        & left.sensor_type.eqNullSafe(right.sensor_type)
    )


def add_readings(spark: SparkSession, layout: PipelineLayout, kind: str, schema: str | None = None) -> DataFrame:
    """Add the readings set aside as ``kind`` since the last such repair."""
    silver_ids = storage.batch_ids(spark, layout.silver)
    newest, before = max(silver_ids, default=-1), _repaired_batch(silver_ids, kind)
    work = f"{layout.root}/repairs"
    if newest <= before:
        return spark.createDataFrame([], MINUTE_AGG_SCHEMA).withColumn("n_late", F.lit(0).cast("bigint"))
    number = _repair_id(newest, kind)
    save = lambda frame, path: storage.publish(spark, frame, path, layout.staging)

    aside = layout.set_aside(kind)
    waiting = [x for x in storage.batch_ids(spark, aside) if before < x <= newest]
    found = _rows(spark, *[f"{aside}/batch_id={x}" for x in waiting])
    oldest = found.agg(F.min("event_time")).first()[0]
    known = read_silver(spark, layout)
    if oldest is not None:
        known = known.where(F.col("event_time") >= F.lit(oldest))
    new = keep_first_copy(found).join(known.select("device_id", "event_time"), ["device_id", "event_time"], "left_anti")
    save(new.select(*SILVER_COLUMNS), f"{work}/new/batch_id={number}")
    new = _rows(spark, f"{work}/new/batch_id={number}")

    # Per-minute rows to look at: those of new readings, and those that were open last time.
    left_open = _rows(spark, f"{work}/open/batch_id={_repair_id(before, kind)}")
    touched = new.union(left_open)
    limit = spark.read.parquet(layout.silver_progress).agg(F.max("newest")).first()[0] - WATERMARK_DELAY_S * 1_000_000
    minute = 60_000_000
    closed = F.floor(F.unix_micros("event_time") / minute) * minute + minute <= limit
    save(touched.where(~closed), f"{work}/open/batch_id={number}")
    touched = touched.where(closed)
    changes = f"{work}/changes/batch_id={number}"
    if not storage.exists(spark, changes):
        save(_changed_rows(spark, layout, touched, new, number), changes)
    changed = spark.read.parquet(changes)
    _revise(spark, layout, changed, -number, schema)

    save(gold.anomalies(new), f"{layout.anomalies}/batch_id={number}")
    save(new, f"{layout.silver}/batch_id={number}")
    if schema:
        spark.sql(f"ALTER TABLE `{schema}`.`{SILVER_TABLE}` ADD IF NOT EXISTS PARTITION (batch_id={number})")
    return changed.drop("batch_id")


def _changed_rows(spark: SparkSession, layout: PipelineLayout, touched: DataFrame, new: DataFrame, number: int) -> DataFrame:
    """Per-minute rows that gain readings, worked out anew, with ``n_late`` and the
    partition that holds them."""
    span = touched.agg(F.min("event_time").alias("first"), F.max("event_time").alias("last")).first()
    rows = read_silver(spark, layout)
    if span.first is not None:  # other readings can't share a minute with these
        near = F.col("event_time").between(*(F.lit(x) + F.expr(f"INTERVAL {y} SECONDS") for x, y in ((span[0], -60), (span[1], 60))))
        rows = rows.where(near)
    keys = _windows(touched)
    full = gold.minute_aggregates(rows.union(new))
    full = full.join(keys, _matches(full, keys), "left_semi")
    old = minute_partitions(spark, layout).select(*_KEY, F.col("n_readings").alias("n_before"), "batch_id")
    found = full.join(old, _matches(full, old), "left").select(
        *[full[x] for x in MINUTE_AGG_SCHEMA.names],
        (F.col("n_readings") - F.coalesce("n_before", F.lit(0))).alias("n_late"),
        F.coalesce("batch_id", F.lit(number)).alias("batch_id"),
    )
    return found.where("n_late > 0")


def _revise(spark: SparkSession, layout: PipelineLayout, changed: DataFrame, revision: int, schema: str | None) -> None:
    """Write the partitions of the per-minute table that hold a changed row anew."""
    partitions = [x.batch_id for x in changed.select("batch_id").distinct().collect()]
    target = f"{layout.minute_agg}/revision={revision}"
    if partitions and not storage.exists(spark, target):
        rows = minute_partitions(spark, layout).where(F.col("batch_id").isin(partitions)).drop("revision")
        revised = rows.join(changed, _matches(rows, changed), "left_anti").unionByName(changed.drop("n_late"))
        storage.publish(spark, revised, target, layout.staging, "batch_id")
    if schema:
        name_minutes(spark, schema, {x: layout.minutes(x, revision) for x in partitions})
