"""Silver readings against the device registry.

Silver is first reduced to a few rows per device (map-side partial
aggregation absorbs a device that sends most of the rows), and only then
joined with the registry, so the join moves one row per device instead of
every reading. Spark picks broadcast or sort-merge from runtime sizes (AQE);
nothing here assumes the registry is small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.constants import DRIFT_PERIOD_S
from fleetpulse.functions import whole_seconds_between
from fleetpulse.functions.readings import AsOf, as_of_column


def device_staleness(fleet: DataFrame, silver: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per registered device: retired flag, reading count, last event and
    ingestion times and seconds since the last ingestion."""
    per_device = silver.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.max("event_time").alias("last_event_time"),
        F.max("ingestion_time").alias("last_ingested_at"),
    )
    clock = as_of_column(as_of)
    return fleet.select("device_id", "site", "sensor_type", "retired_at").join(
        per_device, "device_id", "left"
    ).select(
        "device_id",
        "site",
        "sensor_type",
        F.coalesce(F.col("retired_at") <= clock, F.lit(False)).alias("retired"),
        F.coalesce(F.col("n_readings"), F.lit(0)).cast("bigint").alias("n_readings"),
        "last_event_time",
        "last_ingested_at",
        whole_seconds_between(clock, "last_ingested_at").alias("seconds_since_last_row"),
    )


def unregistered_devices(fleet: DataFrame, silver: DataFrame) -> DataFrame:
    """Devices in silver with no exactly equal registry entry."""
    per_site = silver.groupBy("device_id", "site").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    per_device = per_site.groupBy("device_id").agg(
        F.sum("n").alias("n_readings"),
        F.count("site").alias("n_sites"),
        F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"),
    )
    return per_device.join(fleet.select("device_id"), "device_id", "left_anti")


def retired_device_readings(fleet: DataFrame, silver: DataFrame) -> DataFrame:
    """Silver rows of retired devices at or after their retirement time."""
    retired = fleet.where(F.col("retired_at").isNotNull()).select("device_id", "retired_at")
    return (
        silver.join(retired, "device_id", "inner")
        .where(F.col("event_time") >= F.col("retired_at"))
        .select("device_id", "event_time", "retired_at", "site", "sensor_type", "reading_value", "status")
    )


def _mismatch(reading: str) -> Column:
    return ~F.col(f"r.{reading}").eqNullSafe(F.col(f"f.{reading}"))


def registry_mismatch(fleet: DataFrame, silver: DataFrame) -> DataFrame:
    """Registered devices whose readings disagree with the registry on site,
    sensor type or unit, with per-field mismatch counts."""
    combos = silver.groupBy("device_id", "site", "sensor_type", "unit").agg(F.count(F.lit(1)).alias("n"))
    joined = combos.alias("r").join(
        fleet.select("device_id", "site", "sensor_type", "unit").alias("f"),
        F.col("r.device_id") == F.col("f.device_id"),
        "inner",
    )
    n = F.col("r.n")
    agg = joined.groupBy(F.col("r.device_id").alias("device_id")).agg(
        F.sum(n).alias("n_readings"),
        F.sum(F.when(_mismatch("site"), n).otherwise(0)).alias("n_site_mismatch"),
        F.sum(F.when(_mismatch("sensor_type"), n).otherwise(0)).alias("n_type_mismatch"),
        F.sum(F.when(_mismatch("unit"), n).otherwise(0)).alias("n_unit_mismatch"),
    )
    return agg.where("n_site_mismatch + n_type_mismatch + n_unit_mismatch > 0")


def device_calibration(fleet: DataFrame, silver: DataFrame, min_peers: int = 3) -> DataFrame:
    """How far each registered device reads above or below its peers, the devices
    of its site and type.

    A device's level is its median reading in one drift period, so the drift that all
    share cancels out. ``peer_offset`` is the median distance from the peers' median
    level over the ``n_windows`` periods in which at least ``min_peers`` devices
    reported, the device included; NULL if there are none."""
    device = ["device_id", "site", "sensor_type"]
    finite = F.abs("reading_value") < float("inf")  # NaN counts as larger
    period = F.window("event_time", f"{int(DRIFT_PERIOD_S)} seconds").start.alias("period")
    levels = (
        silver.where(finite)
        .groupBy(*device, period)
        .agg(F.median("reading_value").alias("level"))
        .join(fleet.select(*device), device, "left_semi")
    )
    peers = Window.partitionBy("site", "sensor_type", "period")
    offsets = levels.select(
        *device, (F.col("level") - F.median("level").over(peers)).alias("offset"), F.count("*").over(peers).alias("n_peers")
    )
    found = offsets.where(F.col("n_peers") >= min_peers).groupBy(*device).agg(
        F.count("*").alias("n"), F.median("offset").alias("peer_offset")
    )
    return fleet.select(*device).join(found, device, "left").select(
        *device, F.coalesce("n", F.lit(0)).cast("bigint").alias("n_windows"), "peer_offset"
    )
