"""Alerts for operators: anomaly incidents, slow devices, silent sites, bad firmware."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import is_anomaly
from fleetpulse.functions.readings import AsOf, as_of_column


def anomaly_incidents(anomalies: DataFrame, max_gap_s: int = 120) -> DataFrame:
    """Join a device's anomalies into incidents: one ends when no further
    anomaly follows within ``max_gap_s`` seconds."""
    in_order = Window.partitionBy("device_id").orderBy("event_time")
    micros = F.unix_micros("event_time")
    gap = micros - F.lag(micros).over(in_order)
    starts = F.coalesce((gap > max_gap_s * 1_000_000).cast("int"), F.lit(1))
    numbered = anomalies.withColumn("_new", starts).withColumn("_incident", F.sum("_new").over(in_order))
    return (
        numbered.groupBy("device_id", "_incident")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("n_anomalies"),
            F.count_if(F.col("status") == "ALERT").alias("n_alert_status"),
        )
        .drop("_incident")
    )


def ingest_lag_alerts(silver: DataFrame, bound_ms: float = 5000.0) -> DataFrame:
    """Devices whose 95th-percentile ingest lag within a minute of ingestion
    exceeds ``bound_ms``. The percentile is the lag at rank 95n/100, rounded up."""
    group = ["window_start", "device_id"]
    rows = silver.select(F.date_trunc("minute", "ingestion_time").alias("window_start"), "device_id", "ingest_lag_ms")
    # Most device minutes have no lag above the bound; they can't have such a percentile either.
    slow = rows.groupBy(*group).agg(
        F.count("*").alias("n_readings"),
        F.max("ingest_lag_ms").alias("max_lag_ms"),
        F.sort_array(F.collect_list(F.when(F.col("ingest_lag_ms") > bound_ms, F.col("ingest_lag_ms")))).alias("_above"),
    )
    from_top = F.expr("n_readings - (95 * n_readings + 99) div 100")
    place = F.size("_above") - from_top
    return slow.where(place > 0).select(
        *group, "n_readings", F.element_at("_above", place.cast("int")).alias("p95_lag_ms"), "max_lag_ms"
    )


def site_outages(silver: DataFrame, as_of: AsOf = None, least_minutes: int = 10) -> DataFrame:
    """Minutes before ``as_of`` in which a site that normally reports has no
    readings. A site does so if it has readings in ``least_minutes`` minutes and in
    half of those from its first to its last."""
    minute = F.date_trunc("minute", "event_time").alias("window_start")
    minutes = silver.select("site", minute).distinct().where(F.col("window_start") < as_of_column(as_of))
    seconds = F.unix_timestamp("window_start")
    regular = (
        minutes.groupBy("site")
        .agg(F.count("*").alias("n"), ((F.max(seconds) - F.min(seconds)) / 60 + 1).alias("span"))
        .where((F.col("n") >= least_minutes) & (2 * F.col("n") >= F.col("span")))
        .select("site")
    )
    following = F.lead("window_start").over(Window.partitionBy("site").orderBy("window_start"))
    step = F.expr("INTERVAL 1 MINUTE")
    end = F.coalesce(following, F.date_trunc("minute", as_of_column(as_of) + F.expr("INTERVAL '59.999999' SECOND")))
    gaps = minutes.join(regular, "site", "left_semi").withColumn("_end", end)
    gaps = gaps.where(F.col("_end") > F.col("window_start") + step)
    silent = F.explode(F.sequence(F.col("window_start") + step, F.col("_end") - step, step))
    return gaps.select("site", silent.alias("silent"), F.col("window_start").alias("last_window_start")).withColumnRenamed(
        "silent", "window_start"
    )


def firmware_health(fleet: DataFrame, silver: DataFrame) -> DataFrame:
    """Anomaly rate and ingest lag of the devices that run each firmware version.
    Readings shrink to one row per device before they meet the registry."""
    devices = silver.groupBy("device_id").agg(
        F.count("*").alias("n"), F.count_if(is_anomaly()).alias("bad"), F.sum("ingest_lag_ms").alias("lag")
    )
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    return (
        fleet.select("device_id", "firmware")
        .join(devices, "device_id", "left")
        .groupBy("firmware")
        .agg(
            F.count("*").alias("n_devices"),
            F.count("n").alias("n_reporting"),
            total("n").alias("n_readings"),
            total("bad").alias("n_anomalies"),
            (F.sum("bad") / F.sum("n")).alias("anomaly_rate"),
            (F.sum("lag") / F.sum("n")).alias("avg_ingest_lag_ms"),
        )
    )
