"""Distributions and breakdowns of silver readings: lag, values, status
labels, sensor types, clocks and per-minute activity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.constants import PERCENTILE_ACCURACY, THRESHOLDS, WINDOW_DURATION
from fleetpulse.functions import breach, derived_status, is_alert, is_known_type


def _percentiles(col: str, ps: tuple[float, ...]):
    return F.percentile_approx(col, F.array(*[F.lit(p) for p in ps]), PERCENTILE_ACCURACY)


def lag_by_site_type(silver: DataFrame) -> DataFrame:
    """Ingest lag per site and type: exact count, mean, min and max, and
    p50/p95/p99 from mergeable sketches (partial aggregation, no sort)."""
    agg = silver.groupBy("site", "sensor_type").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("ingest_lag_ms").alias("avg_lag_ms"),
        F.min("ingest_lag_ms").alias("min_lag_ms"),
        F.max("ingest_lag_ms").alias("max_lag_ms"),
        _percentiles("ingest_lag_ms", (0.5, 0.95, 0.99)).alias("_p"),
    )
    return agg.select(
        "site",
        "sensor_type",
        "n_readings",
        "avg_lag_ms",
        "min_lag_ms",
        "max_lag_ms",
        F.col("_p")[0].alias("p50_lag_ms"),
        F.col("_p")[1].alias("p95_lag_ms"),
        F.col("_p")[2].alias("p99_lag_ms"),
    )


def reading_quantiles_by_type(silver: DataFrame) -> DataFrame:
    """Value distribution per sensor type over non-NaN readings."""
    agg = (
        silver.where(~F.isnan("reading_value"))
        .groupBy("sensor_type")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.min("reading_value").alias("min_value"),
            F.max("reading_value").alias("max_value"),
            _percentiles("reading_value", (0.01, 0.5, 0.99, 0.999)).alias("_p"),
        )
    )
    return agg.select(
        "sensor_type",
        "n_readings",
        "min_value",
        "max_value",
        *[F.col("_p")[i].alias(n) for i, n in enumerate(("p01", "p50", "p99", "p999"))],
    )


def classify_status(silver: DataFrame) -> DataFrame:
    """Each silver reading with the status the fleet's rule derives from its value."""
    return silver.select(
        "device_id",
        "event_time",
        "sensor_type",
        "reading_value",
        "status",
        derived_status().alias("derived_status"),
    )


def status_mismatch(classified: DataFrame) -> DataFrame:
    """Reported against derived status per known sensor type."""
    return (
        classified.where(is_known_type())
        .groupBy("sensor_type", "status", "derived_status")
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )


def breach_vs_alert(silver: DataFrame, thresholds: Mapping[str, float] = THRESHOLDS) -> DataFrame:
    """How device ALERT labels and threshold breaches agree, per sensor type."""
    a, b = is_alert(), breach(thresholds=thresholds)
    return silver.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(a).alias("n_alert"),
        F.count_if(b).alias("n_breach"),
        F.count_if(a & b).alias("n_both"),
        F.count_if(a & ~b).alias("n_alert_only"),
        F.count_if(~a & b).alias("n_breach_only"),
    )


def unknown_type_breakdown(silver: DataFrame) -> DataFrame:
    """Silver rows failing the known-type rule, by their raw sensor type."""
    per_device = (
        silver.where(~is_known_type())
        .groupBy("sensor_type", "device_id", "site")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_device.groupBy("sensor_type").agg(
        F.sum("n").alias("n_readings"),
        F.count_distinct("device_id").alias("n_devices"),
        F.count_distinct("site").alias("n_sites"),
    )


def clock_skew_devices(silver: DataFrame) -> DataFrame:
    """Devices with readings stamped after their own ingestion."""
    ahead = F.col("ingest_lag_ms") < 0
    agg = silver.groupBy("device_id").agg(
        F.count_if(ahead).alias("n_ahead"),
        F.count(F.lit(1)).alias("n_readings"),
        F.max(F.when(ahead, -F.col("ingest_lag_ms"))).alias("max_ahead_ms"),
        F.min(F.when(ahead, F.col("event_time"))).alias("first_ahead_event_time"),
    )
    return agg.where(F.col("n_ahead") > 0)


def active_devices_per_minute(silver: DataFrame, window: str = WINDOW_DURATION) -> DataFrame:
    """Distinct reporting devices and rows per site and event-time minute."""
    per_device = silver.groupBy(F.window("event_time", window).start.alias("window_start"), "site", "device_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_device.groupBy("window_start", "site").agg(
        F.count(F.lit(1)).alias("n_devices"),
        F.sum("n").alias("n_readings"),
    )


def anomalies_per_minute(
    anoms: DataFrame, window: str = WINDOW_DURATION, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Anomalies per event-time minute and sensor type, split by cause."""
    per_device = anoms.groupBy(
        F.window("event_time", window).start.alias("window_start"), "sensor_type", "device_id"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_alert()).alias("n_alert_status"),
        F.count_if(breach(thresholds=thresholds)).alias("n_breach"),
    )
    return per_device.groupBy("window_start", "sensor_type").agg(
        F.sum("n").alias("n_anomalies"),
        F.sum("n_alert_status").alias("n_alert_status"),
        F.sum("n_breach").alias("n_breach"),
        F.count(F.lit(1)).alias("n_devices"),
    )
