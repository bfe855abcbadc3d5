"""Schemas and fleet-wide constants of the sensor telemetry model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class SensorProfile:
    """Unit, normal level, noise and hard limit of one sensor type."""

    unit: str
    baseline: float
    sigma: float
    threshold: float


# The fleet's four registered sensor types: unit, baseline, noise sigma and hard threshold.
SENSOR_PROFILES: dict[str, SensorProfile] = {
    "temperature": SensorProfile(unit="C", baseline=65.0, sigma=0.8, threshold=90.0),
    "humidity": SensorProfile(unit="%", baseline=45.0, sigma=1.5, threshold=85.0),
    "vibration": SensorProfile(unit="mm/s", baseline=2.5, sigma=0.3, threshold=8.0),
    "pressure": SensorProfile(unit="kPa", baseline=101.3, sigma=0.2, threshold=110.0),
}

KNOWN_SENSOR_TYPES: tuple[str, ...] = tuple(SENSOR_PROFILES)
THRESHOLDS: dict[str, float] = {t: p.threshold for t, p in SENSOR_PROFILES.items()}

# Status labels a device may report.
STATUS_OK, STATUS_WARN, STATUS_ALERT = "OK", "WARN", "ALERT"

# A reading whose distance from its baseline exceeds this many sigmas is labelled WARN.
WARN_SIGMAS = 2.5

# Period of the slow drift every device shows, in seconds.
DRIFT_PERIOD_S = 300.0

# Event-time watermark delay of the silver and aggregate streams.
WATERMARK_DELAY = "2 minutes"
WATERMARK_DELAY_S = 120

# Width of the gold aggregate's tumbling window.
WINDOW_DURATION = "1 minute"

# Percentile sketches keep the rank error within n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10000

# The seven fields of a reading, as producers send them and bronze stores them.
READING_FIELDS: tuple[str, ...] = (
    "device_id",
    "site",
    "sensor_type",
    "reading_value",
    "unit",
    "status",
    "event_time",
)
STRING_FIELDS: tuple[str, ...] = ("device_id", "site", "sensor_type", "unit", "status")
NUMBER_FIELDS: tuple[str, ...] = ("reading_value", "event_time")
REQUIRED_FIELDS: tuple[str, ...] = ("device_id", "site", "sensor_type", "reading_value", "event_time")

READING_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("reading_value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.DoubleType()),
    ]
)

# Bronze as the ingest service commits it: the reading plus the commit time.
BRONZE_SCHEMA = T.StructType(READING_SCHEMA.fields + [T.StructField("committed_at", T.TimestampType())])

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("reading_value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("ingest_lag_ms", T.DoubleType()),
    ]
)
SILVER_COLUMNS: tuple[str, ...] = tuple(SILVER_SCHEMA.fieldNames())

MINUTE_AGG_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("site", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("avg_value", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("n_readings", T.LongType()),
        T.StructField("n_alerts", T.LongType()),
        T.StructField("avg_ingest_lag_ms", T.DoubleType()),
    ]
)

ANOMALY_COLUMNS: tuple[str, ...] = (
    "event_time",
    "ingestion_time",
    "ingest_lag_ms",
    "device_id",
    "site",
    "sensor_type",
    "reading_value",
    "unit",
    "status",
)
ANOMALY_SCHEMA = T.StructType([SILVER_SCHEMA[c] for c in ANOMALY_COLUMNS])

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

FLEET_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("firmware", T.StringType()),
        T.StructField("installed_at", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
    ]
)
