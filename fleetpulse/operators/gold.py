"""Silver to gold: per-minute statistics and anomalies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.constants import ANOMALY_COLUMNS, THRESHOLDS, WINDOW_DURATION
from fleetpulse.functions import is_alert, is_anomaly


def minute_aggregates(
    silver: DataFrame,
    window: str = WINDOW_DURATION,
    delay: str | None = None,
) -> DataFrame:
    """Tumbling event-time windows ``[start, start + window)`` per site and type:
    average, minimum and maximum reading, row count, ALERT count and mean lag.

    ``delay`` adds a watermark for streaming input so closed windows are
    emitted once and their state dropped. A hash aggregate with a partial
    (map-side) step, so hot groups are combined before the shuffle."""
    if delay is not None:
        silver = silver.withWatermark("event_time", delay)
    return (
        silver.groupBy(F.window("event_time", window).alias("w"), "site", "sensor_type")
        .agg(
            F.avg("reading_value").alias("avg_value"),
            F.min("reading_value").alias("min_value"),
            F.max("reading_value").alias("max_value"),
            F.count(F.lit(1)).alias("n_readings"),
            F.count_if(is_alert()).alias("n_alerts"),
            F.avg("ingest_lag_ms").alias("avg_ingest_lag_ms"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "site",
            "sensor_type",
            "avg_value",
            "min_value",
            "max_value",
            "n_readings",
            "n_alerts",
            "avg_ingest_lag_ms",
        )
    )


def anomalies(silver: DataFrame, thresholds: Mapping[str, float] = THRESHOLDS) -> DataFrame:
    """Silver rows with a device ALERT or a hard-threshold breach. Stateless."""
    return silver.where(is_anomaly(thresholds)).select(*ANOMALY_COLUMNS)
