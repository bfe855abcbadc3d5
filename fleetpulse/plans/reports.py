"""Freshness, throughput, trend and anomaly reports.

Each report takes the table it reads and an ``as_of`` clock (a literal for
reproducible reports, ``None`` for the query's start time). Look-backs are
inclusive and open-ended: rows stamped after ``as_of`` are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.constants import PERCENTILE_ACCURACY
from fleetpulse.functions import trailing, whole_seconds_between
from fleetpulse.functions.readings import AsOf, as_of_column


def _latency_s() -> Column:
    """End-to-end latency in whole seconds, each clock cut to whole seconds first."""
    return whole_seconds_between("ingestion_time", "event_time")


def _latency_percentiles(prefix: str = "e2e_latency") -> list[Column]:
    p = F.percentile_approx(_latency_s(), F.array(F.lit(0.5), F.lit(0.95)), PERCENTILE_ACCURACY)
    return [p.alias("_lat")]


def _freshness_select(as_of: AsOf, *keys: str, with_clock: bool = True) -> list[Column]:
    cols: list[Column] = [F.col(k) for k in keys]
    cols += [F.col("rows_total"), F.col("last_ingested_at")]
    if with_clock:
        cols.append(as_of_column(as_of).alias("clock_now"))
    cols += [
        whole_seconds_between(as_of_column(as_of), "last_ingested_at").alias("seconds_since_last_row"),
        F.col("_lat")[0].alias("e2e_latency_p50_s"),
        F.col("_lat")[1].alias("e2e_latency_p95_s"),
    ]
    return cols


def freshness(silver: DataFrame, as_of: AsOf = None, minutes: int = 5) -> DataFrame:
    """One row over rows ingested in the last ``minutes``: count, last ingestion,
    seconds since it, and approximate p50/p95 of whole-second latency."""
    recent = silver.where(trailing("ingestion_time", minutes, as_of))
    agg = recent.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.max("ingestion_time").alias("last_ingested_at"),
        *_latency_percentiles(),
    )
    return agg.select(*_freshness_select(as_of))


def freshness_by_site(silver: DataFrame, as_of: AsOf = None, minutes: int = 5) -> DataFrame:
    """``freshness`` per site; sites with no recent rows get 0 and NULLs.

    Metrics are conditional aggregates over all of a site's rows, so every
    site that occurs appears without a second scan or a join."""
    recent = trailing("ingestion_time", minutes, as_of)
    agg = silver.groupBy("site").agg(
        F.count_if(recent).alias("rows_total"),
        F.max(F.when(recent, F.col("ingestion_time"))).alias("last_ingested_at"),
        F.percentile_approx(
            F.when(recent, _latency_s()), F.array(F.lit(0.5), F.lit(0.95)), PERCENTILE_ACCURACY
        ).alias("_lat"),
    )
    return agg.select(*_freshness_select(as_of, "site", with_clock=False))


def dash_freshness(silver: DataFrame, as_of: AsOf = None, minutes: int = 5) -> DataFrame:
    """Dashboard freshness: only the row count is limited to the last
    ``minutes``; staleness and latency cover all history."""
    agg = silver.agg(
        F.count_if(trailing("ingestion_time", minutes, as_of)).alias("rows_total"),
        F.max("ingestion_time").alias("last_ingested_at"),
        *_latency_percentiles(),
    )
    return agg.select(*_freshness_select(as_of, with_clock=False))


def _rate(count_col: str, seconds: int = 60) -> Column:
    """Rows per second to one decimal, rounded half up in exact decimal arithmetic."""
    return F.round(F.col(count_col).cast("decimal(20,0)") / F.lit(seconds), 1).cast("double")


def _throughput_counts(as_of: AsOf, windows: tuple[int, ...]) -> list[Column]:
    return [
        F.count_if(trailing("ingestion_time", m, as_of)).alias(f"rows_{m}m") for m in windows
    ]


def throughput(silver: DataFrame, as_of: AsOf = None, windows: tuple[int, ...] = (1, 5, 60)) -> DataFrame:
    """Rows ingested in the last 1, 5 and 60 minutes and the last minute's rate.

    The widest look-back is also applied as a WHERE, so the scan reads only
    the last hour's row groups."""
    widest = max(windows)
    agg = silver.where(trailing("ingestion_time", widest, as_of)).agg(*_throughput_counts(as_of, windows))
    return agg.select(*[f"rows_{m}m" for m in windows], _rate(f"rows_{min(windows)}m").alias("events_per_second_1m"))


def throughput_by_site(silver: DataFrame, as_of: AsOf = None, windows: tuple[int, ...] = (1, 5, 60)) -> DataFrame:
    """``throughput`` per site; every site in silver appears, zeros included."""
    agg = silver.groupBy("site").agg(*_throughput_counts(as_of, windows))
    return agg.select(
        "site", *[f"rows_{m}m" for m in windows], _rate(f"rows_{min(windows)}m").alias("events_per_second_1m")
    )


def recent_trends(minute_agg: DataFrame, as_of: AsOf = None, minutes: int = 15, limit: int = 50) -> DataFrame:
    """Newest ``limit`` aggregate rows of the last ``minutes``, rounded for display.
    Planned as a top-k (TakeOrderedAndProject), never a full sort."""
    return (
        minute_agg.where(trailing("window_start", minutes, as_of))
        .orderBy(F.col("window_start").desc(), F.col("site").asc(), F.col("sensor_type").asc())
        .limit(limit)
        .select(
            "window_start",
            "site",
            "sensor_type",
            F.round("avg_value", 2).alias("avg_value"),
            "n_readings",
            "n_alerts",
            F.round("avg_ingest_lag_ms", 1).alias("avg_ingest_lag_ms"),
        )
    )


def _latest_anomalies(anoms: DataFrame, as_of: AsOf, minutes: int, limit: int) -> DataFrame:
    return (
        anoms.where(trailing("event_time", minutes, as_of))
        .orderBy(F.col("event_time").desc(), F.col("device_id").asc())
        .limit(limit)
    )


def recent_anomalies(anoms: DataFrame, as_of: AsOf = None, minutes: int = 10, limit: int = 50) -> DataFrame:
    """Newest ``limit`` anomalies by event time in the last ``minutes``."""
    return _latest_anomalies(anoms, as_of, minutes, limit).select(
        "event_time",
        "device_id",
        "site",
        "sensor_type",
        "reading_value",
        "unit",
        "status",
        F.round("ingest_lag_ms", 1).alias("ingest_lag_ms"),
    )


def dash_minute_trends(minute_agg: DataFrame, as_of: AsOf = None, minutes: int = 30) -> DataFrame:
    """Every aggregate row of the last ``minutes``, unrounded, for the trend line."""
    return minute_agg.where(trailing("window_start", minutes, as_of)).select(
        "window_start", "site", "sensor_type", "avg_value", "n_readings", "n_alerts"
    )


def dash_anomalies_recent(anoms: DataFrame, as_of: AsOf = None, minutes: int = 30, limit: int = 100) -> DataFrame:
    """Newest ``limit`` anomalies of the last ``minutes`` for the dashboard table."""
    return _latest_anomalies(anoms, as_of, minutes, limit).select(
        "event_time", "device_id", "site", "sensor_type", "reading_value", "unit", "status"
    )


def dash_anomalies_by_sensor(anoms: DataFrame, as_of: AsOf = None, minutes: int = 30) -> DataFrame:
    """Anomaly count per sensor type over the last ``minutes``, largest first."""
    return (
        anoms.where(trailing("event_time", minutes, as_of))
        .groupBy("sensor_type")
        .agg(F.count(F.lit(1)).alias("n_anomalies"))
        .orderBy(F.col("n_anomalies").desc(), F.col("sensor_type").asc())
    )
