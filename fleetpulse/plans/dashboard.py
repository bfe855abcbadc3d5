"""The five dashboard datasets, recomputed together on a refresh interval."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetpulse.functions.readings import AsOf
from fleetpulse.plans import reports


def dashboard_datasets(silver: DataFrame, minute_agg: DataFrame, anoms: DataFrame, as_of: AsOf = None) -> dict[str, DataFrame]:
    """Freshness and throughput counters, the trend line, the anomaly table
    and the anomaly bars. Each widget reads columns from one of these."""
    return {
        "dash_freshness": reports.dash_freshness(silver, as_of),
        "dash_throughput": reports.throughput(silver, as_of),
        "dash_minute_trends": reports.dash_minute_trends(minute_agg, as_of),
        "dash_anomalies_recent": reports.dash_anomalies_recent(anoms, as_of),
        "dash_anomalies_by_sensor": reports.dash_anomalies_by_sensor(anoms, as_of),
    }
