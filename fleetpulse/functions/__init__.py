"""Column expressions shared by the jobs; all are built-in Spark functions."""

from fleetpulse.functions.readings import (
    breach,
    derived_status,
    epoch_to_timestamp,
    is_alert,
    is_anomaly,
    is_known_type,
    lag_ms,
    threshold_of,
    trailing,
    whole_seconds_between,
)

__all__ = [
    "breach",
    "derived_status",
    "epoch_to_timestamp",
    "is_alert",
    "is_anomaly",
    "is_known_type",
    "lag_ms",
    "threshold_of",
    "trailing",
    "whole_seconds_between",
]
