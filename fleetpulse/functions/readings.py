"""Predicates and conversions over reading columns.

Everything here returns a native Column, so it stays inside whole-stage
codegen and can be pushed into scans where Spark allows it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.constants import (
    KNOWN_SENSOR_TYPES,
    SENSOR_PROFILES,
    STATUS_ALERT,
    STATUS_OK,
    STATUS_WARN,
    THRESHOLDS,
    WARN_SIGMAS,
    SensorProfile,
)

AsOf = str | dt.datetime | Column | None


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: str | Column = "event_time") -> Column:
    """Fractional Unix seconds as a timestamp, truncated to whole microseconds.

    NULL, NaN and infinite inputs give NULL instead of failing under ANSI mode.
    """
    return _col(c).try_cast("timestamp")


def lag_ms(later: str | Column = "ingestion_time", earlier: str | Column = "event_time") -> Column:
    """``later - earlier`` in fractional milliseconds; negative when ``earlier`` is ahead."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1000.0)


def whole_seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of whole Unix seconds, as a bigint."""
    return F.unix_timestamp(_col(later)) - F.unix_timestamp(_col(earlier))


def is_known_type(c: str | Column = "sensor_type", types: tuple[str, ...] = KNOWN_SENSOR_TYPES) -> Column:
    """True only for an exact, case- and space-sensitive match of a registered type."""
    return F.coalesce(_col(c).isin(*types), F.lit(False))


def threshold_of(c: str | Column = "sensor_type", thresholds: Mapping[str, float] = THRESHOLDS) -> Column:
    """Hard threshold of the row's sensor type; NULL for unknown types."""
    expr = None
    for sensor_type, limit in thresholds.items():
        expr = (F.when if expr is None else expr.when)(_col(c) == F.lit(sensor_type), F.lit(float(limit)))
    return expr


def breach(
    value: str | Column = "reading_value",
    sensor_type: str | Column = "sensor_type",
    thresholds: Mapping[str, float] = THRESHOLDS,
) -> Column:
    """Strictly above the type's hard threshold. NaN is above every threshold;
    unknown types never breach."""
    return F.coalesce(_col(value) > threshold_of(sensor_type, thresholds), F.lit(False))


def is_alert(status: str | Column = "status") -> Column:
    """The device labelled the reading exactly 'ALERT'; NULL status is not an alert."""
    return F.coalesce(_col(status) == F.lit(STATUS_ALERT), F.lit(False))


def is_anomaly(thresholds: Mapping[str, float] = THRESHOLDS) -> Column:
    """Device ALERT or hard-threshold breach."""
    return is_alert() | breach(thresholds=thresholds)


def derived_status(
    value: str | Column = "reading_value",
    sensor_type: str | Column = "sensor_type",
    profiles: Mapping[str, SensorProfile] = SENSOR_PROFILES,
    k: float = WARN_SIGMAS,
) -> Column:
    """The fleet's status rule applied to the value: ALERT above the hard
    threshold, else WARN beyond ``k`` sigmas from the baseline, else OK.
    NaN gives ALERT; unknown types give NULL."""
    v = _col(value)
    expr = None
    for sensor_type_name, p in profiles.items():
        label = (
            F.when(v > F.lit(p.threshold), F.lit(STATUS_ALERT))
            .when(F.abs(v - F.lit(p.baseline)) > F.lit(k * p.sigma), F.lit(STATUS_WARN))
            .otherwise(F.lit(STATUS_OK))
        )
        cond = _col(sensor_type) == F.lit(sensor_type_name)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def as_of_column(as_of: AsOf) -> Column:
    """The report clock: a fixed instant when given, else the query's start time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        return F.lit(as_of).cast("timestamp")
    return F.to_timestamp(F.lit(str(as_of)))


def trailing(c: str | Column, minutes: int, as_of: AsOf) -> Column:
    """``c >= as_of - minutes``: inclusive, with no upper bound, so rows stamped
    after ``as_of`` are kept. With a literal ``as_of`` this folds to a constant
    comparison that reaches the Parquet scan as a pushed filter."""
    return _col(c) >= as_of_column(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
