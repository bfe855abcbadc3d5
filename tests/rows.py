"""Builders for small hand-made bronze and landing tables used by the tests.
All device names, values and times here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.constants import BRONZE_SCHEMA, LANDING_SCHEMA

BASE = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
BASE_S = BASE.timestamp()


def bronze(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Rows with defaults: device d1, site s1, temperature 65.0, OK, event at
    BASE + ``t`` seconds, committed at BASE + ``c`` seconds (default t + 1)."""
    out = []
    for r in rows:
        t = r.get("t", 0.0)
        out.append(
            (
                r.get("device_id", "d1"),
                r.get("site", "s1"),
                r.get("sensor_type", "temperature"),
                r.get("reading_value", 65.0),
                r.get("unit", "C"),
                r.get("status", "OK"),
                r["event_time"] if "event_time" in r else (None if t is None else BASE_S + t),
                BASE + dt.timedelta(seconds=r.get("c", (t or 0.0) + 1.0)),
            )
        )
    return spark.createDataFrame(out, BRONZE_SCHEMA)


def landing(spark: SparkSession, bodies: list[str]) -> DataFrame:
    rows = [(i, BASE + dt.timedelta(seconds=i), f"landing/w0/{i // 2:06d}.jsonl", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)
