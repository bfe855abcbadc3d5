"""Repeated and conflicting readings in bronze.

A key is (device_id, event_time); its payload is the rest of the reading.
All levels aggregate on a prefix of the first level's key, so after one
hash repartition on the key the next two aggregations need no shuffle of
their own; the per-device level shuffles only one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.expectations import SILVER_RULES, Rule, apply_drop_rules
from fleetpulse.operators.silver import typed_readings

PAYLOAD = ("site", "sensor_type", "reading_value", "unit", "status")


def key_payloads(bronze: DataFrame, rules: tuple[Rule, ...] = SILVER_RULES) -> DataFrame:
    """One row per key: rows, distinct payloads (NULL equals NULL, NaN equals
    NaN), reading range and commit range."""
    valid = typed_readings(apply_drop_rules(bronze, rules), "committed_at")
    per_payload = (
        valid.repartition("device_id", "event_time")
        .groupBy("device_id", "event_time", *PAYLOAD)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("committed_at").alias("first_c"),
            F.max("committed_at").alias("last_c"),
        )
    )
    return per_payload.groupBy("device_id", "event_time").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_variants"),
        F.min("reading_value").alias("min_value"),
        F.max("reading_value").alias("max_value"),
        F.min("first_c").alias("first_committed_at"),
        F.max("last_c").alias("last_committed_at"),
    )


def duplicate_summary(keys: DataFrame) -> DataFrame:
    """Per device: rows, distinct keys, extra copies and conflicting keys."""
    return (
        keys.groupBy("device_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count(F.lit(1)).alias("n_keys"),
            F.count_if(F.col("n_variants") >= 2).alias("n_conflicting_keys"),
        )
        .select(
            "device_id",
            "n_rows",
            "n_keys",
            (F.col("n_rows") - F.col("n_keys")).alias("n_extra"),
            "n_conflicting_keys",
        )
    )


def conflicting_readings(keys: DataFrame) -> DataFrame:
    """Keys sent more than once with different payloads."""
    return keys.where(F.col("n_variants") >= 2).select(
        "device_id",
        "event_time",
        "n_rows",
        "n_variants",
        "min_value",
        "max_value",
        "first_committed_at",
        "last_committed_at",
    )
