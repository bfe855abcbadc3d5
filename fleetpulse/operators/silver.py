"""Bronze to silver: typing, ingestion stamp and lag, drop rules, deduplication."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.constants import SILVER_COLUMNS
from fleetpulse.functions import epoch_to_timestamp, lag_ms
from fleetpulse.functions.readings import AsOf, as_of_column
from fleetpulse.operators.expectations import SILVER_RULES, Rule, apply_drop_rules

# Columns that order copies of one reading: first commit wins, and the
# payload breaks ties so reruns pick the same survivor, preferring filled
# fields over NULLs.
_TIEBREAK = ("reading_value", "site", "sensor_type", "unit", "status")
# A task sorts so many readings in about 200 MB of memory.
READINGS_PER_TASK = 1_000_000


def typed_readings(bronze: DataFrame, clock: str | Column = "committed_at") -> DataFrame:
    """Bronze rows with a timestamp event time, ``ingestion_time`` taken from
    ``clock`` (the commit time in batch, ``current_timestamp()`` live) and
    the ingest lag in milliseconds."""
    clock_col = F.col(clock) if isinstance(clock, str) else clock
    return (
        bronze.withColumn("ingestion_time", clock_col)
        .withColumn("event_time", epoch_to_timestamp("event_time"))
        .withColumn("reading_value", F.col("reading_value").cast("double"))
        .withColumn("ingest_lag_ms", lag_ms("ingestion_time", "event_time"))
    )


def first_copy_order() -> list[Column]:
    return [F.col("ingestion_time").asc()] + [F.col(c).asc_nulls_last() for c in _TIEBREAK]


def keep_first_copy(
    df: DataFrame, keys: tuple[str, ...] = ("device_id", "event_time"), n_rows: int = 0
) -> DataFrame:
    """One row per key: the copy with the earliest ``ingestion_time``.

    One hash shuffle on the key. It comes first: left to itself, Spark would sort
    every input split before the shuffle to drop a few copies early, and a split
    holds many millions of readings. The key includes the event time,
    so a device sending a third of all rows still spreads over partitions.

    Give ``n_rows`` if it is known: a large table then gets more partitions than the
    session's setting, so that no task has to spill what it sorts."""
    tasks = math.ceil(n_rows / READINGS_PER_TASK)
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        df = df.repartition(tasks, *keys)
    else:
        df = df.repartition(*keys)
    w = Window.partitionBy(*keys).orderBy(*first_copy_order())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_readings(typed: DataFrame, n_rows: int = 0) -> DataFrame:
    """Silver rows: the first copy of each typed reading. The lag follows from the
    times, so it is worked out after the shuffle instead of moving through it."""
    kept = keep_first_copy(typed.select(*(x for x in SILVER_COLUMNS if x != "ingest_lag_ms")), n_rows=n_rows)
    return kept.withColumn("ingest_lag_ms", lag_ms("ingestion_time", "event_time")).select(*SILVER_COLUMNS)


def clean_readings(
    bronze: DataFrame,
    clock: str | Column = "committed_at",
    rules: tuple[Rule, ...] = SILVER_RULES,
) -> DataFrame:
    """Silver rows from a batch bronze DataFrame (``readings_clean``)."""
    valid = apply_drop_rules(bronze, rules)
    typed = typed_readings(valid, clock)
    return first_readings(typed)


def typed_valid(bronze: DataFrame) -> DataFrame:
    """Typed readings that pass the drop rules, copies included."""
    return typed_readings(apply_drop_rules(bronze, SILVER_RULES))


def first_ingestions(bronze: DataFrame) -> DataFrame:
    """``event_time`` and the first ``ingestion_time`` of each silver reading."""
    return (
        typed_valid(bronze)
        .groupBy("device_id", "event_time")
        .agg(F.min("ingestion_time").alias("ingestion_time"))
        .select("event_time", "ingestion_time")
    )


def since(bronze: DataFrame, minutes: int, as_of: AsOf) -> DataFrame:
    """Raw rows whose event time isn't older than ``minutes`` before ``as_of``. All
    copies of a reading share its event time, so none of them is lost."""
    bound = F.unix_micros(as_of_column(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes)))
    return bronze.where(F.col("event_time") >= bound / F.lit(1e6) - F.lit(0.001))
