"""Event-time watermark judged per ingest commit.

The silver stream sees bronze one commit at a time, in commit order. Before
each commit the watermark is the largest event time among the valid rows of
all earlier commits minus the delay; a valid row at or before it is late and
dropped. Rows of one commit share one watermark.

The watermark of every commit is a prefix maximum over commits. It is
computed without funnelling all commits through one task: commits are
grouped into time buckets, a window gives the running maximum inside each
bucket, and a small table of bucket maxima (one row per bucket) gives the
maximum of all earlier buckets. The same function seeds the prefix with the
maximum carried over from earlier micro-batches when the stream uses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.constants import SILVER_COLUMNS, WATERMARK_DELAY_S
from fleetpulse.operators.expectations import SILVER_RULES, Rule, passes_drop_rules
from fleetpulse.functions import epoch_to_timestamp
from fleetpulse.operators.silver import first_copy_order, typed_readings

COMMIT = "committed_at"


def commit_watermarks(
    rows: DataFrame,
    delay_s: int = WATERMARK_DELAY_S,
    prior_max: Column | None = None,
    bucket: str = "1 hour",
) -> DataFrame:
    """One row per commit: ``committed_at``, ``batch_max`` (largest event time
    in the commit) and ``watermark`` (NULL when nothing came before).

    ``rows`` holds every row of the commits, with a timestamp ``event_time``
    that is NULL for rows failing a drop rule. ``prior_max`` is the largest
    event time already seen."""
    per_commit = (
        rows.groupBy(COMMIT)
        .agg(F.max("event_time").alias("batch_max"))
        .withColumn("_bucket", F.window(COMMIT, bucket).start)
    )
    before_in_bucket = Window.partitionBy("_bucket").orderBy(COMMIT).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_commit = per_commit.withColumn("_max_in_bucket", F.max("batch_max").over(before_in_bucket))

    # Maximum of all earlier buckets: one row per bucket, so this window is tiny.
    buckets = per_commit.groupBy("_bucket").agg(F.max("batch_max").alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_max_before_bucket", F.max("_bucket_max").over(earlier)).select(
        "_bucket", "_max_before_bucket"
    )

    seen = F.greatest(F.col("_max_in_bucket"), F.col("_max_before_bucket"))
    if prior_max is not None:
        seen = F.greatest(seen, prior_max)
    return (
        per_commit.join(buckets, "_bucket", "left")
        .withColumn("watermark", seen - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_s)))
        .select(COMMIT, "batch_max", "watermark")
    )


def typed_rows(bronze: DataFrame, rules: tuple[Rule, ...] = SILVER_RULES) -> DataFrame:
    """Every bronze row with typed silver columns and ``valid`` (passes the drop rules).
    Only valid rows have an event time."""
    typed = typed_readings(bronze.withColumn("valid", passes_drop_rules(rules)), COMMIT)
    return typed.withColumn("event_time", F.when(F.col("valid"), F.col("event_time")))


def mark_late(typed: DataFrame, marks: DataFrame) -> DataFrame:
    """Typed rows with the ``watermark`` of their commit and ``late``. Every commit has
    one in ``marks``, even one holding only invalid rows."""
    late = F.coalesce(F.col("valid") & (F.col("event_time") <= F.col("watermark")), F.lit(False))
    return typed.join(marks.select(COMMIT, "watermark"), COMMIT, "left").withColumn("late", late)


def judge_rows(
    bronze: DataFrame,
    delay_s: int = WATERMARK_DELAY_S,
    rules: tuple[Rule, ...] = SILVER_RULES,
    prior_max: Column | None = None,
) -> DataFrame:
    """Every bronze row with its fate in the silver stream.

    Adds ``valid`` (passes the drop rules), typed silver columns,
    ``watermark`` (of the row's commit), ``late`` and ``first_copy`` (the
    earliest-committed valid copy of its key, which silver keeps unless it is
    late; later copies are late too, since the watermark never falls)."""
    typed = typed_rows(bronze, rules)
    judged = mark_late(typed, commit_watermarks(typed, delay_s, prior_max))
    # Invalid rows have no key to compare; a hash keeps them from meeting in one task.
    spread = F.when(~F.col("valid"), F.xxhash64(COMMIT, "device_id", "site", "reading_value"))
    judged = judged.withColumn("_spread", spread)
    key = Window.partitionBy("valid", "device_id", "event_time", "_spread").orderBy(*first_copy_order())
    return judged.withColumn("first_copy", F.col("valid") & (F.row_number().over(key) == 1)).drop("_spread")


def stream_silver_rows(judged: DataFrame) -> DataFrame:
    """Rows the silver stream adds: first copies that were not late."""
    return judged.where(F.col("first_copy") & ~F.col("late")).select(*SILVER_COLUMNS)


def late_rows(judged: DataFrame) -> DataFrame:
    """Valid bronze rows dropped as late, with the watermark that dropped them."""
    return judged.where("valid AND late").select(
        "device_id",
        "site",
        "sensor_type",
        "status",
        "reading_value",
        "event_time",
        COMMIT,
        "watermark",
    )


def late_rows_by_site(late: DataFrame) -> DataFrame:
    """Size of late-row losses per site and sensor type."""
    behind_ms = (F.unix_micros("watermark") - F.unix_micros("event_time")) / F.lit(1000.0)
    by_device = late.groupBy("site", "sensor_type", "device_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "ALERT").alias("n_alert"),
        F.max(behind_ms).alias("max_behind_ms"),
        F.min(COMMIT).alias("first_committed_at"),
        F.max(COMMIT).alias("last_committed_at"),
    )
    return by_device.groupBy("site", "sensor_type").agg(
        F.sum("n").alias("n_late"),
        F.count(F.lit(1)).alias("n_devices"),
        F.sum("n_alert").alias("n_alert"),
        F.max("max_behind_ms").alias("max_behind_ms"),
        F.min("first_committed_at").alias("first_committed_at"),
        F.max("last_committed_at").alias("last_committed_at"),
    )


def watermark_progress(judged: DataFrame) -> DataFrame:
    """One row per commit: rows received, invalid, late, duplicate and added,
    with the watermark in force."""
    valid, late, first = F.col("valid"), F.col("late"), F.col("first_copy")
    return judged.groupBy(COMMIT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~valid).alias("n_invalid"),
        F.count_if(valid & late).alias("n_late"),
        F.count_if(valid & ~late & ~first).alias("n_duplicate"),
        F.count_if(valid & ~late & first).alias("n_added"),
        F.max("watermark").alias("watermark"),
    )


def closed_windows(minute_agg: DataFrame, seen: DataFrame, delay_s: int = WATERMARK_DELAY_S) -> DataFrame:
    """Aggregate rows whose window the watermark has closed: ``window_end`` at or
    before the largest event time in ``seen`` minus the delay.

    ``seen`` may be the stream's silver rows or, cheaper, the valid bronze
    rows (``valid_event_times``): the largest valid event time is never late,
    so both give the same maximum, and the bronze one is a single scan with a
    partial aggregate instead of a second run of the stream judgement."""
    limit = seen.select(F.max("event_time")).scalar() - F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(delay_s)
    )
    return minute_agg.where(F.col("window_end") <= limit)


def valid_event_times(bronze: DataFrame, rules: tuple[Rule, ...] = SILVER_RULES) -> DataFrame:
    """Event times of the bronze rows that pass the drop rules."""
    return bronze.where(passes_drop_rules(rules)).select(epoch_to_timestamp("event_time").alias("event_time"))


def late_alerts_lost(judged: DataFrame, anomaly_rule: Column) -> DataFrame:
    """Anomalous readings whose first copy was late, so no gold table ever sees them."""
    return judged.where(F.col("first_copy") & F.col("late") & anomaly_rule).select(
        "event_time",
        "ingestion_time",
        "ingest_lag_ms",
        "device_id",
        "site",
        "sensor_type",
        "reading_value",
        "unit",
        "status",
        F.col("ingestion_time").alias(COMMIT),
    )
