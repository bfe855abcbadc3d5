"""End-to-end latency kept as a summary, so that no report rereads readings.

The summary counts readings by ingestion minute and whole seconds of latency.
Counts of several parts simply add up, and exact percentiles of any span follow
from them. It grows with time, not with the number of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.constants import SILVER_SCHEMA
from fleetpulse.functions import whole_seconds_between
from fleetpulse.functions.readings import AsOf, as_of_column, trailing
from fleetpulse.streaming import storage

HISTORY = (
    "minute_start timestamp, n_rows bigint, p50_s bigint, p95_s bigint, "
    "n_rows_so_far bigint, p50_so_far_s bigint, p95_so_far_s bigint"
)
SUMMARY = "minute_start timestamp, latency_s bigint, n bigint, last_ingested_at timestamp, batch_id bigint"


def count_latencies(silver: DataFrame, *keys: str) -> DataFrame:
    """Readings per ingestion minute and whole seconds of latency."""
    minute = F.date_trunc("minute", "ingestion_time").alias("minute_start")
    return silver.groupBy(*keys, minute, whole_seconds_between("ingestion_time", "event_time").alias("latency_s")).agg(
        F.count(F.lit(1)).alias("n"), F.max("ingestion_time").alias("last_ingested_at")
    )


def update_summary(spark: SparkSession, silver: str, summary: str) -> list[int]:
    """Add the partitions of the ``silver`` table that the ``summary`` table lacks, and
    only read those. Returns their numbers. An interrupted update is done again."""
    new = sorted(set(storage.batch_ids(spark, silver)) - set(storage.batch_ids(spark, summary)))
    if new:
        schema = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in SILVER_SCHEMA) + ", batch_id bigint"
        rows = spark.read.schema(schema).option("basePath", silver).parquet(*[f"{silver}/batch_id={x}" for x in new])
        counts = count_latencies(rows, "batch_id")
        writer = counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id").parquet(summary)
    return new


def read_summary(spark: SparkSession, summary: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(summary)


def latency_history(summary: DataFrame) -> DataFrame:
    """Per ingestion minute the latency percentiles of that minute and of all
    history up to its end. Days are worked out side by side, each from the sum of
    the days before it."""
    day = F.to_date("minute_start").alias("day")
    minutes = summary.groupBy(day, "minute_start", "latency_s").agg(F.sum("n").alias("n"))
    last = summary.agg(F.max(day)).first()[0]
    if last is None:
        return summary.sparkSession.createDataFrame([], HISTORY)
    days = minutes.groupBy("day", "latency_s").agg(F.sum("n").alias("n")).where(F.col("day") < F.lit(last))
    later = F.explode(F.sequence(F.date_add("day", 1), F.lit(last))).alias("day")
    before = days.select(later, "latency_s", "n").groupBy("day", "latency_s").agg(F.sum("n").alias("n"))
    before = before.join(minutes.select("day").distinct(), "day", "left_semi")
    # Per minute a row for each latency known by that day: time times distinct seconds.
    values = minutes.select("day", "latency_s").union(before.select("day", "latency_s")).distinct()
    cells = (
        minutes.select("day", "minute_start").distinct().join(values, "day")
        .join(minutes, ["day", "minute_start", "latency_s"], "left")
        .join(before.withColumnRenamed("n", "n_before"), ["day", "latency_s"], "left")
        .select("day", "minute_start", "latency_s", *[F.coalesce(x, F.lit(0)).alias(x) for x in ("n", "n_before")])
    )
    same_latency = Window.partitionBy("day", "latency_s").orderBy("minute_start")
    cells = cells.withColumn("so_far", F.col("n_before") + F.sum("n").over(same_latency))
    upward = Window.partitionBy("minute_start").orderBy("latency_s")
    cells = cells.withColumns({"upto": F.sum("n").over(upward), "upto_so_far": F.sum("so_far").over(upward)})
    whole = Window.partitionBy("minute_start")
    cells = cells.withColumns({"n_rows": F.max("upto").over(whole), "n_rows_so_far": F.max("upto_so_far").over(whole)})

    def percentile(p: int, suffix: str) -> Column:
        """The latency at rank p n / 100, rounded up to a whole rank."""
        reached = F.col(f"upto{suffix}") * 100 >= F.col(f"n_rows{suffix}") * p
        return F.min(F.when(reached, F.col("latency_s"))).alias(f"p{p}{suffix}_s")

    return cells.groupBy("minute_start").agg(
        F.max("n_rows").alias("n_rows"), percentile(50, ""), percentile(95, ""),
        F.max("n_rows_so_far").alias("n_rows_so_far"), percentile(50, "_so_far"), percentile(95, "_so_far"),
    )


def dash_freshness(silver: DataFrame, summary: DataFrame, as_of: AsOf = None, minutes: int = 5) -> DataFrame:
    """The dashboard's freshness row. Staleness and exact latency percentiles of all
    history come from the summary; silver is read for the last ``minutes`` only."""
    counts = summary.groupBy("latency_s").agg(F.sum("n").alias("n"), F.max("last_ingested_at").alias("last"))
    history = counts.agg(
        F.max("last").alias("last_ingested_at"),
        F.array_sort(F.collect_list(F.struct("latency_s", "n"))).alias("_counts"),
    )
    # One entry for each distinct latency: the smallest at which enough readings are reached.
    total = "aggregate(_counts, 0L, (sum, x) -> sum + x.n)"
    reached = (
        "aggregate(_counts, struct(0L AS sum, cast(NULL AS bigint) AS found), (at, x) -> struct(at.sum + x.n AS sum, "
        f"coalesce(at.found, if(at.sum + x.n >= ceil({{p}} * {total} / 100), x.latency_s, NULL)) AS found)).found"
    )
    recent = silver.where(trailing("ingestion_time", minutes, as_of)).agg(F.count(F.lit(1)).alias("rows_total"))
    return history.select(
        recent.scalar().alias("rows_total"),
        "last_ingested_at",
        whole_seconds_between(as_of_column(as_of), "last_ingested_at").alias("seconds_since_last_row"),
        F.expr(reached.format(p=50)).alias("e2e_latency_p50_s"),
        F.expr(reached.format(p=95)).alias("e2e_latency_p95_s"),
    )
