"""Jobs that write the pipeline tables, and reports answered from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.constants import SILVER_COLUMNS
from fleetpulse.functions.readings import AsOf
from fleetpulse.operators import gold
from fleetpulse.operators.expectations import SILVER_RULES, rule_metric_columns
from fleetpulse.operators.silver import clean_readings
from fleetpulse.plans import reports
from fleetpulse.plans.dashboard import dashboard_datasets
from fleetpulse.session import apply_defaults, new_run_folder
from fleetpulse.sources.tables import (
    ANOMALIES_TABLE,
    MINUTE_AGG_TABLE,
    SILVER_TABLE,
    point_table,
    read_bronze,
)

SCHEMA = "fleetpulse"


def write_silver(spark: SparkSession, folder: str, schema: str = SCHEMA) -> DataFrame:
    """Build the silver table from bronze and return it as written."""
    path = write_silver_table(spark, folder, schema)
    return spark.read.parquet(f"{path}/batch_id=0").select(*SILVER_COLUMNS)


def write_silver_table(spark: SparkSession, folder: str, schema: str = SCHEMA) -> str:
    """Build the silver table from bronze and return where it is.

    The catalog table ``sensor_readings_clean`` carries the comment and quality
    property; passes and failures of each rule are its properties too.
    """
    apply_defaults(spark)
    root = new_run_folder(spark, "silver")
    counts = Observation("silver_rules")
    bronze = read_bronze(spark, folder).observe(counts, *rule_metric_columns(SILVER_RULES))
    path = f"{root}/{SILVER_TABLE}"
    clean_readings(bronze).write.parquet(f"{path}/batch_id=0")
    point_table(spark, schema, SILVER_TABLE, path, counts.get)
    return path


def _write_gold(spark: SparkSession, frame: DataFrame, table: str, schema: str) -> DataFrame:
    path = f"{new_run_folder(spark, 'gold')}/{table}"
    frame.write.parquet(path)
    if table == MINUTE_AGG_TABLE:
        point_table(spark, schema, table, path)
        spark.sql(f"ALTER TABLE `{schema}`.`{table}` ADD PARTITION (batch_id=0) LOCATION '{path}'")
        return spark.read.parquet(path)
    point_table(spark, schema, table, path)
    return spark.read.parquet(path)


def write_minute_agg(spark: SparkSession, folder: str, schema: str = SCHEMA) -> DataFrame:
    """Build the per-minute gold table and return it as written."""
    apply_defaults(spark)
    silver = clean_readings(read_bronze(spark, folder))
    return _write_gold(spark, gold.minute_aggregates(silver), MINUTE_AGG_TABLE, schema)


def write_anomalies(spark: SparkSession, folder: str, schema: str = SCHEMA) -> DataFrame:
    """Build the anomalies gold table and return it as written."""
    apply_defaults(spark)
    silver = clean_readings(read_bronze(spark, folder))
    return _write_gold(spark, gold.anomalies(silver), ANOMALIES_TABLE, schema)


def silver_table_reports(spark: SparkSession, silver: DataFrame, as_of: AsOf = None) -> DataFrame:
    """The four saved reports over one written silver table, as one frame: the
    report's name, the row's place in it, and its columns."""
    minutes, anomalies = gold.minute_aggregates(silver), gold.anomalies(silver)
    found = [
        ("freshness", reports.freshness(silver, as_of), ["clock_now"]),
        ("throughput", reports.throughput(silver, as_of), ["rows_1m"]),
        ("recent_trends", reports.recent_trends(minutes, as_of), [F.desc("window_start"), "site", "sensor_type"]),
        ("recent_anomalies", reports.recent_anomalies(anomalies, as_of), [F.desc("event_time"), "device_id"]),
    ]
    columns = [
        "rows_total", "last_ingested_at", "clock_now", "seconds_since_last_row", "e2e_latency_p50_s",
        "e2e_latency_p95_s", "rows_1m", "rows_5m", "rows_60m", "events_per_second_1m", "window_start", "site",
        "sensor_type", "avg_value", "n_readings", "n_alerts", "avg_ingest_lag_ms", "event_time", "device_id",
        "reading_value", "unit", "status", "ingest_lag_ms",
    ]
    out = None
    for name, report, order in found:
        # Each report has at most 50 rows, so one window over it is small.
        numbered = report.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        numbered = numbered.withColumn("report", F.lit(name))
        out = numbered if out is None else out.unionByName(numbered, allowMissingColumns=True)
    return out.select("report", "row_no", *columns)


def refresh_dashboard(spark: SparkSession, silver: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Compute and write all five dashboard datasets from one silver table.
    Returns each ``dataset`` with its ``n_rows`` and the ``path`` that holds it."""
    root = new_run_folder(spark, "dashboard")
    rows = []
    for name, frame in dashboard_datasets(silver, gold.minute_aggregates(silver), gold.anomalies(silver), as_of).items():
        frame.write.parquet(f"{root}/{name}")
        rows.append((name, spark.read.parquet(f"{root}/{name}").count(), f"{root}/{name}"))
    return spark.createDataFrame(rows, "dataset string, n_rows bigint, path string")
