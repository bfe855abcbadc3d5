"""Reading the raw tables, and creating the pipeline tables.

Raw tables live as Parquet under a folder given by the caller
(``<folder>/<name>.parquet``). Reads return lazy DataFrames so Catalyst
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.constants import BRONZE_SCHEMA, FLEET_SCHEMA, LANDING_SCHEMA

BRONZE = "sensor_bronze"
LANDING = "landing_records"
FLEET = "device_fleet"
REMOTE = "remote_bronze"

_SCHEMAS = {BRONZE: BRONZE_SCHEMA, REMOTE: BRONZE_SCHEMA, LANDING: LANDING_SCHEMA, FLEET: FLEET_SCHEMA}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Path by which a stream reads one raw table. The table is one file or a folder of
    files; a stream takes both only if its path is a pattern."""
    return f"{folder.rstrip('/')}/{name}.{{parquet}}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one raw table with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BRONZE)


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING)


def read_fleet(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FLEET)


# --- pipeline tables in the session catalog ---------------------------------

SILVER_TABLE = "sensor_readings_clean"
MINUTE_AGG_TABLE = "sensor_minute_agg"
ANOMALIES_TABLE = "sensor_anomalies"
BRONZE_TABLE = "sensor_readings"
QUARANTINE_TABLE = "sensor_readings_quarantine"

TABLE_DDL = {
    BRONZE_TABLE: (
        "device_id STRING, site STRING, sensor_type STRING, reading_value DOUBLE, "
        "unit STRING, status STRING, event_time DOUBLE, committed_at TIMESTAMP",
        "Raw sensor readings as committed by ingest",
        "bronze",
    ),
    QUARANTINE_TABLE: (
        "record_id BIGINT, landed_at TIMESTAMP, source_file STRING, body STRING, reason STRING, quarantined_at TIMESTAMP",
        "Landed records that failed validation, with the reason",
        "quarantine",
    ),
    SILVER_TABLE: (
        "device_id STRING, site STRING, sensor_type STRING, reading_value DOUBLE, "
        "unit STRING, status STRING, event_time TIMESTAMP, ingestion_time TIMESTAMP, "
        "ingest_lag_ms DOUBLE, batch_id BIGINT",
        "Cleaned, typed and deduplicated sensor readings",
        "silver",
    ),
    MINUTE_AGG_TABLE: (
        "window_start TIMESTAMP, window_end TIMESTAMP, site STRING, sensor_type STRING, "
        "avg_value DOUBLE, min_value DOUBLE, max_value DOUBLE, n_readings BIGINT, "
        "n_alerts BIGINT, avg_ingest_lag_ms DOUBLE, batch_id BIGINT",
        "Per-minute reading statistics by site and sensor type",
        "gold",
    ),
    ANOMALIES_TABLE: (
        "event_time TIMESTAMP, ingestion_time TIMESTAMP, ingest_lag_ms DOUBLE, "
        "device_id STRING, site STRING, sensor_type STRING, reading_value DOUBLE, "
        "unit STRING, status STRING",
        "Readings with a device ALERT or a hard-threshold breach",
        "gold",
    ),
}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_tables(spark: SparkSession, schema: str, locations: dict[str, str]) -> list[str]:
    """Create the namespace and every pipeline table named in ``locations``
    (table name -> storage path) unless it already exists. Safe to run twice.
    The silver and the per-minute table are partitioned by the micro-batch that added their rows."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(schema)}")
    created = []
    for table, path in locations.items():
        columns, comment, quality = TABLE_DDL[table]
        partition = " PARTITIONED BY (batch_id)" if table in (SILVER_TABLE, MINUTE_AGG_TABLE) else ""
        # The other tables have a folder for each micro-batch, but no column for it.
        nested = "" if partition else " OPTIONS (recursiveFileLookup 'true')"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote(schema)}.{_quote(table)} ({columns}) USING parquet"
            f"{nested}{partition} LOCATION '{path}' COMMENT '{comment}' "
            f"TBLPROPERTIES ('quality' = '{quality}')"
        )
        created.append(f"{schema}.{table}")
    return created


def point_table(
    spark: SparkSession, schema: str, table: str, path: str, properties: dict[str, object] | None = None
) -> None:
    """Let the catalog table name the files under ``path``, with its comment,
    quality and further ``properties``. Files it named before stay where they are."""
    qualified = f"{_quote(schema)}.{_quote(table)}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(schema)}")
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    create_tables(spark, schema, {table: path})
    if table == SILVER_TABLE:
        spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
    if properties:
        listed = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
        spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({listed})")
