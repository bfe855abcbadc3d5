"""Named batch jobs over a folder of raw tables.

Each job takes ``(spark, folder)``, reads ``sensor_bronze``,
``landing_records`` or ``device_fleet`` from ``<folder>/<name>.parquet``,
and returns a lazy DataFrame. Reports that look back from a clock use
``report_clock``: an explicit ``as_of`` argument, else the Spark setting
``fleetpulse.as_of``, else the default set with ``set_report_clock``, else the
query's start time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.constants import READING_FIELDS
from fleetpulse.functions import is_anomaly
from fleetpulse.functions.readings import AsOf
from fleetpulse.operators import commit_watermark as cw
from fleetpulse.operators import duplicates, fits, gold, incidents, latency, profiles, registry, silver
from fleetpulse.operators.expectations import expectation_report as _expectation_report
from fleetpulse.plans import reports, written
from fleetpulse.session import apply_defaults, new_run_folder
from fleetpulse.sources import landing as landing_ops
from fleetpulse.sources.tables import (
    ANOMALIES_TABLE,
    BRONZE,
    LANDING,
    MINUTE_AGG_TABLE,
    REMOTE,
    SILVER_TABLE,
    point_table,
    read_bronze,
    read_fleet,
    read_landing,
    read_table,
    stream_path,
)

AS_OF_SETTING = "fleetpulse.as_of"
_default_clock: AsOf = None


def set_report_clock(as_of: AsOf) -> None:
    """Default clock for reports run through these jobs (``None``: now).
    Replaying reports against a historical snapshot sets it once."""
    global _default_clock
    _default_clock = as_of


def report_clock(spark: SparkSession, as_of: AsOf = None) -> AsOf:
    if as_of is not None:
        return as_of
    configured = spark.conf.get(AS_OF_SETTING, None)
    if configured:
        return configured
    return _default_clock


def _session(spark: SparkSession) -> SparkSession:
    apply_defaults(spark)
    return spark


# --- silver and gold ----------------------------------------------------------


def silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_readings(read_bronze(_session(spark), folder))


def readings_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver table: typed, stamped, invalid rows dropped, one row per reading."""
    return written.write_silver(spark, folder)


def expectation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Passes and failures of the silver rules over all bronze rows."""
    return _expectation_report(read_bronze(_session(spark), folder))


def minute_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Write per-minute statistics by site and sensor type over silver."""
    return written.write_minute_agg(spark, folder)


def anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver rows with a device ALERT or a hard-threshold breach."""
    return written.write_anomalies(spark, folder)


# --- reports ------------------------------------------------------------------


def _ingestions(spark: SparkSession, folder: str) -> DataFrame:
    """Event and ingestion time of each silver reading. Only the first commit of
    a reading matters here, so this is a hash aggregate over three columns."""
    return silver.first_ingestions(read_bronze(_session(spark), folder))


def _recent_silver(spark: SparkSession, folder: str, minutes: int, clock: AsOf) -> DataFrame:
    """Silver readings that a report over the last ``minutes`` may need. The
    bound is set on the raw column, so the scan skips older row groups."""
    return silver.clean_readings(silver.since(read_bronze(_session(spark), folder), minutes, clock))


def freshness(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return reports.freshness(_ingestions(spark, folder), report_clock(spark, as_of))


def freshness_by_site(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return reports.freshness_by_site(silver_rows(spark, folder), report_clock(spark, as_of))


def dash_freshness(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return reports.dash_freshness(_ingestions(spark, folder), report_clock(spark, as_of))


def throughput(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return reports.throughput(_ingestions(spark, folder), report_clock(spark, as_of))


def throughput_by_site(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return reports.throughput_by_site(silver_rows(spark, folder), report_clock(spark, as_of))


def recent_trends(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    clock = report_clock(spark, as_of)
    return reports.recent_trends(gold.minute_aggregates(_recent_silver(spark, folder, 15, clock)), clock)


def recent_anomalies(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    clock = report_clock(spark, as_of)
    return reports.recent_anomalies(gold.anomalies(_recent_silver(spark, folder, 10, clock)), clock)


def dash_minute_trends(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    clock = report_clock(spark, as_of)
    return reports.dash_minute_trends(gold.minute_aggregates(_recent_silver(spark, folder, 30, clock)), clock)


def dash_anomalies_recent(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    clock = report_clock(spark, as_of)
    return reports.dash_anomalies_recent(gold.anomalies(_recent_silver(spark, folder, 30, clock)), clock)


def dash_anomalies_by_sensor(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    clock = report_clock(spark, as_of)
    return reports.dash_anomalies_by_sensor(gold.anomalies(_recent_silver(spark, folder, 30, clock)), clock)


def dashboard_refresh(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Write all five dashboard datasets from one silver table; one row for each."""
    return written.refresh_dashboard(spark, written.write_silver(spark, folder), report_clock(spark, as_of))


def silver_table_reports(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Write the silver table once and answer the four saved reports from it."""
    return written.silver_table_reports(spark, written.write_silver(spark, folder), report_clock(spark, as_of))


def latency_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the latencies of the silver table, and answer from that summary how
    they developed minute by minute."""
    summary = f"{new_run_folder(_session(spark), 'latency')}/summary"
    latency.update_summary(spark, written.write_silver_table(spark, folder), summary)
    return latency.latency_history(latency.read_summary(spark, summary))


# --- alerts ---------------------------------------------------------------------


def anomaly_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.anomaly_incidents(gold.anomalies(silver_rows(spark, folder)))


def ingest_lag_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.ingest_lag_alerts(silver_rows(spark, folder))


def site_outage_windows(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    both = read_bronze(_session(spark), folder).unionByName(read_table(spark, folder, REMOTE))
    return incidents.site_outages(silver.typed_valid(both), report_clock(spark, as_of))


def firmware_health(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.firmware_health(read_fleet(_session(spark), folder), silver_rows(spark, folder))


# --- registry -----------------------------------------------------------------


def device_staleness(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return registry.device_staleness(
        read_fleet(spark, folder), silver_rows(spark, folder), report_clock(spark, as_of)
    )


def unregistered_devices(spark: SparkSession, folder: str) -> DataFrame:
    return registry.unregistered_devices(read_fleet(_session(spark), folder), silver_rows(spark, folder))


def retired_device_readings(spark: SparkSession, folder: str) -> DataFrame:
    return registry.retired_device_readings(read_fleet(_session(spark), folder), silver_rows(spark, folder))


def registry_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return registry.registry_mismatch(read_fleet(_session(spark), folder), silver_rows(spark, folder))


def device_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return registry.device_calibration(read_fleet(_session(spark), folder), silver_rows(spark, folder))


# --- distributions and breakdowns ----------------------------------------------


def lag_by_site_type(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.lag_by_site_type(silver_rows(spark, folder))


def reading_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.reading_quantiles_by_type(silver_rows(spark, folder))


def classify_status(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.classify_status(silver_rows(spark, folder))


def status_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.status_mismatch(classify_status(spark, folder))


def breach_vs_alert(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.breach_vs_alert(silver_rows(spark, folder))


def unknown_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.unknown_type_breakdown(silver_rows(spark, folder))


def clock_skew_devices(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.clock_skew_devices(silver_rows(spark, folder))


def active_devices_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.active_devices_per_minute(silver_rows(spark, folder))


def anomalies_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.anomalies_per_minute(gold.anomalies(silver_rows(spark, folder)))


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.duplicate_summary(duplicates.key_payloads(read_bronze(_session(spark), folder)))


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.conflicting_readings(duplicates.key_payloads(read_bronze(_session(spark), folder)))


# --- learned profiles -----------------------------------------------------------


def device_drift_fit(spark: SparkSession, folder: str) -> DataFrame:
    return fits.fit_profile(fits.device_drift_fit(silver_rows(spark, folder)))


def drift_residual_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_rows(spark, folder)
    return fits.drift_residual_anomalies(s, fits.device_drift_fit(s))


def alert_cutoff_fit(spark: SparkSession, folder: str) -> DataFrame:
    return fits.alert_cutoff_fit(silver_rows(spark, folder))


# --- the silver stream's commit-by-commit semantics, evaluated in batch ---------


def judged_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return cw.judge_rows(read_bronze(_session(spark), folder))


def _drained(
    spark: SparkSession,
    folder: str,
    name: str,
    gold_tables: tuple[str, ...] = (MINUTE_AGG_TABLE, ANOMALIES_TABLE),
    root: str | None = None,
):
    """Run the continuous job over ``<folder>/sensor_bronze.parquet`` until its input
    is used up, and let the catalog tables name what it wrote. With the ``root`` of
    an earlier run it resumes from there. The files of a table are in no order, so
    one micro-batch takes them all and finds the commits' order itself."""
    from fleetpulse.streaming import pipeline

    layout = pipeline.PipelineLayout(root or new_run_folder(_session(spark), name))
    pipeline.ensure_tables(spark, layout)
    for table in (SILVER_TABLE, *gold_tables):
        point_table(spark, written.SCHEMA, table, layout.table(table))
    bronze = pipeline.read_bronze_stream(spark, stream_path(folder, BRONZE))
    pipeline.run_pipeline(spark, bronze, layout, "availableNow", written.SCHEMA, gold_tables)
    return pipeline, layout


def readings_clean_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Silver as the stream leaves it: readings_clean minus late rows."""
    pipeline, layout = _drained(spark, folder, "silver_stream", ())
    return pipeline.read_silver(spark, layout)


def minute_agg_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Gold aggregates the stream has emitted: windows its watermark closed."""
    pipeline, layout = _drained(spark, folder, "minute_agg_stream", (MINUTE_AGG_TABLE,))
    return pipeline.read_minute_agg(spark, layout)


def anomalies_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalies that the stream found in its silver table."""
    pipeline, layout = _drained(spark, folder, "anomalies_stream", (ANOMALIES_TABLE,))
    return pipeline.read_anomalies(spark, layout)


def bronze_to_gold_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the continuous job until all input is processed, and return each
    pipeline table's row count. ``root`` resumes an earlier run."""
    pipeline, layout = _drained(spark, folder, "bronze_to_gold", root=root)
    return pipeline.table_counts(spark, layout)


def late_data_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Run the continuous job, then add the readings it dropped as late to its tables.
    Returns the per-minute rows that this changed."""
    from fleetpulse.streaming.repair import repair_late_data

    _, layout = _drained(spark, folder, "late_data_repair")
    return repair_late_data(spark, layout, written.SCHEMA)


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cw.late_rows(judged_bronze(spark, folder))


def late_rows_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return cw.late_rows_by_site(late_rows(spark, folder))


def watermark_progress(spark: SparkSession, folder: str) -> DataFrame:
    return cw.watermark_progress(judged_bronze(spark, folder))


def late_alerts_lost(spark: SparkSession, folder: str) -> DataFrame:
    return cw.late_alerts_lost(judged_bronze(spark, folder), is_anomaly())


# --- landing records -------------------------------------------------------------


def ingest_json(spark: SparkSession, folder: str) -> DataFrame:
    return landing_ops.ingest_json(read_landing(_session(spark), folder))


def ingest_validate(spark: SparkSession, folder: str) -> DataFrame:
    return landing_ops.ingest_validate(read_landing(_session(spark), folder))


def ingest_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return landing_ops.reject_summary(read_landing(_session(spark), folder))


def landing_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return landing_ops.landing_duplicates(read_landing(_session(spark), folder))


def _landed(spark: SparkSession, folder: str, name: str):
    """Stream ``<folder>/landing_records.parquet`` into fresh bronze and quarantine tables."""
    from fleetpulse.streaming import ingest

    layout = ingest.IngestLayout(new_run_folder(_session(spark), name))
    ingest.create_ingest_tables(spark, layout, written.SCHEMA)
    source = ingest.read_landing_stream(spark, stream_path(folder, LANDING))
    ingest.start_ingest(source, layout, "availableNow").awaitTermination()
    return ingest, layout


def landing_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the landed records, append the sound ones to bronze and return them."""
    ingest, layout = _landed(spark, folder, "landing_to_bronze")
    return ingest.read_bronze_table(spark, layout).select("record_id", *READING_FIELDS)


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the landed records, then mend quarantined ones and add them to bronze.
    Returns the mended records."""
    ingest, layout = _landed(spark, folder, "quarantine_replay")
    return ingest.replay_quarantine(spark, layout)


def landing_to_gold_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``<folder>/landing_records.parquet`` through bronze and silver into both
    gold tables, and return the per-minute one."""
    from fleetpulse.streaming import ingest, pipeline

    root = new_run_folder(_session(spark), "landing_to_gold")
    layout = pipeline.PipelineLayout(root)
    pipeline.ensure_tables(spark, layout)
    ingest.create_ingest_tables(spark, ingest.IngestLayout(root), written.SCHEMA)
    for table in (SILVER_TABLE, MINUTE_AGG_TABLE, ANOMALIES_TABLE):
        point_table(spark, written.SCHEMA, table, layout.table(table))
    landing = ingest.read_landing_stream(spark, stream_path(folder, LANDING))
    ingest.run_from_landing(spark, landing, root, "availableNow", written.SCHEMA)
    return pipeline.read_minute_agg(spark, layout)
