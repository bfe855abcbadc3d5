"""Catalog DDL is idempotent, and the landing ingest stream matches batch validation."""

import random
import tempfile

from fleetpulse.plans import jobs
from fleetpulse.sources import landing as landing_ops
from fleetpulse.sources.tables import (
    ANOMALIES_TABLE,
    SILVER_TABLE,
    create_tables,
    read_landing,
)
from fleetpulse.streaming import ingest, storage
from tests.conftest import data_dir
from tests.rows import landing


def test_create_twice(spark):
    root = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    locations = {SILVER_TABLE: f"{root}/silver", ANOMALIES_TABLE: f"{root}/anomalies"}
    assert create_tables(spark, "ddl_check", locations) == create_tables(spark, "ddl_check", locations)
    spark.sql(
        "INSERT INTO ddl_check.sensor_anomalies SELECT current_timestamp(), current_timestamp(), 1.0, "
        "'d', 's', 'temperature', 99.0, 'C', 'ALERT'"
    )
    assert spark.table("ddl_check.sensor_anomalies").count() == 1
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES ddl_check.sensor_anomalies").collect()}
    assert props["quality"] == "gold"
    spark.sql("DROP SCHEMA ddl_check CASCADE")


def test_ingest_stream_resumes_without_loss_or_repeats(spark):
    folder = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    layout = ingest.IngestLayout(root)
    landing = read_landing(spark, folder)
    source = f"{root}/landing"
    # Two landed files split at a landing time: the stream stops after the first
    # and resumes for the second.
    cut = "TIMESTAMP '2026-03-02 07:30:00'"
    landing.where(f"landed_at < {cut}").coalesce(1).write.parquet(f"{source}")
    ingest.start_ingest(ingest.read_landing_stream(spark, source), layout, "availableNow").awaitTermination()
    landing.where(f"landed_at >= {cut}").coalesce(1).write.mode("append").parquet(f"{source}")
    ingest.start_ingest(ingest.read_landing_stream(spark, source), layout, "availableNow").awaitTermination()
    ingest.start_ingest(ingest.read_landing_stream(spark, source), layout, "availableNow").awaitTermination()

    got = sorted(r.record_id for r in ingest.read_bronze_table(spark, layout).collect())
    verdicts = landing_ops.ingest_validate(landing)
    expected = sorted(r.record_id for r in verdicts.where("reason IS NULL").collect())
    assert got == expected
    quarantined = sorted(r.record_id for r in ingest.read_quarantine(spark, layout).collect())
    assert quarantined == sorted(r.record_id for r in verdicts.where("reason IS NOT NULL").collect())


def test_landing_to_bronze_job(spark):
    rows = jobs.landing_to_bronze(spark, data_dir("sf0.001"))
    assert rows.columns == [
        "record_id", "device_id", "site", "sensor_type", "reading_value", "unit", "status", "event_time"
    ]
    accepted = landing_ops.ingest_validate(read_landing(spark, data_dir("sf0.001"))).where("reason IS NULL")
    assert rows.count() == accepted.count()


def test_texts_of_accepted_records_are_not_kept(spark, monkeypatch):
    # Made-up records, each with a long run of white space after it.
    body = '{"device_id": "d%d", "site": "s", "sensor_type": "humidity", "reading_value": 1.5, "event_time": 1000.5}'
    chosen = random.Random(1)
    records = landing(spark, [body % i + "".join(chosen.choices(" \t\r\n", k=100_000)) for i in range(20)] + ["{"])
    layout = ingest.IngestLayout(tempfile.mkdtemp(prefix="landing-", dir="/tmp"))
    kept, publish = [], storage.publish

    def noted(*args):
        publish(*args)
        kept.append(sum(x.memSize() + x.diskSize() for x in spark.sparkContext._jsc.sc().getRDDStorageInfo()))

    before = sum(x.memSize() + x.diskSize() for x in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    monkeypatch.setattr(storage, "publish", noted)
    ingest.IngestBatch(layout)(records, 0)
    assert 0 < max(kept) - before < 200_000
    assert ingest.read_bronze_table(spark, layout).count() == 20
    assert [x.body for x in ingest.read_quarantine(spark, layout).collect()] == ["{"]
