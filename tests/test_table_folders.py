"""Streams read a raw table whole, be it one file or a folder of files. All rows are made up for the tests."""

import json
import tempfile

from fleetpulse.plans import jobs
from fleetpulse.streaming import ingest, storage
from tests.rows import bronze, landing

SOUND = {"device_id": "d", "site": "s", "sensor_type": "humidity", "reading_value": 40.5, "unit": "%", "status": "OK", "event_time": 1000.5}


def landed(spark):
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    bodies = [json.dumps(SOUND), json.dumps(SOUND | {"rssi": 1}), "{", json.dumps(SOUND)]
    landing(spark, bodies).repartition(3).write.parquet(f"{folder}/landing_records.parquet")
    return folder


def test_landing_to_bronze_reads_every_file(spark):
    found = jobs.landing_to_bronze(spark, landed(spark)).collect()
    assert sorted((r.record_id, r.reading_value) for r in found) == [(0, 40.5), (3, 40.5)]


def test_quarantine_replay_reads_every_file(spark):
    found = jobs.quarantine_replay(spark, landed(spark)).collect()
    assert [(r.record_id, r.reason) for r in found] == [(1, "unknown_field")]


def test_replay_before_anything_landed(spark):
    layout = ingest.IngestLayout(tempfile.mkdtemp(prefix="tables-", dir="/tmp"))
    for path in (layout.bronze, layout.quarantine):
        storage.make_folder(spark, path)
    assert ingest.replay_quarantine(spark, layout).count() == 0


def test_silver_stream_reads_files_in_any_order(spark):
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    # The files are written newest commit first, and there are more than a few dozen of them.
    rows = bronze(spark, [{"t": 600.0 * i} for i in range(70)])
    rows.repartitionByRange(70, rows.committed_at.desc()).write.parquet(f"{folder}/sensor_bronze.parquet")
    assert jobs.readings_clean_stream(spark, folder).count() == 70
