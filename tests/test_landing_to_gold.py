"""The path from landed records to gold gives one result, however the records arrive."""

import tempfile
import time

from fleetpulse.constants import LANDING_SCHEMA, READING_FIELDS
from fleetpulse.operators import commit_watermark as cw
from fleetpulse.operators import gold
from fleetpulse.plans import jobs
from fleetpulse.sources.landing import validate_records
from fleetpulse.sources.tables import read_landing
from fleetpulse.streaming import ingest, pipeline
from tests.conftest import data_dir
from tests.test_pipeline import assert_same


def in_batch(landing):
    """Silver and the closed per-minute rows, worked out without a stream."""
    # Kept, as parsing a body is what takes long.
    judged = validate_records(landing).select("landed_at", "reason", *READING_FIELDS).persist()
    bronze = judged.where("reason IS NULL").withColumn("committed_at", ingest.commit_time())
    silver = cw.stream_silver_rows(cw.judge_rows(bronze))
    return silver, cw.closed_windows(gold.minute_aggregates(silver), silver)


def test_equals_batch_and_fills_the_tables(spark):
    folder = data_dir("sf0.01")
    silver, minutes = in_batch(read_landing(spark, folder))
    assert_same(jobs.landing_to_gold_stream(spark, folder), minutes)
    keys = ["device_id", "event_time", "ingestion_time"]
    assert_same(spark.table("fleetpulse.sensor_readings_clean").select(keys), silver.select(keys))
    assert spark.table("fleetpulse.sensor_anomalies").count() == gold.anomalies(silver).count()
    verdicts = dict(jobs.ingest_validate(spark, folder).groupBy("reason").count().collect())
    assert spark.table("fleetpulse.sensor_readings").count() == verdicts.pop(None)
    assert dict(spark.table("fleetpulse.sensor_readings_quarantine").groupBy("reason").count().collect()) == verdicts


def test_small_triggers_and_stops_change_nothing(spark):
    """Files end in the middle of a commit; the streams stop twice between them."""
    rows = read_landing(spark, data_dir("sf0.001")).orderBy("landed_at", "record_id").limit(600).collect()
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for part in (rows[:130], rows[130:131], rows[131:]):
        for at in range(0, len(part), 120):
            frame = spark.createDataFrame(part[at : at + 120], LANDING_SCHEMA)
            frame.coalesce(1).write.mode("append").parquet(f"{root}/in")
            time.sleep(0.01)  # files are read in order of their time
        source = ingest.read_landing_stream(spark, f"{root}/in", max_files=1)
        ingest.run_from_landing(spark, source, root, "availableNow")
    silver, minutes = in_batch(spark.createDataFrame(rows, LANDING_SCHEMA))
    layout = pipeline.PipelineLayout(root)
    keys = ["device_id", "event_time", "ingestion_time"]
    assert_same(pipeline.read_silver(spark, layout).select(keys), silver.select(keys))
    assert_same(pipeline.read_minute_agg(spark, layout), minutes)
