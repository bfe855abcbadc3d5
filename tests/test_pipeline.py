"""The streaming pipeline, drained once, leaves the tables the batch stream jobs describe."""

import datetime as dt
import math
import tempfile
import time

from fleetpulse.constants import BRONZE_SCHEMA
from fleetpulse.operators.silver import clean_readings
from fleetpulse.plans import jobs
from fleetpulse.streaming import pipeline, storage
from tests.conftest import data_dir


def _key(row):
    return tuple("~null" if v is None else str(v) for v in row if not isinstance(v, float))


def assert_same(left, right):
    a = sorted(left.collect(), key=_key)
    b = sorted(right.collect(), key=_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert (math.isnan(u) and math.isnan(v)) or math.isclose(u, v, rel_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


def test_pipeline_on_odd_rows(spark):
    folder = data_dir("odd")
    layout = pipeline.PipelineLayout(tempfile.mkdtemp(prefix="pipeline-", dir="/tmp"))
    bronze = pipeline.read_bronze_stream(spark, folder, glob="sensor_bronze.parquet")
    pipeline.run_pipeline(spark, bronze, layout, trigger="availableNow")
    assert_same(pipeline.read_silver(spark, layout), jobs.readings_clean_stream(spark, folder))
    assert_same(pipeline.read_minute_agg(spark, layout), jobs.minute_agg_stream(spark, folder))
    assert_same(pipeline.read_anomalies(spark, layout), jobs.anomalies_stream(spark, folder))
    progress = pipeline.read_silver_progress(spark, layout).collect()
    assert sum(r.n_added for r in progress) == jobs.readings_clean_stream(spark, folder).count()
    late = jobs.late_rows(spark, folder).count()
    assert sum(r.n_late for r in progress) == late


def reading(device, seconds, commit, value=1.0, status="OK"):
    return (device, "site", "temperature", value, "C", status, float(seconds), dt.datetime.fromtimestamp(commit, dt.timezone.utc))


def deliver(spark, source, rows):
    spark.createDataFrame(rows, BRONZE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    time.sleep(0.01)  # files are read in order of their time


def test_commit_split_over_batches_is_judged_once(spark):
    root = tempfile.mkdtemp(prefix="pipeline-", dir="/tmp")
    layout = pipeline.PipelineLayout(root)
    # The second commit raises the watermark; its own older row must still be kept.
    deliver(spark, f"{root}/in", [reading("a", 1000, 2000)])
    deliver(spark, f"{root}/in", [reading("a", 5000, 2002)])
    deliver(spark, f"{root}/in", [reading("b", 1001, 2002), reading("a", 1000, 2002)])
    deliver(spark, f"{root}/in", [reading("c", 1002, 2004), reading("a", 5000, 2004)])
    bronze = pipeline.read_bronze_stream(spark, f"{root}/in", max_files=1)
    pipeline.run_pipeline(spark, bronze, layout, trigger="availableNow")
    kept = pipeline.read_silver(spark, layout).selectExpr("device_id", "unix_timestamp(event_time) AS t").collect()
    assert sorted(map(tuple, kept)) == [("a", 1000), ("a", 5000), ("b", 1001)]
    assert [r.n_late for r in pipeline.read_silver_progress(spark, layout).orderBy("batch_id").collect()] == [0, 0, 0, 1]


def test_many_small_batches_equal_one(spark):
    folder = data_dir("odd")
    root = tempfile.mkdtemp(prefix="pipeline-", dir="/tmp")
    rows = spark.read.schema(BRONZE_SCHEMA).parquet(f"{folder}/sensor_bronze.parquet").orderBy("committed_at").collect()
    step = len(rows) // 5 + 1
    for at in range(0, len(rows), step):
        deliver(spark, f"{root}/in", rows[at : at + step])
    layout = pipeline.PipelineLayout(root)
    bronze = pipeline.read_bronze_stream(spark, f"{root}/in", max_files=1)
    pipeline.run_pipeline(spark, bronze, layout, trigger="availableNow")
    keys = ["device_id", "event_time", "ingestion_time"]
    expected = jobs.readings_clean_stream(spark, folder).select(keys)
    assert_same(pipeline.read_silver(spark, layout).select(keys), expected)


def test_interrupted_batch_reaches_gold_once(spark):
    root = tempfile.mkdtemp(prefix="pipeline-", dir="/tmp")
    layout = pipeline.PipelineLayout(root)
    deliver(spark, f"{root}/in", [reading("a", t, 2000, status="ALERT") for t in range(1000, 1040)])
    pipeline.ensure_tables(spark, layout)
    # A batch whose state was not written yet: it is processed again.
    batch = spark.read.schema(BRONZE_SCHEMA).parquet(f"{root}/in")
    silver = batch.transform(clean_readings)
    storage.publish(spark, silver, f"{layout.silver}/batch_id=0", layout.staging)
    pipeline.start_anomalies(spark, layout, "availableNow").awaitTermination()
    pipeline.run_pipeline(spark, pipeline.read_bronze_stream(spark, f"{root}/in"), layout, trigger="availableNow")
    assert pipeline.read_silver(spark, layout).count() == pipeline.read_anomalies(spark, layout).count() == 40
