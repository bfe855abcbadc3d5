"""How often and how readings are shuffled on their way to silver. All rows are made up for the tests."""

import re
import tempfile

from fleetpulse.constants import BRONZE_SCHEMA
from fleetpulse.operators import silver as silver_rows
from fleetpulse.operators.silver import clean_readings
from fleetpulse.streaming import pipeline, storage
from tests.rows import bronze


def plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_input_splits_are_not_sorted(spark):
    folder = tempfile.mkdtemp(prefix="bronze-", dir="/tmp")
    bronze(spark, [{"t": 1.0}]).write.mode("append").parquet(folder)
    found = plan(clean_readings(spark.read.schema(BRONZE_SCHEMA).parquet(folder)))
    assert found.count("Exchange ") == 1
    below_shuffle = found.split("Exchange ")[1]
    assert "Sort " not in below_shuffle and "ingest_lag_ms" not in below_shuffle


def silver_plans(spark, monkeypatch, batches):
    """Plans by which the silver stream writes each of these micro-batches, and its table."""
    layout = pipeline.PipelineLayout(tempfile.mkdtemp(prefix="pipeline-", dir="/tmp"))
    plans, publish = [], storage.publish

    def noted(session, frame, path, *rest):
        if path.startswith(layout.silver + "/"):
            plans.append(plan(frame))
        publish(session, frame, path, *rest)

    monkeypatch.setattr(storage, "publish", noted)
    process = pipeline.SilverBatch(layout)
    for number, rows in enumerate(batches):
        process(bronze(spark, rows), number)
    return plans, pipeline.read_silver(spark, layout)


def test_first_batch_shuffles_readings_once(spark, monkeypatch):
    (found,), silver = silver_plans(spark, monkeypatch, [[{"t": 1.0}, {"t": 1.0, "c": 3.0}, {"t": 2.0}]])
    assert "BroadcastHashJoin" in found and "LeftAnti" not in found
    assert silver.count() == 2


def test_next_batch_compares_with_few_known_keys(spark, monkeypatch):
    batches = [[{"t": 1.0}, {"t": 2.0}], [{"t": 2.0, "c": 5.0}, {"t": 3.0}]]
    (_, found), silver = silver_plans(spark, monkeypatch, batches)
    assert any("BroadcastHashJoin" in x and "LeftAnti" in x for x in found.splitlines())
    assert silver.count() == 3


def test_readings_are_shuffled_once_even_if_spark_takes_no_table_for_small(spark, monkeypatch):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        batches = [[{"t": 1.0}, {"t": 2.0}], [{"t": 2.0, "c": 5.0}, {"t": 3.0}]]
        plans, silver = silver_plans(spark, monkeypatch, batches)
        assert silver.count() == 3
    finally:
        spark.conf.set(threshold, before)
    assert not any("SortMergeJoin [committed_at" in x for x in plans)
    # The second batch also shuffles the known keys.
    assert [x.count("Exchange hashpartitioning(device_id") for x in plans] == [1, 2]


def test_large_batch_has_more_partitions_than_the_setting(spark, monkeypatch):
    monkeypatch.setattr(silver_rows, "READINGS_PER_TASK", 2)
    settled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    many = 2 * settled + 1
    batches = [[{"t": float(t)} for t in range(many)], [{"t": float(many)}, {"t": float(many - 1), "c": many + 1.0}]]
    (large, small), silver = silver_plans(spark, monkeypatch, batches)
    parts = [re.findall(r"Exchange hashpartitioning\(device_id#\d+, event_time#\d+, (\d+)\)", x) for x in (large, small)]
    assert parts == [[str(settled + 1)], [str(settled)]]
    assert silver.count() == many + 1
