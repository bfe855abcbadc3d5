"""Repaired tables equal the batch tables, and the streams go on as if nothing had happened."""

import tempfile

from fleetpulse.operators import gold
from fleetpulse.operators.silver import clean_readings
from fleetpulse.plans import jobs
from fleetpulse.sources.tables import read_bronze
from fleetpulse.streaming import pipeline
from fleetpulse.streaming.repair import repair_late_data
from tests.conftest import data_dir
from tests.test_pipeline import assert_same, deliver, reading


def run(spark, layout, source, max_files=None):
    pipeline.run_pipeline(spark, pipeline.read_bronze_stream(spark, source, max_files=max_files), layout, "availableNow")


def check_repaired(spark, layout, bronze, left_out=0):
    """All three tables equal the batch ones; open windows aside."""
    silver = clean_readings(bronze)
    newest = silver.agg({"event_time": "max"}).first()[0]
    closed = f"window_end <= TIMESTAMP '{newest}' - INTERVAL 2 MINUTES"
    assert_same(pipeline.read_silver(spark, layout), silver)
    assert_same(pipeline.read_anomalies(spark, layout), gold.anomalies(silver))
    assert_same(pipeline.read_minute_agg(spark, layout).where(closed), gold.minute_aggregates(silver).where(closed))


def test_late_data_in_two_deliveries(spark):
    bronze = read_bronze(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="repair-", dir="/tmp")
    layout = pipeline.PipelineLayout(root)
    cut = "committed_at < TIMESTAMP '2026-03-02 07:30:00'"
    for part in (cut, f"NOT {cut}"):
        bronze.where(part).write.mode("append").parquet(f"{root}/in")
        run(spark, layout, f"{root}/in")
        before = pipeline.read_minute_agg(spark, layout).agg({"n_readings": "sum"}).first()[0]
        changed = repair_late_data(spark, layout)
        after = pipeline.read_minute_agg(spark, layout).agg({"n_readings": "sum"}).first()[0]
        assert changed.agg({"n_late": "sum"}).first()[0] == after - before > 0
        check_repaired(spark, layout, spark.read.parquet(f"{root}/in"))
        assert repair_late_data(spark, layout).count() == 0


def test_late_reading_of_an_open_window_waits(spark):
    root = tempfile.mkdtemp(prefix="repair-", dir="/tmp")
    layout = pipeline.PipelineLayout(root)
    # Made-up times: at 1210 the watermark is at 1090, inside the window from 1080 to 1140.
    deliver(spark, f"{root}/in", [reading("a", 1210, 2000), reading("b", 1085, 2002, status="ALERT"), reading("c", 1100, 2002)])
    run(spark, layout, f"{root}/in")
    assert repair_late_data(spark, layout).count() == 0
    assert pipeline.read_silver(spark, layout).count() == 3
    assert pipeline.read_anomalies(spark, layout).count() == 1
    deliver(spark, f"{root}/in", [reading("a", 1300, 2004)])
    run(spark, layout, f"{root}/in")
    changed = repair_late_data(spark, layout).collect()
    assert [(r.n_readings, r.n_late) for r in changed] == [(2, 1)]
    check_repaired(spark, layout, spark.read.parquet(f"{root}/in"))


def test_split_commit_equals_whole_one(spark):
    """Gold closes a window between two parts of one commit; its rows still count."""
    first = [reading("a", 1000, 2000, status="ALERT"), reading("a", 5000, 2002)]
    rest = [reading("b", 1001, 2002, status="ALERT"), reading("b", 1001, 2002), reading("a", 1000, 2002), reading("a", 5200, 2004)]
    tables = []
    for parts in ([first + rest], [first, rest[:1], rest[1:]]):
        root = tempfile.mkdtemp(prefix="repair-", dir="/tmp")
        layout = pipeline.PipelineLayout(root)
        for part in parts:
            deliver(spark, f"{root}/in", part)
            run(spark, layout, f"{root}/in")
        tables.append(layout)
    for layout in tables[1:]:
        assert_same(pipeline.read_minute_agg(spark, layout), pipeline.read_minute_agg(spark, tables[0]))
        keys = ["device_id", "event_time"]
        assert_same(pipeline.read_silver(spark, layout).select(keys), pipeline.read_silver(spark, tables[0]).select(keys))
        assert pipeline.read_anomalies(spark, layout).count() == pipeline.read_anomalies(spark, tables[0]).count()
    assert pipeline.read_minute_agg(spark, tables[0]).where("n_readings = 2").count() == 1


def test_catalog_tables_show_the_repair(spark):
    changed = jobs.late_data_repair(spark, data_dir("sf0.001"))
    silver = jobs.silver_rows(spark, data_dir("sf0.001"))
    rows = spark.table("fleetpulse.sensor_minute_agg").drop("batch_id")
    assert rows.join(changed, ["window_start", "site", "sensor_type", "n_readings"], "left_semi").count() == changed.count() > 0
    assert rows.count() == rows.select("window_start", "site", "sensor_type").distinct().count()
    assert spark.table("fleetpulse.sensor_readings_clean").count() == silver.count()
