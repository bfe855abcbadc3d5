"""Physical plans: no Python in the hot path, filters reach the scan, top-k stays top-k."""

import inspect
import tempfile

import pytest

from fleetpulse.plans import jobs, reports
from fleetpulse.operators import gold
from tests.conftest import AS_OF, data_dir

BATCH_JOBS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    and not name.startswith("_")
    and name not in ("bronze_to_gold_stream", "landing_to_bronze", "silver_rows", "judged_bronze")
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    text = plan_text(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text, name


def test_report_filters_reach_the_silver_scan(spark):
    silver_dir = tempfile.mkdtemp(prefix="silver-", dir="/tmp")
    jobs.readings_clean(spark, data_dir("sf0.001")).write.mode("overwrite").parquet(silver_dir)
    silver = spark.read.parquet(silver_dir)
    text = plan_text(reports.throughput(silver, AS_OF))
    assert "PushedFilters: [IsNotNull(ingestion_time), GreaterThanOrEqual(ingestion_time" in text
    assert "ReadSchema: struct<ingestion_time:timestamp>" in text
    anoms = plan_text(reports.recent_anomalies(gold.anomalies(silver), AS_OF))
    assert "GreaterThanOrEqual(event_time" in anoms


def test_top_k_is_not_a_full_sort(spark):
    df = jobs.recent_trends(spark, data_dir("sf0.001"), as_of=AS_OF)
    assert "TakeOrderedAndProject" in plan_text(df)


@pytest.mark.parametrize(
    "name",
    ["recent_trends", "recent_anomalies", "dash_minute_trends", "dash_anomalies_recent", "dash_anomalies_by_sensor"],
)
def test_look_back_reaches_the_bronze_scan(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001"), as_of=AS_OF))
    assert "GreaterThanOrEqual(event_time" in text


@pytest.mark.parametrize("name", ["freshness", "throughput", "dash_freshness"])
def test_freshness_reads_three_columns(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001"), as_of=AS_OF))
    assert "ReadSchema: struct<device_id:string,event_time:double,committed_at:timestamp>" in text
