"""Jobs that write tables leave them in the catalog, with the rows they return."""

import pytest

from fleetpulse.constants import BRONZE_SCHEMA
from fleetpulse.operators.silver import clean_readings
from fleetpulse.plans import jobs
from fleetpulse.sources.landing import ingest_validate
from tests.conftest import AS_OF, data_dir


@pytest.mark.parametrize(
    "name, table, quality",
    [
        ("readings_clean", "sensor_readings_clean", "silver"),
        ("minute_agg", "sensor_minute_agg", "gold"),
        ("anomalies", "sensor_anomalies", "gold"),
    ],
)
def test_tables_have_comment_and_quality(spark, name, table, quality):
    rows = getattr(jobs, name)(spark, data_dir("sf0.001")).count()
    assert rows > 0 and spark.table(f"fleetpulse.{table}").count() == rows
    properties = {x.key: x.value for x in spark.sql(f"SHOW TBLPROPERTIES fleetpulse.{table}").collect()}
    assert properties["quality"] == quality and spark.catalog.getTable(f"fleetpulse.{table}").description
    if quality == "silver":
        for rule in jobs.expectation_report(spark, data_dir("sf0.001")).collect():
            assert properties[f"{rule.rule}__passed"] == str(rule.n_passed)
            assert properties[f"{rule.rule}__failed"] == str(rule.n_failed)


def test_dashboard_datasets_equal_their_own_jobs(spark):
    folder = data_dir("sf0.001")
    written = {x.dataset: x for x in jobs.dashboard_refresh(spark, folder, as_of=AS_OF).collect()}
    assert len(written) == 5
    for name, row in written.items():
        job = jobs.throughput if name == "dash_throughput" else getattr(jobs, name)
        expected = sorted(map(str, job(spark, folder, as_of=AS_OF).collect()))
        assert sorted(map(str, spark.read.parquet(row.path).collect())) == expected
        assert row.n_rows == len(expected)


def test_reports_from_the_silver_table(spark):
    folder = data_dir("sf0.001")
    found = jobs.silver_table_reports(spark, folder, as_of=AS_OF).collect()
    for name in ("freshness", "throughput", "recent_trends", "recent_anomalies"):
        expected = getattr(jobs, name)(spark, folder, as_of=AS_OF)
        own = sorted((x for x in found if x.report == name), key=lambda x: x.row_no)
        assert [x.row_no for x in own] == list(range(1, len(own) + 1))
        assert [str([x[c] for c in expected.columns]) for x in own] == [str(list(x)) for x in expected.collect()]


def test_infinite_event_times_are_dropped(spark):
    row = ("d", "s", "temperature", 1.0, "C", "OK", float("inf"), None)
    assert clean_readings(spark.createDataFrame([row], BRONZE_SCHEMA)).count() == 0


def test_a_body_is_exactly_one_object(spark):
    # Invented record bodies, most of them deliberately broken.
    good = '{"device_id":"d","site":"s","sensor_type":"t","reading_value":1,"event_time":2.5}'
    bodies = {
        good: None,
        f" \n{good}\t": None,
        good + good: "malformed",
        good + "}": "malformed",
        good + " junk}": "malformed",
        f"{good},{good}": "malformed",
        f"{good},": "malformed",
        f'{good},"~end~"': "malformed",
        f"[{good}]": "malformed",
        f"{good}]": "malformed",
        good[:-1]: "malformed",
        "": "malformed",
        "{}": "missing_required",
    }
    rows = [(i, None, "f", body) for i, body in enumerate(bodies)]
    landed = spark.createDataFrame(rows, "record_id long, landed_at timestamp, source_file string, body string")
    assert [x.reason for x in ingest_validate(landed).orderBy("record_id").collect()] == list(bodies.values())
