"""Hand-written rows for thresholds, NULLs, boundaries, bad JSON and empty input."""

import datetime as dt
import math


from fleetpulse.operators import commit_watermark as cw
from fleetpulse.operators import gold, profiles, silver
from fleetpulse.operators.expectations import expectation_report
from fleetpulse.plans import reports
from fleetpulse.sources import landing as landing_ops
from tests.rows import BASE, BASE_S, bronze, landing

AS_OF = BASE + dt.timedelta(minutes=10)


def anomaly_keys(spark, rows):
    return {(r.device_id, r.reading_value) for r in gold.anomalies(silver.clean_readings(bronze(spark, rows))).collect()}


def test_threshold_is_strict_and_alert_counts_only_status(spark):
    rows = [
        {"device_id": "a", "reading_value": 90.0, "t": 1},
        {"device_id": "b", "reading_value": 90.001, "t": 2},
        {"device_id": "c", "reading_value": 20.0, "status": "ALERT", "t": 3},
        {"device_id": "d", "sensor_type": "vibration", "reading_value": 9.0, "status": None, "t": 4},
        {"device_id": "e", "sensor_type": "vibration", "reading_value": 3.0, "status": None, "t": 5},
        {"device_id": "f", "sensor_type": "vibration", "reading_value": 3.0, "status": "WARN", "t": 6},
        {"device_id": "g", "sensor_type": "flow", "reading_value": 1e6, "t": 7},
        {"device_id": "h", "reading_value": float("nan"), "t": 8},
    ]
    keys = {k for k, _ in anomaly_keys(spark, rows)}
    assert keys == {"b", "c", "d", "h"}
    agg = gold.minute_aggregates(silver.clean_readings(bronze(spark, rows).where("sensor_type = 'temperature'")))
    row = agg.collect()[0]
    assert row.n_alerts == 1 and row.n_readings == 4
    assert math.isnan(row.max_value) and math.isnan(row.avg_value) and row.min_value == 20.0


def test_drop_rules_and_expectation_counts(spark):
    rows = [
        {"device_id": None, "t": 1},
        {"t": None},
        {"event_time": float("nan")},
        {"device_id": "x", "sensor_type": "Temperature", "t": 2},
        {"device_id": "y", "t": 3},
    ]
    df = bronze(spark, rows)
    assert silver.clean_readings(df).count() == 2
    report = {r.rule: (r.action, r.n_passed, r.n_failed) for r in expectation_report(df).collect()}
    assert report == {
        "device_id_not_null": ("drop", 4, 1),
        "event_time_not_null": ("drop", 3, 2),
        "known_sensor_type": ("warn", 1, 1),
    }


def test_dedup_keeps_first_commit_and_distinct_devices(spark):
    rows = [
        {"device_id": "a", "t": 10, "c": 20, "reading_value": 1.0},
        {"device_id": "a", "t": 10, "c": 12, "reading_value": 2.0},
        {"device_id": "b", "t": 10, "c": 12, "reading_value": 3.0},
    ]
    out = {(r.device_id, r.reading_value) for r in silver.clean_readings(bronze(spark, rows)).collect()}
    assert out == {("a", 2.0), ("b", 3.0)}


def test_window_boundaries_and_lag(spark):
    rows = [
        {"device_id": "a", "event_time": BASE_S + 59.999999, "c": 70},
        {"device_id": "b", "event_time": BASE_S + 60.0, "c": 70},
        {"device_id": "c", "event_time": BASE_S + 0.9, "c": 1.1},
        {"device_id": "d", "t": 30, "c": 20},
    ]
    s = silver.clean_readings(bronze(spark, rows))
    starts = sorted(r.window_start for r in gold.minute_aggregates(s).collect())
    assert len(starts) == 2
    lag = {r.device_id: r.ingest_lag_ms for r in s.collect()}
    assert math.isclose(lag["c"], 200.0, abs_tol=1e-3)
    assert lag["d"] < 0
    one = reports.freshness(s.where("device_id = 'c'"), as_of=BASE + dt.timedelta(seconds=2)).collect()[0]
    assert one.e2e_latency_p50_s == 1


def test_trailing_filters_are_inclusive_and_open_ended(spark):
    rows = [
        {"device_id": "a", "t": -400, "c": 300},
        {"device_id": "b", "t": 0, "c": 900},
        {"device_id": "c", "t": 0, "c": 299},
    ]
    s = silver.clean_readings(bronze(spark, rows))
    t = reports.throughput(s, as_of=AS_OF).collect()[0]
    assert (t.rows_1m, t.rows_5m, t.rows_60m) == (1, 2, 3)
    assert t.rows_1m <= t.rows_5m <= t.rows_60m


def test_empty_silver_reports(spark):
    s = silver.clean_readings(bronze(spark, [{"device_id": None}]))
    f = reports.freshness(s, as_of=AS_OF).collect()
    assert len(f) == 1 and f[0].rows_total == 0 and f[0].last_ingested_at is None and f[0].clock_now is not None
    d = reports.dash_freshness(s, as_of=AS_OF).collect()
    assert len(d) == 1 and d[0].rows_total == 0 and d[0].e2e_latency_p95_s is None
    t = reports.throughput(s, as_of=AS_OF).collect()[0]
    assert (t.rows_1m, t.rows_5m, t.rows_60m, t.events_per_second_1m) == (0, 0, 0, 0.0)
    agg = gold.minute_aggregates(s)
    assert reports.recent_trends(agg, as_of=AS_OF).count() == 0
    assert reports.recent_anomalies(gold.anomalies(s), as_of=AS_OF).count() == 0


def test_stale_rows_only(spark):
    s = silver.clean_readings(bronze(spark, [{"t": 0, "c": 1}]))
    f = reports.freshness(s, as_of=AS_OF).collect()[0]
    assert f.rows_total == 0 and f.seconds_since_last_row is None
    d = reports.dash_freshness(s, as_of=AS_OF).collect()[0]
    assert d.rows_total == 0 and d.seconds_since_last_row == 599


def test_derived_status(spark):
    rows = [
        {"device_id": "a", "reading_value": 67.0, "t": 1},
        {"device_id": "b", "reading_value": 67.1, "t": 2},
        {"device_id": "c", "reading_value": 90.1, "t": 3},
        {"device_id": "d", "reading_value": float("nan"), "t": 4},
        {"device_id": "e", "sensor_type": " humidity", "reading_value": 45.0, "t": 5},
    ]
    out = {r.device_id: r.derived_status for r in profiles.classify_status(silver.clean_readings(bronze(spark, rows))).collect()}
    assert out == {"a": "OK", "b": "WARN", "c": "ALERT", "d": "ALERT", "e": None}


def test_landing_verdicts(spark):
    # Made-up landed records, some deliberately broken.
    good = '{"device_id":"d","site":"s","sensor_type":"temperature","reading_value":1,"event_time":1772431200.5}'
    bodies = [
        good,
        "  " + good + "\n",
        '{"device_id":"d","site":"s","sensor_type":"temperature","reading_value":"71.2","event_time":1.0}',
        '{"device_id":"d","site":"s","sensor_type":"temperature","reading_value":"NaN","event_time":1.0}',
        '{"device_id":"d","sensor_type":"temperature","reading_value":1.0,"event_time":1.0}',
        '{"device_id":"d","site":"s","sensor_type":"temperature","reading_value":1.0,"event_time":1.0,"rssi":-70}',
        '{"device_id":"d","site":"s","sensor_type":"temperature","reading_value":1.0,"event_time":"1.0"}',
        '{"device_id":"d","site":"s","sensor_type":"temp',
        "",
        "[1, 2]",
        '{"device_id":null,"site":"s","sensor_type":"t","reading_value":1.0,"event_time":1.0}',
        '{"device_id":"d","site":"caf\\u00e9","sensor_type":"t","reading_value":1.0,"event_time":1.0,"unit":null}',
        '{"Device_id":"d","site":"s","sensor_type":"t","reading_value":1.0,"event_time":1.0}',
        '{"device_id":"d","site":"s","sensor_type":"t","reading_value":1.0,"event_time":1.0} x',
    ]
    verdicts = [r.reason for r in landing_ops.ingest_validate(landing(spark, bodies)).orderBy("record_id").collect()]
    assert verdicts == [
        None,
        None,
        "malformed",
        "malformed",
        "missing_required",
        "unknown_field",
        "malformed",
        "malformed",
        "malformed",
        "malformed",
        "missing_required",
        None,
        "missing_required",
        "malformed",
    ]
    parsed = landing_ops.ingest_json(landing(spark, bodies)).orderBy("record_id").collect()
    assert parsed[0].reading_value == 1.0 and parsed[0].event_time == 1772431200.5
    assert parsed[2].reading_value is None and parsed[2].site == "s"
    assert parsed[7].device_id is None and parsed[11].site == "café"


def test_commit_watermark_scenario(spark):
    """Three commits: the second brings a row exactly at the watermark and a
    late row; the third repeats an added reading."""
    rows = [
        {"device_id": "a", "t": 10, "c": 300},
        {"device_id": "a", "t": 10, "c": 300},
        {"device_id": "b", "t": 70, "c": 300},
        {"device_id": "c", "t": 200, "c": 300},
        {"device_id": "late", "t": 20, "c": 400},
        {"device_id": "edge", "t": 80, "c": 400},
        {"device_id": "ok", "t": 81, "c": 400},
        {"device_id": "c", "t": 200, "c": 500},
        {"device_id": "d", "t": 240, "c": 500},
    ]
    judged = cw.judge_rows(bronze(spark, rows))
    added = {r.device_id for r in cw.stream_silver_rows(judged).collect()}
    assert added == {"a", "b", "c", "ok", "d"}
    late = {r.device_id for r in cw.late_rows(judged).collect()}
    assert late == {"late", "edge"}
    progress = {r.committed_at: r for r in cw.watermark_progress(judged).collect()}
    first, second, third = (progress[k] for k in sorted(progress))
    assert first.watermark is None and (first.n_added, first.n_duplicate) == (3, 1)
    assert (second.n_late, second.n_added) == (2, 1)
    assert (third.n_duplicate, third.n_added) == (1, 1)
    assert second.watermark == BASE.replace(tzinfo=None) + dt.timedelta(seconds=80)
