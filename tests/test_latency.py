"""The latency summary gives the same history however silver arrives, and answers freshness."""

import datetime as dt
import tempfile

from fleetpulse.operators import latency
from fleetpulse.plans import jobs, reports
from tests.conftest import AS_OF, data_dir
from tests.test_pipeline import assert_same


def test_parts_in_any_order(spark):
    silver = jobs.silver_rows(spark, data_dir("sf0.001")).persist()
    expected = latency.latency_history(latency.count_latencies(silver))
    root = tempfile.mkdtemp(prefix="latency-", dir="/tmp")
    for batch, part in ((7, 2), (-4, 0), (3, 1)):
        own = silver.where(f"pmod(hash(device_id, event_time), 3) = {part}")
        own.write.parquet(f"{root}/silver/batch_id={batch}")
        assert latency.update_summary(spark, f"{root}/silver", f"{root}/summary") == [batch]
    assert latency.update_summary(spark, f"{root}/silver", f"{root}/summary") == []
    summary = latency.read_summary(spark, f"{root}/summary")
    assert_same(latency.latency_history(summary), expected)
    assert_same(latency.dash_freshness(silver, summary, AS_OF), reports.dash_freshness(silver, AS_OF))


def test_history_over_several_days(spark):
    day = lambda d, s: dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    # Made-up latencies: day 1 has 1 and 9 s, day 3 has -2 s twice, day 4 has 5 s.
    rows = [(day(1, 30), day(1, 29)), (day(1, 90), day(1, 81)), (day(3, 0), day(3, 2)), (day(3, 1), day(3, 3)), (day(4, 9), day(4, 4))]
    silver = spark.createDataFrame(rows, "ingestion_time timestamp, event_time timestamp")
    found = latency.latency_history(latency.count_latencies(silver)).orderBy("minute_start").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 1, 1, 1, 1, 1), (1, 9, 9, 2, 1, 9), (2, -2, -2, 4, -2, 9), (1, 5, 5, 5, 1, 9)]
    assert latency.latency_history(latency.count_latencies(silver.limit(0))).count() == 0
