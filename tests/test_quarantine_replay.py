"""Quarantined records that can be mended reach bronze once. All records are made up for the tests."""

import json
import tempfile

from fleetpulse.streaming import ingest
from tests.rows import landing

SOUND = {"device_id": "d", "site": "s", "sensor_type": "humidity", "reading_value": 40.5, "unit": "%", "status": "OK", "event_time": 1000.5}


def changed(**fields):
    return json.dumps(SOUND | fields)


def test_replay_mends_form_only_and_once(spark):
    mendable = [
        changed(rssi=-70), changed(reading_value="71.2"), changed(event_time="-1e3", note="x"), changed(reading_value="0"),
    ]
    numbers = ["71.2C", " 71.2", "71.2\n", "NaN", "", "+1", "01", ".5", "1.", "\u0661"]
    hopeless = [changed(reading_value=x) for x in numbers]
    hopeless += [changed(site=None), changed(site=3, rssi=1), changed()[:-5], "", changed(event_time=[1]), changed(event_time="n/a")]
    root = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    layout = ingest.IngestLayout(root)
    landing(spark, [changed(), *mendable, *hopeless]).coalesce(1).write.parquet(f"{root}/in")
    ingest.start_ingest(ingest.read_landing_stream(spark, f"{root}/in"), layout, "availableNow").awaitTermination()
    before = {r.record_id: r.reason for r in ingest.read_quarantine(spark, layout).collect()}
    assert len(before) == len(mendable) + len(hopeless)

    found = {r.record_id: r for r in ingest.replay_quarantine(spark, layout).collect()}
    assert {x: r.reason for x, r in found.items()} == {1: "unknown_field", 2: "malformed", 3: "malformed", 4: "malformed"}
    assert [(found[x].reading_value, found[x].event_time) for x in (1, 2, 3, 4)] == [(40.5, 1000.5), (71.2, 1000.5), (40.5, -1000.0), (0.0, 1000.5)]

    def tables():
        bronze = sorted(r.record_id for r in ingest.read_bronze_table(spark, layout).collect())
        return bronze, {r.record_id: r.reason for r in ingest.read_quarantine(spark, layout).collect()}

    after = tables()
    assert after == ([0, 1, 2, 3, 4], {x: reason for x, reason in before.items() if x > 4})
    assert ingest.replay_quarantine(spark, layout).count() == 0
    assert tables() == after
