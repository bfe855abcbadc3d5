"""An installation can start over and be removed, and leaves everything else alone."""

import datetime as dt
import uuid

import pytest

from fleetpulse.constants import BRONZE_SCHEMA
from fleetpulse.streaming import storage
from fleetpulse.streaming.installation import TABLES, Installation


@pytest.fixture
def readings(spark):
    # Made-up readings: two minutes of alerts, one of them delivered twice, and one that closes them.
    at = lambda second: dt.datetime.fromtimestamp(second, dt.timezone.utc)
    rows = [("a", "site", "temperature", 99.0, "C", "ALERT", float(t), at(2000)) for t in (1000, 1060, 1060)]
    rows.append(("b", "site", "temperature", 20.0, "C", "OK", 1900.0, at(2002)))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def run(spark, readings):
    installation = Installation(spark, f"check_{uuid.uuid4().hex[:8]}")
    installation.deliver(readings)
    installation.run()
    return installation


def test_reset_starts_over(spark, readings):
    installation = run(spark, readings)
    before = installation.row_counts()
    assert list(before.values()) == [4, 3, 2, 2]
    for _ in range(2):  # a reset of empty tables changes nothing
        installation.reset()
        assert set(installation.row_counts().values()) == {0}
    installation.deliver(readings)
    installation.run()
    assert installation.row_counts() == before
    installation.run()
    assert installation.row_counts() == before
    installation.drop()


def test_drop_removes_only_its_own(spark, readings):
    other, installation = run(spark, readings), run(spark, readings)
    stream = spark.readStream.format("rate").load().writeStream.format("noop").start()
    installation.run("1 second")
    installation.drop(keep_data=True)
    assert not any(x.isActive for x in installation.streams)
    assert list(installation.row_counts().values()) == [4, 3, 2, 2]
    for _ in range(2):
        installation.drop()
        assert not any(map(installation.has_table, TABLES))
        assert not spark.catalog.databaseExists(installation.schema)
        assert storage.count_data_files(spark, installation.layout.root) == 0
    assert stream.isActive
    stream.stop()
    assert list(other.row_counts().values()) == [4, 3, 2, 2]
    other.drop()
