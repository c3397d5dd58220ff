"""Incident and board monitors, and compaction of monitor outputs, across micro-batches and restarts.

All readings are made up for these tests.
"""

from __future__ import annotations

import datetime

import pytest
from sensorwatch.streaming import clean_monitors
from tests.helpers import at

NOW = {"availableNow": True}


def test_old_board_versions_go(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(clean_monitors, "KEPT_VERSIONS", 2)
    writer = clean_monitors.VersionWriter(scratch_dir, clean_monitors.status_board)
    latest = clean_monitors.latest_readings(spark.createDataFrame([("temperature", "A", 1, at(0))], "sensor string, warehouse_id string, reading int, event_time timestamp"))
    for batch_id in range(4):
        writer(latest, batch_id)
    assert {r.batch_id for r in spark.read.parquet(scratch_dir).collect()} == {2, 3}
