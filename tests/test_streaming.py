"""Streaming behaviour: cross-batch pairing, late rows, restarts, sinks."""

from __future__ import annotations

import os
import time
from collections import Counter

import pytest
from sensorwatch.session import session_setting
from sensorwatch.specs import HUMIDITY, TEMPERATURE
from tests.helpers import at, envelopes, payload

ONCE = {"availableNow": True}


def land(spark, root, topic, rows, offset=0):
    """Append one file of envelopes to a file topic; ``rows`` are (value, seconds)."""
    envelopes(spark, topic, rows, offset).coalesce(1).write.mode("append").parquet(f"{root}/{topic}")
    time.sleep(0.05)  # keep file modification times in arrival order


def land_batches(spark, root, batches):
    """One file per topic per batch, so each trigger reads one batch of each."""
    offset = 0
    for temps, hums in batches:
        land(spark, root, TEMPERATURE.topic, [(payload("G1", "suhu", s), s) for s in temps], offset)
        land(spark, root, HUMIDITY.topic, [(payload("G1", "kelembaban", s), s) for s in hums], offset)
        offset += 100


# Hand-written trace, times in seconds: (temperature rows, humidity rows) per batch.
TRACE = [
    ([100], [89, 90, 100, 110, 111]),
    ([200], [105]),
    ([], [200]),
    ([201], [201]),
    ([95, 189, 195], [100]),
    ([400], []),
    ([], [205]),
]
TRACE_PAIRS = {
    (100, 90), (100, 100), (100, 110),  # inclusive band
    (100, 105),  # matched across batches
    (200, 200),
    (200, 201), (201, 200), (201, 201),  # many-to-many
    (195, 200), (195, 201),  # 95, 189 and humidity 100 arrive behind the watermark
    (195, 205), (200, 205), (201, 205),  # buffered until the slower input catches up
}


def state_rows(query) -> int:
    return sum(op["numRowsUpdated"] for p in query.recentProgress for op in p["stateOperators"])


def test_a_setting_that_the_session_lacks_is_lacking_again_afterwards(spark):
    key = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    assert key not in spark.conf.getAll
    with session_setting(spark, key, "true"):
        assert spark.conf.get(key) == "true"
    assert key not in spark.conf.getAll
