"""Small builders for hand-written test inputs; every reading they build is made up for the tests."""

from __future__ import annotations

import datetime
import json

from sensorwatch.specs import ENVELOPE_SCHEMA

EPOCH = 1704067200  # 2024-01-01T00:00:00Z, the origin of hand-written times


def at(seconds: float) -> datetime.datetime:
    """Naive UTC timestamp ``seconds`` after the test origin."""
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(seconds=seconds)


def payload(warehouse, field, reading) -> bytes:
    return json.dumps({"gudang_id": warehouse, field: reading}).encode("utf-8")


def envelopes(spark, topic, rows, start_offset=0):
    """Envelope rows from ``(value_bytes, seconds)`` pairs, one partition."""
    data = [
        (None, value, topic, 0, start_offset + i, at(sec), 0)
        for i, (value, sec) in enumerate(rows)
    ]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def timed(spark, column, rows):
    """Timed readings ``(warehouse_id, <column>, event_time)`` from ``(id, value, seconds)``."""
    schema = f"warehouse_id string, {column} int, event_time timestamp"
    return spark.createDataFrame([(w, v, at(s)) for w, v, s in rows], schema)
