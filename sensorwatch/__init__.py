"""Sensor-stream monitoring on Apache Spark.

Warehouses publish temperature and humidity readings as JSON messages on two
broker topics.  This package decodes those messages, raises threshold alerts,
pairs the two sensors per warehouse with an event-time interval join, labels
each pair with a risk status and renders the monitor's messages.  Every job is
plain DataFrame code, so the same operators run over landed history (batch)
and over live topics (Structured Streaming).
"""

from sensorwatch.specs import (
    ENVELOPE_SCHEMA,
    HUMIDITY,
    SENSORS,
    STATUS_LABELS,
    TEMPERATURE,
    SensorSpec,
)

__all__ = [
    "ENVELOPE_SCHEMA",
    "HUMIDITY",
    "SENSORS",
    "STATUS_LABELS",
    "TEMPERATURE",
    "SensorSpec",
]
