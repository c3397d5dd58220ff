"""Sensor specifications, the broker envelope schema and the monitor's wording.

A :class:`SensorSpec` bundles everything that differs between the two sensor
kinds (topic, JSON wire field, output column, unit and alert threshold), so the
decoders, alert filters and message renderers each have one implementation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Record envelope of a broker topic, as Spark's Kafka source exposes it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# JSON field that carries the warehouse id in every payload.
WAREHOUSE_WIRE_FIELD = "gudang_id"


@dataclass(frozen=True)
class SensorSpec:
    """One sensor kind: where its readings travel and when they alert.

    ``column`` is the English name of the decoded measurement, ``wire_field``
    the JSON field the producers write it under, and ``threshold`` the value a
    reading must exceed strictly to raise an alert.
    """

    sensor: str
    topic: str
    wire_field: str
    column: str
    unit: str
    threshold: int
    landed_table: str
    alert_heading: str
    alert_label: str


# Topic names, wire fields, units, thresholds and alert wording of the two
# warehouse sensors.  The alert text is the monitor's Indonesian wording:
# heading "[Peringatan Suhu Tinggi]" and line "Gudang <id>: Suhu <t>°C" for
# temperature, "[Peringatan Kelembaban Tinggi]" and
# "Gudang <id>: Kelembaban <h>%" for humidity.
TEMPERATURE = SensorSpec(
    sensor="temperature",
    topic="sensor-suhu-gudang",
    wire_field="suhu",
    column="temperature",
    unit="°C",
    threshold=80,
    landed_table="suhu_envelopes",
    alert_heading="[Peringatan Suhu Tinggi]",
    alert_label="Suhu",
)

HUMIDITY = SensorSpec(
    sensor="humidity",
    topic="sensor-kelembaban-gudang",
    wire_field="kelembaban",
    column="humidity",
    unit="%",
    threshold=70,
    landed_table="kelembaban_envelopes",
    alert_heading="[Peringatan Kelembaban Tinggi]",
    alert_label="Kelembaban",
)

SENSORS = (TEMPERATURE, HUMIDITY)

# Fields under which misconfigured senders write a sensor's measurement.
MISSPELT_FIELDS = {"humidity": ("kelembapan",)}

# Pair statuses in rule order (first match wins) with the monitor's status
# text for each: both high, temperature only, humidity only, neither.
CRITICAL = "CRITICAL"
HIGH_TEMPERATURE = "HIGH_TEMPERATURE"
HIGH_HUMIDITY = "HIGH_HUMIDITY"
SAFE = "SAFE"
STATUS_LABELS = {
    CRITICAL: "Bahaya tinggi! Barang berisiko rusak",
    HIGH_TEMPERATURE: "Suhu tinggi, kelembaban normal",
    HIGH_HUMIDITY: "Kelembaban tinggi, suhu aman",
    SAFE: "Aman",
}
STATUSES = tuple(STATUS_LABELS)

# First line of a status report whose pair is critical.
CRITICAL_BANNER = "[PERINGATAN KRITIS]"

# How a missing value prints inside a message.
NULL_TEXT = "None"

# Default pairing band and allowed lateness, in seconds.
PAIR_TOLERANCE_S = 10
WATERMARK_DELAY_S = 10


def spec_for(sensor: str) -> SensorSpec:
    """Return the built-in spec called ``sensor``."""
    for spec in SENSORS:
        if spec.sensor == sensor:
            return spec
    raise KeyError(f"unknown sensor {sensor!r}")
