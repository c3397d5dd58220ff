"""Decode broker envelopes into readings, and encode readings back."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.functions.codec import decode_payload, encode_payload
from sensorwatch.specs import HUMIDITY, SENSORS, TEMPERATURE, WAREHOUSE_WIRE_FIELD, SensorSpec


def decode_readings(
    envelopes: DataFrame,
    spec: SensorSpec,
    *,
    event_time: bool = False,
    carry: Iterable[str] = (),
    reading_column: str | None = None,
) -> DataFrame:
    """One row per envelope: ``warehouse_id`` and the spec's measurement.

    ``carry`` keeps envelope columns (such as ``topic`` or ``offset``) next
    to the reading, and ``event_time`` adds the record timestamp.
    """
    carry = list(carry)
    extra = [F.col("timestamp").alias("event_time")] if event_time else []
    parsed = envelopes.select(*carry, *extra, parsed_fields(spec))
    reading = reading_column or spec.column
    return parsed.select(
        *carry,
        F.col(WAREHOUSE_WIRE_FIELD).alias("warehouse_id"),
        F.col(spec.wire_field).alias(reading),
        *(["event_time"] if event_time else []),
    )


def parsed_fields(spec: SensorSpec, value: str = "value") -> Column:
    """Generator giving the payload's id and reading as two columns.

    The parse runs inside a generator (``inline`` over a one-element array),
    which filters cannot be pushed beneath.  Written as a plain projection,
    Spark would copy the parse into every filter it pushes down (including
    the inferred ``warehouse_id IS NOT NULL`` of a join), tokenising each
    message twice.  A null parse still yields one row of nulls.
    """
    return F.inline(F.array(decode_payload(spec, value)))


def decode_temperature(envelopes: DataFrame) -> DataFrame:
    """``(warehouse_id, temperature)`` for every temperature record."""
    return decode_readings(envelopes, TEMPERATURE)


def decode_humidity(envelopes: DataFrame) -> DataFrame:
    """``(warehouse_id, humidity)`` for every humidity record."""
    return decode_readings(envelopes, HUMIDITY)


def timed_readings(envelopes: DataFrame, spec: SensorSpec) -> DataFrame:
    """``(warehouse_id, <measurement>, event_time)``: a join input."""
    return decode_readings(envelopes, spec, event_time=True)


def long_readings(envelopes: dict[SensorSpec, DataFrame] | None = None, **by_sensor: DataFrame) -> DataFrame:
    """All sensors' readings as one table ``(sensor, warehouse_id, reading, event_time)``.

    Pass the envelope tables keyed by spec, or by sensor name
    (``temperature=..., humidity=...``).
    """
    tables = dict(envelopes or {})
    for spec in SENSORS:
        if spec.sensor in by_sensor:
            tables[spec] = by_sensor[spec.sensor]
    parts = [
        decode_readings(env, spec, event_time=True, reading_column="reading").select(
            F.lit(spec.sensor).alias("sensor"), "warehouse_id", "reading", "event_time"
        )
        for spec, env in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def encode_readings(readings: DataFrame, specs: Iterable[SensorSpec] = SENSORS) -> DataFrame:
    """``(sensor, value)``: each long-format reading as its wire payload bytes."""
    value = None
    for spec in specs:
        encoded = encode_payload(spec, F.col("warehouse_id"), F.col("reading"))
        value = (
            F.when(F.col("sensor") == spec.sensor, encoded)
            if value is None
            else value.when(F.col("sensor") == spec.sensor, encoded)
        )
    return readings.select("sensor", value.alias("value"))
