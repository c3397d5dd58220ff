"""Threshold alerts and their warning messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sensorwatch.functions.text import alert_message
from sensorwatch.operators.decode import decode_readings
from sensorwatch.specs import HUMIDITY, SENSORS, TEMPERATURE, SensorSpec

#: Readings a working sensor can send, both ends included; faulty ones send -40 and 127.
VALID_RANGES = {"temperature": (-39, 126), "humidity": (0, 100)}


def threshold_alerts(readings: DataFrame, column: str, threshold: int) -> DataFrame:
    """Rows whose ``column`` is strictly above ``threshold`` (null never is)."""
    return readings.where(F.col(column) > F.lit(threshold))


def temperature_alerts(decoded: DataFrame, threshold: int = TEMPERATURE.threshold) -> DataFrame:
    return threshold_alerts(decoded, TEMPERATURE.column, threshold)


def humidity_alerts(decoded: DataFrame, threshold: int = HUMIDITY.threshold) -> DataFrame:
    return threshold_alerts(decoded, HUMIDITY.column, threshold)


def with_alert_message(alerts: DataFrame, spec: SensorSpec, reading_column: str | None = None) -> DataFrame:
    """Add the two-line warning ``message`` for each alert row."""
    reading = F.col(reading_column or spec.column)
    return alerts.withColumn("message", alert_message(spec, F.col("warehouse_id"), reading))


def alerts_with_messages(readings: DataFrame, specs: Sequence[SensorSpec] = SENSORS) -> DataFrame:
    """Long-format readings above their sensor's threshold, with messages.

    ``readings`` has ``sensor`` and ``reading`` columns; each sensor's rows are
    compared with that sensor's threshold and rendered with its wording.
    """
    exceeded = None
    message = None
    for spec in specs:
        is_spec = F.col("sensor") == spec.sensor
        cond = is_spec & (F.col("reading") > F.lit(spec.threshold))
        exceeded = cond if exceeded is None else exceeded | cond
        text = alert_message(spec, F.col("warehouse_id"), F.col("reading"))
        message = F.when(is_spec, text) if message is None else message.when(is_spec, text)
    return readings.where(exceeded).withColumn("message", message)


def specs_from_rows(rows: Sequence[Row]) -> list[SensorSpec]:
    """Sensor specs from rows of a ``sensor_specs`` table."""
    out = []
    for row in rows:
        base = next((s for s in SENSORS if s.sensor == row["sensor"]), None)
        out.append(
            SensorSpec(
                sensor=row["sensor"],
                topic=row["topic"],
                wire_field=row["wire_field"],
                column="reading",
                unit=row["unit"],
                threshold=int(row["threshold"]),
                landed_table=base.landed_table if base else row["topic"],
                alert_heading=base.alert_heading if base else "",
                alert_label=base.alert_label if base else row["sensor"],
            )
        )
    return out


def spec_threshold_alerts(specs: Sequence[SensorSpec], envelopes: DataFrame) -> DataFrame:
    """Alerts for every spec, read from the records of the spec's topic.

    ``envelopes`` holds the records of any number of topics.  Each spec keeps
    its own topic's records (a filter Parquet can prune by row group), decodes
    them with its wire field and keeps readings strictly above its threshold.
    Output: ``(sensor, warehouse_id, reading, event_time)``.
    """
    parts = []
    for spec in specs:
        own = envelopes.where(F.col("topic") == F.lit(spec.topic))
        decoded = decode_readings(own, spec, event_time=True, reading_column="reading")
        parts.append(
            threshold_alerts(decoded, "reading", spec.threshold).select(
                F.lit(spec.sensor).alias("sensor"), "warehouse_id", "reading", "event_time"
            )
        )
    if not parts:
        return envelopes.sparkSession.createDataFrame([], "sensor string, warehouse_id string, reading int, event_time timestamp")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def junk_readings(readings: DataFrame, valid: dict[str, tuple[int, int]]) -> DataFrame:
    """Rows of ``(sensor, warehouse_id, reading, event_time)`` outside their sensor's ``valid`` range.

    ``false_alert`` tells which of them exceed the sensor's alert threshold.
    """
    junk = false_alert = F.lit(False)
    for spec in SENSORS:
        low, high = valid[spec.sensor]
        own = F.col("sensor") == spec.sensor
        junk = junk | (own & ~F.col("reading").between(low, high))
        false_alert = false_alert | (own & (F.col("reading") > spec.threshold))
    return readings.where(junk).withColumn("false_alert", false_alert)
