"""Threshold alert jobs over the landed topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorwatch.operators import alerts as ops
from sensorwatch.operators.decode import decode_humidity, decode_temperature, long_readings
from sensorwatch.operators.reports import alert_share as alert_share_report
from sensorwatch.plans.decoding import DECODED_READINGS_SQL
from sensorwatch.sources.tables import (
    read_all_envelopes,
    read_envelopes,
    read_sensor_specs,
    union_envelopes,
    write_table,
)
from sensorwatch.specs import HUMIDITY, TEMPERATURE

TEMPERATURE_ALERTS_SQL = DECODED_READINGS_SQL + """
SELECT warehouse_id, reading AS temperature FROM readings
WHERE sensor = 'temperature' AND reading > 80
"""

HUMIDITY_ALERTS_SQL = DECODED_READINGS_SQL + """
SELECT warehouse_id, reading AS humidity FROM readings
WHERE sensor = 'humidity' AND reading > 70
"""

TEMPERATURE_ALERT_TEXT_SQL = DECODED_READINGS_SQL + """
SELECT warehouse_id, reading AS temperature,
       '[Peringatan Suhu Tinggi]' || chr(10) || 'Gudang ' || coalesce(warehouse_id, 'None')
         || ': Suhu ' || CAST(reading AS VARCHAR) || '°C' AS message
FROM readings WHERE sensor = 'temperature' AND reading > 80
"""

HUMIDITY_ALERT_TEXT_SQL = DECODED_READINGS_SQL + """
SELECT warehouse_id, reading AS humidity,
       '[Peringatan Kelembaban Tinggi]' || chr(10) || 'Gudang ' || coalesce(warehouse_id, 'None')
         || ': Kelembaban ' || CAST(reading AS VARCHAR) || '%' AS message
FROM readings WHERE sensor = 'humidity' AND reading > 70
"""

# Alerts of every sensor with its message, as the backfill and the
# threshold monitor produce them.
ALERT_MESSAGES_SQL = DECODED_READINGS_SQL + """
, alerts AS (
  SELECT sensor, topic, value, warehouse_id, reading, event_time,
         CASE WHEN sensor = 'temperature'
              THEN '[Peringatan Suhu Tinggi]' || chr(10) || 'Gudang ' || coalesce(warehouse_id, 'None')
                   || ': Suhu ' || CAST(reading AS VARCHAR) || '°C'
              ELSE '[Peringatan Kelembaban Tinggi]' || chr(10) || 'Gudang ' || coalesce(warehouse_id, 'None')
                   || ': Kelembaban ' || CAST(reading AS VARCHAR) || '%' END AS message
  FROM readings
  WHERE (sensor = 'temperature' AND reading > 80) OR (sensor = 'humidity' AND reading > 70)
)
"""

ALERT_BACKFILL_SQL = ALERT_MESSAGES_SQL + """
SELECT sensor, warehouse_id, reading, event_time, message FROM alerts
"""

SENSOR_JUNK_READINGS_SQL = DECODED_READINGS_SQL + """
SELECT sensor, warehouse_id, reading, event_time,
       reading > CASE WHEN sensor = 'temperature' THEN 80 ELSE 70 END AS false_alert
FROM readings
WHERE (sensor = 'temperature' AND reading NOT BETWEEN -39 AND 126)
   OR (sensor = 'humidity' AND reading NOT BETWEEN 0 AND 100)
"""

SPEC_THRESHOLD_ALERTS_SQL = DECODED_READINGS_SQL + """
SELECT s.sensor, r.warehouse_id, r.reading, r.event_time
FROM readings r JOIN sensor_specs s ON r.topic = s.topic
WHERE r.reading > s.threshold
"""

ALERT_SHARE_SQL = DECODED_READINGS_SQL + """
SELECT s.sensor,
       count(r.sensor) AS messages,
       count(r.reading) AS decoded,
       count(*) FILTER (WHERE r.reading > s.threshold) AS alerts,
       CASE WHEN count(r.reading) > 0
            THEN (count(*) FILTER (WHERE r.reading > s.threshold))::DOUBLE / count(r.reading) END AS alert_share
FROM (VALUES ('temperature', 80), ('humidity', 70)) s(sensor, threshold)
LEFT JOIN readings r ON r.sensor = s.sensor
GROUP BY s.sensor
"""


def temperature_alerts(spark: SparkSession, folder: str, threshold: int = TEMPERATURE.threshold) -> DataFrame:
    """Temperature readings strictly above ``threshold``."""
    return ops.temperature_alerts(decode_temperature(read_envelopes(spark, folder, TEMPERATURE)), threshold)


def humidity_alerts(spark: SparkSession, folder: str, threshold: int = HUMIDITY.threshold) -> DataFrame:
    """Humidity readings strictly above ``threshold``."""
    return ops.humidity_alerts(decode_humidity(read_envelopes(spark, folder, HUMIDITY)), threshold)


def temperature_alert_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each temperature alert with its two-line warning."""
    return ops.with_alert_message(temperature_alerts(spark, folder), TEMPERATURE)


def humidity_alert_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each humidity alert with its two-line warning."""
    return ops.with_alert_message(humidity_alerts(spark, folder), HUMIDITY)


def alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Both sensors' alerts ``(sensor, warehouse_id, reading, event_time, message)``."""
    return ops.alerts_with_messages(long_readings(read_all_envelopes(spark, folder)))


def alert_backfill(spark: SparkSession, folder: str, table: str = "alert_backfill", output: str | None = None) -> DataFrame:
    """Recompute every alert over the whole history into ``table`` (replaced on rerun)."""
    return write_table(alert_messages(spark, folder), table, output)


def spec_threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for every row of ``sensor_specs``, with its topic, field and threshold.

    The spec table is configuration (a handful of rows) and is read on the
    driver to build one decode per sensor; the records stay distributed.
    """
    specs = ops.specs_from_rows(read_sensor_specs(spark, folder).collect())
    return ops.spec_threshold_alerts(specs, union_envelopes(spark, folder))


def sensor_junk_readings(spark: SparkSession, folder: str, valid: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Readings outside their sensor's physical range, and whether they raise an alert."""
    readings = long_readings(read_all_envelopes(spark, folder))
    return ops.junk_readings(readings, valid or ops.VALID_RANGES)


def alert_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: records, decoded readings, alerts and the alert share."""
    return alert_share_report(long_readings(read_all_envelopes(spark, folder)))
