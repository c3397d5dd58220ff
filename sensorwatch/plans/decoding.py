"""Decoding jobs: payloads to readings, readings to payloads, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorwatch.operators import decode as ops
from sensorwatch.operators.reports import (
    QUARANTINE_COLUMNS,
    last_seen,
    quarantined,
    usable_readings,
    validate_payloads,
)
from sensorwatch.session import run_dir
from sensorwatch.sources.tables import delete_own, read_all_envelopes, read_envelopes, write_table
from sensorwatch.specs import HUMIDITY, TEMPERATURE

# DuckDB: both topics decoded into (sensor, warehouse_id, reading, event_time)
# plus the envelope columns, following the decoding rules: a payload that is
# not one JSON object gives nulls; the id is a JSON string as decoded or the
# JSON text of another value; the reading is a JSON integer in 32-bit range.
DECODED_READINGS_SQL = """
WITH texts AS (
  SELECT 'temperature' AS sensor, 'suhu' AS field, e.*,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
  FROM suhu_envelopes e
  UNION ALL
  SELECT 'humidity' AS sensor, 'kelembaban' AS field, e.*,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
  FROM kelembaban_envelopes e
), objects AS (
  SELECT *, CASE WHEN json_valid(txt) THEN
              CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j
  FROM texts
), fields AS (
  SELECT *,
         json_type(j, '$.gudang_id') AS id_type,
         json_type(j, '$.' || field) AS reading_type,
         json_extract_string(j, '$.' || field) AS reading_text
  FROM objects
), readings AS (
  SELECT sensor, key, value, topic, "partition", "offset", "timestamp", timestampType,
         j IS NULL AS unparseable,
         CASE WHEN id_type = 'VARCHAR' THEN json_extract_string(j, '$.gudang_id')
              WHEN id_type = 'NULL' THEN NULL
              ELSE CAST(json_extract(j, '$.gudang_id') AS VARCHAR) END AS warehouse_id,
         CASE WHEN reading_type IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(reading_text AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(reading_text AS INTEGER) END AS reading,
         "timestamp" AS event_time
  FROM fields
)
"""

DECODE_TEMPERATURE_SQL = DECODED_READINGS_SQL + """
SELECT warehouse_id, reading AS temperature FROM readings WHERE sensor = 'temperature'
"""

DECODE_HUMIDITY_SQL = DECODED_READINGS_SQL + """
SELECT warehouse_id, reading AS humidity FROM readings WHERE sensor = 'humidity'
"""

DECODE_WITH_EVENT_TIME_SQL = DECODED_READINGS_SQL + """
SELECT sensor, warehouse_id, reading, event_time FROM readings
"""

ENCODE_READINGS_SQL = DECODED_READINGS_SQL + """
SELECT sensor,
       encode(CASE sensor
                WHEN 'temperature' THEN json_object('gudang_id', warehouse_id, 'suhu', reading)
                ELSE json_object('gudang_id', warehouse_id, 'kelembaban', reading) END::VARCHAR) AS value
FROM readings
"""

WAREHOUSE_LAST_SEEN_SQL = DECODED_READINGS_SQL + """
, per_wh AS (
  SELECT warehouse_id, sensor, count(*) AS readings,
         min(event_time) AS first_time, max(event_time) AS last_time
  FROM readings WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id, sensor
), latest AS (SELECT sensor, max(event_time) AS latest FROM readings GROUP BY sensor)
SELECT warehouse_id, p.sensor, readings, first_time, last_time,
       epoch_us(latest) - epoch_us(last_time) AS silent_us
FROM per_wh p JOIN latest l ON p.sensor = l.sensor
"""

PAYLOAD_QUARANTINE_SQL = DECODED_READINGS_SQL + """
SELECT sensor, topic, "partition", "offset", "timestamp", value,
       CASE WHEN unparseable THEN 'unparseable'
            WHEN warehouse_id IS NULL THEN 'missing_warehouse'
            ELSE 'missing_reading' END AS reason
FROM readings
WHERE warehouse_id IS NULL OR reading IS NULL
"""


def decode_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Every temperature record decoded to ``(warehouse_id, temperature)``."""
    return ops.decode_temperature(read_envelopes(spark, folder, TEMPERATURE))


def decode_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """Every humidity record decoded to ``(warehouse_id, humidity)``."""
    return ops.decode_humidity(read_envelopes(spark, folder, HUMIDITY))


def decode_with_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics as one long table ``(sensor, warehouse_id, reading, event_time)``."""
    return ops.long_readings(read_all_envelopes(spark, folder))


def encode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded reading serialised back to its wire payload ``(sensor, value)``."""
    return ops.encode_readings(decode_with_event_time(spark, folder))


def payload_quarantine(
    spark: SparkSession,
    folder: str,
    readings_table: str = "validated_readings",
    quarantine_table: str = "quarantined_payloads",
    output: str | None = None,
) -> DataFrame:
    """Split records into usable readings and quarantined payloads with a reason.

    Both are tables, in folders of ``output`` if it is given.  The validated
    records are written once and both tables made from them, so each payload is
    parsed once; every record lands in exactly one of them.  Returns the
    quarantine table.
    """
    made = f"{run_dir(spark, 'payload_quarantine')}/validated"
    checked = validate_payloads(read_all_envelopes(spark, folder))
    checked.write.parquet(made)
    validated = spark.read.schema(checked.schema).parquet(made)
    place = lambda table: output and f"{output.rstrip('/')}/{table}"
    write_table(usable_readings(validated), readings_table, place(readings_table))
    bad = write_table(quarantined(validated), quarantine_table, place(quarantine_table)).select(*QUARANTINE_COLUMNS)
    delete_own(spark, made)
    return bad


def warehouse_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per warehouse id and sensor: readings, first and last time, and silence.

    A sensor whose last reading lies far behind its topic's latest one has
    stopped reporting; a topic that falls silent as a whole holds back the
    pairing join's watermark.
    """
    return last_seen(ops.long_readings(read_all_envelopes(spark, folder)))
