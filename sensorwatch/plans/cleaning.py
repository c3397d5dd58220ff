"""Jobs over clean readings: incidents, the status board, daily records and percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.operators import cleaning as ops
from sensorwatch.operators.board import latest_readings, status_board
from sensorwatch.operators.incidents import INCIDENT_GAP_S, incidents, too_high
from sensorwatch.operators.nearest import nearest_statuses
from sensorwatch.operators.summaries import daily_climate, daily_sketches, merged_percentiles
from sensorwatch.operators.timeline import status_periods
from sensorwatch.plans.decoding import DECODED_READINGS_SQL
from sensorwatch.sources.tables import own_table, read_all_envelopes, write_days, write_table

# DuckDB: records with an id but no reading, whose payload names one clear
# reading under another spelling of the field or as text.
RECOVERED_SQL = DECODED_READINGS_SQL + r"""
, lost AS (
  SELECT *, row_number() OVER () AS n, decode(value) AS txt
  FROM readings WHERE NOT unparseable AND warehouse_id IS NOT NULL AND reading IS NULL
), named AS (SELECT *, unnest(json_keys(txt)) AS field FROM lost
), texts_found AS (
  SELECT *, json_extract_string(txt, '$."' || field || '"') AS found FROM named
  WHERE lower(field) IN ('suhu') AND sensor = 'temperature'
     OR lower(field) IN ('kelembaban', 'kelembapan') AND sensor = 'humidity'
), numbers AS (
  SELECT *, TRY_CAST(split_part(found, '.', 1) AS INTEGER) AS usable
  FROM texts_found WHERE regexp_full_match(found, '-?[0-9]+(\.0+)?')
), recovered AS (
  SELECT sensor, topic, "partition", "offset", warehouse_id, min(usable) AS reading, event_time
  FROM numbers WHERE usable IS NOT NULL GROUP BY sensor, topic, "partition", "offset", warehouse_id, event_time, n HAVING count(DISTINCT usable) = 1
)
"""

RECOVERED_READINGS_SQL = RECOVERED_SQL + """
SELECT sensor, topic, "partition", "offset", warehouse_id, reading, event_time FROM recovered
"""

CLEAN_SQL = RECOVERED_SQL + r"""
, usable_rows AS (
  SELECT sensor, warehouse_id, reading, event_time FROM readings WHERE warehouse_id IS NOT NULL AND reading IS NOT NULL
  UNION ALL SELECT sensor, warehouse_id, reading, event_time FROM recovered
), halfwidth AS (
  SELECT * REPLACE (array_to_string(list_transform(string_split(warehouse_id, ''), lambda c:
    CASE WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248) ELSE c END), '') AS warehouse_id)
  FROM usable_rows
), uniform AS (
  SELECT * REPLACE (upper(regexp_replace(warehouse_id,
    '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200D}\x{2028}\x{2029}\x{202F}\x{205F}\x{2060}\x{3000}\x{FEFF}]', '', 'g')) AS warehouse_id)
  FROM halfwidth
), clean AS (
  SELECT DISTINCT sensor, warehouse_id, reading, event_time FROM uniform
  WHERE warehouse_id <> '' AND CASE WHEN sensor = 'temperature' THEN reading BETWEEN -39 AND 126 ELSE reading BETWEEN 0 AND 100 END
), alerts AS (
  SELECT * FROM clean WHERE reading > CASE WHEN sensor = 'temperature' THEN 80 ELSE 70 END
)
"""

CLEAN_READINGS_SQL = CLEAN_SQL + "SELECT * FROM clean"

ALERT_INCIDENTS_SQL = CLEAN_SQL + """
, marked AS (
  SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER series) <= 10000000 AS goes_on
  FROM alerts WINDOW series AS (PARTITION BY sensor, warehouse_id ORDER BY event_time)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY sensor, warehouse_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS n
  FROM marked
)
SELECT sensor, warehouse_id, min(event_time) AS started_at, max(event_time) AS ended_at, max(reading) AS peak, count(*) AS alerts
FROM numbered GROUP BY sensor, warehouse_id, n
"""

# The status of a temperature ``t`` and a humidity ``h``, and its label.
STATUS_CASE_SQL = """
CASE WHEN t > 80 AND h > 70 THEN 'CRITICAL' WHEN t > 80 THEN 'HIGH_TEMPERATURE' WHEN h > 70 THEN 'HIGH_HUMIDITY' ELSE 'SAFE' END
"""
LABELS_SQL = """
(VALUES ('CRITICAL', 'Bahaya tinggi! Barang berisiko rusak'), ('HIGH_TEMPERATURE', 'Suhu tinggi, kelembaban normal'),
        ('HIGH_HUMIDITY', 'Kelembaban tinggi, suhu aman'), ('SAFE', 'Aman')) labels(status, status_label)
"""

CURRENT_WAREHOUSE_STATUS_SQL = CLEAN_SQL + f"""
, latest AS (
  SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY sensor, warehouse_id ORDER BY event_time DESC, reading DESC) = 1
), board AS (
  SELECT w.warehouse_id, a.reading AS t, a.event_time AS t_time, b.reading AS h, b.event_time AS h_time,
         CASE WHEN abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 10000000 THEN {STATUS_CASE_SQL} END AS status
  FROM (SELECT DISTINCT warehouse_id FROM clean) w
  LEFT JOIN latest a ON a.warehouse_id = w.warehouse_id AND a.sensor = 'temperature'
  LEFT JOIN latest b ON b.warehouse_id = w.warehouse_id AND b.sensor = 'humidity'
)
SELECT warehouse_id, t AS temperature, t_time AS temperature_time, h AS humidity, h_time AS humidity_time, status, status_label
FROM board LEFT JOIN {LABELS_SQL} USING (status)
"""

DAILY_CLIMATE_LOG_SQL = CLEAN_SQL + """
SELECT sensor, warehouse_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings, min(reading) AS lowest, max(reading) AS highest,
       avg(reading) AS mean, count(*) FILTER (WHERE reading > CASE WHEN sensor = 'temperature' THEN 80 ELSE 70 END) AS too_high
FROM clean GROUP BY ALL
"""

NEAREST_READING_STATUS_SQL = CLEAN_SQL + f"""
, partners AS (
  SELECT c.*, o.reading AS partner_reading, o.event_time AS partner_time
  FROM clean c LEFT JOIN clean o ON o.sensor <> c.sensor AND o.warehouse_id = c.warehouse_id
   AND o.event_time BETWEEN c.event_time - INTERVAL 10 SECOND AND c.event_time + INTERVAL 10 SECOND
  QUALIFY row_number() OVER (PARTITION BY c.sensor, c.warehouse_id, c.reading, c.event_time
    ORDER BY abs(epoch_us(o.event_time) - epoch_us(c.event_time)), o.reading DESC, o.event_time) = 1
), both_values AS (
  SELECT *, CASE WHEN sensor = 'temperature' THEN reading ELSE partner_reading END AS t,
         CASE WHEN sensor = 'temperature' THEN partner_reading ELSE reading END AS h
  FROM partners
), judged AS (SELECT *, CASE WHEN partner_time IS NOT NULL THEN {STATUS_CASE_SQL} END AS status FROM both_values)
SELECT sensor, warehouse_id, reading, event_time, partner_reading, partner_time, status, status_label
FROM judged LEFT JOIN {LABELS_SQL} USING (status)
"""


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The clean readings of a landing folder, computed and not written."""
    return ops.clean_readings(read_all_envelopes(spark, folder))


def recovered_readings(spark: SparkSession, folder: str, table: str = "recovered_readings", output: str | None = None) -> DataFrame:
    """Readings lost to a misspelt field or number format, written as ``table`` (replaced on rerun)."""
    return write_table(ops.recovered_readings(read_all_envelopes(spark, folder)), table, output)


def clean_readings(spark: SparkSession, folder: str, table: str = "clean_readings", output: str | None = None) -> DataFrame:
    """One row per trustworthy reading of both topics, written as ``table`` (replaced on rerun)."""
    return write_table(cleaned(spark, folder), table, output)


def alert_incidents(spark: SparkSession, folder: str, gap_s: float = INCIDENT_GAP_S) -> DataFrame:
    """Alerts at most ``gap_s`` apart merged into incidents with start, end and peak."""
    return incidents(cleaned(spark, folder).where(too_high()), gap_s)


def current_warehouse_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each warehouse's latest temperature and humidity and their status.

    A maximum ignores repeats, so the readings need no deduplication.
    """
    return status_board(latest_readings(ops.trusted_readings(read_all_envelopes(spark, folder))))


def daily_climate_log(spark: SparkSession, folder: str, table: str | None = None, output: str | None = None) -> DataFrame:
    """The daily storage record of each warehouse, written as ``table``; a rerun replaces the days that it covers.

    Each landing folder has a table of its own unless ``table`` names one.
    """
    return write_days(daily_climate(cleaned(spark, folder)), table or own_table("daily_climate_log", folder), output)


def reading_percentiles(spark: SparkSession, folder: str, table: str | None = None, output: str | None = None) -> DataFrame:
    """Monthly 5th, 50th and 95th percentiles of each warehouse, made from the daily sketches in ``table``.

    A rerun replaces the days that it covers; the months also hold the days
    that earlier runs left.  Each landing folder has a table of its own unless
    ``table`` names one.
    """
    days = write_days(daily_sketches(cleaned(spark, folder)), table or own_table("daily_reading_sketches", folder), output)
    return merged_percentiles(days, F.trunc("day", "month"), "month")


def nearest_reading_status(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one status for each clean reading, from the other sensor's nearest reading."""
    return nearest_statuses(ops.trusted_readings(read_all_envelopes(spark, folder)))


STATUS_PERIODS_SQL = CLEAN_SQL + f"""
, highest AS (SELECT sensor, warehouse_id, event_time, max(reading) AS reading FROM clean GROUP BY ALL
), instants AS (
  SELECT DISTINCT warehouse_id, unnest([event_time, event_time + INTERVAL 10 SECOND]) AS instant FROM clean
), with_t AS (
  SELECT i.*, CASE WHEN epoch_us(instant) - epoch_us(r.event_time) < 10000000 THEN r.reading END AS t
  FROM instants i ASOF LEFT JOIN (SELECT * FROM highest WHERE sensor = 'temperature') r ON r.warehouse_id = i.warehouse_id AND i.instant >= r.event_time
), with_both AS (
  SELECT i.*, CASE WHEN epoch_us(instant) - epoch_us(r.event_time) < 10000000 THEN r.reading END AS h
  FROM with_t i ASOF LEFT JOIN (SELECT * FROM highest WHERE sensor = 'humidity') r ON r.warehouse_id = i.warehouse_id AND i.instant >= r.event_time
), judged AS (
  SELECT warehouse_id, instant, CASE WHEN t IS NOT NULL AND h IS NOT NULL THEN {STATUS_CASE_SQL} ELSE 'none' END AS status FROM with_both
), changes AS (
  SELECT * FROM judged QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY warehouse_id ORDER BY instant)
), periods AS (
  SELECT warehouse_id, instant AS started_at, lead(instant) OVER (PARTITION BY warehouse_id ORDER BY instant) AS ended_at, status FROM changes
)
"""

STATUS_TIMELINE_SQL = STATUS_PERIODS_SQL + f"""
SELECT warehouse_id, started_at, ended_at, status, status_label FROM periods JOIN {LABELS_SQL} USING (status)
"""


def status_timeline(spark: SparkSession, folder: str, table: str = "status_timeline", output: str | None = None) -> DataFrame:
    """Each warehouse's history of risk statuses as periods, written as ``table`` (replaced on rerun).

    Repeated readings change no period, so they need no deduplication.
    """
    return write_table(status_periods(ops.trusted_readings(read_all_envelopes(spark, folder))), table, output)
