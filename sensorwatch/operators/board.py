"""What holds now: each warehouse's latest readings and their status, and sensors that fell silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.functions.rules import status_code, status_label
from sensorwatch.operators.incidents import SERIES
from sensorwatch.specs import PAIR_TOLERANCE_S, SENSORS


def status_within(temperature: str, temperature_time: str, humidity: str, humidity_time: str, tolerance_s: float) -> list[Column]:
    """``status`` and ``status_label`` of two readings at most ``tolerance_s`` apart, inclusive; null for others."""
    apart = F.abs(F.unix_micros(temperature_time) - F.unix_micros(humidity_time))
    status = F.when(apart <= round(tolerance_s * 1_000_000), status_code(F.col(temperature), F.col(humidity)))
    return [status.alias("status"), status_label(status).alias("status_label")]


def latest_readings(readings: DataFrame) -> DataFrame:
    """Each warehouse's latest reading of both sensors, as ``warehouse_id`` and a struct for each sensor.

    Of readings at the same time the highest counts.  The result is a plain
    maximum, so late and repeated readings never replace a newer one, and
    streams keep one row of state for each warehouse.
    """
    latest = [F.max(F.when(F.col("sensor") == s.sensor, F.struct("event_time", "reading"))).alias(s.sensor) for s in SENSORS]
    return readings.groupBy("warehouse_id").agg(*latest)


def status_board(latest: DataFrame, tolerance_s: float = PAIR_TOLERANCE_S) -> DataFrame:
    """``latest_readings`` with both times and the status that the two readings give if they pair."""
    flat = latest.select("warehouse_id", *(F.col(s.sensor)[field].alias(name) for s in SENSORS for field, name in (("reading", s.column), ("event_time", f"{s.column}_time"))))
    return flat.select("*", *status_within("temperature", "temperature_time", "humidity", "humidity_time", tolerance_s))


SILENCE_S = 10


def reporting_spans(readings: DataFrame, silence_s: float = SILENCE_S) -> DataFrame:
    """``sensor, warehouse_id, first_time, last_time`` of each stretch of readings at most ``silence_s`` apart.

    Late readings fill gaps and repeats change nothing, in tables and in
    streams, whose state is one row for each stretch.
    """
    session = F.session_window("event_time", f"{round(silence_s * 1_000_000)} microseconds")
    return readings.groupBy(*SERIES, session).agg(F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")).drop("session_window")


def silences(spans: DataFrame, silence_s: float = SILENCE_S) -> DataFrame:
    """``sensor, warehouse_id, silent_since, resumed_at`` from all ``reporting_spans``.

    ``resumed_at`` is null while the sensor is silent: no reading has followed,
    and the latest one of any sensor and warehouse is over ``silence_s`` newer.
    """
    order = Window.partitionBy(*SERIES).orderBy("first_time")
    found = spans.select(*SERIES, F.col("last_time").alias("silent_since"), F.lead("first_time").over(order).alias("resumed_at"))
    latest = spans.agg(F.max("last_time")).scalar()
    silent = F.unix_micros(latest) - F.unix_micros("silent_since") > round(silence_s * 1_000_000)
    return found.where(F.col("resumed_at").isNotNull() | silent)
