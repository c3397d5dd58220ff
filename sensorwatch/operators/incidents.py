"""Incidents: alerts of one sensor that follow each other closely, as one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.functions.rules import above
from sensorwatch.operators.pairing import floor_div
from sensorwatch.specs import SENSORS

INCIDENT_GAP_S = 10
SERIES = ["sensor", "warehouse_id"]
#: Alerts of a warehouse are first merged within stretches of this many seconds, so that a busy one is many tasks.
STRETCH_S = 3600


def too_high() -> Column:
    """Whether a row's ``reading`` is strictly above the alert threshold of its ``sensor``."""
    high = F.lit(False)
    for spec in SENSORS:
        high = high | ((F.col("sensor") == spec.sensor) & above(F.col("reading"), spec.threshold))
    return high


def _numbered(rows: DataFrame, within: list[str], gap_us: int) -> DataFrame:
    """Adds ``number``, which grows by one where a row starts over ``gap_us`` after the one before it ended."""
    order = Window.partitionBy(*within).orderBy("started_at", "ended_at")
    since = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    begins = F.when(since <= gap_us, 0).otherwise(1)
    return rows.withColumn("begins", begins).withColumn("number", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def merged_spans(spans: DataFrame, series: list[str], totals: list[Column], gap_s: float, stretch_s: float = STRETCH_S) -> DataFrame:
    """Merges the spans of each of ``series`` that start at most ``gap_s`` after the one before ended, inclusive.

    Spans have ``started_at`` and ``ended_at``, and what ``totals`` sum up under
    its own name.  They are merged within each stretch of time first; only a
    stretch's first and last result can go on in another, and only those are
    compared across stretches.
    """
    gap_us = round(gap_s * 1_000_000)
    joined = (F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *totals)
    stretch = floor_div(F.unix_micros("started_at"), round(stretch_s * 1_000_000))
    parts = _numbered(spans.withColumn("stretch", stretch), [*series, "stretch"], gap_us).groupBy(*series, "stretch", "number").agg(*joined)
    last = F.max("number").over(Window.partitionBy(*series, "stretch"))
    parts = parts.withColumn("outer", (F.col("number") == 1) | (F.col("number") == last)).drop("stretch")
    across = _numbered(parts.where("outer").drop("number"), series, gap_us).groupBy(*series, "number").agg(*joined)
    return parts.where("NOT outer").drop("outer", "number").unionByName(across.drop("number"))


def incidents(alerts: DataFrame, gap_s: float = INCIDENT_GAP_S, stretch_s: float = STRETCH_S) -> DataFrame:
    """Merges alerts ``sensor, warehouse_id, reading, event_time`` at most ``gap_s`` apart, inclusive.

    Output: ``sensor, warehouse_id, started_at, ended_at, peak, alerts``.
    """
    single = alerts.select(*SERIES, F.col("event_time").alias("started_at"), F.col("event_time").alias("ended_at"), F.col("reading").alias("peak"), F.lit(1).cast("long").alias("alerts"))
    totals = [F.max("peak").alias("peak"), F.sum("alerts").alias("alerts")]
    return merged_spans(single, SERIES, totals, gap_s, stretch_s).select(*SERIES, "started_at", "ended_at", "peak", "alerts")
