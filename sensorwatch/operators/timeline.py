"""Periods of each warehouse's risk status, and what lay in it meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.functions.rules import status_code, status_label
from sensorwatch.operators.incidents import merged_spans
from sensorwatch.operators.pairing import floor_div
from sensorwatch.specs import CRITICAL, SENSORS

#: A reading holds until the next one of its sensor, but not this long.
HOLDS_S = 10
#: A warehouse's readings are looked at within stretches of this many seconds, so that a busy one is many tasks.
STRETCH_S = 3600
DAY_US = 86_400_000_000


def status_periods(readings: DataFrame, holds_s: float = HOLDS_S, stretch_s: float = STRETCH_S) -> DataFrame:
    """Longest periods in which a warehouse keeps one status: ``warehouse_id, started_at, ended_at, status, status_label``.

    At any instant the latest reading of each sensor counts, the highest of
    several at one time, if it is less than ``holds_s`` old.  Without both
    sensors there is no status.  ``ended_at`` is excluded.
    """
    holds, width = round(holds_s * 1_000_000), round(stretch_s * 1_000_000)
    at, start = F.unix_micros("event_time"), F.col("stretch") * width
    rows = readings.select("warehouse_id", "sensor", "reading", at.alias("at"), F.explode(F.sequence(floor_div(at, width), floor_div(at + holds - 1, width))).alias("stretch"))
    # The status can change where a reading comes in, or at the stretch's start if it came before, and where one runs out.
    value = F.struct("at", "reading")
    comes = F.struct(F.greatest("at", start).alias("instant"), value.alias("value"))
    ends = F.struct((F.col("at") + holds).alias("instant"), F.lit(None).alias("value"))
    changes = rows.select("warehouse_id", "sensor", "stretch", F.inline(F.array(comes, ends))).where(F.col("instant") < start + width)
    place = Window.partitionBy("warehouse_id", "stretch").orderBy("instant")
    so_far = place.rangeBetween(Window.unboundedPreceding, 0)
    latest = {s.sensor: F.max(F.when(F.col("sensor") == s.sensor, F.col("value"))).over(so_far) for s in SENSORS}
    spans = changes.withColumns({**latest, "until": F.coalesce(F.lead("instant").over(place), start + width)}).where("until > instant")
    valid = [F.when(F.col("instant") - F.col(f"{s.sensor}.at") < holds, F.col(f"{s.sensor}.reading")) for s in SENSORS]
    status = F.when(valid[0].isNotNull() & valid[1].isNotNull(), status_code(*valid))
    spans = spans.select("warehouse_id", status.alias("status"), F.timestamp_micros("instant").alias("started_at"), F.timestamp_micros("until").alias("ended_at"))
    periods = merged_spans(spans.where("status IS NOT NULL"), ["warehouse_id", "status"], [], 0, stretch_s)
    return periods.select("warehouse_id", "started_at", "ended_at", "status", status_label(F.col("status")).alias("status_label"))


def lots_at_risk(lots: DataFrame, periods: DataFrame, stored_s: float = 86_400) -> DataFrame:
    """Lots ``lot_id, warehouse_id, stored_from`` that lay in a warehouse while it was critical.

    Each is stored for ``stored_s``.  Output: the lot, ``first_at_risk`` and
    ``at_risk_us``, the total time in whole microseconds.  Storage times are
    compared with the periods once, however many lots share them, day by day.
    """
    stored_us = round(stored_s * 1_000_000)
    days = lambda first, end: F.explode(F.sequence(floor_div(first, DAY_US), floor_div(end - 1, DAY_US))).alias("day")
    begin, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    critical = periods.where(F.col("status") == CRITICAL).select("warehouse_id", begin.alias("begin"), end.alias("end"), days(begin, end))
    stored = F.unix_micros("stored_from")
    times = lots.select("warehouse_id", "stored_from").distinct().select("*", days(stored, stored + stored_us))
    midnight = F.col("day") * DAY_US
    first = F.greatest("begin", stored, midnight)
    last = F.least(F.col("end"), stored + stored_us, midnight + DAY_US)
    met = times.join(critical, ["warehouse_id", "day"]).where(last > first)
    risks = met.groupBy("warehouse_id", "stored_from").agg(F.timestamp_micros(F.min(first)).alias("first_at_risk"), F.sum(last - first).alias("at_risk_us"))
    return lots.join(risks, ["warehouse_id", "stored_from"]).select("lot_id", "warehouse_id", "stored_from", "first_at_risk", "at_risk_us")
