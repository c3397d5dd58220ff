"""Each reading with the other sensor's nearest one, and the status that they give."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.functions.rules import status_code, status_label
from sensorwatch.operators.pairing import floor_div
from sensorwatch.specs import HUMIDITY, PAIR_TOLERANCE_S, SENSORS, TEMPERATURE

#: Readings of a warehouse are compared within stretches of this many seconds, so that a busy one is many tasks.
STRETCH_S = 3600


def nearest_statuses(readings: DataFrame, tolerance_s: float = PAIR_TOLERANCE_S, stretch_s: float = STRETCH_S) -> DataFrame:
    """Adds ``partner_reading, partner_time, status, status_label`` to ``sensor, warehouse_id, reading, event_time``.

    The partner is the other sensor's reading of the same warehouse nearest in
    time, before or after, at most ``tolerance_s`` away; of equally near ones the
    highest, then the earlier.  Without one, the four columns are null.  Readings
    that repeat count once.

    Each side is one running maximum over time-ordered rows, so no pairs are
    listed.  Readings near a stretch's border also serve in the next stretch.
    """
    tolerance, width = round(tolerance_s * 1_000_000), round(stretch_s * 1_000_000)
    at = F.unix_micros("event_time")
    stretches = F.sequence(floor_div(at - tolerance, width), floor_div(at + tolerance, width))
    # Repeats meet in their stretch, so one shuffle serves to drop them and to compare the rest.
    rows = readings.select("*", F.explode(stretches).alias("stretch")).repartition("warehouse_id", "stretch").distinct().withColumn("at", at)
    place = Window.partitionBy("warehouse_id", "stretch")
    for name, order, near in (("before", F.asc("at"), F.col("at")), ("after", F.desc("at"), -F.col("at"))):
        so_far = place.orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumns({f"{name}_{s.sensor}": F.max(F.when(F.col("sensor") == s.sensor, F.struct(near.alias("near"), "reading"))).over(so_far) for s in SENSORS})
    own = rows.where(F.col("stretch") == floor_div(F.col("at"), width))
    is_temperature = F.col("sensor") == TEMPERATURE.sensor
    other = lambda name: F.when(is_temperature, F.col(f"{name}_{HUMIDITY.sensor}")).otherwise(F.col(f"{name}_{TEMPERATURE.sensor}"))
    partners = [(other("before"), other("before")["near"]), (other("after"), -other("after")["near"])]
    ranked = [F.struct(F.abs(time - F.col("at")).alias("apart"), (-o["reading"]).alias("low"), F.timestamp_micros(time).alias("time")) for o, time in partners]
    partner = F.array_min(F.filter(F.array(*ranked), lambda p: p["apart"] <= tolerance))
    found = own.select(*readings.columns, partner.alias("partner")).withColumn("partner_reading", -F.col("partner.low"))
    temperature = F.when(is_temperature, F.col("reading")).otherwise(F.col("partner_reading"))
    humidity = F.when(is_temperature, F.col("partner_reading")).otherwise(F.col("reading"))
    status = F.when(F.col("partner").isNotNull(), status_code(temperature, humidity))
    return found.select(*readings.columns, "partner_reading", F.col("partner.time").alias("partner_time"), status.alias("status"), status_label(status).alias("status_label"))
