"""Trustworthy readings: repaired, with uniform warehouse ids, without sensor junk or repeats.

Repairs run inside generators, which filters cannot be pushed beneath, so each
is done once for a row and only where it is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.functions.repair import misfiled_reading, uniform_id
from sensorwatch.operators.alerts import VALID_RANGES
from sensorwatch.operators.decode import decode_readings
from sensorwatch.specs import SensorSpec

READING_KEY = ["sensor", "warehouse_id", "reading", "event_time"]


def recovered_readings(envelopes: dict[SensorSpec, DataFrame]) -> DataFrame:
    """Readings of records that lack one only because of a field's name or a number's format.

    Output: ``sensor, topic, partition, offset, warehouse_id, reading,
    event_time``, one row per recovered record; copies stay.
    """
    parts = []
    for spec, env in envelopes.items():
        decoded = decode_readings(env, spec, event_time=True, carry=["topic", "partition", "offset", "value"], reading_column="reading")
        lost = decoded.where("warehouse_id IS NOT NULL AND reading IS NULL").drop("reading")
        found = lost.select("*", F.explode(F.array(misfiled_reading(spec))).alias("reading")).where("reading IS NOT NULL")
        parts.append(found.select(F.lit(spec.sensor).alias("sensor"), "topic", "partition", "offset", "warehouse_id", "reading", "event_time"))
    return reduce(DataFrame.unionByName, parts)


def trusted_readings(envelopes: dict[SensorSpec, DataFrame], valid: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Each usable reading of tables or streams as ``sensor, warehouse_id, reading, event_time``, repeats included.

    Readings that decoding misses are recovered in the same pass.  Ids are made
    uniform; rows without an id, and readings outside the sensor's ``valid``
    range, are left out.
    """
    parts = []
    for spec, env in envelopes.items():
        low, high = (valid or VALID_RANGES)[spec.sensor]
        decoded = decode_readings(env, spec, event_time=True, carry=["value"], reading_column="reading").where("warehouse_id IS NOT NULL")
        repaired = F.struct(uniform_id(F.col("warehouse_id")).alias("warehouse_id"), F.coalesce("reading", misfiled_reading(spec)).alias("reading"))
        rows = decoded.select(F.lit(spec.sensor).alias("sensor"), F.inline(F.array(repaired)), "event_time")
        parts.append(rows.where((F.col("warehouse_id") != "") & F.col("reading").between(low, high)))
    return reduce(DataFrame.unionByName, parts)


def clean_readings(envelopes: dict[SensorSpec, DataFrame], valid: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """``trusted_readings``, each once: landed copies and sender retries count as one reading."""
    return trusted_readings(envelopes, valid).distinct()
