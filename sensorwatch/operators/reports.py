"""Summary reports and validation over decoded readings and pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.functions.codec import is_unparseable
from sensorwatch.operators.decode import parsed_fields
from sensorwatch.specs import SENSORS, STATUSES, WAREHOUSE_WIRE_FIELD, SensorSpec


def _stack(rows: list[tuple[str, list]], names: list[str]) -> Column:
    """``stack`` expression turning one wide row into one row per entry."""
    args = []
    for label, values in rows:
        args.append(F.lit(label))
        args.extend(values)
    return F.stack(F.lit(len(rows)), *args).alias(*names)


def alert_share(readings: DataFrame, specs: Sequence[SensorSpec] = SENSORS) -> DataFrame:
    """Per sensor: records, decoded readings, alerts and the alert share.

    ``readings`` is the long table ``(sensor, warehouse_id, reading, ...)``
    with one row per landed record.  One global aggregation yields exactly
    one row per spec even when a sensor has no records.
    """
    aggs = []
    for i, spec in enumerate(specs):
        is_spec = F.col("sensor") == spec.sensor
        aggs += [
            F.count_if(is_spec).alias(f"m{i}"),
            F.count_if(is_spec & F.col("reading").isNotNull()).alias(f"d{i}"),
            F.count_if(is_spec & (F.col("reading") > F.lit(spec.threshold))).alias(f"a{i}"),
        ]
    wide = readings.agg(*aggs)
    rows = [(spec.sensor, [F.col(f"m{i}"), F.col(f"d{i}"), F.col(f"a{i}")]) for i, spec in enumerate(specs)]
    long = wide.select(_stack(rows, ["sensor", "messages", "decoded", "alerts"]))
    share = F.when(F.col("decoded") > 0, F.col("alerts") / F.col("decoded"))
    return long.withColumn("alert_share", share.cast("double"))


def status_mix(statuses: DataFrame) -> DataFrame:
    """Pairs per status and their share of all pairs; always four rows.

    ``statuses`` has a ``status`` column and optionally a ``pairs`` weight
    (how many pairs the row stands for); without it each row is one pair.
    """
    weight = F.col("pairs") if "pairs" in statuses.columns else F.lit(1)
    aggs = [
        F.coalesce(F.sum(F.when(F.col("status") == s, weight).otherwise(F.lit(0))), F.lit(0))
        .cast("long")
        .alias(f"s{i}")
        for i, s in enumerate(STATUSES)
    ]
    wide = statuses.agg(*aggs).withColumn("_total", sum((F.col(f"s{i}") for i in range(len(STATUSES))), F.lit(0)))
    rows = [(s, [F.col(f"s{i}"), F.col("_total")]) for i, s in enumerate(STATUSES)]
    long = wide.select(_stack(rows, ["status", "pairs", "_total"]))
    share = F.when(F.col("_total") > 0, F.col("pairs") / F.col("_total"))
    return long.select("status", "pairs", share.cast("double").alias("share"))


def join_fanout(temperature: DataFrame, humidity: DataFrame) -> DataFrame:
    """Per warehouse: readings on each topic and the pairs they produce.

    ``temperature`` has a row per reading with its number of ``partners``, so it
    gives both the readings and the pairs; of ``humidity`` only rows count.
    Both are reduced to one row per warehouse before they meet.
    """
    known = F.col("warehouse_id").isNotNull()
    hot = temperature.where(known).groupBy("warehouse_id").agg(F.count("*").alias("temperature_readings"), F.sum("partners").alias("pairs"))
    humid = humidity.where(known).groupBy("warehouse_id").agg(F.count("*").alias("humidity_readings"))
    counts = ("temperature_readings", "humidity_readings", "pairs")
    return hot.join(humid, "warehouse_id", "full").select("warehouse_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts))


QUARANTINE_COLUMNS = ["sensor", "topic", "partition", "offset", "timestamp", "value", "reason"]
READING_COLUMNS = ["sensor", "warehouse_id", "reading", "event_time"]


def validate_payloads(envelopes: dict[SensorSpec, DataFrame]) -> DataFrame:
    """Decode every topic and say why a record cannot be used, if it cannot.

    ``reason`` is null for usable rows, else ``unparseable`` (null value or not
    one JSON object), ``missing_warehouse`` or ``missing_reading``.  The second
    parse that tells unparseable text from a valid object only runs on rows
    already lacking a field.  ``value`` is kept for quarantined rows only, so
    the usable rows stay narrow.
    """
    parts = []
    for spec, env in envelopes.items():
        parsed = env.select("topic", "partition", "offset", "timestamp", "value", parsed_fields(spec))
        wh = F.col(WAREHOUSE_WIRE_FIELD)
        reading = F.col(spec.wire_field)
        reason = F.when(
            wh.isNull() | reading.isNull(),
            F.when(is_unparseable("value"), F.lit("unparseable"))
            .when(wh.isNull(), F.lit("missing_warehouse"))
            .otherwise(F.lit("missing_reading")),
        )
        parts.append(
            parsed.select(
                F.lit(spec.sensor).alias("sensor"),
                "topic",
                "partition",
                "offset",
                "timestamp",
                wh.alias("warehouse_id"),
                reading.alias("reading"),
                reason.alias("reason"),
                "value",
            ).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quarantined(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def usable_readings(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).select(
        "sensor", "warehouse_id", "reading", F.col("timestamp").alias("event_time")
    )


def last_seen(readings: DataFrame) -> DataFrame:
    """Per warehouse id and sensor: readings, first and last event time, silence.

    ``readings`` is the long table ``(sensor, warehouse_id, reading,
    event_time)``.  ``silent_us`` is how far the warehouse's last reading lies
    behind the latest reading of that sensor from any warehouse.  Both sides
    are aggregates: one row per warehouse and sensor, and one per sensor.
    """
    per_wh = (
        readings.where(F.col("warehouse_id").isNotNull())
        .groupBy("warehouse_id", "sensor")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    latest = readings.groupBy("sensor").agg(F.max("event_time").alias("_latest"))
    return per_wh.join(latest, "sensor").select(
        "warehouse_id",
        "sensor",
        "readings",
        "first_time",
        "last_time",
        (F.unix_micros("_latest") - F.unix_micros("last_time")).alias("silent_us"),
    )
